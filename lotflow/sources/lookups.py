"""Small fixed-size lookup tables: the city gazetteer and the planning scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType)

GAZETTEER_SCHEMA = StructType([
    StructField("city_key", StringType(), False),
    StructField("lat", DoubleType(), False),
    StructField("lon", DoubleType(), False),
])

SCENARIO_SCHEMA = StructType([
    StructField("scenario_id", LongType(), False),
    StructField("demand_change", DoubleType(), True),
    StructField("lead_time_change", IntegerType(), True),
    StructField("remove_slow_dealers", BooleanType(), True),
    StructField("use_constraints", BooleanType(), True),
])


def read_city_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(GAZETTEER_SCHEMA).parquet(f"{data_dir}/city_coords.parquet")


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCENARIO_SCHEMA).parquet(f"{data_dir}/scenarios.parquet")


def read_gazetteer_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object of city key -> {lat, lon} as a table; empty when missing or malformed."""
    empty = spark.createDataFrame([], GAZETTEER_SCHEMA)
    try:
        text = spark.read.text(path, wholetext=True)
    except Exception:  # a missing file is an empty gazetteer, not an error
        return empty
    point = StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])
    parsed = text.select(F.from_json("value", MapType(StringType(), point)).alias("m"))
    return (parsed.select(F.explode("m").alias("city_key", "p"))
            .select("city_key", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
