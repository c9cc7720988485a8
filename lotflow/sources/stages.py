"""The six supply-chain stages: raw schemas, reading, and conforming to fixed types.

Raw stage values arrive as text exactly as typed upstream. `conform` turns one raw stage
into the canonical long shape every operator works on:

    stage, stage_no, line_no, batch_id, dealer, retailer, city, product, category,
    event_date, qty, stock

plus `qty_text` (the trimmed raw quantity, for event lines). Conforming is a single narrow
projection, so Catalyst fuses it into the scan's codegen stage and prunes unused columns.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lotflow.functions.columns import clean_key, parse_date, quantity_text, to_quantity

# Stage tables in chain order; the position is the stage number.
STAGE_NAMES = [
    "factory_manufacturing",
    "factory_dispatch",
    "dealer_receipt",
    "dealer_dispatch",
    "retailer_receipt",
    "retailer_stock",
]
STAGE_NO = {name: i + 1 for i, name in enumerate(STAGE_NAMES)}
SHORT = dict(zip(STAGE_NAMES, ["fm", "fd", "dr", "dd", "rr", "rs"]))

# Raw columns of each stage (after line_no), in table order.
RAW_COLUMNS = {
    "factory_manufacturing": ["batch_id", "fm_product_name", "fm_product_category",
                              "fm_location", "fm_manufacturing_date", "fm_manufacturing_quantity"],
    "factory_dispatch": ["batch_id", "fd_dealer_name", "fd_city", "fd_factory_dispatch_date",
                         "fd_dispatch_quantity", "fd_category"],
    "dealer_receipt": ["batch_id", "dr_dealer_name", "dr_city", "dr_receipt_date",
                       "dr_received_quantity"],
    "dealer_dispatch": ["batch_id", "dd_dealer_name", "dd_retailer_name", "dd_city",
                        "dd_dispatch_date", "dd_dispatch_quantity"],
    "retailer_receipt": ["batch_id", "rr_retailer_name", "rr_city", "rr_receipt_date",
                         "rr_received_quantity"],
    "retailer_stock": ["batch_id", "rs_retailer_name", "rs_city", "rs_stock",
                       "rs_stock_as_on_date", "rs_received_quantity"],
}

# Which raw column feeds each canonical field, per stage (absent = null).
FIELD_SOURCES = {
    "factory_manufacturing": dict(city="fm_location", product="fm_product_name",
                                  category="fm_product_category", date="fm_manufacturing_date",
                                  qty="fm_manufacturing_quantity"),
    "factory_dispatch": dict(dealer="fd_dealer_name", city="fd_city", category="fd_category",
                             date="fd_factory_dispatch_date", qty="fd_dispatch_quantity"),
    "dealer_receipt": dict(dealer="dr_dealer_name", city="dr_city", date="dr_receipt_date",
                           qty="dr_received_quantity"),
    "dealer_dispatch": dict(dealer="dd_dealer_name", retailer="dd_retailer_name", city="dd_city",
                            date="dd_dispatch_date", qty="dd_dispatch_quantity"),
    "retailer_receipt": dict(retailer="rr_retailer_name", city="rr_city", date="rr_receipt_date",
                             qty="rr_received_quantity"),
    "retailer_stock": dict(retailer="rs_retailer_name", city="rs_city", stock="rs_stock",
                           date="rs_stock_as_on_date", qty="rs_received_quantity"),
}

CONFORMED_COLUMNS = ["stage", "stage_no", "line_no", "batch_id", "dealer", "retailer", "city",
                     "product", "category", "event_date", "qty", "stock"]


def raw_schema(stage: str) -> StructType:
    """Declared all-text schema of a raw stage table (line_no is the file line)."""
    return StructType([StructField("line_no", LongType(), True)]
                      + [StructField(c, StringType(), True) for c in RAW_COLUMNS[stage]])


def display_name(stage: str) -> str:
    return " ".join(w.capitalize() for w in stage.split("_"))


def read_raw_stage(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    """One raw stage table, read with its declared all-text schema."""
    return spark.read.schema(raw_schema(stage)).parquet(f"{data_dir}/{stage}.parquet")


def conform(raw: DataFrame, stage: str) -> DataFrame:
    """Canonical columns for one raw stage table (see module docstring)."""
    src = FIELD_SOURCES[stage]

    def text(field):
        return clean_key(F.col(src[field])) if field in src else F.lit(None).cast("string")

    def number(field):
        return to_quantity(F.col(src[field])) if field in src else F.lit(None).cast("double")

    date = parse_date(F.col(src["date"]))
    qty_text = quantity_text(F.col(src["qty"]))
    return raw.select(
        F.lit(stage).alias("stage"),
        F.lit(STAGE_NO[stage]).cast("int").alias("stage_no"),
        F.col("line_no").cast("long").alias("line_no"),
        clean_key(F.col("batch_id")).alias("batch_id"),
        text("dealer").alias("dealer"),
        text("retailer").alias("retailer"),
        text("city").alias("city"),
        text("product").alias("product"),
        text("category").alias("category"),
        date.alias("event_date"),
        number("qty").alias("qty"),
        number("stock").alias("stock"),
        qty_text.alias("qty_text"),
    )


@dataclass
class Stages:
    """The six conformed stage frames (lazy; nothing is read until an action)."""

    fm: DataFrame
    fd: DataFrame
    dr: DataFrame
    dd: DataFrame
    rr: DataFrame
    rs: DataFrame

    def by_name(self, stage: str) -> DataFrame:
        return getattr(self, SHORT[stage])

    def frames(self) -> list[DataFrame]:
        return [getattr(self, f.name) for f in fields(self)]

    def events(self, *stage_nos: int) -> DataFrame:
        """The chosen stages (all by default) as one long table tagged by stage."""
        chosen = stage_nos or tuple(range(1, 7))
        frames = [self.frames()[n - 1] for n in chosen]
        return reduce(lambda a, b: a.unionByName(b), frames)

    def replace(self, **frames: DataFrame) -> "Stages":
        kw = {f.name: getattr(self, f.name) for f in fields(self)}
        kw.update(frames)
        return Stages(**kw)


def load_raw_stages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s: read_raw_stage(spark, data_dir, s) for s in STAGE_NAMES}


def load_stages(spark: SparkSession, data_dir: str) -> Stages:
    """Conformed view of the six raw stage tables under `data_dir`."""
    raw = load_raw_stages(spark, data_dir)
    return Stages(*[conform(raw[s], s) for s in STAGE_NAMES])


def write_stages(stages: Stages, out_dir: str, *stage_nos: int) -> None:
    """Write the chosen conformed stages (all by default, with helper columns) in one job, partitioned by stage."""
    stages.events(*stage_nos).write.partitionBy("stage").parquet(out_dir)


def read_stages(spark: SparkSession, out_dir: str) -> Stages:
    """Conformed stages written by `write_stages` (each read prunes to its stage partition)."""
    df = spark.read.parquet(out_dir)
    cols = ["stage", "stage_no", "line_no", "batch_id", "dealer", "retailer", "city", "product", "category",
            "event_date", "qty", "stock", "qty_text"]
    return Stages(*[df.where(F.col("stage") == s).select(*cols) for s in STAGE_NAMES])


def report_stages(spark: SparkSession, data_dir: str, out_dir: str, *stage_nos: int) -> Stages:
    """Stages for a job that scans them many times: conformed once, written and read back.

    Stages other than `stage_nos` (all by default) are empty.
    """
    write_stages(load_stages(spark, data_dir), out_dir, *stage_nos)
    return read_stages(spark, out_dir)


def bucketed_stages(spark: SparkSession, data_dir: str, out_dir: str, *stage_nos: int) -> Stages:
    """Stages written with the rows of a batch in one bucket, for jobs that group and join by batch.

    These then read the buckets as they are, without a shuffle for each section. Rows without a
    batch and the quantity texts are left out, and stages other than `stage_nos` (all by default) are
    empty. The table is registered in the session's catalog under a name of its own.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"stages_by_batch_{uuid.uuid4().hex}"
    rows = load_stages(spark, data_dir).events(*stage_nos).where(F.col("batch_id").isNotNull()).select(*CONFORMED_COLUMNS)
    rows = rows.repartition(buckets, "batch_id")
    rows.write.partitionBy("stage").bucketBy(buckets, "batch_id").sortBy("batch_id").option("path", out_dir).format("parquet").saveAsTable(name)
    return Stages(*[spark.table(name).where(F.col("stage") == s) for s in STAGE_NAMES])
