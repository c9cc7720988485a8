"""The persistent anomaly log: an append-only Parquet table, idempotent per logging time.

Rows are partitioned by `log_run` (derived from `logged_at`). Ids are determined by (batch,
hop, logged_at), so a second copy could only sit in the same partition: before appending, a
run reads just that partition's ids and appends only rows not yet logged. Nothing already in
the log is rewritten or removed, and the rest of the log is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

LOG_SCHEMA = StructType([
    StructField("anomaly_id", StringType()),
    StructField("batch_id", StringType()),
    StructField("hop_no", IntegerType()),
    StructField("dataset_name", StringType()),
    StructField("anomaly_type", StringType()),
    StructField("severity", StringType()),
    StructField("stage", StringType()),
    StructField("explanation", StringType()),
    StructField("logged_at", TimestampType()),
])
_RUN = "log_run"


def _run_key(ts) -> F.Column:
    return F.date_format(ts, "yyyyMMdd'T'HHmmss")


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def append_anomalies(rows: DataFrame, path: str) -> None:
    """Append rows whose ids are not yet in the log (rows must share one `logged_at`)."""
    spark = rows.sparkSession
    new = rows.withColumn(_RUN, _run_key(F.col("logged_at")))
    if _exists(spark, path):
        runs = [r[0] for r in new.select(_RUN).distinct().limit(2).collect()]
        if len(runs) > 1:
            raise ValueError("append one logging time at a time")
        if runs:
            logged = read_anomaly_log_partition(spark, path, runs[0]).select("anomaly_id")
            new = new.join(logged, "anomaly_id", "left_anti")
    new.write.mode("append").partitionBy(_RUN).parquet(path)


def read_anomaly_log_partition(spark: SparkSession, path: str, run: str) -> DataFrame:
    schema = StructType(LOG_SCHEMA.fields + [StructField(_RUN, StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col(_RUN) == run)


def read_anomaly_log(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType(LOG_SCHEMA.fields + [StructField(_RUN, StringType())])
    return spark.read.schema(schema).parquet(path).drop(_RUN)


def recent_anomalies(log: DataFrame, limit: int = 100) -> DataFrame:
    """The newest `limit` log rows (a top-k: each task keeps only its own best `limit`)."""
    return log.orderBy(F.col("logged_at").desc(), F.col("anomaly_id")).limit(limit)


EXPLANATION_SCHEMA = StructType([
    StructField("hop", StringType()), StructField("days", IntegerType()),
    StructField("tags", ArrayType(StringType())),
])
