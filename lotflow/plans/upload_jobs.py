"""Jobs for uploaded stage files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.session import publish, table_place
from lotflow.sources import uploads
from lotflow.sources.merged import MergedStages
from lotflow.sources.stages import load_stages


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/stage_uploads.parquet")


def detect_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.detect_encodings(_uploads(spark, data_dir))


def match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.match_headers(_uploads(spark, data_dir))


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted rows by stage, rejected records and counts per upload; return the rows.

    A rerun publishes new versions of these tables in place of the old ones.
    """
    place = table_place(spark, data_dir, "uploads")
    records = publish(uploads.upload_records(_uploads(spark, data_dir)), f"{place}/records")
    publish(records.where("rejected is not null").select("upload_id", "stage", "row_no", "rejected"), f"{place}/rejects")
    publish(records.groupBy("upload_id").agg(F.count_if(F.col("rejected").isNull()).alias("accepted"),
                                             F.count("rejected").alias("rejected")), f"{place}/counts")
    rows = uploads.conform_records(records)
    return publish(rows, f"{place}/stages", "stage").select(*rows.columns)


def merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the uploaded files to the stage rows and return the totals of every batch and stage.

    A rerun takes in only files that have arrived since.
    """
    merged = MergedStages(spark, table_place(spark, data_dir, "merged_stages"))
    merged.add_stages(load_stages(spark, data_dir).events())
    merged.add_uploads(_uploads(spark, data_dir))
    return merged.totals.read().drop("load")
