"""Stage rows and the rows of uploaded files in one table, with the totals of each batch and stage.

Rows arrive in loads: first the stage tables, then the files that no earlier load has taken in. A
load counts once the list of its files is written. One that was stopped before is never read, and
its files are taken in again. After each load, only the batches that it names are totalled anew.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.sources.uploads import conform_records, upload_records
from lotflow.streaming.keyed_table import KeyedTable

ROWS = ("stage string, line_no long, upload_id long, row_no long, batch_id string, dealer string, retailer string, city string, "
        "product string, category string, event_date date, qty double, stock double")
TOTALS = "batch_id string, stage string, row_count long, uploaded_count long, qty double, first_date date, last_date date, load long"
FILES = "stage string, sha256 string"


def first_uploads(uploads: DataFrame) -> DataFrame:
    """(stage, sha256, upload_id) of each file where it was first sent. The same bytes for another stage are another file."""
    return (uploads.groupBy("stage", F.sha2("content", 256).alias("sha256"))
            .agg(F.min_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("upload_id")))


def batch_totals(rows: DataFrame) -> DataFrame:
    """Number of rows, quantity and dates of each batch and stage. Repeated rows count each time."""
    return rows.where("batch_id is not null").groupBy("batch_id", "stage").agg(
        F.count("*").alias("row_count"), F.count("upload_id").alias("uploaded_count"), F.coalesce(F.sum("qty"), F.lit(0.0)).alias("qty"),
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))


class MergedStages:
    """All tables live below `place`. Batches are dealt out to `buckets`; take more for more data, but never change it for a table."""

    def __init__(self, spark: SparkSession, place: str, buckets: int = 32):
        self.spark, self.place, self.buckets = spark, place, buckets
        self.totals = KeyedTable(spark, f"{place}/totals", TOTALS, ["batch_id", "stage"], ["load"], bucket=self._bucket("batch_id"))

    def _bucket(self, *columns: str):
        return F.pmod(F.hash(*columns), F.lit(self.buckets))

    def loads(self) -> list[int]:
        """The complete loads, the oldest first."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        done = path(self.place).getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path(f"{self.place}/files/load=*/_SUCCESS"))
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in done or ())

    def _read(self, table: str, schema: str, loads: list[int]) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.place}/{table}")
                .parquet(*(f"{self.place}/{table}/load={load}" for load in loads)))

    def rows(self) -> DataFrame:
        """All rows, those of files with their upload_id and row_no."""
        return self._read("rows", f"{ROWS}, bucket int", self.loads()).drop("bucket")

    def add_stages(self, events: DataFrame) -> None:
        """Take in the conformed stage tables, once."""
        if not self.loads():
            none = self.spark.createDataFrame([], FILES)
            self._add(events.withColumns({"upload_id": F.lit(None).cast("long"), "row_no": F.lit(None).cast("long")}), none)

    def add_uploads(self, uploads: DataFrame) -> None:
        """Take in the files whose stage and bytes are new."""
        known = self._read("files", FILES, self.loads())
        new = first_uploads(uploads).join(known, ["stage", "sha256"], "left_anti").persist()
        if not new.isEmpty():
            rows = conform_records(upload_records(uploads.join(new.select("upload_id"), "upload_id", "left_semi")))
            self._add(rows.withColumn("line_no", F.lit(None).cast("long")), new.select("stage", "sha256"))
        new.unpersist()

    def _add(self, rows: DataFrame, files: DataFrame) -> None:
        load = time.time_ns()
        columns = [field.split()[0] for field in ROWS.split(", ")]
        # Rows without a batch are dealt out by their place in a file.
        bucket = F.when(F.col("batch_id").isNull(), self._bucket("line_no", "upload_id", "row_no")).otherwise(self._bucket("batch_id"))
        (rows.select(*columns, bucket.alias("bucket")).repartitionByRange("bucket", "batch_id", "stage", "line_no", "row_no")
         .write.partitionBy("bucket").parquet(f"{self.place}/rows/load={load}"))
        named = self._read("rows", f"{ROWS}, bucket int", [load]).where("batch_id is not null").select("bucket", "batch_id").distinct()
        touched = [r["bucket"] for r in named.select("bucket").distinct().collect()]
        stored = self._read("rows", f"{ROWS}, bucket int", [*self.loads(), load]).where(F.col("bucket").isin(touched))
        self.totals.upsert(batch_totals(stored.join(named, ["bucket", "batch_id"], "left_semi")).withColumn("load", F.lit(load)))
        files.write.parquet(f"{self.place}/files/load={load}")
