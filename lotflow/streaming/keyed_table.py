"""A table with one row per key that streams keep up to date.

Keys are dealt out to hash buckets. An update reads the buckets it touches, lets the newest row of
each key win and writes these buckets again, so one changed key does not rewrite the table. A version
counts once it is complete: a run that was stopped half-way changes nothing, and the same updates
applied again give the same rows.
"""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


def newest_rows(rows: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """The row of each key that is greatest by the columns `order`."""
    best = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("r"))
    return best.select("r.*")


class KeyedTable:
    """`schema` (as in "name type, name type") holds the key and the columns by which the newest row is told (`order`).

    `bucket` is a whole number made from the key. By default it is one of 32 hashes.
    Streams of one application may share a table. Two applications must not write to it at once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str | list[str], order: list[str], buckets: int = 32,
                 bucket: Column | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        self.columns = [field.split()[0] for field in schema.split(", ")]
        self.key, self.order = key, order
        self.bucket = F.pmod(F.hash(*([key] if isinstance(key, str) else key)), F.lit(buckets)) if bucket is None else bucket

    def _newest_versions(self) -> tuple[dict[int, int], int]:
        """The newest complete version of each bucket, and the highest version begun."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        number = lambda part: int(part.getName().split("=")[1])
        found = lambda pattern: [f.getPath() for f in files.globStatus(path(f"{self.path}/{pattern}")) or ()]
        complete = {number(p.getParent()) for p in found("version=*/_SUCCESS")}
        versions: dict[int, int] = {}
        for p in found("version=*/bucket=*"):
            bucket, version = number(p), number(p.getParent())
            if version in complete:
                versions[bucket] = max(version, versions.get(bucket, -1))
        return versions, max(map(number, found("version=*")), default=-1)

    def _rows(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/version={v}/bucket={b}" for b, v in versions.items()]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        return self._rows(self._newest_versions()[0])

    def upsert(self, updates: DataFrame) -> None:
        """Let the newest row of each key win among `updates` and what the table holds."""
        bucket = self.bucket.alias("bucket")
        fresh = newest_rows(updates.select(*self.columns), self.key, self.order).persist()
        try:
            with _LOCKS[self.path]:
                touched = [r["bucket"] for r in fresh.select(bucket).distinct().collect()]
                if not touched:
                    return
                versions, last = self._newest_versions()
                stored = self._rows({b: versions[b] for b in touched if b in versions})
                merged = newest_rows(stored.unionByName(fresh), self.key, self.order).select("*", bucket)
                merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/version={last + 1}")
        finally:
            fresh.unpersist()
