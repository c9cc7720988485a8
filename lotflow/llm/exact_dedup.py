"""Exact de-duplication by sorting on content.

Texts are compared without their blanks. Sampled splitters deal the texts out by range, an
external sort within each range places equal texts next to each other, and full comparisons of
neighbours tell where one group ends, how large it is and which row heads it. Splitters see only the
start of a text and a hash of it. They also see a slice of the id, so that a text that fills a
large part of the table is cut into several ranges; the rows that head its slices are then merged
by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.common import join_groups, staged, table, whole_text, without_blanks

# Into how many ranges a single text may be cut.
SLICES = 64
# Characters of a text by which the ranges are cut.
PREFIX = 32


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the copy that stays.

    Of equal texts the row with the most code points stays, then the one with the smallest id.
    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text without blanks).

    Null texts count as empty, and empty texts equal each other. A null id comes after all others.
    Of rows that repeat both id and text, one is marked as kept.
    """
    text = whole_text("text")
    keyed = docs.select("doc_id", without_blanks(text).alias("bare"), F.length(text).alias("chars"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
    ranges = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["prefix", "hash", "slice"]
    equal = Window.partitionBy(*keys, "bare")
    best_first = equal.orderBy(F.col("chars").desc(), F.col("doc_id").asc_nulls_last())
    rows = staged(
        keyed.withColumn("prefix", F.substring("bare", 1, PREFIX)).withColumn("hash", F.xxhash64("bare")).repartitionByRange(ranges, *keys)
        .withColumn("place", F.row_number().over(best_first)).withColumn("alike", F.count("*").over(equal))
        .select("doc_id", "chars", "slice", "place", "alike", F.sha2("bare", 256).alias("text_sha256")), "exact_rows")
    rank = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "slice")
    groups = staged(rows.where("place = 1").groupBy("text_sha256").agg(
        F.sum("alike").alias("group_size"), F.sum("alike").alias("_size"), F.min(rank).alias("best"))
        .select("text_sha256", "group_size", "_size", F.col("best.doc_id").alias("keep_id"), F.col("best.slice").alias("best_slice")), "exact_groups")
    return (join_groups(rows, groups, "text_sha256", "_size")
            .select("doc_id", "keep_id", "group_size", ((F.col("place") == 1) & (F.col("slice") == F.col("best_slice"))).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, one for each different text."""
    stay = exact_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", F.sha2(without_blanks(whole_text("text")), 256).alias("_sha256"))
    rows = keyed.join(stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha256") == F.col("_sha")), "left_semi")
    return rows.dropDuplicates(["doc_id", "_sha256"]).select("_row.*")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(table(spark, data_dir, "documents"))
