"""Column expressions and staging shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.session import new_output_dir

# Blanks part words; everything else, other Unicode spaces included, belongs to a word.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared work folder and read back.

    This cuts the lineage, so a lost executor costs a re-read and not a recomputation.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def whole_text(text: str | Column) -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without_blanks(text: Column) -> Column:
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of `rows` to `groups`, which has one row per non-null `key`; the column `size` is left out.

    `size` says how many rows a group has. The rows of the 1000 largest groups are dealt out over many
    tasks, each of which gets its own copy of the group's row.
    """
    largest = groups.orderBy(F.col(size).desc(), key).limit(1000).select(F.col(key).alias("_large"))
    spread = 64
    share = F.when(F.col("_large").isNull(), 0).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(spread))).cast("int")
    shares = F.when(F.col("_large").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(spread - 1)))
    known = lambda df: df.join(F.broadcast(largest), F.col(key) == F.col("_large"), "left")
    left = known(rows).withColumn("_share", share).drop("_large")
    right = known(groups.drop(size)).withColumn("_share", F.explode(shares)).drop("_large")
    return left.join(right, [key, "_share"]).drop("_share")
