"""Prepare a training corpus in five stages: filter, drop copies, drop near copies, mix, encode.

Each stage takes `(spark, docs, data_dir)` and returns the rows that the next one works on. They
are written as Parquet in between, so a stage can be inspected or run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm import bpe, exact_dedup, mixing, near_dup, quality
from lotflow.llm.common import staged, table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token_ids, and a digest of what they decode to, so that readers can check their decoder."""
    encoded = bpe.encode_documents(docs, bpe.rank_file())
    return encoded.withColumn("decoded_sha256", F.sha2(bpe.decoded("token_ids", bpe.rank_file()), 256))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
