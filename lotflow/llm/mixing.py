"""Mix sources to target weights with hash-threshold histograms.

Every document has a fixed hash. A source that should give a fraction of its words takes the
documents whose hash lies under a threshold. The threshold comes from a histogram of words by
source and hash bucket: the bucket in which the budget runs out is found, and only that bucket is
split further, level by level. Nothing is sorted, and each level costs one small aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.common import staged, table, whole_text, word_count

LEVEL_BITS = 12
LEVELS = 3
MAX_REPEAT = 3


def document_hash(doc_id: str = "doc_id") -> Column:
    """36 bits that depend on the id alone, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(doc_id)), 64 - LEVELS * LEVEL_BITS)


def source_targets(sources: DataFrame, max_repeat: int = MAX_REPEAT, share: float = 1.0) -> DataFrame:
    """Add `target`, the words each source should give, to rows (source, source_size, weight).

    `share` of all words is dealt out by weight. A target stops at `max_repeat` times its source;
    what is left over goes to the others by weight. With sources in the order in which they reach
    their limits, the level `words per weight` after each one is known from running sums, and the
    highest of these levels holds for all that stay below their limit. The table has one row per
    source, so a single window over it is small.
    """
    every = Window.partitionBy()
    order = every.orderBy(F.col("_limit") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    return (sources.withColumn("_limit", F.col("source_size") * F.lit(float(max_repeat)))
            .withColumn("_level", left / F.sum("weight").over(onwards))
            .withColumn("target", F.least("_limit", F.max("_level").over(every) * F.col("weight")))
            .drop("_limit", "_level"))


def _find_threshold(sized: DataFrame, plan: DataFrame, name: str, close: bool) -> DataFrame:
    """Add threshold `name` at which the budget `_left` runs out, and lower `_left` by what it takes.

    `_next` is the size of what stands at the threshold. With `close`, that is taken too if it ends
    nearer to the budget, and all documents are taken if they fit into it together.
    """
    buckets = 1 << LEVEL_BITS
    plan = plan.withColumn(name, F.lit(0).cast("long"))
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * LEVEL_BITS
        budget = plan.select(F.col("source").alias("_source"), "_left", name)
        running = Window.partitionBy("_source").orderBy("bucket")
        boundary = (
            sized.join(budget, F.col("source").eqNullSafe(F.col("_source")))
            .where(F.shiftright("hash", shift + LEVEL_BITS) == F.col(name))
            .groupBy("_source", "_left", F.shiftright("hash", shift).bitwiseAND(buckets - 1).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("_end", F.sum("words").over(running))
            .groupBy("_source")
            .agg(F.min(F.when(F.col("_end") > F.col("_left"), F.struct("bucket", "words", (F.col("_end") - F.col("words")).alias("below")))).alias("_at"),
                 F.max("_end").alias("_all")))
        all_fit = F.lit(close and level == 0) & F.col("_at").isNull() & (F.col("_left") > 0)
        plan = (plan.join(boundary, F.col("source").eqNullSafe(F.col("_source")), "left")
                .withColumn(name, F.col(name) * buckets + F.when(all_fit, buckets).otherwise(F.coalesce("_at.bucket", F.lit(0))))
                .withColumn("_left", F.col("_left") - F.coalesce(F.when(all_fit, F.col("_all")).otherwise(F.col("_at.below")), F.lit(0)))
                .withColumn("_next", F.col("_at.words")))
        if close and level == LEVELS - 1:
            nearer = F.coalesce(F.col("_next") < 2 * F.col("_left"), F.lit(False))
            plan = (plan.withColumn(name, F.col(name) + nearer.cast("long"))
                    .withColumn("_left", F.col("_left") - F.when(nearer, F.col("_next")).otherwise(0)))
        plan = staged(plan.drop("_source", "_at", "_all"), "mix_level")
    return plan


def source_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the rule by which a source takes documents, see `copies`.

    `sized` has (source, size, hash) per document. `passes` counts whole takes of the source;
    documents with a hash below `threshold` get one more. What is then left of the budget is less
    than the next document, which may be a long one. Documents short enough to fit in
    (`fits` words at most) fill that gap, up to a second threshold. Where the next document itself
    ends nearer to the target than they do, it is taken instead.
    """
    size = F.col("source_size")
    passes = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("long")
    plan = targets.withColumn("passes", passes).withColumn("_left", F.col("target") - F.col("passes") * size)
    plan = _find_threshold(sized, plan, "threshold", close=False).withColumn("fits", F.ceil("_left").cast("long"))
    plan = plan.withColumn("_over", F.col("_next") - F.col("_left"))
    rest = (sized.join(plan.select(F.col("source").alias("_s"), "threshold", "fits"), F.col("source").eqNullSafe(F.col("_s")))
            .where((F.col("hash") >= F.col("threshold")) & (F.col("size") <= F.col("fits")))
            .select("source", "size", "hash"))
    instead = F.coalesce(F.col("_over") < F.abs("_left"), F.lit(False))
    return (_find_threshold(rest, plan, "gap_threshold", close=True)
            .withColumn("threshold", F.col("threshold") + instead.cast("long"))
            .withColumn("gap_threshold", F.when(instead, 0).otherwise(F.col("gap_threshold"))).drop("_left", "_next", "_over"))


def copies() -> Column:
    """How often the mix takes a document, given its size, its hash and its source's plan."""
    below = F.col("hash") < F.col("threshold")
    fills = (F.col("size") <= F.col("fits")) & (F.col("hash") < F.col("gap_threshold"))
    return F.col("passes") + (below | fills).cast("long")


def weigh_in_turn(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, ordered by code point with null last, these weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))


def mix_plan(sized: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Per source: its size, weight, target, whole passes and hash threshold."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(weigh_in_turn(sources, weights), max_repeat)
    return source_thresholds(sized, staged(targets, "mix_targets"))


def sized_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(whole_text("text")).alias("size"), document_hash().alias("hash"))


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    return docs.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """The rows of the mix, with the columns of `docs`; a document taken twice is there twice.

    Null texts have no words. They follow the same hash rule and cost no budget. A null source is
    a source of its own. Rows that repeat an id are taken or left together. An empty table gives
    an empty mix.
    """
    plan = mix_plan(staged(sized_documents(docs), "mix_sizes"), weights)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", word_count(whole_text("text")).alias("size"),
                       document_hash().alias("hash"))
    return (with_plan(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), copies().cast("int"))))
            .select("row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words and how many words the mix takes of it, repeats counted."""
    sized = staged(sized_documents(table(spark, data_dir, "documents")), "mix_sizes")
    return with_plan(sized, mix_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"), "source")
