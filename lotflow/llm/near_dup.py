"""Near-duplicate documents by bottom-k sketches from a single hash function.

The sketch of a document holds the smallest hashes of its word shingles. Inverted lists of
retained values bring documents together: a list belongs to a short run of neighbouring values, so
that a passage shared by otherwise different texts rarely makes one. Members of a list are
compared with the most central of their number, the hubs, which joins most of a large group at
little cost. Lists that still span several groups are then dealt out anew by the rarest shingles
of their members: two sets that are alike enough always share one of these, so no link is left
out. For each pair, the sketch of the union estimates the overlap, and the full shingle sets then
decide.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.common import join_groups, staged, table, whole_text
from lotflow.llm.components import components, drawn_together
from lotflow.llm.hashing import join_hashes, word_hashes

SKETCH = 64
# Lists are made from this many of the smallest values. Two sets at the limit of 80 % share none of
# the 30 runs of three about once in 70,000 pairs.
INDEXED = 32
RUN = 3
SMALL = 5
# The estimate from 64 values is off by 0.05 as a rule; pairs this far below the limit are no links.
MARGIN = 0.25
LINK_PERCENT = 80
# Members of a list are compared with its most central one, then with those up to place 9.
HUB_PLACES = (1, 9)
# How often a shingle occurs is counted in so many buckets. The counts only order the shingles of a
# set, so two that share a bucket may cost time, but no link.
BUCKETS = 1 << 18


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """The distinct hashes of all runs of `width` words, sorted.

    A text with fewer words is one shingle; a text without words has none.
    """
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return np.empty(0, dtype=np.int64)
    hashes = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        hashes = join_hashes(hashes, words[i:len(words) - width + 1 + i])
    return np.unique(hashes.view(np.int64))


def shingle_sets(text: Column, width: int, keep: int | None = None) -> Column:
    """A struct of n (size of the set), set_id (equal for equal sets) and its `keep` smallest values."""

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, ids, kept, ends = [], [], [np.empty(0, np.int64)], [0]
            for text in batch:
                shingles = shingle_hashes(text.as_py(), width)
                sizes.append(len(shingles))
                ids.append(int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True))
                kept.append(shingles[:keep])
                ends.append(ends[-1] + len(kept[-1]))
            values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept)))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), values], ["n", "set_id", "hashes"])

    describe.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(describe, "n long, set_id long, hashes array<long>")(text.cast("binary"))


def _inverted_lists(sketches: DataFrame) -> DataFrame:
    """(list, set_id, n) for every run of indexed values that at least two different sets share."""
    def runs_of(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("hashes") - (length - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, length)))

    # one odd value may part the only run of three that two sets of up to five values could share
    runs = F.when(F.col("n") <= SMALL, F.array_union(runs_of(RUN), runs_of(RUN - 1))).otherwise(runs_of(RUN))
    sets = (sketches.where("n > 0").select("set_id", "n", F.slice("hashes", 1, INDEXED).alias("hashes"))
            .withColumn("lists", runs).select("set_id", "n", "lists").dropDuplicates(["set_id"]))
    entries = sets.select("set_id", "n", F.explode("lists").alias("list"))
    shared = entries.groupBy("list").agg(F.count("*").alias("members")).where("members > 1").select("list")
    return entries.join(shared, "list")


def _full_sets(docs: DataFrame, sketches: DataFrame, lists: DataFrame, width: int) -> DataFrame:
    """(set_id, n, hashes) with all shingles, for every set that occurs in a list."""
    wanted = (sketches.where("n > 0").groupBy("set_id")
              .agg(F.min_by(F.struct("doc_id"), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
              .join(lists.select("set_id").distinct(), "set_id", "left_semi")
              .select(F.col("set_id").alias("wanted"), F.col("first.doc_id").alias("_id")))
    rows = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_id"])).select(
        "wanted", shingle_sets(whole_text("text"), width).alias("set"))
    return rows.where("set.set_id = wanted").select("set.*").dropDuplicates(["set_id"])


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose overlap reaches `percent` of their union."""
    side = lambda name, values: sets.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), values.alias(f"h_{name}"))
    sketch = F.slice("hashes", 1, SKETCH)
    union = F.slice(F.sort_array(F.array_union("h_a", "h_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("h_a", "h_b")))
    likely = (pairs.join(side("a", sketch), "a").join(side("b", sketch), "b")
              .where(shared >= (percent / 100 - MARGIN) * F.size(union)).select("a", "b"))
    both = F.size(F.array_intersect("h_a", "h_b"))
    return (likely.join(side("a", F.col("hashes")), "a").join(side("b", F.col("hashes")), "b")
            .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b"))


def _hubs(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """(list, place, set_id, n): the most central members of each list, the first at place 1.

    A set is central if many others hold the values of its sketch. The text that a group of copies
    was made from is, and its copies are nearer to it than to each other.
    """
    values = sets.select("set_id", "n", F.explode(F.slice("hashes", 1, SKETCH)).alias("value"))
    common = values.groupBy("value").agg((F.count("*") - 1).alias("others")).where("others > 0")
    central = values.join(common, "value").groupBy("set_id").agg(
        (F.sum("others") / F.least(F.first("n"), F.lit(SKETCH))).alias("centrality"))
    place = F.row_number().over(Window.partitionBy("list").orderBy(F.desc("centrality"), "set_id"))
    return lists.join(central, "set_id").withColumn("place", place).where(F.col("place") <= HUB_PLACES[-1]).drop("centrality")


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the root of each set; a set without links is its own."""
    return (rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))


def _bucket_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy() & (BUCKETS - 1), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "count"])

    rows = sets.select("hashes").mapInArrow(run, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["count"].to_numpy()
    return counts


def _rarest(hashes: Column, counts, percent: int) -> Column:
    """The rarest shingles of a set, one more than a set it is linked with may lack."""

    def pick(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            kept, ends = [np.empty(0, np.int64)], [0]
            for hashes in batch:
                own = hashes.values.to_numpy()
                order = np.lexsort((own, counts.value[own & (BUCKETS - 1)]))
                kept.append(own[order[:len(own) * (100 - percent) // 100 + 1]])
                ends.append(ends[-1] + len(kept[-1]))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept)))

    pick.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(pick, "array<long>")(hashes)


def _open_pairs(lists: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of sets under different roots that can be linked, from lists with several roots.

    With the shingles of all sets in one order, the first one that two sets share bounds their
    overlap by what follows it. In the smaller set of a linked pair it stands early. Of the sets
    that hold a shingle, those under its most frequent root need no comparison with each other.
    """
    rooted = _rooted(lists.select("list", "set_id"), roots)
    several = rooted.groupBy("list").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("list")
    members = staged(rooted.join(several, "list").select("set_id", "root").distinct(), "near_open")
    full = staged(sets.join(members, "set_id"), "near_open_sets")
    counts = lists.sparkSession.sparkContext.broadcast(_bucket_counts(full))
    entries = staged(full.select("set_id", "root", "n", F.posexplode(_rarest(F.col("hashes"), counts, percent)).alias("place", "value"))
                     .select("set_id", "root", "n", "value", (F.col("n") - F.col("place")).alias("rest")), "near_rare")
    largest = (entries.groupBy("value", "root").agg(F.count("*").alias("held")).groupBy("value")
               .agg(F.max_by("root", "held").alias("largest"), F.count("*").alias("roots")).where("roots > 1").drop("roots"))
    early = (100 + percent) * F.col("rest") >= 2 * percent * F.col("n")
    shared = staged(entries.join(largest, "value").withColumn("early", early), "near_shared")
    apart = shared.where("root <> largest").drop("largest")
    others = shared.select("value", *(F.col(c).alias(f"other_{c}") for c in ("set_id", "root", "n", "rest", "early")))
    enough = (100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("n") + F.col("other_n"))
    rows = (apart.where("early").join(others, "value").where((F.col("root") != F.col("other_root")) & enough)
            .union(apart.where("not early").join(others.where("other_early"), "value").where((F.col("root") != F.col("other_root")) & enough)))
    return rows.select(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b")).distinct()


def _linked_sets(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) for all sets that are linked with a smaller one.

    Between the turns, links are drawn together by one step only. Sets that do not share a root yet
    are compared once more than needed; no comparison is left out.
    """
    hubs = staged(_hubs(lists, sets), "near_hubs")
    edges = lists.sparkSession.createDataFrame([], "node long, other long")

    def with_links(edges: DataFrame, pairs: DataFrame) -> DataFrame:
        return edges.union(staged(_links(staged(pairs, "near_pairs"), sets, percent), "near_links"))

    # sets that differ too much in size cannot be linked, so such pairs are never made
    alike = 100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")
    before = 0
    for last in HUB_PLACES:
        roots = edges.groupBy("node").agg(F.min("other").alias("root"))
        turn = _rooted(hubs.where(F.col("place").between(before + 1, last)), roots).select(
            "list", F.col("set_id").alias("hub"), F.col("n").alias("hub_n"), F.col("root").alias("hub_root"))
        edges = drawn_together(with_links(edges, _rooted(lists, roots).join(turn, "list").where((F.col("root") != F.col("hub_root")) & alike)
                                          .select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()))
        before = last
    roots = edges.groupBy("node").agg(F.min("other").alias("root"))
    return components(with_links(edges, _open_pairs(lists, sets, roots, percent)))


def near_copies(docs: DataFrame, width: int = 5, percent: int = LINK_PERCENT) -> DataFrame:
    """Per document: n_shingles, component_id (the smallest id it is linked with) and kept.

    Letters A-Z count as a-z. Null and empty texts have no shingles and stay alone. Of a group, the
    document with the smallest id is kept; rows that repeat that id are all marked as kept. Rows
    without an id join groups like others, but are only kept where no member has an id.
    """
    sketches = staged(docs.select("doc_id", shingle_sets(whole_text("text"), width, SKETCH).alias("set"))
                      .select("doc_id", "set.*"), "near_sketches")
    lists = staged(_inverted_lists(sketches), "near_lists")
    sets = staged(_full_sets(docs.select("doc_id", "text"), sketches, lists, width), "near_sets")
    roots = _linked_sets(lists, sets, percent)
    filled = sketches.where("n > 0")
    classes = staged(_rooted(filled.groupBy("set_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")), roots), "near_classes")
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("size"))
    by_set = staged(join_groups(classes.drop("first"), least, "root", "size").drop("root"), "near_components")
    linked = join_groups(filled.select("doc_id", "n", "set_id"), by_set, "set_id", "copies").select("doc_id", "n", "component_id")
    alone = sketches.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return (linked.union(alone).withColumnRenamed("n", "n_shingles")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = LINK_PERCENT) -> DataFrame:
    """The rows of `docs` that stay, one document for each group."""
    stay = near_copies(docs, width, percent).where("kept").select(F.col("doc_id").alias("_id"))
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["_id"]), "left_semi")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents, by shingles of four words."""
    return near_copies(table(spark, data_dir, "documents"), width=4)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
