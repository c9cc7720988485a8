"""Mine collocations: phrases whose words stand together more often than their parts explain.

Phrases grow one word at a time. Frequent words are ranked by frequency, and the pair of two
neighbours becomes a cell in a table that is cut into tiles. Tiles with many entries are counted by
direct address, thinly filled ones by sorting their cells. Frequent pairs are then ranked in turn,
and two pairs that overlap by a word make a phrase of three, and so on.

Every task adds up its own cells first, so that a very common pair reaches the shuffle once per
block of text, and cells are dealt out in narrow strips, so that no task gets all common words.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.common import staged, table, whole_text
from lotflow.llm.hashing import join_hashes, word_hashes

# These end a piece of text; no phrase runs across them.
MARKS = b".,;:!?\n\x0b\x0c\r"
_MARK = re.compile(b"[" + re.escape(MARKS) + b"]")
_IS_MARK = np.isin(np.arange(256), list(MARKS))
_IS_GAP = _IS_MARK | np.isin(np.arange(256), list(b" \t"))
_MARKS_TO_BLANKS = bytes(32 if gap else i for i, gap in enumerate(_IS_GAP))

# Bytes of text that are counted at once.
BLOCK = 1 << 22
# At most so many phrases of one length are ranked and sent to every task. What neighbours any
# other phrase is counted under its hash instead, which costs more but gives the same result.
MAX_RANKED = 1 << 22
# Ranks along one side of a tile, as a power of two, and tiles along the whole table.
SIDE_BITS = 11
TILES_BITS = 11


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts (lang, text) of each language, joined by line breaks and cut at marks."""
    for batch in batches:
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            text, at = b"\n".join(texts), 0
            while at < len(text):
                mark = _MARK.search(text, at + BLOCK)
                end = mark.end() if mark else len(text)
                yield lang, text[at:end]
                at = end


def words_of(lang: str, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word in order: a hash of language and word, where it starts, and its piece's number."""
    data = np.frombuffer(text, dtype=np.uint8)
    filled = ~_IS_GAP[data]
    starts = np.flatnonzero(filled & ~np.append(False, filled[:-1]))
    of_lang = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), dtype=np.uint64)
    keys = join_hashes(word_hashes(text.translate(_MARKS_TO_BLANKS)), of_lang)
    return keys, starts, np.searchsorted(np.flatnonzero(_IS_MARK[data]), starts)


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, key, phrase, count) of every word, in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in text_blocks(batches):
            keys, starts, _ = words_of(lang, text)
            key, first, count = np.unique(keys, return_index=True, return_counts=True)
            plain = text.translate(_MARKS_TO_BLANKS).lower()
            words = [plain[a:None if (b := plain.find(b" ", a)) < 0 else b].decode(errors="replace") for a in starts[first].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(key), pa.string()), pa.array(key.view(np.int64)),
                                              pa.array(words, pa.string()), pa.array(count)], ["lang", "key", "phrase", "count"])

    return (docs.mapInArrow(run, "lang string, key long, phrase string, count long")
            .groupBy("lang", "key", "phrase").agg(F.sum("count").alias("count")))


class Ranking:
    """The most frequent phrases of one length: their keys by rank, and the rank of a key."""

    def __init__(self, keys: np.ndarray, complete: bool):
        self.keys, self.complete = keys, complete
        self.order = np.argsort(keys)
        self.sorted = keys[self.order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, -1 if it has none."""
        if not len(self.sorted):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where(self.sorted[at] == keys, self.order[at], -1)


def rank(phrases: DataFrame, limit: int) -> Ranking:
    """Rank `phrases` (key, count) by count. Beyond `limit`, whole ranges of low counts stay out."""
    band = F.floor(F.log2("count") * 16)
    sizes = phrases.groupBy(band.alias("band")).agg(F.count("*").alias("n")).orderBy(F.col("band").desc()).collect()
    total, lowest = 0, None
    for row in sizes:
        total += row["n"]
        if total > limit:
            break
        lowest = row["band"]
    found = phrases.where(band >= F.lit(lowest)).select("key", "count").toArrow()
    key, count = (found.column(name).to_numpy() for name in ("key", "count"))
    return Ranking(key[np.lexsort((key, -count))].view(np.uint64), total <= limit)


def cells(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The cell of each pair of ranks: tile row, tile column, row and column within the tile."""
    inner = (1 << SIDE_BITS) - 1
    return (((left >> SIDE_BITS << TILES_BITS) | (right >> SIDE_BITS)) << 2 * SIDE_BITS) | ((left & inner) << SIDE_BITS) | (right & inner)


def ranks_of(cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, tile = (1 << SIDE_BITS) - 1, cell >> 2 * SIDE_BITS
    return ((tile >> TILES_BITS) << SIDE_BITS) | ((cell >> SIDE_BITS) & inner), ((tile & ((1 << TILES_BITS) - 1)) << SIDE_BITS) | (cell & inner)


def add_up(cell: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different cell with its total. Well-filled tiles are counted by direct address, others by sorting."""
    tile, size = cell >> 2 * SIDE_BITS, 1 << 2 * SIDE_BITS
    entries = np.bincount(tile) if len(cell) else np.empty(0, np.int64)
    found = []
    for dense in np.flatnonzero(entries > size // 8):
        own = tile == dense
        totals = np.bincount(cell[own] & (size - 1), count[own])
        at = np.flatnonzero(totals)
        found.append((at + dense * size, totals[at].astype(np.int64)))
        cell, count, tile = cell[~own], count[~own], tile[~own]
    order = np.argsort(cell)
    cell = cell[order]
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.empty(0, np.int64)
    found.append((cell[first], np.add.reduceat(count[order], first) if len(cell) else count))
    return tuple(map(np.concatenate, zip(*found)))


def add_up_hashed(left: np.ndarray, right: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same for pairs that are told apart by their keys."""
    _, first, group = np.unique(join_hashes(left, right), return_index=True, return_inverse=True)
    return left[first], right[first], np.bincount(group, count, len(first)).astype(np.int64)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values.view(np.int64)))


def count_neighbours(docs: DataFrame, ranking: Ranking, width: int, least: int, n_words: int) -> DataFrame:
    """(key, left, right, count) of all phrases of `width` + 1 words that occur `least` times or more.

    `left` and `right` are the keys of the phrases without the last and without the first word,
    which must both be frequent for the phrase to be. `n_words` is the size of all texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranking)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # few enough that a share of a block holds many cells
    shares = min(4 * tasks, 1 + (n_words >> 19))

    def spread(strip: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """One row per share of the cells."""
        share = join_hashes(strip.view(np.uint64), np.uint64(width)) % np.uint64(shares)
        order = np.argsort(share, kind="stable")
        ends = np.cumsum(np.bincount(share.view(np.int64), minlength=shares))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(shares)), *(_lists(c[order], ends) for c in columns)], ["share", "left", "right", "count"])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for lang, text in text_blocks(batches):
            keys, _, piece = words_of(lang, text)
            for _ in range(width - 1):
                keys = join_hashes(keys[:-1], keys[1:])
            whole = piece[:max(0, len(piece) - width)] == piece[width:]
            places = known.find(keys)
            left, right = places[:-1], places[1:]
            ranked = whole & (left >= 0) & (right >= 0)
            cell, count = add_up(cells(left[ranked], right[ranked]), np.ones(int(ranked.sum()), np.int64))
            yield spread(cell >> SIDE_BITS, cell, np.full(len(cell), -1), count)
            if not known.complete:
                other = whole & ~ranked
                a, b, count = add_up_hashed(keys[:-1][other], keys[1:][other], np.ones(int(other.sum()), np.int64))
                yield spread(join_hashes(a, b), a, b, -count)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, hashed, waiting = [(np.empty(0, np.int64),) * 2], [(np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),)], 0
        for batch in batches:
            left, right, count = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("left", "right", "count"))
            by_key = count < 0  # entries counted under their keys come with a minus sign
            ranked.append((left[~by_key], count[~by_key]))
            hashed.append((left[by_key].view(np.uint64), right[by_key].view(np.uint64), -count[by_key]))
            waiting += len(count)
            if waiting > 1 << 22:
                ranked, hashed = [add_up(*map(np.concatenate, zip(*ranked)))], [add_up_hashed(*map(np.concatenate, zip(*hashed)))]
                waiting = 0
        cell, count = add_up(*map(np.concatenate, zip(*ranked)))
        a, b, more = add_up_hashed(*map(np.concatenate, zip(*hashed)))
        first, second = ranks_of(cell[count >= least])
        left, right = (np.concatenate([shared.value.keys[r], k[more >= least]]) for r, k in ((first, a), (second, b)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(k.view(np.int64)) for k in (join_hashes(left, right), left, right)] + [pa.array(np.concatenate([count[count >= least], more[more >= least]]))],
            ["key", "left", "right", "count"])

    return (docs.mapInArrow(local, "share long, left array<long>, right array<long>, count array<long>").repartition(tasks, "share")
            .select("left", "right", "count").mapInArrow(total, "key long, left long, right long, count long"))


def _weakest_cut(width: int) -> str:
    """SQL for the cut with the lowest score: (score, words before the cut, l, r). Exact beyond 64 bits."""
    cuts = []
    for k in range(1, width):
        first, rest = f"heads[{k - 1}]", f"tails[{width - k - 1}]"
        score = f"2000000 * cast(count as decimal(20, 0)) div (cast({first} as decimal(20, 0)) + cast({rest} as decimal(20, 0)))"
        cuts.append(f"named_struct('score', {score}, 'k', {k}, 'l', {first}, 'r', {rest})")
    return f"array_min(array({', '.join(cuts)}))"


def collocations(docs: DataFrame, least: int = 30, widest: int = 4, absorbed: int = 80, top: int = 2000,
                 max_ranked: int = MAX_RANKED) -> DataFrame:
    """The `top` phrases of each language by how strongly they hold together.

    Returns lang, rank, phrase, a (how often it occurs), l and r (how often the parts at its weakest
    cut do), n (words of the language) and score, 2,000,000 * a / (l + r) rounded down. Phrases have
    two to `widest` words and occur `least` times or more. A phrase is left out if a longer one that
    contains it occurs in `absorbed` % of its places or more.

    A-Z count as a-z. A null text is empty, a null language is `und`. Repeated rows count each time.
    An empty table has no phrases. Words and phrases are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text("text").cast("binary").alias("text"))
    words = staged(count_words(texts), "phrase_words")
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    n_words = words.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    phrases = words.where(F.col("count") >= least).withColumn("heads", F.array("count")).withColumn("tails", F.array("count"))
    levels = []
    for width in range(1, widest):
        counted = staged(count_neighbours(texts, rank(phrases, max_ranked), width, least, n_words), "phrase_counts")
        left = phrases.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("_left"), "heads")
        right = phrases.select(F.col("key").alias("right"), F.substring_index("phrase", " ", -1).alias("_last"), "tails")
        longer = staged(counted.join(left, "left").join(right, "right").select(
            "lang", "key", F.concat_ws(" ", "_left", "_last").alias("phrase"), "count", "left", "right",
            *(F.concat(c, F.array("count")).alias(c) for c in ("heads", "tails"))), "phrases")
        if width > 1:
            levels.append(_not_absorbed(phrases, longer, absorbed).select("lang", "phrase", "count", F.expr(_weakest_cut(width)).alias("cut")))
        phrases = longer
    levels.append(phrases.select("lang", "phrase", "count", F.expr(_weakest_cut(widest)).alias("cut")))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("count").desc(), "phrase")
    return (found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score"))


def _not_absorbed(phrases: DataFrame, longer: DataFrame, absorbed: int) -> DataFrame:
    """Phrases that no phrase with one more word absorbs; still longer ones cannot occur more often."""
    around = longer.select(F.col("left").alias("key"), "count").union(longer.select("right", "count"))
    most = around.groupBy("key").agg(F.max("count").alias("_most"))
    return phrases.join(most, "key", "left").where(F.coalesce(100 * F.col("_most") < absorbed * F.col("count"), F.lit(True)))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of each language over all documents."""
    return collocations(table(spark, data_dir, "documents"))


# Runs inside Python workers, which may not have this package: pickle it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
