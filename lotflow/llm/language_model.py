"""Score texts with a smoothed word-pair model, a weighted automaton with failure arcs.

States are words. A text is walked from left to right; each word is the state from which the next one
is reached. A pair that training has seen has an arc. Otherwise the failure arc leads to the root, where
every word has its add-one probability. Arcs are smoothed towards the root by `PRIOR` imagined words:

    p(word | state) = (pairs + PRIOR * p(word)) / (times the state was seen + PRIOR)

The automaton grows with the texts and is never gathered. Its arcs are dealt out over many tasks, and
each text sends its steps, in 9 to 12 bytes, to the tasks that hold them. Counting and scoring take one
and the same shuffle: a step from a training text counts, and every step is scored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.common import staged, table, whole_text
from lotflow.llm.hashing import join_hashes, word_hashes

# How many imagined words pull a state's probabilities towards the root.
PRIOR = 100.0
# Counts of so many frequent words are sent to every task. Steps to these are dealt out by pair, so
# that no task gets all of a common word; steps to other words are dealt out by word and counted there.
MAX_WORDS = 1 << 18
# Tokens that are looked at together.
BLOCK = 1 << 19
END = np.uint64(0)
# Bytes that tell a rank, and a word or pair within its share, apart from others.
RANK_BYTES, HASH_BYTES = 3, 6


def token_hashes(text: bytes) -> np.ndarray:
    """One number per word, then one for the end of the text."""
    return np.append(word_hashes(text), END)


def count_words(docs: DataFrame) -> DataFrame:
    """(key, count) over the texts, added up per batch before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [token_hashes(text.as_py()) for text in batch.column(0)]
            if found:
                key, count = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count)], ["key", "count"])

    rows = docs.select(whole_text("text").cast("binary")).mapInArrow(run, "key long, count long")
    return rows.groupBy("key").agg(F.sum("count").alias("count"))


def _lowest_count(counts: DataFrame, limit: int) -> Column:
    """The lowest count from which upwards there are `limit` keys at most; null if there is none."""
    sizes = counts.groupBy("count").agg(F.count("*").alias("keys")).orderBy(F.col("count").desc()).limit(limit).collect()
    lowest, total = None, 0
    for row in sizes:
        total += row["keys"]
        if total > limit:
            break
        lowest = row["count"]
    return F.lit(lowest).cast("long")


class Root:
    """Weights that depend on a word alone, and the counts of frequent words."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(keys)
        self.keys, self.counts, self.size = keys[order], counts[order], float(total + distinct + 1)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """The place of each token among the frequent words, -1 if it has none."""
        if not len(self.keys):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.keys, tokens), len(self.keys) - 1)
        return np.where(self.keys[at] == tokens, at, -1)

    def weight(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability at the root."""
        return np.log10((counts + 1) / self.size)

    def failure(self, counts: np.ndarray) -> np.ndarray:
        """Log10 weight of the failure arc of a state."""
        return np.log10(PRIOR / (counts + PRIOR))

    def gain(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What an arc seen `pairs` times adds to failing to the root and going on from there."""
        return np.log10(1 + pairs * self.size / (PRIOR * (counts + 1)))


def _packed(values: np.ndarray, width: int, ends: np.ndarray) -> pa.Array:
    """The lowest `width` bytes of each value, in one binary for each part that ends at `ends`."""
    data = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
    offsets = np.append(0, ends * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _unpacked(parts: list[bytes], width: int) -> np.ndarray:
    data = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
    return np.pad(data, ((0, 0), (0, 8 - width))).view("<u8").ravel()


# Texts whose sums are put together at once, as a power of two.
TEXT_BITS = 13
SUMS = "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, score double"
STEPS = f"share long, {SUMS}, doc array<int>, count array<int>, words binary, pairs binary, frequent boolean"
# Sums of one text in a row, or of several: the places after `row` of these, and three figures for each.
PARTS = f"{SUMS}, text array<int>, sums array<double>"
_TYPES = {"array<double>": pa.list_(pa.float64()), "long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _batch(columns: dict, schema: str) -> pa.RecordBatch:
    """A batch with these columns; others are null."""
    fields = [field.split() for field in schema.split(", ")]
    size = len(next(iter(columns.values())))
    arrays = [pa.array(columns[n], _TYPES[t]) if n in columns else pa.nulls(size, _TYPES[t]) for n, t in fields]
    return pa.RecordBatch.from_arrays(arrays, [n for n, _ in fields])


def _walk(root: Root, first_row: int, tokens: np.ndarray, doc: np.ndarray, held_out: np.ndarray, shares: int) -> Iterator[dict]:
    """What a block of texts knows of itself, per text, and its steps for the tasks that hold their arcs."""
    size = len(held_out)
    place = root.find(tokens)
    known = place >= 0
    counts = root.counts[place[known]]
    base = np.bincount(doc[known], root.weight(counts), size)
    rows = np.arange(first_row, first_row + size)
    yield {"share": rows % shares, "row": rows, "n_tokens": np.bincount(doc, minlength=size), "known": np.bincount(doc[known], minlength=size),
           "base": base, "score": base + np.bincount(doc[known], root.failure(counts), size)}
    # the end of a text is also the state before the next one
    pairs = join_hashes(np.append(END, tokens[:-1]), tokens)
    _, step, count = np.unique(join_hashes(pairs, doc.astype(np.uint64)), return_index=True, return_counts=True)
    count = np.where(held_out[doc[step]], -count, count)
    for frequent in (True, False):
        own = known[step] == frequent
        at, signed = step[own], count[own]
        share = ((pairs if frequent else tokens)[at] % np.uint64(shares)).astype(np.int64)
        order = np.lexsort((doc[at], share))
        at, ends = at[order], np.cumsum(np.bincount(share, minlength=shares))
        lists = lambda values: pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values.astype(np.int32)))
        words = _packed(place[at], RANK_BYTES, ends) if frequent else _packed(tokens[at], HASH_BYTES, ends)
        yield {"share": np.arange(shares), "row": np.full(shares, first_row), "doc": lists(doc[at]), "count": lists(signed[order]),
               "words": words, "pairs": _packed(pairs[at], HASH_BYTES, ends), "frequent": np.full(shares, frequent)}


def _score_steps(root: Root, rows: np.ndarray, count: np.ndarray, words: np.ndarray, pairs: np.ndarray, frequent: bool) -> dict:
    """Count the arcs of one share in the training texts and add up what each text gains from them."""
    times, training = np.abs(count), np.maximum(count, 0)
    _, pair = np.unique(pairs, return_inverse=True)
    if frequent:
        counts = root.counts[words.astype(np.int64)]
    else:
        _, word = np.unique(words, return_inverse=True)
        counts = np.bincount(word, training)[word]
    score = root.gain(np.bincount(pair, training)[pair], counts)
    row, text = np.unique(rows, return_inverse=True)
    found = {"row": row, "known": np.zeros(len(row), np.int64), "base": np.zeros(len(row))}
    if not frequent:
        base = root.weight(counts)
        score = score + base + root.failure(counts)
        found |= {"base": np.bincount(text, times * base), "known": np.bincount(text, times * (counts > 0)).astype(np.int64)}
    return found | {"score": np.bincount(text, times * score)}


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text from PARTS in blocks of rows: what the text knew itself, and its steps' sums."""
    block, texts, added = None, [], np.zeros((3, 1 << TEXT_BITS))

    def finished() -> pa.RecordBatch:
        own = dict(zip(_names(SUMS), zip(*texts)))
        at = np.array(own["row"]) - (block << TEXT_BITS)
        known, base, score = (np.array(own[name]) + sums[at] for name, sums in zip(("known", "base", "score"), added))
        return _batch(own | {"known": known.astype(np.int64), "base": base, "score": score}, SUMS)

    for batch in batches:
        names = _names(SUMS)
        for *own, text, sums in zip(*(batch.column(name).to_pylist() for name in names), batch.column("text"), batch.column("sums")):
            if own[0] >> TEXT_BITS != block:
                if texts:
                    yield finished()
                block, texts = own[0] >> TEXT_BITS, []
                added[:] = 0
            if text.is_valid:
                added[:, text.values.to_numpy()] += sums.values.to_numpy().reshape(3, -1)
            else:
                texts.append(own)
    if texts:
        yield finished()


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows that are not held out, and score all.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (add-one probabilities alone) and score, both log10 of the whole text.
    Null and empty texts have one token, their end. Without any training text, every token has
    probability 1 at the root. Repeated rows are each learned from and scored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = staged(count_words(docs.where("not held_out")), "lm_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("count") >= _lowest_count(counts, MAX_WORDS)).toArrow()
    root = Root(frequent.column("key").to_numpy().view(np.uint64), frequent.column("count").to_numpy(), total, distinct)
    shared = docs.sparkSession.sparkContext.broadcast(root)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = min(4 * tasks, 1 + (total >> 19))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, held = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "held_out"))
            waiting, start = [], 0
            for stop, text in enumerate(batch.column("text"), 1):
                waiting.append(token_hashes(text.as_py()))
                if stop == len(row) or sum(map(len, waiting)) >= BLOCK:
                    of_text = np.repeat(np.arange(len(waiting)), list(map(len, waiting)))
                    own, *steps = _walk(shared.value, int(row[start]), np.concatenate(waiting), of_text, held[start:stop], shares)
                    ids = batch.column("doc_id").slice(start, stop - start)
                    yield _batch(own | {"doc_id": ids, "held_out": held[start:stop]}, STEPS)
                    yield from (_batch(s, STEPS) for s in steps)
                    waiting, start = [], stop

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, steps, found = None, {True: [], False: []}, []

        def finish_share() -> None:
            for frequent, parts in steps.items():
                if parts:
                    rows, count, words, pairs = zip(*parts)
                    found.append(_score_steps(shared.value, np.concatenate(rows), np.concatenate(count), _unpacked(words, RANK_BYTES if frequent else HASH_BYTES),
                                              _unpacked(pairs, HASH_BYTES), frequent))
                    parts.clear()

        for batch in batches:
            texts = batch.filter(batch.column("frequent").is_null())
            yield _batch({name: texts.column(name) for name in _names(SUMS)}, PARTS)
            sent = batch.filter(batch.column("frequent").is_valid())
            for of_share, row, doc, count, words, pairs, frequent in zip(*(sent.column(c) for c in ("share", "row", "doc", "count", "words", "pairs", "frequent"))):
                if of_share.as_py() != share:
                    finish_share()
                    share = of_share.as_py()
                steps[frequent.as_py()].append((row.as_py() + doc.values.to_numpy().astype(np.int64), count.values.to_numpy(), words.as_py(), pairs.as_py()))
        finish_share()
        if found:
            row, text = np.unique(np.concatenate([f["row"] for f in found]), return_inverse=True)
            sums = np.stack([np.bincount(text, np.concatenate([f[name] for f in found])) for name in ("known", "base", "score")])
            blocks, starts = np.unique(row >> TEXT_BITS, return_index=True)
            ends = np.append(starts[1:], len(row))
            yield _batch({"row": blocks << TEXT_BITS, "text": [row[a:b] - (block << TEXT_BITS) for block, a, b in zip(blocks, starts, ends)],
                          "sums": [sums[:, a:b].ravel() for a, b in zip(starts, ends)]}, PARTS)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", whole_text("text").cast("binary").alias("text"))
    sums = numbered.mapInArrow(walk, STEPS).repartition(tasks, "share").sortWithinPartitions("share").mapInArrow(score, PARTS)
    block = F.shiftright("row", TEXT_BITS)
    whole = sums.withColumn("block", block).repartition(tasks, "block").sortWithinPartitions("block").drop("block").mapInArrow(_put_together, SUMS)
    return whole.select(
        "doc_id", "held_out", "n_tokens", F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    return score_texts(table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


# Runs inside Python workers, which may not have this package: pickle it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
