"""Byte-level BPE: encode texts to token ids by ranked merges, and decode ids to bytes.

Texts are cut into words, and each distinct word is encoded once per task: its bytes are folded
together, the neighbours of lowest rank first. Decoding is a Spark expression that concatenates
the bytes of the ids.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotflow.llm.common import table, whole_text

# The public split pattern of these vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before a non-blank always starts a new piece of SPLIT, so texts may be cut there first.
CUT = r" (?=\S)"
# Words that a task remembers before it starts afresh.
REMEMBERED = 500_000
_SHORT = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the pair of neighbours with the lowest rank, the leftmost of equals, while any has one."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > _SHORT:
        return _merge_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    none = sys.maxsize
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) != none:
        i = pairs.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As `merge`, with a heap of pairs, so that a text without blanks takes n log n steps."""
    ends = list(range(1, len(piece) + 1))  # by start of a part; 0 once it is joined to the left
    before = list(range(-1, len(piece) - 1))
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(len(piece) - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)

    def offer(i: int) -> None:
        if i >= 0 and ends[i] < len(piece):
            end = ends[ends[i]]
            if (rank := ranks.get(piece[i:end])) is not None:
                heapq.heappush(heap, (rank, i, end))

    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if not middle or middle >= len(piece) or ends[middle] != end:
            continue
        ends[i], ends[middle] = end, 0
        if end < len(piece):
            before[end] = i
        offer(i)
        offer(before[i])
    out, i = [], 0
    while i < len(piece):
        out.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return out


class _Words(dict):
    """Ids by word. A word is encoded when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int], lead: str):
        self.ranks, self.lead, self.pieces = ranks, lead, regex.compile(SPLIT)

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = tuple(chain.from_iterable(merge(p.encode(), self.ranks) for p in self.pieces.findall(self.lead + word)))
        self[word] = ids
        return ids


def token_ids(text: str | Column, ranks_path: str) -> Column:
    """The ids of a text, without special tokens. Null and empty texts have none."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = shared.value
        first, later, cut = _Words(ranks, ""), _Words(ranks, " "), re.compile(CUT)
        for batch in batches:
            ids, ends = [], [0]
            for text in batch:
                head, *rest = cut.split(text.as_py())
                own = np.fromiter(chain(first[head] if head else (), chain.from_iterable(map(later.__getitem__, rest))), np.int32)
                ids.append(own)
                ends.append(ends[-1] + len(own))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    shared = SparkSession.active().sparkContext.broadcast(read_ranks(ranks_path))
    return F.arrow_udf(encode, "array<int>")(whole_text(text))


def decoded(ids: str | Column, ranks_path: str) -> Column:
    """The bytes that ids stand for. An unknown id is an error; null and empty lists give no bytes."""
    pieces = [""] * (max(read_ranks(ranks_path).values()) + 1)
    with open(ranks_path) as lines:
        for piece, rank in map(str.split, lines):
            pieces[int(rank)] = piece
    vocabulary = F.from_json(F.lit(json.dumps(pieces)), "array<binary>")  # a constant; JSON holds bytes as base64
    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.coalesce(F.array_join(F.transform(ids, lambda i: vocabulary[i].cast("string")), ""), F.lit("")).cast("binary")


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add `token_ids`; a column of that name is replaced, all others stay."""
    return docs.withColumn("token_ids", token_ids("text", ranks_path))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: the number of tokens, and digests of the ids and of the text decoded from them."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_documents(docs.select("doc_id", "text"), ranks_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(decoded("token_ids", ranks_path), 256).alias("decoded_sha256"))


def rank_file() -> str:
    """The vocabulary used by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents."""
    return token_digests(table(spark, data_dir, "documents"), rank_file())


cloudpickle.register_pickle_by_value(sys.modules[__name__])
