"""Find what conversations share from their start, as a trie of turns.

Each turn gets an id of fixed width, so a conversation is a string of bytes. Different strings are
sorted into ranges, and each range is put into adaptive radix trees: branches with one child are
compressed into a path, and a branching point changes its layout as it fills up. Only depths at
which a turn ends give nodes of the trie.

A node whose conversations lie in several trees is found in each of them. All figures are sums (or a
least id), so its parts are added up; what two neighbouring trees would both count is taken off again
with the help of the strings that stand at their borders.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.common import staged

# A turn's id: its length in code points (4 bytes, big-endian), then 12 bytes of a digest.
WIDTH = 16
# Bytes of strings that one tree holds at most, unless a single string is longer.
TREE_BYTES = 1 << 24
# The ranges are cut by so many bytes of each string.
RANGE_BYTES = 64 * WIDTH


def turn_id(role: Column, text: Column) -> Column:
    length = F.lpad(F.hex(F.length(text).cast("long")), 8, "0")
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256), 1, 2 * (WIDTH - 4))
    return F.unhex(F.concat(length, digest))


def node_id(path: Column) -> Column:
    return F.substring(F.sha2(path, 256), 1, 32)


class Branch:
    """Children by their next byte: a short list, an index into a list, or one place for each byte."""

    __slots__ = ("bytes", "nodes", "index")

    def __init__(self):
        self.bytes, self.nodes, self.index = bytearray(), [], None

    def find(self, byte: int):
        if self.index is None:
            at = self.bytes.find(byte)
            return self.nodes[at] if at >= 0 else None
        if self.bytes is None:
            return self.nodes[byte]
        return self.nodes[self.index[byte]] if self.index[byte] < 255 else None

    def put(self, byte: int, node: Node) -> None:
        if self.index is not None and self.bytes is None:
            self.nodes[byte] = node
            return
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return
        self.bytes.append(byte)
        self.nodes.append(node)
        if len(self.nodes) > 48:
            direct = [None] * 256
            for b, child in zip(self.bytes, self.nodes):
                direct[b] = child
            self.bytes, self.nodes, self.index = None, direct, b""
        elif self.index is not None:
            self.index[byte] = at = len(self.nodes) - 1
        elif len(self.nodes) > 16:
            self.index = bytearray(b"\xff" * 256)
            for at, b in enumerate(self.bytes):
                self.index[b] = at

    def children(self) -> list[Node]:
        return [n for n in self.nodes if n is not None]


class Node:
    """Bytes `start` to `end` of `key`, which all `count` conversations below share."""

    __slots__ = ("key", "start", "end", "count", "least", "branch")

    def __init__(self, key: bytes, start: int, end: int, count: int, least: int):
        self.key, self.start, self.end, self.count, self.least, self.branch = key, start, end, count, least, None


def insert(root: Node, key: bytes, count: int, least: int) -> None:
    """Add a string that `count` conversations have, `least` being the smallest of their ids."""
    parent, node = None, root
    while True:
        end = node.end
        if key[node.start:end] != node.key[node.start:end]:
            at = node.start
            while at < len(key) and key[at] == node.key[at]:
                at += 1
            upper = Node(node.key, node.start, at, node.count, node.least)
            upper.branch = Branch()
            upper.branch.put(node.key[at], node)
            node.start = at
            parent.branch.put(upper.key[upper.start], upper)
            node, end = upper, at
        node.count += count
        node.least = min(node.least, least)
        if end == len(key):
            return
        if node.branch is None:
            node.branch = Branch()
        below = node.branch.find(key[end])
        if below is None:
            node.branch.put(key[end], Node(key, end, len(key), count, least))
            return
        parent, node = node, below


PARTS = "node string, parent string, parent_least long, depth long, n_convs long, least long, n_children long, n_leaves long, saved_tokens long, tree long, first binary, last binary"
_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _digest(state) -> str:
    return state.hexdigest()[:32]


def tree_nodes(root: Node) -> list[tuple]:
    """A row (the first nine of PARTS) for each depth at which a turn ends."""
    # Down: digests and the node above. Up: what the subtree holds.
    order, stack = [], [(root, hashlib.sha256(), None, 0, -1)]
    while stack:
        node, state, above, above_least, parent = stack.pop()
        ends = []
        for depth in range((node.start // WIDTH + 1) * WIDTH if parent >= 0 else 0, node.end + 1, WIDTH):
            if depth:
                state = state.copy()
                state.update(node.key[depth - WIDTH:depth])
            ends.append((depth, _digest(state), above, above_least))
            above, above_least = ends[-1][1], node.least
        here = len(order)
        order.append([node, ends, parent, 0, 0, 0])
        for child in node.branch.children() if node.branch else ():
            stack.append((child, state, above, above_least, here))
    rows = []
    for node, ends, parent, tops, leaves, saved in reversed(order):
        leaves = leaves or 1
        for depth, name, above, above_least in reversed(ends):
            if depth:
                saved += (node.count - 1) * int.from_bytes(node.key[depth - WIDTH:depth - WIDTH + 4])
            rows.append((name, above, above_least, depth // WIDTH, node.count, node.least, tops, leaves, saved))
            tops = 1
        if parent >= 0:
            order[parent][3] += tops
            order[parent][4] += leaves
            order[parent][5] += saved
    return rows


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, t in zip(columns, types)], list(names))


def _grow_trees(paths: DataFrame) -> DataFrame:
    """Rows (PARTS) of the trees over sorted `paths` (part, path, count, least).

    A row without a node tells a tree's number and the first and last string in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, size, number, first, last = None, 0, -1, None, None

        def finished() -> pa.RecordBatch:
            return _batch([(*row, None, None, None) for row in tree_nodes(root)] + [(None,) * 9 + (number, first, last)], PARTS)

        for batch in batches:
            for part, path, count, least in zip(*(c.to_pylist() for c in batch.columns)):
                if root and size + len(path) > TREE_BYTES:
                    yield finished()
                    root = None
                if root is None:
                    number = number + 1 if number >= 0 else part << 32
                    root, size, first = Node(b"", 0, 0, 0, least), 0, path
                insert(root, path, count, least)
                size, last = size + len(path), path
        if root:
            yield finished()

    return paths.mapInArrow(run, PARTS)


def _corrections(borders: DataFrame) -> DataFrame:
    """What neighbouring trees count twice. `borders` has one row (tree, first, last) per tree."""
    in_order = Window.orderBy("tree")
    pairs = borders.select(F.lag("last").over(in_order).alias("before"), F.col("first").alias("after")).where("before is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, after in zip(*(c.to_pylist() for c in batch.columns)):
                depth = 0
                while before[depth:depth + WIDTH] == after[depth:depth + WIDTH] != b"":
                    depth += WIDTH
                states = [hashlib.sha256()]
                for at in range(0, depth, WIDTH):
                    states.append(states[-1].copy())
                    states[-1].update(before[at:at + WIDTH])
                # the string before was taken for a leaf, but the one after goes on from it
                rows, shared, leaf = [], 0, depth == len(before)
                for d in range(depth, -1, -WIDTH):
                    if d:
                        shared += int.from_bytes(before[d - WIDTH:d - WIDTH + 4])
                    rows.append((_digest(states[d // WIDTH]), None, None, None, 0, None, -(d < depth), -leaf, shared, None, None, None))
                yield _batch(rows, PARTS)

    return pairs.mapInArrow(run, PARTS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the ids of each conversation's turns in order, 16 bytes a turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"), turn_id(role, text).alias("id"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list(place)), lambda t: F.hex(t["id"])), "")
    paths = turns.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(ids).alias("path"))
    if conversations is None:
        return paths
    others = conversations.where("conv_id is not null").select("conv_id").distinct().join(paths, "conv_id", "left_anti")
    return paths.unionByName(others.withColumn("path", F.lit(b"")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends (conv_id, node).

    A node stands for the conversations that begin with the same turns (role and text). It has
    conv_id (the least of them), depth (in turns), parent and parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (in its subtree, itself included) and saved_tokens: the code points
    that need not be processed again if everything shared in its subtree is processed once.

    `turns` has conv_id, turn, role and text. Turns are ordered by `turn`, null first, ties by role and
    then in a fixed order. Null roles and texts are empty, and repeated rows are repeated turns. Rows
    without a conv_id are left out. `conversations` may name further conversations, which have no
    turns and end at the root. Without any conversation there are no nodes.

    A conversation must fit into a row with 16 bytes for each of its turns; texts are not gathered.
    """
    paths = staged(conversation_paths(turns, conversations), "trie_paths")
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (paths.groupBy("path").agg(F.count("*").alias("count"), F.min("conv_id").alias("least"))
               .repartitionByRange(ranges, F.substring("path", 1, RANGE_BYTES)).sortWithinPartitions("path")
               .select(F.spark_partition_id().cast("long").alias("part"), "path", "count", "least"))
    parts = staged(_grow_trees(ordered), "trie_parts")
    every = parts.where("node is not null").unionByName(_corrections(parts.where("node is null").select("tree", "first", "last")))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = staged(every.groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("parent_least").alias("parent_least"), F.max("depth").alias("depth"),
        F.min("least").alias("conv_id"), F.count("depth").alias("_trees"), *sums), "trie_nodes")
    # Only a parent in several trees can have a lesser id than its child's tree knows. There are few of these.
    wide = nodes.where("_trees > 1").select(F.col("node").alias("_wide"), F.col("conv_id").alias("_least"), F.explode(F.sequence(F.lit(0), F.lit(31))).alias("_salt"))
    salted = nodes.withColumn("_share", F.pmod(F.xxhash64("node"), F.lit(32)).cast("int"))
    found = salted.join(wide, (F.col("parent") == F.col("_wide")) & (F.col("_share") == F.col("_salt")), "left").select(
        "node", "conv_id", "depth", "parent", F.when(F.col("parent").isNotNull(), F.coalesce("_least", "parent_least")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens")
    return found, paths.select("conv_id", node_id(F.col("path")).alias("node"))


def ends_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of the ids that end at each node, in order and joined by commas.

    Ids are joined in blocks of 4096 numbers first, so a node with very many ends has few rows.
    """
    blocks = ends.groupBy("node", F.shiftright("conv_id", 12).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield _batch(done, "node string, ends_sha256 string")
        if node:
            yield _batch([(node, state.hexdigest())], "node string, ends_sha256 string")

    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(run, "node string, ends_sha256 string"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(ends_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all conversations in a folder share."""
    return trie_report(spark.read.parquet(f"{data_dir}/conversations.parquet"))


# Runs inside Python workers, which may not have this package: pickle it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
