"""Connected components of a graph given as edges, by alternating star operations.

Each step is a grouped minimum and a join, so no task holds a whole component. The neighbours of a
node are dealt out in shares, so a node with very many of them is no burden to one task either. The
number of steps grows with the logarithm of the size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotflow.llm.common import staged

SHARES = 64


def _edge(node: str | Column, other: str | Column) -> Column:
    column = lambda c: F.col(c) if isinstance(c, str) else c
    return F.struct(column(node).alias("node"), column(other).alias("other"))


def _point_to_least(pairs: DataFrame) -> DataFrame:
    """Join each node's neighbours (node, other) to the least of them and the node itself."""
    shares = pairs.withColumn("share", F.pmod(F.hash("other"), F.lit(SHARES)))
    least = (shares.groupBy("node", "share").agg(F.least(F.min("other"), F.first("node")).alias("least"))
             .withColumn("least", F.min("least").over(Window.partitionBy("node"))))
    return shares.join(least, ["node", "share"])


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.inline(F.array(_edge("node", "other"), _edge("other", "node"))))
    return _point_to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    return _point_to_least(down).select(F.inline(F.array(_edge("other", "least"), _edge("node", "least")))).where("node <> other").distinct()


def drawn_together(edges: DataFrame) -> DataFrame:
    """Edges (node, other) that join the same nodes as `edges`, after one step towards the least of them.

    Each goes from a node to a smaller one. Loops, repeats and direction of `edges` do not matter.
    """
    return staged(_small_star(_large_star(edges.where("node <> other"))), "component_edges")


def _settled(edges: DataFrame) -> bool:
    """Whether each node has one edge, to a node that has none."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("node").alias("end"), F.lit(1).alias("ups"), F.lit(0).alias("downs")),
                                         F.struct(F.col("other").alias("end"), F.lit(0).alias("ups"), F.lit(1).alias("downs")))))
    return ends.groupBy("end").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs")).where("ups + downs > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that can reach a smaller one; root is the least of these.

    `edges` has two columns of one orderable type. Loops, repeats and direction do not matter;
    edges with a null are left out.
    """
    a, b = edges.columns
    stars = drawn_together(edges.select(F.col(a).alias("node"), F.col(b).alias("other")))
    while not _settled(stars):
        stars = drawn_together(stars)
    return stars.select("node", F.col("other").alias("root"))
