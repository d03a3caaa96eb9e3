"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node's component by its smallest node.

    ``links`` has columns ``a`` and ``b`` (long).  Returns ``node`` and ``component``,
    one row per node of a link.  In each round every node hangs itself on the neighbour
    that comes first in a random order, which also keeps long chains short, and the links
    between the remaining roots go on to the next round.  Each round is checkpointed, and
    only a flag reaches the driver.  Null ends and self-links are ignored; an empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = _tidy(links).checkpoint()
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root"))
    while not edges.isEmpty():
        first = F.min(F.struct(F.xxhash64("b"), F.col("b").alias("node")))
        parents = (
            edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("child")).agg(first.alias("first"))
            .where(F.col("first") < F.struct(F.xxhash64("child"), F.col("child"))).select("child", F.col("first.node").alias("parent"))
        )
        above = parents.select(F.col("child").alias("parent"), F.col("parent").alias("above"))
        parents = parents.join(above, "parent", "left").select("child", F.coalesce("above", "parent").alias("parent")).checkpoint()
        roots = _replaced(roots, "root", parents).checkpoint()
        edges = _tidy(_replaced(_replaced(edges, "a", parents), "b", parents)).checkpoint()
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(names, "root").select("node", "component")


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _replaced(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``rows`` with the children in a column replaced by their parents."""
    joined = rows.join(parents, F.col(column) == F.col("child"), "left")
    return joined.withColumn(column, F.coalesce("parent", column)).drop("child", "parent")
