"""Merkle manifest of a table: one digest for the whole, and a proof for every row.

Rows are the leaves.  Within a group they stand in order, and every run of ``fanout``
neighbours becomes their common parent until one node is left; the groups' roots are folded
into one root in the same way.  A row's proof lists the siblings on its way to the root, so
that a single row can be checked later without reading the others.

On every level the siblings of a node lie at fixed distances before and after it, where lag
and lead columns find them; the first child of each run then carries the parent.  Windows
hold an aligned slice of a group, never a whole group: the roots of the slices are the leaves
of the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.operators.sequence import assign_sequence
from tabular_insights.session import ensure_checkpoint_dir

SLICE = 4096
_STEPS = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values; each is written as its length in bytes, a colon and the value, null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _levels(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Fold each slice of nodes by up to ``levels`` levels.

    ``nodes`` has ``slice`` (columns ``group`` and ``slice``), ``at`` (place in the slice),
    ``height`` (levels left to the group's root) and ``node``.  Adds ``steps``, the siblings
    that each node meets within the slice; ``node`` is then the slice's own root on its first row.
    """
    order = Window.partitionBy("group", "slice").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = ["group", "slice", "at", "height", "row"]
    nodes = nodes.select(*own, "node", F.array().cast(_STEPS).alias("steps"))
    for level in range(levels):
        stride = fanout**level
        distances = range(1, fanout)
        near = nodes.select(
            *own, "node", "steps", *[F.lag("node", stride * i).over(order).alias(f"lag_{i}") for i in distances],
            *[F.lead("node", stride * i).over(order).alias(f"lead_{i}") for i in distances])
        slot, first = F.floor(F.col("at") / stride) % fanout, F.col("at") % stride == 0
        before = F.concat(*[F.when(slot >= i, F.col(f"lag_{i}")).otherwise("") for i in reversed(distances)])
        # Where a run is short, no node follows and the lead is null.
        after = F.concat(*[F.coalesce(F.when(slot < fanout - i, F.col(f"lead_{i}")), F.lit("")) for i in distances])
        # Rows below a node share what it meets: the last node that started at or before them.
        met = F.when(first, F.struct(before.alias("before"), after.alias("after")))
        step = F.last(met, ignorenulls=True).over(so_far) if level else met
        grows = F.col("height") > level
        parent = F.when(F.col("at") % (stride * fanout) == 0, F.sha2(F.concat("node", after), 256))
        nodes = near.select(*own, F.when(grows, parent).otherwise(F.col("node")).alias("node"), F.when(grows, F.concat("steps", F.array(step))).otherwise(F.col("steps")).alias("steps"))
    return nodes


def _fold(nodes: DataFrame, fanout: int, slice_levels: int) -> DataFrame:
    """Root of each group and proof of each of its nodes.

    ``nodes`` has ``group``, ``place`` (from 0 without gaps), ``height``, ``node`` and a ``row``
    that stays with the node.  Returns ``group``, ``place``, ``row``, ``root`` and ``proof``.
    """
    slice_levels = min(slice_levels, nodes.agg(F.max("height")).first()[0] or 0)
    size = fanout**slice_levels
    cut = nodes.select("group", F.floor(F.col("place") / size).alias("slice"), (F.col("place") % size).alias("at"), "height", "row", "node").repartition("group", "slice")
    folded = _levels(cut, fanout, slice_levels).checkpoint()
    tops = folded.where("at = 0").select("group", F.col("slice").alias("place"), F.greatest(F.col("height") - slice_levels, F.lit(0)).alias("height"), F.lit(None).cast("int").alias("row"), "node")
    if tops.where("height > 0").isEmpty():
        above = tops.select("group", F.col("place").alias("slice"), F.col("node").alias("root"), F.array().cast(_STEPS).alias("rest"))
    else:
        above = _fold(tops, fanout, slice_levels).select("group", F.col("place").alias("slice"), "root", F.col("proof").alias("rest"))
    return folded.join(above, ["group", "slice"]).select("group", (F.col("slice") * size + F.col("at")).alias("place"), "row", "root", F.concat("steps", "rest").alias("proof"))


def _height(count: Column, fanout: int) -> Column:
    """Levels that fold ``count`` nodes into one, exact where a logarithm would not be."""
    powers = F.lit([fanout**i for i in range(1, 63) if fanout**i < 2**63])
    return F.when(count > 1, F.size(F.filter(powers, lambda p: p < count)) + 1).otherwise(0)


def merkle_manifest(rows: DataFrame, columns: Sequence[str], group: str = "lang", order: str = "doc_id", fanout: int = 2, carry: Sequence[str] = (), slice_rows: int = SLICE) -> DataFrame:
    """Digest, group root, root and proof of every row of a table.

    Leaves are ``row_digest(columns)``.  Within a ``group`` (compared as text) they ascend by
    ``order``, nulls first; rows that tie, repeated ones among them, stand by their digests.  The
    groups' roots stand in bytewise order of the group, null first.  A run may have fewer than
    ``fanout`` nodes, even one, which is hashed again; a lone leaf is its group's root.  Returns
    ``order``, ``group``, ``leaf``, ``subroot``, ``root``, ``proof`` (siblings before and after
    the node, per level) and the columns to ``carry``, one row per input row.  An empty table
    gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    slice_levels = 1
    while fanout ** (slice_levels + 1) <= slice_rows:
        slice_levels += 1
    # A letter before the name keeps null apart from the empty name, and first.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    carried = F.struct(F.col(order).alias("order"), F.col(group).alias("name"), F.struct(*[F.col(c) for c in carry] or [F.lit(0)]).alias("carried"))
    leaves = rows.select(name.alias("group"), F.col(order).alias("order"), row_digest(columns).alias("node"), carried.alias("row"))
    leaves = assign_sequence(leaves, [F.asc("group"), F.asc_nulls_first("order"), F.asc("node")], "number", 0)
    sizes = leaves.groupBy("group").agg(F.min("number").alias("start"), F.count(F.lit(1)).alias("count"))
    placed = leaves.join(sizes, "group").select("group", (F.col("number") - F.col("start")).alias("place"), _height(F.col("count"), fanout).alias("height"), "node", F.struct("row", F.col("node").alias("leaf")).alias("row"))
    within = _fold(placed, fanout, slice_levels)

    groups = assign_sequence(within.where("place = 0").select(F.col("group").alias("name"), F.col("root").alias("node")), [F.asc("name")], "place", 0)
    total = groups.count()
    tops = groups.select(F.lit("").alias("group"), "place", _height(F.lit(total), fanout).alias("height"), F.col("name").alias("row"), "node")
    above = _fold(tops, fanout, slice_levels).select(F.col("row").alias("group"), F.col("root").alias("top"), F.col("proof").alias("rest"))
    return within.join(above, "group").select(
        F.col("row.row.order").alias(order), F.col("row.row.name").alias(group), "row.leaf", F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("proof", "rest").alias("proof"), *[F.col("row.row.carried")[c].alias(c) for c in carry])
