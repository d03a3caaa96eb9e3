"""Consecutive row numbers over a whole table without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the table is range-sorted by Spark's distributed sort, materialised
once with ``checkpoint()`` (so partition boundaries cannot change between
jobs, and a lost executor recomputes nothing), and each row's number is the
count of rows in earlier partitions plus its position inside its partition.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.session import ensure_checkpoint_dir


def assign_sequence(
    df: DataFrame,
    order_by: Sequence[Column] | None,
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add ``name`` numbering rows ``start, start + 1, ...`` without gaps.

    ``order_by`` fixes which row gets which number (give it explicit null
    placement and a full tie-break for reproducible numbers); ``None`` numbers
    the rows in whatever order the table holds them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.orderBy(*order_by) if order_by else df
    staged = staged.checkpoint(eager=True)

    pid = F.spark_partition_id()
    counts = sorted(
        (r["pid"], r["n"])
        for r in staged.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = {}, start
    for part, n in counts:
        offsets[part] = running
        running += n
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return staged.withColumn(name, (_by_partition(offsets, pid) + position).cast("long"))


def _by_partition(values: dict[int, int], partition: Column) -> Column:
    """The value of each row's partition, by its place in an array."""
    return F.get(F.lit([values.get(i, 0) for i in range(max(values, default=0) + 1)]), partition)


def max_or(df: DataFrame | None, column: str, default: int = 0) -> int:
    """Largest value of ``column`` in ``df``; ``default`` for a missing or empty table."""
    if df is None:
        return default
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else int(value)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    columns: Sequence[str],
    groups: Sequence[str] = (),
    suffix: str = "_running",
) -> DataFrame:
    """Inclusive running sums of ``columns`` in ``order_by`` order, restarting per group.

    Same technique as ``assign_sequence``: a distributed sort materialised once,
    per-partition totals read back (one row per partition), and a window that
    runs inside each sorted partition only.  Groups restart by subtracting the
    total reached before each group's first row (one row per group).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordering = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)
    staged = df.orderBy(*ordering).checkpoint(eager=True)
    pid = F.spark_partition_id()
    tagged = staged.withColumn("__pid", pid).withColumn(
        "__pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
    sums = sorted(
        (r["__pid"], [r[c] or 0 for c in columns])
        for r in tagged.groupBy("__pid").agg(*[F.sum(c).alias(c) for c in columns]).collect()
    )
    offsets = {c: {} for c in columns}
    running = [0] * len(columns)
    for part, totals in sums:
        for i, c in enumerate(columns):
            offsets[c][part] = running[i]
            running[i] += totals[i]
    inside = Window.partitionBy("__pid").orderBy("__pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged
    for c in columns:
        out = out.withColumn(f"{c}{suffix}", _by_partition(offsets[c], F.col("__pid")) + F.sum(c).over(inside))
    if groups:
        starts = out.groupBy(*groups).agg(
            *[F.min(F.col(f"{c}{suffix}") - F.col(c)).alias(f"__start_{c}") for c in columns])
        out = out.join(starts.withColumnsRenamed({g: f"__g_{g}" for g in groups}),
                       [out[g].eqNullSafe(F.col(f"__g_{g}")) for g in groups], "inner")
        for c in columns:
            out = out.withColumn(f"{c}{suffix}", F.col(f"{c}{suffix}") - F.col(f"__start_{c}"))
        out = out.drop(*[f"__start_{c}" for c in columns], *[f"__g_{g}" for g in groups])
    return out.drop("__pid", "__pos")
