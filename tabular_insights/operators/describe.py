"""Distribution summaries computed over whole tables.

Quantiles are exact (linear interpolation between order statistics, the
``1 + p(n - 1)`` rule).  Rows are counted per distinct value, and running counts
over the distributed sort of those values find the order statistics, so no task
holds all values of a group.  Per-group statistics are small tables joined back
to the distinct values on the group key.  The kernel density never pairs rows
with grid points: values are first reduced to linearly binned weights on a fine
grid (1/100 of the bandwidth), and only the bins are spread over the nearby
evaluation points.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators.sequence import assign_sequence, running_totals


def ranked_values(df: DataFrame, c: str, by: Sequence[str]) -> DataFrame:
    """Distinct non-null values of ``c`` per group with their rank in it.

    ``value`` (double), ``rows`` that hold it, ``upto``: rows of the group with this value
    or less, ``total``: rows of the group.
    """
    counts = df.where(F.col(c).isNotNull()).groupBy(*by, F.col(c).cast("double").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    run = running_totals(counts, [F.col("value").asc()], ["rows"], groups=by).withColumnRenamed("rows_running", "upto")
    totals = run.groupBy(*[F.col(g).alias(f"__{g}") for g in by]).agg(F.max("upto").alias("total"))
    same_group = [run[g].eqNullSafe(totals[f"__{g}"]) for g in by]
    return run.join(totals, same_group, "inner").select(*by, "value", "rows", "upto", "total")


def ranked_quantile(p: float) -> Column:
    """Quantile ``p`` of a group of ``ranked_values``, as an aggregate."""
    place = F.lit(p) * (F.col("total") - 1)
    below = F.min(F.when(F.col("upto") > F.floor(place), F.col("value")))
    above = F.min(F.when(F.col("upto") > F.ceil(place), F.col("value")))
    return below + F.max(place - F.floor(place)) * (above - below)


def exact_quantiles(df: DataFrame, c: str, by: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles of ``c`` per group (nulls skipped, groups without values left out)."""
    return ranked_values(df, c, by).groupBy(*by).agg(*[ranked_quantile(p).alias(name) for name, p in probs.items()])


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: min, q1, median, mean, q3, max over non-null values, and nulls."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"min{i}"), F.avg(v).alias(f"mean{i}"), F.max(v).alias(f"max{i}"),
                 F.count_if(v.isNull()).cast("long").alias(f"miss{i}")]
    plain = df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"min{i}").alias("min"), F.col(f"mean{i}").alias("mean"),
                 F.col(f"max{i}").alias("max"), F.col(f"miss{i}").alias("missing"))
        for i, c in enumerate(columns)
    ])))
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])))
    quartiles = exact_quantiles(stacked, "v", ["column_name"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return plain.join(quartiles, "column_name", "left").select(
        "column_name", "min", "q1", "median", "mean", "q3", "max", "missing")


def box_stats(df: DataFrame, c: str, by: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and outliers per group."""
    values = ranked_values(df, c, [by])
    boxes = values.groupBy(by).agg(
        F.max("total").cast("long").alias("n"),
        ranked_quantile(0.25).alias("q1"), ranked_quantile(0.5).alias("median"), ranked_quantile(0.75).alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    boxes = boxes.withColumnRenamed(by, "__group").withColumns({"__lo": F.col("q1") - reach, "__hi": F.col("q3") + reach})
    v = F.col("value")
    return values.join(boxes, values[by].eqNullSafe(boxes["__group"]), "inner").groupBy(
        by, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("upper_whisker"),
        F.sum(F.when((v < F.col("__lo")) | (v > F.col("__hi")), F.col("rows")).otherwise(0)).alias("outliers"),
    )


def histogram(df: DataFrame, c: str, bins: int = 30) -> DataFrame:
    """Equal-width, right-closed bins centred on ``min + i w`` with w = range / (bins - 1).

    The global min, max and count are one aggregated row, read back as
    literals; every bin appears, empty ones with count 0.
    """
    values = df.where(F.col(c).isNotNull()).select(F.col(c).cast("double").alias("v"))
    stats = values.agg(F.min("v").alias("m"), F.max("v").alias("M"), F.count(F.lit(1)).alias("n")).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint, density double"
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    m, M, n = stats["m"], stats["M"], stats["n"]
    if M == m:
        return spark.createDataFrame([(0, m, m, n, None)], schema)
    w = (M - m) / (bins - 1)
    k = F.ceil((F.col("v") - F.lit(m)) / F.lit(w) - F.lit(0.5))
    index = F.least(F.greatest(k, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(m) + (F.col("bin") - 0.5) * F.lit(w)).alias("lower"),
        (F.lit(m) + (F.col("bin") + 0.5) * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / F.lit(n * w)).alias("density"),
    ).orderBy("bin")


_SQRT_2PI = math.sqrt(2.0 * math.pi)


def kernel_density(
    df: DataFrame, c: str, by: str, points: int = 512, cut: float = 3.0, fine: int = 100, reach: float = 8.0
) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points.

    Bandwidth 0.9 min(sd, iqr / 1.34) n^(-1/5) (0.9 sd n^(-1/5) when that is 0);
    the grid spans min - cut h .. max + cut h.  Values are linearly binned onto a
    grid of step h / ``fine``; each bin contributes to the points within
    ``reach`` bandwidths (the kernel beyond is below 1e-14 of its peak).
    """
    rows = df.where(F.col(by).isNotNull() & F.col(c).isNotNull()).select(F.col(by).alias("g"), F.col(c).cast("double").alias("v"))
    values = ranked_values(rows, "v", ["g"])
    stats = values.groupBy("g").agg(
        F.max("total").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        (ranked_quantile(0.75) - ranked_quantile(0.25)).alias("iqr"),
    ).where(F.col("n") >= 2).join(rows.groupBy("g").agg(F.stddev_samp("v").alias("sd")), "g")
    scale = F.lit(0.9) * F.pow(F.col("n").cast("double"), -0.2)
    h = scale * F.least(F.col("sd"), F.col("iqr") / 1.34)
    stats = stats.withColumn("h", F.when(h > 0, h).otherwise(scale * F.col("sd"))).where(F.col("h") > 0)
    stats = stats.withColumn("x0", F.col("lo") - cut * F.col("h")).withColumn(
        "step", (F.col("hi") - F.col("lo") + 2 * cut * F.col("h")) / (points - 1)
    ).withColumn("delta", F.col("h") / fine)
    params = stats.select("g", "lo", "h", "x0", "step", "delta")

    t = (F.col("value") - F.col("lo")) / F.col("delta")
    j = F.floor(t)
    frac = t - j
    binned = (
        values.join(params, "g")
        .select("g", F.inline(F.array(
            F.struct(j.cast("long").alias("j"), (F.col("rows") * (F.lit(1.0) - frac)).alias("w")),
            F.struct((j + 1).cast("long").alias("j"), (F.col("rows") * frac).alias("w")),
        )))
        .groupBy("g", "j").agg(F.sum("w").alias("w"))
        .where(F.col("w") > 0)
    )
    centre = F.col("lo") + F.col("j") * F.col("delta")
    k0 = F.greatest(F.lit(0), F.ceil((centre - reach * F.col("h") - F.col("x0")) / F.col("step")))
    k1 = F.least(F.lit(points - 1), F.floor((centre + reach * F.col("h") - F.col("x0")) / F.col("step")))
    spread = (
        binned.join(params, "g")
        .where(k0 <= k1)
        .select("g", "w", centre.alias("centre"), "h", "x0", "step",
                F.explode(F.sequence(k0.cast("int"), k1.cast("int"))).alias("point"))
    )
    z = (F.col("x0") + F.col("point") * F.col("step") - F.col("centre")) / F.col("h")
    sums = spread.groupBy("g", "point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("s"))
    grid = stats.select("g", "n", "h", "x0", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    return grid.join(sums, ["g", "point"], "left").select(
        F.col("g").alias(by),
        "point",
        (F.col("x0") + F.col("point") * F.col("step")).alias("x"),
        (F.coalesce(F.col("s"), F.lit(0.0)) / (F.col("n") * F.col("h") * _SQRT_2PI)).alias("density"),
        F.col("h").alias("bandwidth"),
    )


def normal_curves(df: DataFrame, c: str, by: str, points: int = 101, span: float = 4.0) -> DataFrame:
    """Normal density from each group's mean and sample SD at mean + sd (-span .. span)."""
    stats = df.where(F.col(c).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd"),
    ).where((F.col("n") >= 2) & (F.col("sd") > 0))
    step = 2.0 * span / (points - 1)
    grid = stats.select(by, "mean", "sd", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("mean") + F.col("sd") * (F.lit(-span) + F.lit(step) * F.col("point"))
    zz = (x - F.col("mean")) / F.col("sd")
    return grid.select(
        by, "point", x.alias("x"),
        (F.exp(-zz * zz / 2) / (F.col("sd") * _SQRT_2PI)).alias("density"),
    )


def quantile_buckets(df: DataFrame, c: str, tie_break: Sequence[str], buckets: int, name: str) -> DataFrame:
    """Equal-count buckets 1..``buckets`` of the non-null values of ``c``.

    Rows are ranked by (c, tie_break) with a distributed sort; bucket sizes
    differ by at most one, larger buckets first.  Null values get a null bucket.
    """
    present = df.where(F.col(c).isNotNull())
    n = present.count()
    ranked = assign_sequence(
        present, [F.col(c).asc(), *[F.col(t).asc_nulls_first() for t in tie_break]], "__rank")
    q, r = divmod(n, buckets)
    rank = F.col("__rank")
    big = (rank - 1) / F.lit(q + 1)
    if q == 0:
        bucket = rank
    else:
        bucket = F.when(rank <= r * (q + 1), F.floor(big) + 1).otherwise(
            F.floor((rank - r * (q + 1) - 1) / F.lit(q)) + r + 1)
    with_bucket = ranked.withColumn(name, bucket.cast("int")).drop("__rank")
    missing = df.where(F.col(c).isNull()).withColumn(name, F.lit(None).cast("int"))
    return with_bucket.unionByName(missing)


def trend_line(df: DataFrame, x: str, y: str, by: str | None, group_column: str = "group") -> DataFrame:
    """Least-squares line of y on x over complete pairs, pooled (null group) or per group."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    aggs = [
        F.count(F.lit(1)).cast("long").alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("r2"),
    ]
    grouped = pairs.groupBy(F.col(by).alias(group_column)) if by else pairs.groupBy()
    out = grouped.agg(*aggs)
    if not by:
        out = out.withColumn(group_column, F.lit(None).cast("string"))
    return out.select(
        F.lit(x).alias("x_column"), F.lit(y).alias("y_column"), group_column, "n", "slope", "intercept", "r2")
