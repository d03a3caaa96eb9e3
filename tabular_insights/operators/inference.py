"""Statistical inference over whole tables.

Spark does every pass over the rows: group moments, pairwise co-moments,
regression cross-products, residual sums.  Only aggregates whose size is set
by the number of groups or model terms are read back, to evaluate tail
probabilities and to invert the small cross-product matrix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.functions.distributions import (
    f_upper_tail,
    studentized_range_cdf,
    studentized_range_quantile,
    t_quantile,
    t_two_sided_p,
)
from tabular_insights.operators.describe import exact_quantiles


def _finite(x):
    return None if x is None or (isinstance(x, float) and not math.isfinite(x)) else x


def mean_interval(df: DataFrame, c: str, by: str, level: float = 0.95) -> DataFrame:
    """Mean +/- t(1 - alpha/2, n - 1) sd / sqrt(n) per group; null limits when n < 2.

    The group moments are one aggregated row per group; the critical values
    are evaluated on those rows, so the grouping is meant for a modest number
    of groups (categories, not identifiers).
    """
    groups = df.groupBy(by).agg(
        F.count(c).cast("long").alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd")).collect()
    out = []
    for g in groups:
        n, mean, sd = g["n"], g["mean"], g["sd"]
        if n >= 2 and sd is not None:
            crit = t_quantile(0.5 + level / 2, n - 1)
            margin = crit * sd / math.sqrt(n)
            out.append((g[by], n, mean, sd, crit, margin, mean - margin, mean + margin))
        else:
            out.append((g[by], n, mean, None, None, None, None, None))
    field = df.schema[by].dataType.simpleString()
    return df.sparkSession.createDataFrame(out, (
        f"`{by}` {field}, n bigint, mean double, sd double, t_crit double, margin double, "
        "lower double, upper double"))


def one_sample_t(df: DataFrame, c: str, mu: float = 0.0, level: float = 0.95) -> DataFrame:
    """One-sample t test of mean ``mu`` with a two-sided p-value and interval."""
    r = df.agg(F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd")).first()
    n, mean, sd = r["n"], r["mean"], r["sd"]
    row = (n, mean, sd, None, None, None, None, None)
    if n >= 2 and sd:
        se = sd / math.sqrt(n)
        t = (mean - mu) / se
        crit = t_quantile(0.5 + level / 2, n - 1)
        row = (n, mean, sd, t, float(n - 1), _finite(t_two_sided_p(t, n - 1)), mean - crit * se, mean + crit * se)
    return df.sparkSession.createDataFrame([row], (
        "n bigint, mean double, sd double, t_value double, df double, p_value double, lower double, upper double"))


def welch_t(df: DataFrame, c: str, group: str, first, second, level: float = 0.95) -> DataFrame:
    """Welch two-sample t test of ``c`` between two values of ``group`` (first minus second)."""
    def side(code, i):
        v = F.when(F.col(group) == code, F.col(c))
        return [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.var_samp(v).alias(f"v{i}")]

    r = df.agg(*side(first, 1), *side(second, 2)).first()
    n1, n2, m1, m2, v1, v2 = r["n1"], r["n2"], r["mean1"], r["mean2"], r["v1"], r["v2"]
    row = (n1, n2, m1, m2, None, None, None, None, None, None)
    if n1 >= 2 and n2 >= 2 and v1 is not None and v2 is not None and (v1 > 0 or v2 > 0):
        a, b = v1 / n1, v2 / n2
        se = math.sqrt(a + b)
        dof = (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n2 - 1))
        diff = m1 - m2
        t = diff / se
        crit = t_quantile(0.5 + level / 2, dof)
        row = (n1, n2, m1, m2, diff, t, dof, _finite(t_two_sided_p(t, dof)), diff - crit * se, diff + crit * se)
    return df.sparkSession.createDataFrame([row], (
        "n1 bigint, n2 bigint, mean1 double, mean2 double, diff double, t_value double, df double, "
        "p_value double, lower double, upper double"))


@dataclass
class GroupMoments:
    codes: list
    n: list
    mean: list
    var: list

    @property
    def total(self) -> int:
        return int(sum(self.n))


def group_moments(df: DataFrame, y: str, group: str) -> GroupMoments:
    """Count, mean and sample variance of ``y`` per group value.

    One row per group is read back (the tests need every pair of groups), so
    ``group`` should be a categorical column with a modest number of values.
    """
    rows = (
        df.where(F.col(y).isNotNull() & F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.var_samp(y).alias("var"))
        .orderBy(group)
        .collect()
    )
    return GroupMoments([r[group] for r in rows], [r["n"] for r in rows], [r["mean"] for r in rows],
                        [r["var"] if r["var"] is not None else 0.0 for r in rows])


def _anova_numbers(m: GroupMoments) -> dict:
    k, total = len(m.codes), m.total
    grand = sum(n * mu for n, mu in zip(m.n, m.mean)) / total
    ssb = sum(n * (mu - grand) ** 2 for n, mu in zip(m.n, m.mean))
    ssw = sum((n - 1) * v for n, v in zip(m.n, m.var))
    dfb, dfw = k - 1, total - k
    msb = ssb / dfb if dfb > 0 else math.nan
    msw = ssw / dfw if dfw > 0 else math.nan
    f = msb / msw if msw and msw > 0 else math.nan
    p = f_upper_tail(f, dfb, dfw) if not math.isnan(f) else math.nan
    return dict(df_between=dfb, df_within=dfw, ss_between=ssb, ss_within=ssw, ms_between=msb,
                ms_within=msw, f_value=f, p_value=p)


def _none_if_nan(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def anova_oneway(df: DataFrame, y: str, group: str, alpha: float = 0.05) -> DataFrame:
    """One-way analysis of variance of ``y`` across the values of ``group``."""
    a = _anova_numbers(group_moments(df, y, group))
    p = _none_if_nan(a["p_value"])
    row = (a["df_between"], a["df_within"], a["ss_between"], a["ss_within"], _none_if_nan(a["ms_between"]),
           _none_if_nan(a["ms_within"]), _none_if_nan(a["f_value"]), p, None if p is None else p < alpha)
    return df.sparkSession.createDataFrame([row], (
        "df_between bigint, df_within bigint, ss_between double, ss_within double, ms_between double, "
        "ms_within double, f_value double, p_value double, reject boolean"))


def tukey_hsd(df: DataFrame, y: str, group: str, level: float = 0.95, names=("group_a", "group_b")) -> DataFrame:
    """Tukey-Kramer simultaneous intervals and adjusted p-values for every pair of groups."""
    m = group_moments(df, y, group)
    a = _anova_numbers(m)
    k, dfw, msw = len(m.codes), a["df_within"], a["ms_within"]
    rows = []
    if k >= 2 and dfw > 0 and msw > 0:
        q = studentized_range_quantile(level, k, dfw)
        for i in range(k):
            for j in range(i + 1, k):
                diff = m.mean[j] - m.mean[i]
                se = math.sqrt(msw / 2.0 * (1.0 / m.n[i] + 1.0 / m.n[j]))
                p = 1.0 - studentized_range_cdf(abs(diff) / se, k, dfw)
                rows.append((m.codes[i], m.codes[j], diff, diff - q * se, diff + q * se, min(max(p, 0.0), 1.0)))
    schema = f"{names[0]} int, {names[1]} int, diff double, lower double, upper double, p_adj double"
    return df.sparkSession.createDataFrame(rows, schema)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every pair (later column first) over rows where both have a number.

    r is null where a pair has fewer than two rows or a column is constant over them.
    Each Arrow batch is reduced to one row of sums per pair by matrix products of the
    values (centred at the columns' means, 0 where missing) and their presence.
    """
    columns = list(columns)
    k = len(columns)
    numbers = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    centres = np.array([m or 0.0 for m in numbers.agg(*[F.avg(c) for c in numbers.columns]).first()])
    later, earlier = np.tril_indices(k, -1)

    def pair_sums(batches):
        for batch in batches:
            x = batch.to_numpy(dtype=float) - centres
            present = ~np.isnan(x)
            x, there = np.where(present, x, 0.0), present.astype(float)
            n, s, ss, xy = there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x
            # Entry (i, j): extremes of column i over the rows that column j has.
            low = np.stack([np.where(present & present[:, [j]], x, np.inf).min(axis=0, initial=np.inf) for j in range(k)], 1)
            high = np.stack([np.where(present & present[:, [j]], x, -np.inf).max(axis=0, initial=-np.inf) for j in range(k)], 1)
            i, j = later, earlier
            yield pd.DataFrame({
                "a": i, "b": j, "n": n[i, j].astype("int64"), "sy": s[i, j], "sx": s[j, i], "syy": ss[i, j], "sxx": ss[j, i],
                "sxy": xy[i, j], "low_y": low[i, j], "high_y": high[i, j], "low_x": low[j, i], "high_x": high[j, i]})

    sums = ["n", "sy", "sx", "syy", "sxx", "sxy"]
    partial = numbers.mapInPandas(pair_sums, (
        "a int, b int, n bigint, sy double, sx double, syy double, sxx double, sxy double, "
        "low_y double, high_y double, low_x double, high_x double"))
    total = partial.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.min(c).alias(c) for c in ("low_y", "low_x")], *[F.max(c).alias(c) for c in ("high_y", "high_x")])
    n = F.col("n")
    spread = F.sqrt((F.col("sxx") - F.col("sx") * F.col("sx") / n) * (F.col("syy") - F.col("sy") * F.col("sy") / n))
    ratio = (F.col("sxy") - F.col("sx") * F.col("sy") / n) / spread
    varied = (n >= 2) & (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    # Rounding can lift the ratio a little over 1; the clamp stays inside, as it would turn null into a number.
    r = F.when(varied, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), ratio)))
    names = F.lit(columns)
    return total.select(F.get(names, "a").alias("column_a"), F.get(names, "b").alias("column_b"), "n", r.alias("r"))


def top_code(df: DataFrame, c: str, share: float = 0.02, name: str | None = None) -> DataFrame:
    """Replace values above the (1 - share) quantile by their mean; nulls stay null.

    The cutoff and the mean above it are two numbers from two aggregations,
    read back and applied as literals.
    """
    name = name or c
    found = exact_quantiles(df.select(c, F.lit(0).alias("__all")), c, ["__all"], {"cutoff": 1.0 - share}).first()
    if found is None:
        return df.withColumn(name, F.col(c))
    cutoff = found["cutoff"]
    top_mean = df.agg(F.avg(F.when(F.col(c) > cutoff, F.col(c)))).first()[0]
    if top_mean is None:
        return df.withColumn(name, F.col(c))
    return df.withColumn(name, F.when(F.col(c) > cutoff, F.lit(top_mean)).otherwise(F.col(c)))


# --------------------------------------------------------------------------
# Ordinary least squares
# --------------------------------------------------------------------------

@dataclass
class LinearModel:
    """An OLS fit: term names (intercept first), estimates and their covariance."""

    terms: list
    exprs: Mapping[str, Column]
    y: str
    n: int
    beta: np.ndarray
    intercept: float
    means: np.ndarray
    inv_sxx: np.ndarray
    sse: float
    sst: float

    @property
    def p(self) -> int:
        return len(self.terms) + 1

    @property
    def sigma2(self) -> float:
        return self.sse / (self.n - self.p)

    def fitted(self) -> Column:
        out = F.lit(self.intercept)
        for name, b in zip(self.terms, self.beta):
            out = out + F.lit(float(b)) * self.exprs[name]
        return out

    def leverage(self) -> Column:
        centred = [self.exprs[t] - F.lit(float(m)) for t, m in zip(self.terms, self.means)]
        out = F.lit(1.0 / self.n)
        for i, ci in enumerate(centred):
            for j, cj in enumerate(centred):
                out = out + F.lit(float(self.inv_sxx[i, j])) * ci * cj
        return out

    def coefficients(self) -> list[tuple]:
        s2 = self.sigma2
        var_b0 = s2 * (1.0 / self.n + float(self.means @ self.inv_sxx @ self.means))
        names = ["intercept", *self.terms]
        est = [self.intercept, *[float(b) for b in self.beta]]
        se = [math.sqrt(var_b0), *[math.sqrt(s2 * float(self.inv_sxx[i, i])) for i in range(len(self.terms))]]
        rows = []
        for nm, e, s in zip(names, est, se):
            t = e / s if s > 0 else math.nan
            rows.append((nm, e, s, _none_if_nan(t), _none_if_nan(t_two_sided_p(t, self.n - self.p))))
        return rows

    def fit_stats(self) -> dict:
        r2 = 1.0 - self.sse / self.sst if self.sst > 0 else math.nan
        n, p = self.n, self.p
        f = (r2 / (p - 1)) / ((1 - r2) / (n - p)) if p > 1 and r2 < 1 else math.nan
        return dict(
            n=n, p=p, r2=r2, adj_r2=1 - (1 - r2) * (n - 1) / (n - p),
            residual_se=math.sqrt(self.sse / (n - p)), f_value=f,
            f_p_value=f_upper_tail(f, p - 1, n - p) if not math.isnan(f) else math.nan,
        )


def linear_model(df: DataFrame, y: str, exprs: Mapping[str, Column]) -> LinearModel:
    """Least squares of ``y`` on the given term expressions plus an intercept.

    One aggregation gives the means and the covariance of every pair of terms
    (Spark's numerically stable co-moment merge); terms constant over the rows
    are dropped; the centred normal equations are solved on the small p x p
    matrix; a second aggregation sums the squared residuals exactly.
    """
    names = list(exprs)
    design = df.select(F.col(y).cast("double").alias("__y"), *[exprs[t].cast("double").alias(t) for t in names])
    cols = ["__y", *names]
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"c_{a}_{b}"))
    row = design.agg(*aggs).first().asDict()
    n = int(row["__n"])
    if n < 2:
        raise ValueError("linear_model needs at least two complete rows")
    kept = [t for t in names if (row[f"c_{t}_{t}"] or 0.0) > 0.0]

    def cov(a, b):
        key = f"c_{a}_{b}" if f"c_{a}_{b}" in row else f"c_{b}_{a}"
        return row[key] or 0.0

    sxx = np.array([[cov(a, b) for b in kept] for a in kept]) * (n - 1)
    sxy = np.array([cov(a, "__y") for a in kept]) * (n - 1)
    if kept and np.linalg.matrix_rank(sxx) < len(kept):
        raise ValueError("linear_model: the design matrix is rank deficient")
    inv = np.linalg.inv(sxx) if kept else np.zeros((0, 0))
    beta = inv @ sxy if kept else np.zeros(0)
    means = np.array([row[f"m_{t}"] for t in kept])
    intercept = float(row["m___y"] - (beta @ means if kept else 0.0))
    model = LinearModel(kept, {t: exprs[t].cast("double") for t in kept}, y, n, beta, intercept, means, inv,
                        0.0, float(row["c___y___y"] or 0.0) * (n - 1))
    resid = F.col(y).cast("double") - model.fitted()
    model.sse = float(df.agg(F.sum(resid * resid)).first()[0] or 0.0)
    return model


def gap_decomposition(df: DataFrame, y: str, terms: Mapping[str, Column], group: str, yardstick: int) -> list[tuple]:
    """How far each group's mean of ``y`` lies below the yardstick's, split by the yardstick's regression.

    A term's amount is its coefficient among the yardstick's rows times the difference of its
    means; a term that is constant there has coefficient 0.  Returns (group, term, amount) rows:
    ``gap``, one per term, and ``unexplained``, the rest.  Where the yardstick's rows don't
    determine the coefficients, all amounts but the gap are None.  One aggregation gives the
    moments of every group.
    """
    names = list(terms)
    columns = ["__y", *names]
    design = df.select(F.col(group).alias("__group"), F.col(y).cast("double").alias("__y"), *[terms[t].cast("double").alias(t) for t in names])
    moments = [F.avg(c).alias(f"m_{c}") for c in columns] + [(F.max(t) > F.min(t)).alias(f"varies_{t}") for t in names]
    moments += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in [*names[i:], "__y"]]
    groups = {r["__group"]: r for r in design.groupBy("__group").agg(*moments).collect()}
    best = groups.pop(yardstick, None)
    coefficients = None
    if best is not None:
        kept = [t for t in names if best[f"varies_{t}"]]
        spread = np.array([math.sqrt(best[f"c_{t}_{t}"]) for t in kept])
        moment = lambda i, j: best[f"c_{kept[min(i, j)]}_{kept[max(i, j)]}"]
        # Scaled to correlations, so that the rank doesn't hang on the terms' units.
        r = np.array([[moment(i, j) for j in range(len(kept))] for i in range(len(kept))]).reshape(len(kept), -1) / np.outer(spread, spread)
        if not kept or np.linalg.matrix_rank(r, tol=1e-9, hermitian=True) == len(kept):
            found = np.linalg.solve(r, np.array([best[f"c_{t}___y"] for t in kept]) / spread) / spread if kept else []
            coefficients = dict.fromkeys(names, 0.0) | dict(zip(kept, map(float, found), strict=True))
    out = []
    for key in sorted(groups, key=lambda k: (k is not None, k)):
        row = groups[key]
        gap = None if best is None else best["m___y"] - row["m___y"]
        amounts = {t: coefficients and coefficients[t] * (best[f"m_{t}"] - row[f"m_{t}"]) for t in names}
        rest = None if coefficients is None else gap - sum(amounts.values())
        out += [(key, "gap", gap), *[(key, t, amounts[t]) for t in names], (key, "unexplained", rest)]
    return out
