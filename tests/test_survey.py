import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.functions import distributions as d
from tabular_insights.operators.inference import gap_decomposition
from tabular_insights.plans import survey as s
from tabular_insights.plans import survey_sql as q

from oracle import assert_matches, duck_rows

CASES = [
    ("prepare_survey", q.PREPARE_SURVEY_SQL, False),
    ("survey_summary", q.SURVEY_SUMMARY_SQL, False),
    ("income_by_race", q.INCOME_BY_RACE_SQL, False),
    ("income_breakdowns", q.INCOME_BREAKDOWNS_SQL, False),
    ("income_stats_by_race", q.INCOME_STATS_BY_RACE_SQL, False),
    ("income_box_stats", q.INCOME_BOX_STATS_SQL, False),
    ("income_histogram", q.INCOME_HISTOGRAM_SQL, True),
    ("income_normal_curves", q.INCOME_NORMAL_CURVES_SQL, False),
    ("income_trend_lines", q.INCOME_TREND_LINES_SQL, False),
    ("survey_frequencies", q.SURVEY_FREQUENCIES_SQL, False),
    ("net_worth_shares_by_race", q.NET_WORTH_SHARES_BY_RACE_SQL, False),
    ("incarceration_rate_by_income_quintile", q.INCARCERATION_RATE_BY_INCOME_QUINTILE_SQL, False),
    ("income_top_coding", q.INCOME_TOP_CODING_SQL, False),
    ("survey_mode_imputation", q.SURVEY_MODE_IMPUTATION_SQL, False),
    ("survey_missing_codes", q.SURVEY_MISSING_CODES_SQL, False),
    ("survey_correlations", q.SURVEY_CORRELATIONS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_matches(getattr(s, name)(spark, tables), tables, sql, ordered=ordered)


def test_distribution_known_answers():
    assert math.isclose(d.normal_quantile(0.975), 1.959963984540054, rel_tol=1e-12)
    assert math.isclose(d.t_quantile(0.975, 10), 2.228138851986274, rel_tol=1e-9)
    # F(2, 10) upper tail has the closed form (1 + 2f/10)^-5.
    assert math.isclose(d.f_upper_tail(3.0, 2, 10), 1.6 ** -5, rel_tol=1e-10)
    # Published 5% points of the studentised range.
    assert abs(d.studentized_range_quantile(0.95, 3, 10) - 3.877) < 2e-3
    assert abs(d.studentized_range_quantile(0.95, 4, 20) - 3.958) < 2e-3
    assert abs(d.studentized_range_quantile(0.95, 2, 1e7) - 1.959964 * math.sqrt(2)) < 1e-4


def test_normal_quantile_column_matches_python(spark):
    probs = [1e-12, 1e-5, 0.01, 0.2, 0.5, 0.77, 0.99, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    got = [r[0] for r in df.select(d.normal_quantile_col(df["p"])).collect()]
    for p, g in zip(probs, got):
        assert math.isclose(g, d.normal_quantile(p), rel_tol=1e-12)


def _model_frame(spark, tables):
    pdf = s.model_rows(spark, tables).toPandas()
    X = np.column_stack([
        np.ones(len(pdf)),
        *[(pdf["race"] == k).astype(float) for k in (2, 3, 4)],
        (pdf["gpa_band"] == s.GPA_LOW).astype(float),
        pdf["total_incarcerations"].astype(float), pdf["household_net_worth"].astype(float),
        pdf["urban_rural"].astype(float), pdf["gender"].astype(float),
    ])
    keep = [0] + [j for j in range(1, X.shape[1]) if X[:, j].std() > 0]
    return pdf, X[:, keep], pdf["income"].to_numpy(float)


def test_regression_matches_least_squares(spark, sf001):
    pdf, X, y = _model_frame(spark, sf001)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = s.income_regression(spark, sf001).collect()
    assert len(got) == X.shape[1]
    assert np.allclose([r.estimate for r in got], beta, rtol=1e-6, atol=1e-6)
    n, p = X.shape
    resid = y - X @ beta
    s2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    assert np.allclose([r.std_error for r in got], se, rtol=1e-6)
    fit = {r.model: r for r in s.income_regression_fit(spark, sf001).collect()}
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(fit["race_categorical"].r2, r2, rel_tol=1e-9)


def test_diagnostics_laws(spark, sf001):
    pdf, X, y = _model_frame(spark, sf001)
    diag = s.regression_diagnostics(spark, sf001).toPandas()
    assert len(diag) == len(pdf)
    assert math.isclose(diag["leverage"].sum(), X.shape[1], rel_tol=1e-8)
    assert abs(diag["residual"].sum()) < 1e-6 * np.abs(y).sum()
    hat = np.einsum("ij,jk,ik->i", X, np.linalg.inv(X.T @ X), X)
    merged = pdf[["respondent_id"]].assign(h=hat).merge(diag, on="respondent_id")
    assert np.allclose(merged["h"], merged["leverage"], rtol=1e-8)


def test_qq_points_are_sorted_residuals(spark, sf001):
    qq = s.residual_qq_points(spark, sf001).toPandas().sort_values("rank")
    n = len(qq)
    assert list(qq["rank"]) == list(range(1, n + 1))
    assert (np.diff(qq["residual"]) >= 0).all()
    assert (np.diff(qq["theoretical"]) > 0).all()
    assert math.isclose(qq["theoretical"].iloc[0], d.normal_quantile((1 - 0.5) / n), rel_tol=1e-12)


def test_anova_and_tukey(spark, sf001):
    a = s.income_anova_by_race(spark, sf001).first()
    _, rows = duck_rows(sf001, q.INCOME_ANOVA_SUMS_SQL)
    dfb, dfw, ssb, ssw = rows[0]
    assert (a.df_between, a.df_within) == (dfb, dfw)
    assert math.isclose(a.ss_between, ssb, rel_tol=1e-9) and math.isclose(a.ss_within, ssw, rel_tol=1e-9)
    assert math.isclose(a.p_value, d.f_upper_tail(a.f_value, dfb, dfw), rel_tol=1e-12)
    tk = s.income_tukey_hsd(spark, sf001).collect()
    k = dfb + 1
    assert len(tk) == k * (k - 1) // 2
    for r in tk:
        assert r.race_a < r.race_b and r.lower < r.diff < r.upper and 0 <= r.p_adj <= 1


def test_t_tests(spark, sf001):
    pdf = s.prepared(spark, sf001).toPandas()
    x = pdf["high_school_diploma_chance"].dropna().to_numpy(float)
    one = s.diploma_chance_interval(spark, sf001).first()
    assert one.n == len(x) and math.isclose(one.t_value, x.mean() / (x.std(ddof=1) / math.sqrt(len(x))), rel_tol=1e-9)
    half = d.t_quantile(0.975, len(x) - 1) * x.std(ddof=1) / math.sqrt(len(x))
    assert math.isclose(one.upper - one.lower, 2 * half, rel_tol=1e-9)
    w = s.diploma_chance_gender_test(spark, sf001).first()
    a = pdf.loc[pdf.gender == 1, "high_school_diploma_chance"].dropna().to_numpy(float)
    b = pdf.loc[pdf.gender == 2, "high_school_diploma_chance"].dropna().to_numpy(float)
    se = math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    assert math.isclose(w.t_value, (a.mean() - b.mean()) / se, rel_tol=1e-9)
    mi = {r.race_group: r for r in s.income_mean_interval(spark, sf001).collect()}
    for g, r in mi.items():
        v = pdf.loc[pdf.race_group == g, "income"].dropna().to_numpy(float)
        assert r.n == len(v)
        assert math.isclose(r.t_crit, d.t_quantile(0.975, len(v) - 1), rel_tol=1e-9)


def test_density_matches_brute_force(spark, sf001):
    got = s.income_density(spark, sf001).toPandas()
    pdf = s.prepared(spark, sf001).toPandas()
    for g, part in got.groupby("race_group"):
        v = pdf.loc[pdf.race_group == g, "income"].dropna().to_numpy(float)
        h = part["bandwidth"].iloc[0]
        iqr = np.quantile(v, 0.75) - np.quantile(v, 0.25)
        expect_h = 0.9 * min(v.std(ddof=1), iqr / 1.34) * len(v) ** -0.2
        assert math.isclose(h, expect_h, rel_tol=1e-12)
        x = part.sort_values("point")["x"].to_numpy()
        assert len(x) == 512 and math.isclose(x[0], v.min() - 3 * h) and math.isclose(x[-1], v.max() + 3 * h)
        z = (x[:, None] - v[None, :]) / h
        exact = np.exp(-0.5 * z * z).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        dens = part.sort_values("point")["density"].to_numpy()
        assert np.max(np.abs(dens - exact)) <= 1e-3 * exact.max()


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = s.approx_income_quantiles(spark, sf001).collect()
    pdf = s.prepared(spark, sf001).toPandas()
    for r in got:
        v = np.sort(pdf.loc[pdf.race_group == r.race_group, "income"].dropna().to_numpy(float))
        assert r.value in set(v)
        lo = np.searchsorted(v, r.value, "left") + 1
        hi = np.searchsorted(v, r.value, "right")
        target = r.p * len(v)
        assert lo - 0.001 * len(v) - 1 <= target <= hi + 0.001 * len(v) + 1


def test_forest_importance_laws(spark, sf001):
    rows = s.income_forest_importance(spark, sf001).collect()
    assert sorted(r.predictor for r in rows) == sorted(s.FOREST_PREDICTORS)
    assert math.isclose(sum(r.importance for r in rows), 1.0, rel_tol=1e-9)
    assert sorted(r.rank for r in rows) == list(range(1, 7))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_income_gap_adds_up(spark, request, folder):
    rows = s.model_rows(spark, request.getfixturevalue(folder))
    data = rows.select("income", "race", *[c.cast("double").alias(t) for t, c in s._shared_terms().items()]).toPandas().astype(float)
    terms = list(s._shared_terms())
    best = data[data.race == 4]
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(best)), best[terms] - best[terms].mean()]), best.income, rcond=None)[0][1:]
    found = {}
    for r in s.income_gap_decomposition(spark, request.getfixturevalue(folder)).collect():
        found.setdefault(r.race, {})[r.term] = r.amount
    assert set(found) == set(data.race) - {4}
    for race, amounts in found.items():
        means = data[data.race == race].mean()
        assert amounts["gap"] == pytest.approx(best.income.mean() - means.income)
        assert [amounts[t] for t in terms] == pytest.approx(list(beta * (best[terms].mean() - means[terms])), rel=1e-6, abs=1e-6)
        assert sum(v for t, v in amounts.items() if t != "gap") == pytest.approx(amounts["gap"])


def test_income_gap_without_a_unique_regression(spark):
    # Made-up rows: the two terms rise together in the yardstick's group, and one of them is constant in the second table.
    split = lambda rows: gap_decomposition(spark.createDataFrame(rows, "y double, g int, a double, b double"), "y", {"a": F.col("a"), "b": F.col("b")}, "g", 4)
    tied = [(1.0, 4, 1.0, 2.0), (2.0, 4, 2.0, 4.0), (4.0, 4, 3.0, 6.0), (1.0, 1, 0.0, 0.0)]
    assert split(tied) == [(1, "gap", pytest.approx(4 / 3)), (1, "a", None), (1, "b", None), (1, "unexplained", None)]
    flat = [(1.0, 4, 1.0, 5.0), (3.0, 4, 2.0, 5.0), (1.0, 1, 1.0, 0.0)]
    assert split(flat) == [(1, "gap", 1.0), (1, "a", pytest.approx(1.0)), (1, "b", 0.0), (1, "unexplained", pytest.approx(0.0))]
    assert split([(1.0, 1, 1.0, 0.0)]) == [(1, "gap", None), (1, "a", None), (1, "b", None), (1, "unexplained", None)]
