"""Quantiles, correlations and indicators on small rows against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from tabular_insights.functions.distributions import studentized_range_cdf
from tabular_insights.operators.describe import box_stats, exact_quantiles, summarize
from tabular_insights.operators.inference import correlations, top_code


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(5)
    tied = [("a", float(v)) for v in rng.integers(0, 6, 101)]
    spread = [(None, float(v)) for v in rng.normal(size=40)]
    return tied + spread + [("a", None), ("one", 3.0), ("empty", None)]


def test_quantiles_match_numpy_with_ties_nulls_and_single_rows(spark, values):
    df = spark.createDataFrame(values, "g string, v double")
    probs = {"low": 0.0, "q1": 0.25, "odd": 0.37, "high": 1.0}
    got = {r.g: r for r in exact_quantiles(df, "v", ["g"], probs).collect()}
    assert set(got) == {"a", None, "one"}
    for g, row in got.items():
        own = [v for k, v in values if k == g and v is not None]
        assert [row[name] for name in probs] == pytest.approx([np.quantile(own, p) for p in probs.values()])


def test_boxes_count_every_copy_of_an_outlier(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 2, 3, 3, 3, 4, 4, 5, 90, 90, None] if v], "g string, v double")
    row = box_stats(df, "v", "g").first()
    assert (row.n, row.lower_whisker, row.upper_whisker, row.outliers) == (11, 1.0, 5.0, 2)


def test_summaries_and_top_codes_of_columns_without_values(spark):
    df = spark.createDataFrame([(None, 1.0), (None, None)], "a double, b double")
    rows = {r.column_name: r for r in summarize(df, ["a", "b"]).collect()}
    assert (rows["a"]["median"], rows["a"].missing, rows["b"]["median"], rows["b"].missing) == (None, 2, 1.0, 1)
    assert [r.top for r in top_code(df, "a", name="top").collect()] == [None, None]


def test_correlations_match_pandas_over_complete_pairs(spark):
    rng = np.random.default_rng(7)
    frame = pd.DataFrame(rng.normal(size=(200, 3)) + 1e6, columns=["a", "b", "c"])
    frame.loc[::3, "a"] = np.nan
    frame["half"] = np.where(frame["a"].isna(), rng.normal(size=200), 0.1)  # constant wherever a is known
    columns = list(frame.columns)
    df = spark.createDataFrame(frame.astype(object).where(frame.notna(), None).values.tolist(), "a double, b double, c double, half double")
    got = {(r.column_a, r.column_b): r for r in correlations(df.repartition(5), columns).collect()}
    expected = frame.corr()
    assert len(got) == 6 and got[("half", "a")].r is None
    for (later, earlier), row in got.items():
        assert row.n == (frame[later].notna() & frame[earlier].notna()).sum()
        if (later, earlier) != ("half", "a"):
            assert row.r == pytest.approx(expected.loc[later, earlier], abs=1e-7)


def test_range_distribution_is_smooth_in_its_degrees_of_freedom():
    at = [studentized_range_cdf(3.5, 4, df) for df in (9e4, 1.1e5, 1e7, 1e11, float("inf"))]
    assert at == sorted(at) and at[-1] - at[0] < 1e-4
