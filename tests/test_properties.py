"""Property tests of the core operators on small generated tables, across partitionings."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tabular_insights.operators.describe import quantile_buckets
from tabular_insights.operators.sequence import assign_sequence, running_totals

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=0, max_size=40,
)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_sequence_is_consecutive_and_ordered(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    keyed = assign_sequence(df, [F.col("v").asc_nulls_first(), F.col("k").asc_nulls_first()], "id", start=7)
    got = sorted((r.id, r.v, r.k) for r in keyed.collect())
    assert [g[0] for g in got] == list(range(7, 7 + len(rows)))
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0] is not None, r[0] or ""))
    assert [(g[1], g[2]) for g in got] == [(v, k) for k, v in expected]


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_running_totals_restart_per_group(spark, rows, parts):
    data = [(i, k, abs(v or 0)) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "i long, k string, w long").repartition(parts)
    out = {r.i: r.w_running for r in running_totals(df, [F.col("i").asc()], ["w"], groups=["k"]).collect()}
    for i, k, _ in data:
        assert out[i] == sum(w for j, kk, w in data if kk == k and j <= i)


@SETTINGS
@given(rows=rows_strategy, buckets=st.integers(1, 6))
def test_quantile_buckets_sizes(spark, rows, buckets):
    data = [(i, None if v is None else float(v)) for i, (_, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "i long, v double")
    out = quantile_buckets(df, "v", ["i"], buckets, "b").collect()
    present = sorted(((r.v, r.i), r.b) for r in out if r.v is not None)
    assert all(r.b is None for r in out if r.v is None)
    sizes = pd.Series([b for _, b in present]).value_counts().sort_index().tolist() if present else []
    n = len(present)
    q, r = divmod(n, buckets)
    assert sizes == ([q + 1] * r + [q] * (buckets - r) if q else [1] * r)
    assert [b for _, b in present] == sorted(b for _, b in present)
