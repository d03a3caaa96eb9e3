"""Small hand-checked inputs with known answers for the core operators."""

import math

import pytest
from pyspark.sql import functions as F

from tabular_insights.functions.coding import cut
from tabular_insights.operators import describe, inference
from tabular_insights.plans import warehouse as w


def one_column(spark, values, name="v", kind="double"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} {kind}")


def test_quantiles(spark):
    q = describe.exact_quantiles(one_column(spark, [1, 2, 4, 10]).withColumn("g", F.lit(1)), "v", ["g"],
                                 {"q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    assert (q.q1, q.median, q.q3) == (1.75, 3.0, 5.5)


def test_box_stats(spark):
    df = one_column(spark, [1, 2, 3, 4, 100]).withColumn("g", F.lit("x"))
    b = describe.box_stats(df, "v", "g").first()
    assert (b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker, b.outliers) == (2, 3, 4, 1, 4, 1)


def test_cut_is_right_closed(spark):
    df = one_column(spark, [0, 10000, 10001, None])
    labels = ["Negative", "0-10k", "10k-50k", "50k-100k", "100k-500k", "500k+"]
    got = [r[0] for r in df.select(cut("v", [0, 10000, 50000, 100000, 500000], labels)).collect()]
    assert got == ["Negative", "0-10k", "10k-50k", None]


def test_quantile_buckets(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "i long, v double")
    got = {r.i: r.b for r in describe.quantile_buckets(df, "v", ["i"], 2, "b").collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: None}


def test_mean_interval(spark):
    df = one_column(spark, [1, 2, 3]).withColumn("g", F.lit("x"))
    r = inference.mean_interval(df, "v", "g").first()
    assert math.isclose(r.t_crit, 4.302653, rel_tol=1e-6)
    assert math.isclose(r.margin, 2.484138, rel_tol=1e-6) and r.mean == 2.0


def test_regression_and_leverage(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 4.0, 5.0, 4.0, 5.0])), "x double, y double")
    model = inference.linear_model(df, "y", {"x": F.col("x")})
    assert math.isclose(model.intercept, 2.2) and math.isclose(float(model.beta[0]), 0.6)
    assert math.isclose(model.fit_stats()["r2"], 0.6)
    lev = [r[0] for r in df.orderBy("x").select(model.leverage()).collect()]
    assert all(math.isclose(a, b) for a, b in zip(lev, [0.6, 0.3, 0.2, 0.3, 0.6]))


def test_anova_and_tukey(spark):
    rows = [(g, float(v)) for g, vs in ((1, (1, 2, 3)), (2, (2, 3, 4)), (3, (6, 7, 8))) for v in vs]
    df = spark.createDataFrame(rows, "g int, y double")
    a = inference.anova_oneway(df, "y", "g").first()
    assert (a.ss_between, a.ss_within, a.f_value) == pytest.approx((42.0, 6.0, 21.0))
    assert math.isclose(a.p_value, 0.001953125, rel_tol=1e-9) and a.reject
    t = {(r.group_a, r.group_b): r for r in inference.tukey_hsd(df, "y", "g").collect()}
    assert [t[k].diff for k in [(1, 2), (1, 3), (2, 3)]] == pytest.approx([1.0, 5.0, 4.0])
    for r in t.values():
        assert math.isclose(r.upper - r.diff, 2.505, abs_tol=2e-3)


def test_fact_fan_out_and_reports(spark):
    # Made-up staging rows: customer A has two distinct rows (one repeated), Z is unknown.
    cust = spark.createDataFrame([("A", "West"), ("A", "West"), ("A", "East"), ("B", "West")],
                                 "customer_id string, region string")
    for c in ["customer_name", "segment", "country", "city", "state", "postal_code"]:
        cust = cust.withColumn(c, F.lit("n"))
    cust = cust.withColumn("age", F.lit(None).cast("int"))
    cdim = w.customer_dimension(cust)
    pdim = w.product_dimension(spark.createDataFrame([("P", "c", "s", "n")], ", ".join(
        f"{c} string" for c in w.PRODUCT_COLUMNS)))
    orders = spark.createDataFrame([("o1", "A", 100.0), ("o2", "B", 50.0), ("o3", "Z", 30.0)],
                                   "order_id string, customer_id string, sales double")
    orders = orders.select("*", F.lit("P").alias("product_id"), F.lit(1).alias("quantity"),
                           F.lit(0.0).alias("discount"), F.lit(1.0).alias("profit"),
                           F.lit("Delivered").alias("order_status"), F.lit("2020-05-01").cast("date").alias("order_date"))
    fact = w.fact_rows(orders, cdim, pdim)
    assert cdim.count() == 3 and fact.count() == 4
    rollup = w.fact_rollup(fact)
    assert [r.quarterly_revenue for r in w.report_quarterly_revenue(rollup).collect()] == [280.0]
    assert {r.region: r.total_sales for r in w.report_sales_by_region(rollup, cdim).collect()} == {
        "West": 150.0, "East": 100.0}
