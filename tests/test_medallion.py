import re

import pytest
from pyspark.sql import functions as F

from tabular_insights.plans import medallion as m
from tabular_insights.plans import medallion_sql as q

from oracle import assert_matches

LAKE_QUERIES = [
    ("ingest_sales_bronze", q.BRONZE_SQL, False),
    ("build_silver_sales", q.SILVER_SQL, False),
    ("silver_dropped_rows", q.SILVER_DROPPED_ROWS_SQL, False),
    ("build_customer_history", q.CUSTOMER_HISTORY_SQL, False),
    ("silver_preview", q.SILVER_PREVIEW_SQL, True),
    ("gold_sales_by_category", q.GOLD_SALES_BY_CATEGORY_SQL, False),
    ("gold_top_products", q.GOLD_TOP_PRODUCTS_SQL, True),
    ("gold_sales_by_payment", q.GOLD_SALES_BY_PAYMENT_SQL, False),
    ("gold_top_customers", q.GOLD_TOP_CUSTOMERS_SQL, True),
    ("gold_monthly_sales", q.GOLD_MONTHLY_SALES_SQL, True),
    ("gold_delivery_by_payment", q.GOLD_DELIVERY_BY_PAYMENT_SQL, False),
    ("stream_monthly_revenue", q.STREAM_MONTHLY_REVENUE_SQL, False),
]

AUDITS = [
    ("sales_blank_delivery_periods", q.SALES_BLANK_DELIVERY_PERIODS_SQL),
    ("sales_repeated_lines", q.SALES_REPEATED_LINES_SQL),
    ("sales_non_numeric_values", q.SALES_NON_NUMERIC_VALUES_SQL),
    ("sales_payment_spellings", q.SALES_PAYMENT_SPELLINGS_SQL),
    ("sales_category_spellings", q.SALES_CATEGORY_SPELLINGS_SQL),
    ("sales_customer_attribute_changes", q.SALES_CUSTOMER_ATTRIBUTE_CHANGES_SQL),
    ("sales_late_purchases", q.SALES_LATE_PURCHASES_SQL),
    ("sales_shared_product_names", q.SALES_SHARED_PRODUCT_NAMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql,ordered", LAKE_QUERIES, ids=[c[0] for c in LAKE_QUERIES])
def test_lake_queries_match_sql(spark, request, tmp_path_factory, folder, name, sql, ordered):
    tables = request.getfixturevalue(folder)
    lake = str(tmp_path_factory.mktemp("lake"))
    assert_matches(getattr(m, name)(spark, tables, lake), tables, sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", AUDITS, ids=[c[0] for c in AUDITS])
def test_audits_match_sql(spark, request, folder, name, sql):
    tables = request.getfixturevalue(folder)
    assert_matches(getattr(m, name)(spark, tables), tables, sql)


def test_null_profile_counts_every_column(spark, odd):
    prof = {r.column_name: r for r in m.sales_null_profile(spark, odd).collect()}
    feed = spark.read.parquet(f"{odd}/sales_feed.parquet")
    assert set(prof) == set(feed.columns)
    total = feed.count()
    for name, r in prof.items():
        assert r.missing + r.present == total
        assert r.missing == feed.where(F.col(name).isNull()).count()


def test_bronze_rerun_and_refresh_are_stable(spark, sf001, tmp_path):
    lake = str(tmp_path)
    first = m.ingest_sales_bronze(spark, sf001, lake).collect()
    second = m.ingest_sales_bronze(spark, sf001, lake).collect()
    assert sorted(first) == sorted(second)
    ids = sorted(r.order_id for r in first)
    assert ids == list(range(1, len(ids) + 1))
    counts = {r.layer: r.rows for r in m.refresh_medallion(spark, sf001, lake).collect()}
    again = {r.layer: r.rows for r in m.refresh_medallion(spark, sf001, lake).collect()}
    assert counts == again and counts["bronze"] == len(first)
    audit = spark.read.parquet(f"{lake}/bronze/audit").collect()
    assert {r.check for r in audit} >= {"missing", "blank", "repeated", "non_numeric"}


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    got = {r.purchase_month: r for r in m.approx_distinct_customers_by_month(spark, sf001).collect()}
    feed = spark.read.parquet(f"{sf001}/sales_feed.parquet")
    from tabular_insights.functions.text import month_label, parse_mdy_date
    day = parse_mdy_date("purchase_date")
    exact = (feed.where(day.isNotNull()).groupBy(month_label(day).alias("m"))
             .agg(F.count_distinct("id").alias("d"), F.count(F.lit(1)).alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[r.m].customers - r.d) <= 0.05 * r.d
        assert got[r.m].rows == r.n


def test_silver_step_order_case(spark):
    """A hand-worked case where the order of the repairs decides which rows survive."""
    import datetime as dt

    # Made-up bronze rows; columns not listed hold a constant.
    rows = [
        (1, "c1", None, "p1", "Lamp", "Electrnics", "10", 2, dt.date(2024, 1, 30), "2", "Credit_Card", "20"),
        (2, "c1", "Ana", "p1", "Lamp", None, "abc", 3, dt.date(2024, 1, 31), " ", "COD", None),
        (3, "c2", "Bo", "p1", "Lamp", "electronics ", "20", 1, dt.date(2024, 2, 27), "5", "PayPal", "25"),
        (4, "c2", None, "p2", "Chips", "Food & Snacks", "4", 5, dt.date(2024, 2, 28), "1", " Debit ", "$21"),
        (5, "c2", "Bo", "p2", None, None, None, 1, dt.date(2024, 3, 1), "1", "cash", "4"),
        (6, "c3", "Cy", "p3", "Hat", "clothing", "8", 1, dt.date(2024, 3, 2), None, "cash", "8"),
        (7, "c3", None, "p2", "Chips", "snacks", "4", 1, dt.date(2024, 3, 3), "1", "cash", "4"),
        (8, "c1", "Ana", "p2", "Chips", "snacks", "4", 1, None, "1", "cash", "4"),
    ]
    bronze = spark.createDataFrame(rows, (
        "order_id long, cust_id string, first_name string, product_id string, product_name string, "
        "product_category string, product_price string, quantity_sold int, purchase_date date, "
        "delivery_period string, payment_method string, total_price string"))
    for c in ("last_name", "gender", "email", "shipping_address"):
        bronze = bronze.withColumn(c, F.lit("x"))
    silver = m.to_silver(bronze.select(*m.BRONZE_COLUMNS), chunk_rows=2).orderBy("order_id").collect()
    got = [(r.order_id, r.first_name, r.product_category, r.product_price, r.delivery_period, r.payment_method,
            r.total_price, r.delivery_date) for r in silver]
    assert got == [
        (1, "Ana", "electronics", 10.0, 2, "credit", 20.0, dt.date(2024, 2, 1)),
        (2, "Ana", "electronics", 15.0, 3, "cash", 45.0, dt.date(2024, 2, 3)),
        (3, "Bo", "electronics", 20.0, 5, "wallet", 25.0, dt.date(2024, 3, 3)),
        (4, "Bo", "snacks", 4.0, 1, "debit", 20.0, dt.date(2024, 2, 29)),
    ]
    frame = spark.createDataFrame(silver)
    assert {r.product_category: r.total_price for r in m.gold_sales_by_category_of(frame).collect()} == {
        "electronics": 90.0, "snacks": 20.0}
    assert [(r.product_name, r.quantity_sold) for r in m.gold_top_products_of(frame).collect()] == [
        ("Lamp", 6), ("Chips", 5)]
    assert [(r.customer_name, r.total_price) for r in m.gold_top_customers_of(frame).collect()] == [
        ("Ana x", 65.0), ("Bo x", 45.0)]
    assert [(r.purchase_month, r.total_price) for r in m.gold_monthly_sales_of(frame).collect()] == [
        ("2024-01", 65.0), ("2024-02", 45.0)]


def test_feeds_without_rows_or_dates(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/sales_feed.parquet")
    cases = {"empty": feed.limit(0), "undated": feed.limit(9).withColumn("purchase_date", F.lit(None).cast("string"))}
    for name, rows in cases.items():
        rows.write.parquet(f"{tmp_path}/{name}/sales_feed.parquet")
        assert m.ingest_sales_bronze(spark, f"{tmp_path}/{name}").count() == m.new_landing_rows(rows).count()
        months = m.stream_monthly_revenue(spark, f"{tmp_path}/{name}").collect()
        assert all(r.purchase_month is None for r in months)


def test_dropped_rows_and_silver_are_bronze(spark, odd, tmp_path):
    silver = {r.order_id for r in m.build_silver_sales(spark, odd, str(tmp_path)).select("order_id").collect()}
    dropped = [r.order_id for r in m.silver_dropped_rows(spark, odd, str(tmp_path)).collect()]
    assert len(dropped) == len(set(dropped)) and not silver & set(dropped)
    assert len(silver) + len(dropped) == spark.read.parquet(f"{tmp_path}/bronze/sales").count()


def test_customer_versions_across_chunks(spark):
    # Made-up feed: one customer whose address changes, comes back and is missing at times.
    places = ["a", "a", None, "b", "b", "a", None, "a", "c", "c", "c", None, "d"]
    rows = [("7", None if i == 4 else "m", place, "f", i) for i, place in enumerate(places)] + [("8", None, None, "f", 50), (None, "x", "y", "f", 51)]
    feed = spark.createDataFrame(rows * 2, "id string, email string, shipping_address string, landing_file string, line_no int").withColumn("landed_at", F.timestamp_seconds("line_no"))
    whole = sorted(m.customer_versions(feed).collect())
    for chunk_rows in (1, 2, 3, 5):
        assert sorted(m.customer_versions(feed, chunk_rows).collect()) == whole
    assert [(r.cust_id, r.version, r.shipping_address, r.lines) for r in whole] == [
        ("7", 1, "a", 3), ("7", 2, "b", 2), ("7", 3, "a", 3), ("7", 4, "c", 4), ("7", 5, "d", 1), ("8", 1, None, 1)]
    assert [r.valid_to is None for r in whole] == [False] * 4 + [True, True]


def test_repeated_lines_land_once_whatever_their_file(spark):
    files = [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 2), (None, 1), (None, 1), ("c", None), ("c", None)]
    rows = m.new_landing_rows(spark.createDataFrame(files, "landing_file string, line_no int"))
    assert sorted(map(str, map(tuple, rows.collect()))) == sorted(map(str, set(files)))
