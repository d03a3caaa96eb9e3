import pytest
from pyspark.sql import functions as F
from tabular_insights.plans import warehouse as w
from tabular_insights.plans import warehouse_sql as q

from oracle import assert_matches

CASES = [
    ("staging_load_summary", q.STAGING_LOAD_SUMMARY_SQL, False),
    ("build_customer_dimension", q.CUSTOMER_DIMENSION_SQL, False),
    ("build_product_dimension", q.PRODUCT_DIMENSION_SQL, False),
    ("build_date_dimension", q.DATE_DIMENSION_SQL, False),
    ("warehouse_key_audit", q.WAREHOUSE_KEY_AUDIT_SQL, False),
    ("build_wide_sales", q.WIDE_SALES_SQL, False),
    ("products_bought_together", q.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("revenue_by_category", q.REVENUE_BY_CATEGORY_SQL, True),
    ("top_spenders", q.TOP_SPENDERS_SQL, True),
    ("quarterly_revenue", q.QUARTERLY_REVENUE_SQL, True),
    ("segment_performance", q.SEGMENT_PERFORMANCE_SQL, True),
    ("profitable_products", q.PROFITABLE_PRODUCTS_SQL, True),
    ("sales_by_region", q.SALES_BY_REGION_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_matches(getattr(w, name)(spark, tables), tables, sql, ordered=ordered)


def test_staging_loads_match_sql(spark, sf001):
    assert_matches(w.load_staging_customers(spark, sf001), sf001, q.LOADED_CUSTOMERS_SQL)
    assert_matches(w.load_staging_dates(spark, sf001), sf001, q.LOADED_DATES_SQL)


def test_fact_keeps_fan_out_and_unknown_members(spark):
    # Made-up staging rows: customer A has two conflicting rows, B none.
    customers = spark.createDataFrame(
        [("A", "Ann", "East", "30"), ("A", "Ann", "West", "30"), ("A", "Ann", "East", "30"), ("C", "Cy", "South", "x")],
        "customer_id string, customer_name string, region string, age string",
    )
    for c in ["segment", "country", "city", "state", "postal_code"]:
        customers = customers.withColumn(c, F.lit(None).cast("string"))
    loaded, rejected = w.stage_customers(customers)
    assert rejected.count() == 1
    cdim = w.customer_dimension(loaded)
    assert [r.customer_key for r in cdim.orderBy("customer_key").collect()] == [1, 2]
    pdim = w.product_dimension(spark.createDataFrame(
        [("P", "Tech", "Phones", "Phone")], "product_id string, category string, sub_category string, product_name string"))
    orders = spark.createDataFrame(
        [("o1", "A", "P", 10.0), ("o2", "B", "P", 5.0), ("o3", None, "Q", 1.0)],
        "order_id string, customer_id string, product_id string, sales double",
    )
    for c, t in [("quantity", "int"), ("discount", "double"), ("profit", "double"), ("order_status", "string"), ("order_date", "date")]:
        orders = orders.withColumn(c, F.lit(None).cast(t))
    fact = w.sales_fact(orders, cdim, pdim)
    rows = fact.collect()
    assert sorted(r.order_key for r in rows) == [1, 2, 3, 4]
    assert sorted((r.order_id, r.customer_key, r.product_key) for r in rows) == [
        ("o1", 1, 1), ("o1", 2, 1), ("o2", -1, 1), ("o3", -1, -1)]


def test_star_rerun_replaces(spark, sf001, tmp_path):
    first = {r.table_name: r.rows for r in w.build_star_schema(spark, sf001, str(tmp_path)).collect()}
    second = {r.table_name: r.rows for r in w.build_star_schema(spark, sf001, str(tmp_path)).collect()}
    assert first == second
    assert set(first) == {"customer_dim", "product_dim", "date_dim", "sales_fact", "rejected_rows"}
    reports = {r.report_name: r.rows for r in w.warehouse_reports(spark, sf001, str(tmp_path)).collect()}
    assert reports["top_spenders"] == 8 and reports["profitable_products"] == 15


def test_star_tables_are_registered(spark, sf001, tmp_path):
    w.warehouse_reports(spark, sf001, str(tmp_path))
    assert spark.table("warehouse.sales_fact").count() == spark.read.parquet(f"{tmp_path}/warehouse/sales_fact").count()
    assert spark.table("reports.top_spenders").count() == 8
    assert spark.table("staging.rejected_rows").count() >= 0


def test_key_audit_compares_dates_as_days(spark):
    # Made-up staging rows: days written in two ways, one day with two ship dates, one bad date.
    dates = spark.createDataFrame(
        [("2020-01-01", "2020-01-03"), ("2020-01-01 00:00:00", "2020-01-03 00:00:00"),
         ("2020-01-02", "2020-01-04"), ("2020-01-02", "2020-01-05"), ("2020-02-30", None), (None, None)],
        "order_date string, ship_date string",
    ).select("*", F.lit(2020).alias("year"), F.lit(1).alias("quarter"), F.lit(1).alias("month"), F.lit(1).alias("day"))
    empty = {
        "stg_customers": spark.createDataFrame([("A", "x")], "customer_id string, customer_name string"),
        "stg_products": spark.createDataFrame([("P", "x")], "product_id string, product_name string"),
        "stg_orders": spark.createDataFrame([("o", "A", "Q")], "order_id string, customer_id string, product_id string"),
    }
    audit = {(r.table_name, r.column_name, r.check): r.violations
             for r in w.key_audit({**empty, "stg_dates": dates}).collect()}
    assert audit[("stg_dates", "order_date", "null")] == 1
    assert audit[("stg_dates", "order_date", "repeated")] == 2
    assert audit[("stg_dates", "order_date", "conflicting")] == 1
    assert audit[("stg_orders", "product_id", "orphan")] == 1
    assert audit[("stg_orders", "customer_id", "orphan")] == 0
    assert len(audit) == 16


def test_wide_sales_can_refuse_conflicting_ids(spark, sf001, tmp_path):
    with pytest.raises(ValueError, match="customer_id has conflicting rows for [A-Z]{2}-"):
        w.build_wide_sales(spark, sf001, str(tmp_path), on_conflict="error")
    assert not (tmp_path / "warehouse").exists()
    one = spark.createDataFrame([("P", 1, "x"), (None, 2, "y"), (None, 3, "z")], "product_id string, product_key long, name string")
    assert w.members(one, "product_id", "product_key", on_conflict="error").count() == 1
