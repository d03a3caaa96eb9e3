import pytest

from tabular_insights.plans import deliveries as d
from tabular_insights.plans import updates as u
from tabular_insights.plans.warehouse import CUSTOMER_COLUMNS, build_customer_dimension
from tabular_insights.sources.tables import read_table

TABLES = ["customer_dim", "product_dim", "date_dim", "sales_fact"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customers_get_new_versions_and_keep_their_keys(spark, request, tmp_path, folder):
    tables = request.getfixturevalue(folder)
    old = {r.customer_key: tuple(r)[1:] for r in build_customer_dimension(spark, tables).collect()}
    latest = {}
    for r in d.delivered_rows(d.read_deliveries(read_table(spark, tables, d.LINES)), "Customers").orderBy("line_id").collect():
        latest[r.customer_id] = tuple(r[c] for c in CUSTOMER_COLUMNS)
    expected = dict(old)
    for row in sorted((r for r in latest.values() if r not in set(old.values())), key=lambda r: r[0].encode()):
        expected[len(expected) + 1] = row
    current = {}
    for key, row in sorted(expected.items()):
        if row[0] not in latest or row == latest[row[0]]:
            current.setdefault(row[0], key)

    first = u.update_customer_dimension(spark, tables, str(tmp_path)).collect()
    assert {r.customer_key: tuple(r)[1:-1] for r in first} == expected and len(first) == len(expected) > len(old)
    assert {r.customer_id: r.customer_key for r in first if r.current} == current
    assert sum(r.current for r in first) == len(current)
    assert sorted(u.update_customer_dimension(spark, tables, str(tmp_path)).collect()) == sorted(first)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_a_delivery_is_taken_in_once(spark, request, tmp_path, folder):
    tables, lake = request.getfixturevalue(folder), str(tmp_path)
    report = {r.table_name: r for r in u.update_star_schema(spark, tables, lake).collect()}
    assert list(report) == TABLES and all(r.rows_after == r.rows_before + r.rows_added for r in report.values())
    orders = d.delivered_rows(d.read_deliveries(read_table(spark, tables, d.LINES)), "Orders")
    assert report["sales_fact"].rows_added == orders.count() > 0
    written = {name: spark.read.parquet(f"{lake}/warehouse/{name}").toPandas() for name in TABLES}
    fact = written["sales_fact"]
    assert sorted(fact["order_key"]) == list(range(1, len(fact) + 1))
    for side in ("customer", "product"):
        dimension = written[f"{side}_dim"]
        assert set(fact[f"{side}_key"]) <= {-1, *dimension[f"{side}_key"]}
        assert not set(fact[f"unknown_{side}_id"].dropna()) & set(dimension[f"{side}_id"])
    again = u.update_star_schema(spark, tables, lake).collect()
    assert all((r.rows_added, r.rows_rekeyed) == (0, 0) for r in again)


def test_late_customers_give_their_older_sales_a_key(spark, tmp_path):
    # Made-up warehouse: one sale names a customer who is delivered only later.
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    customer = ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)
    write([("a", *["x"] * 7, "30")], customer, "stg_customers")
    write([("p", "c", "s", "n")], "product_id string, category string, sub_category string, product_name string", "stg_products")
    write([], "order_date string, ship_date string, year int, quarter int, month int, day int", "stg_dates")
    order = "order_id string, customer_id string, product_id string, sales double, quantity int, discount double, profit double, order_date date, ship_date date, ship_mode string, order_status string"
    write([("1", "late", "p", 1.0, 1, 0.0, 0.0, None, None, "", ""), ("2", None, "p", 1.0, 1, 0.0, 0.0, None, None, "", "")], order, "stg_orders")
    lines = [(1, "Customers_1.csv", 1, "header"), (2, "Customers_1.csv", 2, "late,x,x,x,x,x,x,x,40"), (3, "Orders_1.csv", 2, "3,a,new,2,1,0,0,2024-01-01,,,"), (4, "Orders_1.csv", 3, "3,a,new,2,1,0,0,2024-01-01,,,")]
    write(lines, "line_id long, file_name string, line_no int, line string", "stg_csv_lines")
    report = [tuple(r) for r in u.update_star_schema(spark, str(tmp_path), f"{tmp_path}/lake").collect()]
    assert report == [("customer_dim", 1, 1, 0, 2), ("product_dim", 1, 0, 0, 1), ("date_dim", 1, 1, 0, 2), ("sales_fact", 2, 2, 1, 4)]
    fact = spark.read.parquet(f"{tmp_path}/lake/warehouse/sales_fact").orderBy("order_id").collect()
    assert [(r.order_id, r.customer_key, r.product_key) for r in fact] == [("1", 2, 1), ("2", -1, 1), ("3", 1, -1), ("3", 1, -1)]
