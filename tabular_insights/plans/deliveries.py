"""Warehouse deliveries: headed CSV files loaded from their raw lines.

Each line is split and typed by column expressions, so one pass over the lines feeds every
staging table.  A line that is damaged or doesn't fit its table's types goes to a quarantine
table, with its file, line number and the reason, and the load carries on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.text import parse_ymd_date, strip, to_int, to_number
from tabular_insights.session import ensure_checkpoint_dir, lake_dir, table_path
from tabular_insights.sources.csv import split_fields
from tabular_insights.sources.tables import read_table, replace_table

LINES = "stg_csv_lines"

# Staging tables by the beginning of their files' names; columns stand in the files' order.
DELIVERED = {
    "Customers": ("stg_customers", {
        "customer_id": "string", "customer_name": "string", "segment": "string", "country": "string", "city": "string",
        "state": "string", "postal_code": "string", "region": "string", "age": "int"}),
    "Products": ("stg_products", {"product_id": "string", "category": "string", "sub_category": "string", "product_name": "string"}),
    "Dates": ("stg_dates", {"order_date": "date", "ship_date": "date", "year": "int", "quarter": "int", "month": "int", "day": "int"}),
    "Orders": ("stg_orders", {
        "order_id": "string", "customer_id": "string", "product_id": "string", "sales": "double", "quantity": "int", "discount": "double",
        "profit": "double", "order_date": "date", "ship_date": "date", "ship_mode": "string", "order_status": "string"}),
}

_PARSE = {"int": to_int, "double": to_number, "date": lambda text: parse_ymd_date(strip(text))}


def _field(number: int, kind: str) -> Column:
    text = F.get("fields", F.lit(number))
    return text if kind == "string" else _PARSE[kind](text)


def _fault(columns: dict[str, str]) -> Column:
    """Why a split line can't be loaded into these columns; null when it can."""
    first = next(iter(columns))
    faults = [F.when(F.col("fields").isNull(), "a quoted field has no proper end")]
    faults.append(F.when(F.size("fields") != len(columns), F.concat(F.lit(f"has not {len(columns)} fields but "), F.size("fields"))))
    for number, (column, kind) in enumerate(columns.items()):
        if kind != "string":
            misfit = (strip(F.get("fields", F.lit(number))) != "") & _field(number, kind).isNull()
            faults.append(F.when(misfit, f"{column} is no {kind}"))
    return F.coalesce(*faults, F.when(_field(0, columns[first]).isNull(), f"{first} is missing"))


def read_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the known files without their headers: ``table_name``, the line's ``fields``, and the ``reason`` if it is rejected."""
    file = F.substring_index("file_name", "/", -1)
    kind = F.coalesce(*[F.when(file.startswith(begins), begins) for begins in DELIVERED])
    split = lines.where((F.col("line_no") > 1) & kind.isNotNull()).select("line_id", "file_name", "line_no", "line", kind.alias("kind"), split_fields(F.col("line")).alias("fields"))
    table = F.coalesce(*[F.when(F.col("kind") == begins, name) for begins, (name, _) in DELIVERED.items()])
    # One branch per table: a null means that the line fits.
    reason = F.coalesce(*[F.when(F.col("kind") == begins, _fault(columns)) for begins, (_, columns) in DELIVERED.items()])
    return split.select("line_id", "file_name", "line_no", "line", table.alias("table_name"), "fields", reason.alias("reason"))


def delivered_rows(read: DataFrame, begins: str, *keep: str) -> DataFrame:
    """Typed rows of one staging table, with ``line_id`` and the columns to ``keep``; repeated lines each count."""
    table, columns = DELIVERED[begins]
    fits = read.where((F.col("table_name") == table) & F.col("reason").isNull())
    return fits.select("line_id", *keep, *[_field(number, kind).alias(column) for number, (column, kind) in enumerate(columns.items())])


def rejected_lines(read: DataFrame) -> DataFrame:
    """Lines that fit no staging row, as they were delivered."""
    return read.where("reason is not null").select("table_name", "file_name", "line_no", "reason", "line")


def load_csv_orders(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Typed order lines of all order files; rejected lines are written to the quarantine table."""
    lines = read_table(spark, tables_dir, LINES).where(F.substring_index("file_name", "/", -1).startswith("Orders"))
    read = read_deliveries(lines)
    replace_table(rejected_lines(read), table_path(lake_dir(spark, lake), "staging", "rejected_order_lines"))
    return delivered_rows(read, "Orders")


def load_warehouse_csv(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Load all delivered files into the four staging tables and report what each file gave.

    Writes the staging tables and the quarantine table.  Returns per file its table, the lines
    read (without the header), loaded and rejected, and the number of the first rejected line.
    """
    ensure_checkpoint_dir(spark)
    lake, lines = lake_dir(spark, lake), read_table(spark, tables_dir, LINES)
    read = read_deliveries(lines).checkpoint()
    for begins, (table, _) in DELIVERED.items():
        replace_table(delivered_rows(read, begins).drop("line_id"), table_path(lake, "staging", table))
    replace_table(rejected_lines(read), table_path(lake, "staging", "rejected_lines"))

    # Files that hold a header alone, or nothing that loads, are reported too.
    headers = read_deliveries(lines.where("line_no = 1").withColumn("line_no", F.lit(2))).select("file_name", "table_name", F.lit(0).alias("read"), F.lit(None).cast("string").alias("reason"), F.lit(None).cast("int").alias("line_no"))
    every = read.select("file_name", "table_name", F.lit(1).alias("read"), "reason", "line_no").union(headers)
    rejected = F.count("reason")
    return every.groupBy("file_name", "table_name").agg(
        F.sum("read").cast("long").alias("lines_read"), (F.sum("read") - rejected).cast("long").alias("lines_loaded"),
        rejected.alias("lines_rejected"), F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_rejected_line"))
