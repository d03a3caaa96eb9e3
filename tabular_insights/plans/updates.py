"""Bringing an existing warehouse up to date with newly delivered files.

Surrogate keys that reports and facts already use stay valid.  A changed customer or product
gets a new row with a new key, and ``current`` marks the row that holds today.  Taking in the
same files again changes nothing: dimension rows are compared whole, and every fact row that
came from a delivery names its file.  A table changes as a whole or not at all, so an
interrupted update can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.operators.sequence import assign_sequence, max_or
from tabular_insights.plans.deliveries import LINES, delivered_rows, read_deliveries, rejected_lines
from tabular_insights.plans.warehouse import FACT_COLUMNS, build_customer_dimension, date_dimension, write_star
from tabular_insights.session import ensure_checkpoint_dir, lake_dir, table_path
from tabular_insights.sources.tables import read_layer, read_table, replace_table


def take_in(dimension: DataFrame, delivered: DataFrame, natural_key: str, key: str) -> DataFrame:
    """The dimension with its old rows as they were, new versions of delivered members, and ``current``.

    Of several delivered rows with one natural key the one with the highest ``line_id`` counts.
    New keys continue from the highest one, in the order of the natural keys.  Where nothing is
    delivered, the current row stays current; a dimension without ``current`` starts with the
    lowest key of each member.
    """
    columns = [c for c in dimension.columns if c not in (key, "current")]
    latest = delivered.groupBy(natural_key).agg(F.max_by(F.struct(*columns), "line_id").alias("latest"))
    if "current" not in dimension.columns:
        lowest = dimension.groupBy(natural_key).agg(F.min(key).alias(key)).select(key, F.lit(True).alias("current"))
        dimension = dimension.join(lowest, key, "left").withColumn("current", F.coalesce("current", F.lit(False)))
    same = F.struct(*columns).eqNullSafe(F.col("latest"))
    old = dimension.join(latest, natural_key, "left").withColumn("same", F.col("latest").isNotNull() & same)
    kept = old.select(key, *columns, F.when(F.col("latest").isNotNull(), F.col("same")).otherwise(F.col("current")).alias("current"))
    added = latest.join(old.where("same").select(natural_key), natural_key, "left_anti").select("latest.*")
    numbered = assign_sequence(added, [F.col(natural_key).asc()], key, max_or(dimension, key) + 1)
    return kept.unionByName(numbered.withColumn("current", F.lit(True)))


def update_customer_dimension(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Take the delivered customer files into the customer dimension table and return it.

    The dimension is built first where the lake has none.
    """
    lake = lake_dir(spark, lake)
    path = table_path(lake, "warehouse", "customer_dim")
    existing = read_layer(spark, path)
    if existing is None:
        existing = build_customer_dimension(spark, tables_dir, lake)
    delivered = delivered_rows(read_deliveries(read_table(spark, tables_dir, LINES)), "Customers")
    return replace_table(take_in(existing, delivered, "customer_id", "customer_key"), path)


def new_dates(date_dim: DataFrame, orders: DataFrame) -> DataFrame:
    """Date dimension rows for the (order date, ship date) pairs that the dimension lacks."""
    known = date_dim.select(F.col("order_date").alias("known_order"), F.col("ship_date").alias("known_ship"))
    pairs = orders.select("order_date", "ship_date").distinct()
    lacking = pairs.join(known, F.col("order_date").eqNullSafe(F.col("known_order")) & F.col("ship_date").eqNullSafe(F.col("known_ship")), "left_anti")
    return date_dimension(lacking).withColumn("date_key", F.col("date_key") + max_or(date_dim, "date_key")).select(*date_dim.columns)


def _current(dimension: DataFrame, side: str) -> DataFrame:
    """The key that holds today for each known id."""
    return dimension.where(F.col("current") & F.col(f"{side}_id").isNotNull()).select(F.col(f"{side}_id").alias(f"unknown_{side}_id"), F.col(f"{side}_key").alias(f"found_{side}_key"))


def key_lines(lines: DataFrame, customer_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Give fact rows with a key of -1 the current key of the id they name, where it is known by now.

    ``rekeyed`` tells which rows lost a key of -1.  Rows without an unknown id are not looked up.
    """
    for side, dimension in (("customer", customer_dim), ("product", product_dim)):
        unknown, key, found = f"unknown_{side}_id", f"{side}_key", f"found_{side}_key"
        joined = lines.join(_current(dimension, side), unknown, "left")
        lines = joined.withColumns({
            key: F.coalesce(found, key), "rekeyed": F.col("rekeyed") | F.col(found).isNotNull(), unknown: F.when(F.col(found).isNull(), F.col(unknown)),
        }).drop(found)
    return lines


def update_star_schema(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Take all delivered files into the star schema, keeping every key, and report what changed.

    The schema is built first where the lake has none.  Customers and products get new versions,
    dates that are new are added, and the order lines of files not loaded before are appended to
    the fact.  Older fact rows whose customer or product was unknown get their keys as soon as it
    is delivered.  Rejected lines go to the quarantine table.  Returns per table its rows before
    and after, the rows added, and the rows that lost a key of -1.
    """
    ensure_checkpoint_dir(spark)
    lake = lake_dir(spark, lake)
    paths = {name: table_path(lake, "warehouse", name) for name in ("customer_dim", "product_dim", "date_dim", "sales_fact")}
    if read_layer(spark, paths["sales_fact"]) is None:
        write_star(spark, tables_dir, lake, register=False)
    tables = {name: read_layer(spark, path) for name, path in paths.items()}
    before = {name: table.count() for name, table in tables.items()}
    fact = tables["sales_fact"]
    if "file_name" not in fact.columns:
        fact = fact.withColumn("file_name", F.lit(None).cast("string"))

    read = read_deliveries(read_table(spark, tables_dir, LINES)).checkpoint()
    replace_table(rejected_lines(read), table_path(lake, "staging", "rejected_lines"))
    orders = delivered_rows(read, "Orders", "file_name")
    orders = orders.join(fact.where("file_name is not null").select("file_name").distinct(), "file_name", "left_anti")

    # The fact comes last: until it names a file, a rerun takes the file's orders in.
    customers = replace_table(take_in(tables["customer_dim"], delivered_rows(read, "Customers"), "customer_id", "customer_key"), paths["customer_dim"])
    products = replace_table(take_in(tables["product_dim"], delivered_rows(read, "Products"), "product_id", "product_key"), paths["product_dim"])
    dates = replace_table(tables["date_dim"].unionByName(new_dates(tables["date_dim"], orders).checkpoint()), paths["date_dim"])

    unkeyed = {f"{side}_key": F.lit(-1).cast("long") for side in ("customer", "product")}
    named = {f"unknown_{side}_id": F.col(f"{side}_id") for side in ("customer", "product")}
    lines = orders.withColumns({**unkeyed, **named}).select(*FACT_COLUMNS, *named, "file_name")
    appended = assign_sequence(lines, None, "order_key", max_or(fact, "order_key") + 1)
    rows = fact.withColumn("old", F.lit(True)).unionByName(appended.withColumn("old", F.lit(False))).withColumn("rekeyed", F.lit(False))
    keyed = key_lines(rows, customers, products).checkpoint()
    rekeyed = keyed.where("old and rekeyed").count()
    facts = replace_table(keyed.select("order_key", *FACT_COLUMNS, *named, "file_name"), paths["sales_fact"])

    after = {"customer_dim": customers, "product_dim": products, "date_dim": dates, "sales_fact": facts}
    report = []
    for name, table in after.items():
        rows_after = table.count()
        report.append((name, before[name], rows_after - before[name], rekeyed if name == "sales_fact" else 0, rows_after))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_added bigint, rows_rekeyed bigint, rows_after bigint")
