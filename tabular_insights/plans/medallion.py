"""Sales medallion: raw landing rows -> bronze -> silver -> gold.

* Bronze appends every landing file once, numbers its rows with a running
  ``order_id`` (landing time, file, line order) and parses the purchase date;
  everything else stays raw text.
* Silver repairs bronze in a fixed order (the order changes the answer):
  numeric coercion, per-product-name mean imputation, dropping rows without a
  delivery period, total = price x quantity where missing, nearest-value fills
  of customer and product attributes in order-id order, dropping incomplete
  rows, the delivery date, and canonical payment and category spellings.
* Gold holds the business aggregates: sales per category and per payment
  method, top products and customers, monthly sales and delivery time per
  payment method.

The raw-feed audits (missing values, blank periods, repeated lines,
non-numeric values, spelling maps) run over the landing rows as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.coding import join_text
from tabular_insights.functions.text import (
    CATEGORY_SYNONYMS,
    PAYMENT_SYNONYMS,
    canonicalize,
    is_blank,
    is_decimal_numeral,
    month_label,
    parse_mdy_date,
    to_number,
)
from tabular_insights.operators.cleaning import fill_within_group, fill_within_groups, impute_group_mean, number_runs
from tabular_insights.operators.quality import (
    blank_rows,
    non_numeric_counts,
    null_profile,
    repeated_rows,
    spelling_map,
)
from tabular_insights.operators.sequence import assign_sequence
from tabular_insights.session import ensure_checkpoint_dir, lake_dir, table_path
from tabular_insights.sources.tables import read_table, replace_table

FEED = "sales_feed"

# The content of a sales line: every column the landing file carries for it.
CONTENT_COLUMNS = [
    "id", "first_name", "last_name", "gender", "email", "product_id", "product_name",
    "product_category", "product_price", "quantity_sold", "purchase_date",
    "delivery_period", "payment_method", "shipping_address", "total_price",
]

BRONZE_COLUMNS = [
    "order_id", "cust_id", "first_name", "last_name", "gender", "email", "product_id",
    "product_name", "product_category", "product_price", "quantity_sold", "purchase_date",
    "delivery_period", "payment_method", "shipping_address", "total_price",
]

SILVER_COLUMNS = BRONZE_COLUMNS + ["delivery_date"]

LANDING_ORDER = ["landed_at", "landing_file", "line_no"]


# --------------------------------------------------------------------------
# Bronze
# --------------------------------------------------------------------------

def new_landing_rows(
    batch: DataFrame, ingested_files: DataFrame | None = None, ingested_lines: DataFrame | None = None
) -> DataFrame:
    """Lines not ingested before, one row per (landing file, line).

    A file delivered twice under one name carries identical lines, so any copy
    of a (file, line) pair will do, and a line whose (file, line) pair an
    earlier batch ingested adds nothing.  A large landing file may reach the
    stream in several parts, so the check is per line; the small registry of
    ingested file names first narrows it to the files seen before.

    Lines are compared by file and number first, so that only files with
    repeated lines are dealt out whole.
    """
    lines = batch.groupBy("landing_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    repeated = lines.where("copies > 1 and landing_file is not null").select("landing_file").distinct()
    once = batch.where("landing_file is not null").join(repeated, "landing_file", "left_anti")
    several = batch.join(repeated, "landing_file", "left_semi").unionByName(batch.where("landing_file is null"))
    rows = once.unionByName(several.dropDuplicates(["landing_file", "line_no"])).select(*batch.columns)
    if ingested_files is not None and ingested_lines is not None:
        names = rows.select("landing_file").distinct()
        seen_files = ingested_files.select("landing_file").join(names, "landing_file", "left_semi").distinct()
        seen_lines = ingested_lines.select("landing_file", "line_no").join(seen_files, "landing_file", "left_semi")
        rows = rows.join(seen_lines, on=["landing_file", "line_no"], how="left_anti")
    return rows


def to_bronze(rows: DataFrame, first_id: int = 1) -> DataFrame:
    """Number landing rows from ``first_id`` and shape them as bronze.

    Keeps the landing file name and line as ``_landing_file`` and ``_line_no`` for lineage.
    """
    keyed = assign_sequence(rows, [F.col(c).asc_nulls_first() for c in LANDING_ORDER], "order_id", first_id)
    return bronze_columns(keyed)


def bronze_columns(numbered: DataFrame) -> DataFrame:
    """Numbered landing rows in the layout of bronze."""
    return numbered.select(
        "order_id",
        F.col("id").alias("cust_id"),
        "first_name", "last_name", "gender", "email", "product_id", "product_name",
        "product_category", "product_price", "quantity_sold",
        parse_mdy_date("purchase_date").alias("purchase_date"),
        "delivery_period", "payment_method", "shipping_address", "total_price",
        F.col("landing_file").alias("_landing_file"),
        F.col("line_no").alias("_line_no"),
    )


def bronze_audit(bronze: DataFrame) -> DataFrame:
    """What the bronze step reports for a batch: (check, column_name, count) rows."""
    missing = null_profile(bronze.select(*BRONZE_COLUMNS)).where("missing > 0").select(
        F.lit("missing").alias("check"), "column_name", F.col("missing").alias("count"))
    blank = bronze.agg(F.count_if(is_blank("delivery_period")).alias("count")).select(
        F.lit("blank").alias("check"), F.lit("delivery_period").alias("column_name"), F.col("count").cast("long"))
    repeated = (
        bronze.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("repeated").alias("check"), F.lit("order_id").alias("column_name"), F.col("count").cast("long"))
    )
    prices = non_numeric_counts(bronze, ["product_price", "total_price"]).select(
        F.lit("non_numeric").alias("check"), "column_name", F.col("failing").alias("count"))
    return missing.unionByName(blank).unionByName(repeated).unionByName(prices)


def bronze_file_audit(bronze: DataFrame) -> DataFrame:
    """The audit of each landing file: rows that fail each check, zeros included."""
    checks = [("missing", c, F.col(c).isNull()) for c in BRONZE_COLUMNS]
    checks += [("blank", "delivery_period", is_blank("delivery_period"))]
    checks += [("non_numeric", c, ~is_decimal_numeral(c)) for c in ("product_price", "total_price")]
    counts = bronze.groupBy("_landing_file").agg(
        F.count(F.lit(1)).alias("batch_rows"), *[F.count_if(failing).alias(f"n{i}") for i, (_, _, failing) in enumerate(checks)])
    ids = bronze.groupBy("_landing_file", "order_id").agg(F.count(F.lit(1)).alias("copies"))
    repeated = ids.groupBy("_landing_file").agg(F.sum(F.when(F.col("copies") > 1, F.col("copies")).otherwise(0)).alias("repeated"))
    found = [F.struct(F.lit(check).alias("check"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failing")) for i, (check, c, _) in enumerate(checks)]
    found.append(F.struct(F.lit("repeated").alias("check"), F.lit("order_id").alias("column_name"), F.col("repeated").alias("failing")))
    return counts.join(repeated, "_landing_file").select(F.col("_landing_file").alias("landing_file"), "batch_rows", F.inline(F.array(*found))).select(
        "landing_file", "check", "column_name", "batch_rows", "failing")


def bronze_frame(feed: DataFrame) -> DataFrame:
    """Bronze rows of a whole feed in one batch (no earlier state)."""
    return to_bronze(new_landing_rows(feed, None)).select(*BRONZE_COLUMNS)


# --------------------------------------------------------------------------
# Silver
# --------------------------------------------------------------------------

def judge_sales(bronze: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """The ordered repairs over all bronze rows, with what bars a row from silver.

    ``reason`` is null for the rows that stay, else ``no_delivery_period`` or ``incomplete``;
    ``missing_columns`` names the columns that were null when the row was dropped.  Dropped rows
    lend no values to the repairs after their drop.
    """
    df = bronze.select(
        *[
            to_number(c).alias(c) if c in ("product_price", "total_price", "delivery_period") else F.col(c)
            for c in BRONZE_COLUMNS
        ]
    )
    df = impute_group_mean(df, ["product_price", "delivery_period"], "product_name")
    df = df.withColumn("known_period", F.col("delivery_period").isNotNull()).withColumn(
        "delivery_period", F.col("delivery_period").try_cast("int")).withColumn(
        "total_price", F.coalesce(F.col("total_price"), F.col("product_price") * F.col("quantity_sold")))
    # The fills read these rows several times: store them once.
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    unknown = df.where("not known_period").select(*BRONZE_COLUMNS, F.array(F.lit("delivery_period")).alias("missing_columns"), F.lit("no_delivery_period").alias("reason"))
    df = df.where("known_period").drop("known_period")
    df = fill_within_groups(
        df, {"cust_id": ["first_name", "last_name", "gender", "email"], "product_id": ["product_name", "product_category"]}, "order_id", chunk_rows)
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), c) for c in BRONZE_COLUMNS if c != "order_id"]))
    judged = df.withColumn("missing_columns", missing).withColumn("reason", F.when(F.size("missing_columns") > 0, "incomplete"))
    return judged.unionByName(unknown)


def to_silver(bronze: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """The ordered silver repairs over bronze rows."""
    return judge_sales(bronze, chunk_rows).where("reason is null").select(
        "order_id", "cust_id", "first_name", "last_name", "gender", "email", "product_id",
        "product_name",
        canonicalize("product_category", CATEGORY_SYNONYMS).alias("product_category"),
        "product_price", "quantity_sold", "purchase_date", "delivery_period",
        canonicalize("payment_method", PAYMENT_SYNONYMS).alias("payment_method"),
        "shipping_address", "total_price",
        F.date_add("purchase_date", F.col("delivery_period")).alias("delivery_date"),
    )


# --------------------------------------------------------------------------
# Gold
# --------------------------------------------------------------------------

def gold_sales_by_category_of(silver: DataFrame) -> DataFrame:
    return silver.groupBy("product_category").agg(F.sum("total_price").alias("total_price"))


def gold_top_products_of(silver: DataFrame, k: int = 5) -> DataFrame:
    return (
        silver.groupBy("product_id", "product_name")
        .agg(F.sum("quantity_sold").cast("long").alias("quantity_sold"))
        .orderBy(F.desc_nulls_last("quantity_sold"), "product_id", "product_name")
        .limit(k)
    )


def gold_sales_by_payment_of(silver: DataFrame) -> DataFrame:
    return silver.groupBy("payment_method").agg(F.sum("total_price").alias("total_price"))


def gold_top_customers_of(silver: DataFrame, k: int = 5) -> DataFrame:
    top = (
        silver.groupBy("cust_id", "first_name", "last_name")
        .agg(F.sum("total_price").alias("total_price"))
        .orderBy(F.desc_nulls_last("total_price"), "cust_id", "first_name", "last_name")
        .limit(k)
    )
    return top.select(join_text(["first_name", "last_name"]).alias("customer_name"), "total_price")


def gold_monthly_sales_of(silver: DataFrame) -> DataFrame:
    return (
        silver.groupBy(month_label("purchase_date").alias("purchase_month"))
        .agg(F.sum("total_price").alias("total_price"))
        .orderBy("purchase_month")
    )


def gold_delivery_by_payment_of(silver: DataFrame) -> DataFrame:
    return silver.groupBy("payment_method").agg(
        F.avg("delivery_period").alias("avg_delivery_period"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


GOLD_TABLES = {
    "gold_sales_by_category": gold_sales_by_category_of,
    "gold_top_products": gold_top_products_of,
    "gold_sales_by_payment": gold_sales_by_payment_of,
    "gold_top_customers": gold_top_customers_of,
    "gold_monthly_sales": gold_monthly_sales_of,
}


# --------------------------------------------------------------------------
# Jobs over a tables folder
# --------------------------------------------------------------------------

def ingest_sales_bronze(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Append new landing files to the bronze table and return all of bronze."""
    from tabular_insights.streaming.sales import ingest_bronze

    return ingest_bronze(spark, tables_dir, lake_dir(spark, lake)).select(*BRONZE_COLUMNS)


def bronze_audit_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, blank periods, repeated ids and non-numeric prices of every landing file."""
    return bronze_file_audit(to_bronze(new_landing_rows(read_table(spark, tables_dir, FEED))))


def _bronze(spark: SparkSession, tables_dir: str, lake: str | None) -> DataFrame:
    """A lake's bronze table, or bronze straight from the feed where no lake is kept."""
    if lake is None:
        return bronze_frame(read_table(spark, tables_dir, FEED))
    return ingest_sales_bronze(spark, tables_dir, lake)


def _silver(spark: SparkSession, tables_dir: str, lake: str | None) -> DataFrame:
    return to_silver(_bronze(spark, tables_dir, lake))


def build_silver_sales(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Rebuild the silver table from all of bronze and return it."""
    path = table_path(lake_dir(spark, lake), "silver", "sales")
    return replace_table(_silver(spark, tables_dir, lake), path)


def silver_dropped_rows(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Every bronze row that silver drops: why, what it lacked, and what it was worth."""
    return judge_sales(_bronze(spark, tables_dir, lake)).where("reason is not null").select(
        "order_id", "reason", "missing_columns", "cust_id", "product_id", F.col("total_price").alias("lost_total"))


def _gold(name: str, spark: SparkSession, tables_dir: str, lake: str | None, build=None) -> DataFrame:
    build = build or GOLD_TABLES[name]
    path = table_path(lake_dir(spark, lake), "gold", name)
    return replace_table(build(_silver(spark, tables_dir, lake)), path)


def gold_sales_by_category(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Total sales value per cleaned product category."""
    return _gold("gold_sales_by_category", spark, tables_dir, lake)


def gold_top_products(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """The five products with the most units sold."""
    return _gold("gold_top_products", spark, tables_dir, lake).orderBy(
        F.desc_nulls_last("quantity_sold"), "product_id", "product_name")


def gold_sales_by_payment(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Total sales value per canonical payment method."""
    return _gold("gold_sales_by_payment", spark, tables_dir, lake)


def gold_top_customers(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """The five customers who spent the most, by full name."""
    return _gold("gold_top_customers", spark, tables_dir, lake).orderBy(F.desc_nulls_last("total_price"))


def gold_monthly_sales(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Total sales value per calendar month of purchase."""
    return _gold("gold_monthly_sales", spark, tables_dir, lake).orderBy("purchase_month")


def gold_delivery_by_payment(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Mean delivery period and row count per payment method."""
    return _gold("gold_delivery_by_payment", spark, tables_dir, lake, gold_delivery_by_payment_of)


def refresh_medallion(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Ingest new landing files, rebuild silver and the five gold tables.

    Layers run in order and a failure stops the refresh, leaving later layers
    as they were.  Returns each layer's row count after the run.
    """
    from tabular_insights.streaming.sales import ingest_bronze

    lake = lake_dir(spark, lake)
    bronze = ingest_bronze(spark, tables_dir, lake).select(*BRONZE_COLUMNS)
    silver = replace_table(to_silver(bronze), table_path(lake, "silver", "sales"))
    layers = {"bronze": bronze, "silver": silver}
    for name, build in GOLD_TABLES.items():
        layers[name] = replace_table(build(silver), table_path(lake, "gold", name))
    counts = None
    for name, df in layers.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("layer"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def silver_preview(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """The five silver rows with the smallest order ids."""
    return _silver(spark, tables_dir, lake).orderBy("order_id").limit(5)


# --------------------------------------------------------------------------
# Raw-feed audits
# --------------------------------------------------------------------------

def sales_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, missing and present counts for every raw feed column."""
    return null_profile(read_table(spark, tables_dir, FEED))


def sales_blank_delivery_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose delivery period is null, empty or one space."""
    return blank_rows(read_table(spark, tables_dir, FEED), "delivery_period").select(
        "landing_file", "line_no", F.col("id").alias("cust_id"), "purchase_date", "delivery_period")


def sales_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line whose full content occurs on two or more rows."""
    feed = read_table(spark, tables_dir, FEED)
    return repeated_rows(feed.select("landing_file", "line_no", *CONTENT_COLUMNS), CONTENT_COLUMNS).select(
        "landing_file", "line_no", "id", "product_id", "purchase_date", "copies")


def sales_non_numeric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of price, total and delivery period that are not plain numbers."""
    return non_numeric_counts(read_table(spark, tables_dir, FEED), ["product_price", "total_price", "delivery_period"])


def sales_payment_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw payment spelling with its canonical value and row count."""
    return spelling_map(read_table(spark, tables_dir, FEED), "payment_method",
                        canonicalize("raw_value", PAYMENT_SYNONYMS))


def sales_category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw category spelling with its canonical value and row count."""
    return spelling_map(read_table(spark, tables_dir, FEED), "product_category",
                        canonicalize("raw_value", CATEGORY_SYNONYMS))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per purchase month: estimated distinct customers (HyperLogLog++) and exact rows."""
    feed = read_table(spark, tables_dir, FEED)
    day = parse_mdy_date("purchase_date")
    return (
        feed.where(day.isNotNull())
        .groupBy(month_label(day).alias("purchase_month"))
        .agg(
            F.approx_count_distinct("id", rsd).cast("double").alias("customers"),
            F.count(F.lit(1)).cast("long").alias("rows"),
        )
    )


def monthly_revenue_of(rows: DataFrame) -> DataFrame:
    """Rows and numeric revenue per valid purchase month (partial sums that add up)."""
    day = parse_mdy_date("purchase_date")
    total: Column = to_number("total_price")
    return (
        rows.where(day.isNotNull())
        .groupBy(month_label(day).alias("purchase_month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.sum(total).alias("revenue_sum"),
            F.count(total).cast("long").alias("revenue_values"),
        )
    )


def stream_monthly_revenue(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Running revenue per purchase month over the landing files, updated incrementally."""
    from tabular_insights.streaming.sales import monthly_revenue_stream

    return monthly_revenue_stream(spark, tables_dir, lake_dir(spark, lake))


# --------------------------------------------------------------------------
# Customer history
# --------------------------------------------------------------------------

def customer_versions(feed: DataFrame, chunk_rows: int = 1 << 20) -> DataFrame:
    """Dated versions of each customer's email and shipping address, from the lines in landing order.

    Missing values are filled from the customer's nearest earlier line, else the nearest later
    one.  A version lasts as long as both stay the same.
    """
    lines = new_landing_rows(feed.where(F.col("id").isNotNull())).select(F.col("id").alias("cust_id"), "email", "shipping_address", *LANDING_ORDER)
    numbered = assign_sequence(lines, [F.col(c).asc_nulls_first() for c in LANDING_ORDER], "at").drop("landing_file", "line_no")
    details = ["email", "shipping_address"]
    known = fill_within_group(numbered, details, "cust_id", "at", chunk_rows)
    versions = number_runs(known, details, "cust_id", "at", "version", chunk_rows).groupBy("cust_id", "version").agg(
        F.min_by(F.struct(*details, "landed_at"), "at").alias("first"), F.count(F.lit(1)).alias("lines"))
    # The next version is found by its number, so a customer with many of them needs no window.
    following = versions.select("cust_id", (F.col("version") - 1).alias("version"), F.col("first.landed_at").alias("valid_to"))
    return versions.join(following, ["cust_id", "version"], "left").select(
        "cust_id", "version", "first.email", "first.shipping_address", F.col("first.landed_at").alias("valid_from"), "valid_to", "lines")


def build_customer_history(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Replace the customer history table and return it."""
    path = table_path(lake_dir(spark, lake), "silver", "customer_history")
    return replace_table(customer_versions(read_table(spark, tables_dir, FEED)), path)


# --------------------------------------------------------------------------
# Further feed audits
# --------------------------------------------------------------------------

def sales_customer_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose email or shipping address differs between their raw rows.

    Silver fills missing names and emails from a customer's nearest row, so a
    customer with several emails or addresses gets whichever is nearest; this
    lists the customers where that choice matters.
    """
    feed = read_table(spark, tables_dir, FEED)
    per_customer = feed.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("cust_id")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("email").cast("long").alias("emails"),
        F.count_distinct("shipping_address").cast("long").alias("addresses"),
    )
    return per_customer.where((F.col("emails") > 1) | (F.col("addresses") > 1))


def sales_late_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per landing month and whole months of delay between purchase and landing.

    A late purchase must be counted in its own month even when it lands much
    later; this shows how far back each month's landing files reach.
    """
    feed = read_table(spark, tables_dir, FEED)
    day = parse_mdy_date("purchase_date")
    landed = F.to_date("landed_at")
    delay = (F.year(landed) * 12 + F.month(landed)) - (F.year(day) * 12 + F.month(day))
    return (
        feed.where(day.isNotNull())
        .groupBy(month_label(landed).alias("landing_month"), delay.cast("int").alias("months_late"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def sales_shared_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names carried by more than one product id in the raw feed.

    Gold ranks products by (id, name), so ids sharing a name stay separate;
    silver's mean imputation groups by name, so they share price means.
    """
    feed = read_table(spark, tables_dir, FEED)
    return (
        feed.where(F.col("product_name").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_name")
        .agg(F.count_distinct("product_id").cast("long").alias("product_ids"),
             F.count(F.lit(1)).cast("long").alias("rows"))
        .where(F.col("product_ids") > 1)
    )
