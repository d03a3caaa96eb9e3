"""Star-schema warehouse: staging loads, dimensions, fact and reports.

Four staging tables (customers, products, dates, order lines) are loaded with
typed parsing; rows that fail parsing are written to a quarantine table with
their reason instead of failing the load.  Customer and product dimensions
are the distinct staged rows with consecutive surrogate keys (a natural key
with conflicting rows keeps every variant, as the warehouse SQL does), the
date dimension holds the distinct (order date, ship date) pairs, and the
fact keys each order line to every matching dimension row (-1 when none).

Reports read one grouping-sets aggregation of the fact (per customer key,
per product key, per year and quarter), so the large side is scanned once and
reduced map-side before any shuffle, and each dimension join sees one row per
surrogate key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.text import INTEGER_NUMERAL, parse_ymd_date, strip
from tabular_insights.operators.baskets import pair_counts
from tabular_insights.operators.quality import foreign_key_checks, primary_key_checks
from tabular_insights.operators.sequence import assign_sequence
from tabular_insights.session import lake_dir, table_path
from tabular_insights.sources.tables import read_table, register_table, replace_table

CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "segment", "country", "city",
    "state", "postal_code", "region", "age",
]
PRODUCT_COLUMNS = ["product_id", "category", "sub_category", "product_name"]


def _asc(cols) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


# --------------------------------------------------------------------------
# Staging loads
# --------------------------------------------------------------------------

def _reject_rows(df: DataFrame, table: str, reason: Column) -> DataFrame:
    """Quarantine layout shared by every staging load: the row as JSON text."""
    return df.where(reason.isNotNull()).select(
        F.lit(table).alias("table_name"),
        reason.alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
    )


def customer_reject_reason() -> Column:
    """Why a staged customer row cannot load (null when it loads): age must be
    null, blank, or an integer numeral inside the int range."""
    age_text = strip("age")
    ok = age_text.rlike(INTEGER_NUMERAL) & age_text.try_cast("int").isNotNull()
    return F.when(
        F.col("age").isNotNull() & (age_text != "") & ~F.coalesce(ok, F.lit(False)),
        F.lit("age is not an integer"),
    )


def date_reject_reason() -> Column:
    """Why a staged date row cannot load (null when it loads): the order date
    must name a real day, and the ship date too unless it is null or blank."""
    ship_blank = F.col("ship_date").isNull() | (strip("ship_date") == "")
    return (
        F.when(parse_ymd_date("order_date").isNull(), F.lit("order_date is not a valid date"))
        .when(~ship_blank & parse_ymd_date("ship_date").isNull(), F.lit("ship_date is not a valid date"))
    )


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected staging rows, whole and with the columns at fault, ready to be repaired."""
    bad_ship_date = (strip("ship_date") != "") & parse_ymd_date("ship_date").isNull()
    faults = {
        "stg_customers": {"age": customer_reject_reason().isNotNull()},
        "stg_dates": {"order_date": parse_ymd_date("order_date").isNull(), "ship_date": F.coalesce(bad_ship_date, F.lit(False))},
    }
    parts = []
    for table, bad in faults.items():
        rows = read_table(spark, tables_dir, table)
        columns = F.array_compact(F.array(*[F.when(fault, F.lit(c)) for c, fault in bad.items()]))
        parts.append(rows.select(
            F.lit(table).alias("table_name"), columns.alias("bad_columns"), F.array(*[F.col(c).cast("string") for c in rows.columns]).alias("row_values")))
    reason = F.concat(F.lit("cannot be read as typed values: "), F.array_join("bad_columns", ", "))
    return parts[0].unionByName(parts[1]).where(F.size("bad_columns") > 0).withColumn("reason", reason)


def stage_customers(stg_customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed customer load: returns (loaded rows, rejected rows with reason).

    Text columns are copied exactly; age becomes an int (null when blank).
    """
    age_text = strip("age")
    reason = customer_reject_reason()
    loaded = stg_customers.where(reason.isNull()).select(
        *[F.col(c) for c in CUSTOMER_COLUMNS[:-1]],
        F.when(age_text != "", age_text.try_cast("int")).alias("age"),
    )
    return loaded, _reject_rows(stg_customers, "stg_customers", reason)


def stage_dates(stg_dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed date load: midnight timestamps read as days; blank ship dates are null."""
    reason = date_reject_reason()
    ship_blank = F.col("ship_date").isNull() | (strip("ship_date") == "")
    loaded = stg_dates.where(reason.isNull()).select(
        parse_ymd_date("order_date").alias("order_date"),
        F.when(~ship_blank, parse_ymd_date("ship_date")).alias("ship_date"),
        "year", "quarter", "month", "day",
    )
    return loaded, _reject_rows(stg_dates, "stg_dates", reason)


def stage_all(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """(loaded, rejected) for every staging table; products and orders never reject."""
    customers = stage_customers(read_table(spark, tables_dir, "stg_customers"))
    dates = stage_dates(read_table(spark, tables_dir, "stg_dates"))
    return {
        "stg_customers": customers,
        "stg_products": (read_table(spark, tables_dir, "stg_products"), None),
        "stg_dates": dates,
        "stg_orders": (read_table(spark, tables_dir, "stg_orders"), None),
    }


def load_staging_customers(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Load staged customers, quarantining rows with a bad age, keeping repeats."""
    loaded, rejected = stage_customers(read_table(spark, tables_dir, "stg_customers"))
    lake = lake_dir(spark, lake)
    replace_table(rejected, table_path(lake, "staging", "rejected_customers"))
    return loaded


def load_staging_dates(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Load staged dates as days, quarantining rows with unparseable dates."""
    loaded, rejected = stage_dates(read_table(spark, tables_dir, "stg_dates"))
    lake = lake_dir(spark, lake)
    replace_table(rejected, table_path(lake, "staging", "rejected_dates"))
    return loaded


def staging_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, loaded and rejected by each of the four staging loads."""
    reasons = {
        "stg_customers": customer_reject_reason(),
        "stg_products": None,
        "stg_dates": date_reject_reason(),
        "stg_orders": None,
    }
    parts = []
    for name, reason in reasons.items():
        rejected = F.count_if(reason.isNotNull()) if reason is not None else F.lit(0)
        parts.append(
            read_table(spark, tables_dir, name)
            .agg(F.count(F.lit(1)).alias("read"), rejected.alias("rejected"))
            .select(
                F.lit(name).alias("table_name"),
                F.col("read").cast("long").alias("rows_read"),
                (F.col("read") - F.col("rejected")).cast("long").alias("rows_loaded"),
                F.col("rejected").cast("long").alias("rows_rejected"),
            )
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Dimensions and fact
# --------------------------------------------------------------------------

def customer_dimension(loaded_customers: DataFrame) -> DataFrame:
    """Distinct loaded rows over all nine columns, keyed 1..n in column order."""
    distinct = loaded_customers.select(*CUSTOMER_COLUMNS).distinct()
    keyed = assign_sequence(distinct, _asc(CUSTOMER_COLUMNS), "customer_key")
    return keyed.select("customer_key", *CUSTOMER_COLUMNS)


def product_dimension(stg_products: DataFrame) -> DataFrame:
    """Distinct staged product rows, keyed 1..n in column order."""
    distinct = stg_products.select(*PRODUCT_COLUMNS).distinct()
    keyed = assign_sequence(distinct, _asc(PRODUCT_COLUMNS), "product_key")
    return keyed.select("product_key", *PRODUCT_COLUMNS)


def date_dimension(stg_orders: DataFrame) -> DataFrame:
    """Distinct (order date, ship date) pairs with the order date's parts."""
    pairs = stg_orders.select("order_date", "ship_date").distinct()
    keyed = assign_sequence(pairs, _asc(["order_date", "ship_date"]), "date_key")
    return keyed.select(
        "date_key", "order_date", "ship_date",
        F.year("order_date").alias("year"),
        F.quarter("order_date").alias("quarter"),
        F.month("order_date").alias("month"),
        F.dayofmonth("order_date").alias("day"),
    )


FACT_COLUMNS = [
    "order_id", "customer_key", "product_key", "sales", "quantity",
    "discount", "profit", "order_status", "order_date",
]


def fact_rows(stg_orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Order lines keyed to every matching dimension row; -1 for none.

    A natural key with k dimension variants repeats the line k times, as the
    warehouse SQL's left joins do.  The dimensions are joined as they are: the
    optimiser broadcasts them only when their measured size allows, and
    adaptive skew handling splits a busy customer's partition.
    """
    c = customer_dim.select(F.col("customer_id").alias("__cid"), "customer_key")
    p = product_dim.select(F.col("product_id").alias("__pid"), "product_key")
    joined = (
        stg_orders.join(c, stg_orders["customer_id"] == c["__cid"], "left")
        .join(p, stg_orders["product_id"] == p["__pid"], "left")
    )
    return joined.select(
        "order_id",
        F.coalesce("customer_key", F.lit(-1).cast("long")).alias("customer_key"),
        F.coalesce("product_key", F.lit(-1).cast("long")).alias("product_key"),
        "sales", "quantity", "discount", "profit", "order_status", "order_date",
        F.when(F.col("customer_key").isNull(), F.col("customer_id")).alias("unknown_customer_id"),
        F.when(F.col("product_key").isNull(), F.col("product_id")).alias("unknown_product_id"),
    )


def sales_fact(stg_orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame, *keep: str) -> DataFrame:
    """The fact with a consecutive ``order_key``.

    ``keep`` may name ``unknown_customer_id`` and ``unknown_product_id``: the ids behind keys of -1.
    """
    keyed = assign_sequence(fact_rows(stg_orders, customer_dim, product_dim).select(*FACT_COLUMNS, *keep), None, "order_key")
    return keyed.select("order_key", *FACT_COLUMNS, *keep)


@dataclass
class Star:
    customer_dim: DataFrame
    product_dim: DataFrame
    fact: DataFrame


def _dims(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    loaded, _ = stage_customers(read_table(spark, tables_dir, "stg_customers"))
    return customer_dimension(loaded), product_dimension(read_table(spark, tables_dir, "stg_products"))


def star_frames(spark: SparkSession, tables_dir: str) -> Star:
    """Dimensions and (unkeyed) fact rows over all staged rows, without writing."""
    cdim, pdim = _dims(spark, tables_dir)
    return Star(cdim, pdim, fact_rows(read_table(spark, tables_dir, "stg_orders"), cdim, pdim))


def build_customer_dimension(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Replace the customer dimension table and return it."""
    loaded, _ = stage_customers(read_table(spark, tables_dir, "stg_customers"))
    path = table_path(lake_dir(spark, lake), "warehouse", "customer_dim")
    return replace_table(customer_dimension(loaded), path)


def build_product_dimension(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Replace the product dimension table and return it."""
    path = table_path(lake_dir(spark, lake), "warehouse", "product_dim")
    return replace_table(product_dimension(read_table(spark, tables_dir, "stg_products")), path)


def build_date_dimension(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Replace the date dimension table and return it."""
    path = table_path(lake_dir(spark, lake), "warehouse", "date_dim")
    return replace_table(date_dimension(read_table(spark, tables_dir, "stg_orders")), path)


def build_sales_fact(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Replace the fact table (built on freshly built dimensions) and return it."""
    cdim = build_customer_dimension(spark, tables_dir, lake)
    pdim = build_product_dimension(spark, tables_dir, lake)
    path = table_path(lake_dir(spark, lake), "warehouse", "sales_fact")
    return replace_table(sales_fact(read_table(spark, tables_dir, "stg_orders"), cdim, pdim), path)


# --------------------------------------------------------------------------
# Wide sales and baskets
# --------------------------------------------------------------------------

def members(dimension: DataFrame, natural_key: str, key: str, on_conflict: str = "first") -> DataFrame:
    """One dimension row per natural key: the one with the lowest surrogate key.

    With ``on_conflict="error"`` a natural key with several rows raises ``ValueError`` instead,
    which names the first twenty.
    """
    known = dimension.where(F.col(natural_key).isNotNull())
    if on_conflict == "error":
        conflicts = known.groupBy(natural_key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        named = [r[0] for r in conflicts.orderBy(natural_key).limit(21).collect()]
        if named:
            raise ValueError(f"{natural_key} has conflicting rows for {', '.join(named[:20])}{' and others' if len(named) > 20 else ''}")
    rest = [c for c in dimension.columns if c != natural_key]
    return known.groupBy(natural_key).agg(F.min_by(F.struct(*rest), key).alias("member")).select(natural_key, "member.*")


def wide_sales(stg_orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame, on_conflict: str = "first") -> DataFrame:
    """Every order line once, with the attributes of its customer and product; unknown ones have key -1."""
    customers = members(customer_dim.select("customer_id", "customer_key", "customer_name", "segment", "region"), "customer_id", "customer_key", on_conflict)
    products = members(product_dim, "product_id", "product_key", on_conflict)
    joined = stg_orders.join(customers, "customer_id", "left").join(products, "product_id", "left")
    unknown = lambda key: F.coalesce(key, F.lit(-1).cast("long")).alias(key)
    return joined.select(
        "order_id", "order_date", "order_status", "customer_id", unknown("customer_key"), "customer_name", "segment", "region",
        "product_id", unknown("product_key"), "category", "sub_category", "product_name", "sales", "quantity", "discount", "profit")


def build_wide_sales(spark: SparkSession, tables_dir: str, lake: str | None = None, on_conflict: str = "first") -> DataFrame:
    """Replace the wide sales table and return it; ``on_conflict="error"`` stops at ids with conflicting rows."""
    wide = wide_sales(read_table(spark, tables_dir, "stg_orders"), *_dims(spark, tables_dir), on_conflict)
    return replace_table(wide, table_path(lake_dir(spark, lake), "warehouse", "wide_sales"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance."""
    lines = read_table(spark, tables_dir, "stg_orders").where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = lines.agg(F.count_distinct("order_id").alias("total"))
    of = lambda side: orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    pairs = pair_counts(lines, "order_id", "product_id").withColumnsRenamed({"item_a": "product_a", "item_b": "product_b", "together": "orders_together"})
    lift = F.col("orders_together").cast("double") * total.scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# --------------------------------------------------------------------------
# Key audit
# --------------------------------------------------------------------------

def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared primary and foreign keys of the staging tables, checked.

    Staged dates are compared as days (a midnight time is the same day); text
    that is not a date is compared as it is.
    """
    day = lambda c: F.coalesce(parse_ymd_date(c).cast("string"), F.col(c))
    dates = tables["stg_dates"].withColumns({c: day(c) for c in ("order_date", "ship_date")})
    checks = [
        primary_key_checks(tables["stg_customers"], "stg_customers", "customer_id"),
        primary_key_checks(tables["stg_products"], "stg_products", "product_id"),
        primary_key_checks(dates, "stg_dates", "order_date"),
        primary_key_checks(tables["stg_orders"], "stg_orders", "order_id"),
        foreign_key_checks(tables["stg_orders"], "stg_orders", "customer_id",
                           tables["stg_customers"], "customer_id"),
        foreign_key_checks(tables["stg_orders"], "stg_orders", "product_id",
                           tables["stg_products"], "product_id"),
    ]
    return _union(checks)


def warehouse_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, repeated and conflicting primary keys; null and orphan foreign keys."""
    names = ("stg_customers", "stg_products", "stg_dates", "stg_orders")
    return key_audit({n: read_table(spark, tables_dir, n) for n in names})


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

# The rollup's groupings by grouping_id: bits are customer_key, product_key,
# year, quarter (1 = not grouped).
_BY_CUSTOMER = 0b0111
_BY_PRODUCT = 0b1011
_BY_QUARTER = 0b1100
_GROUPINGS = {_BY_CUSTOMER: ["customer_key"], _BY_PRODUCT: ["product_key"], _BY_QUARTER: ["year", "quarter"]}


def fact_rollup(fact: DataFrame, *groupings: int) -> DataFrame:
    """One scan of the fact feeding every report, or those of the named groupings.

    Grouping sets give, in one aggregation, sales and profit totals per
    customer key, per product key and per (year, quarter) of the order date.
    Each grouping passes every fact row on once, so a single report names its own.
    The result has one row per key, so it is small next to the fact and the
    joins to the dimensions that follow see one row per surrogate key.
    """
    keyed = fact.select(
        "customer_key", "product_key", "sales", "profit",
        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
    )
    return keyed.groupingSets(
        [_GROUPINGS[g] for g in groupings or _GROUPINGS],
        "customer_key", "product_key", "year", "quarter",
    ).agg(
        F.grouping_id().alias("grouping"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.count("profit").alias("profit_rows"),
    )


def _per(rollup: DataFrame, grouping: int) -> DataFrame:
    return rollup.where(F.col("grouping") == grouping)


def report_revenue_by_category(rollup: DataFrame, product_dim: DataFrame) -> DataFrame:
    return (
        _per(rollup, _BY_PRODUCT).join(product_dim.select("product_key", "category"), "product_key")
        .groupBy("category").agg(F.sum("sales").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("category"))
    )


def report_top_spenders(rollup: DataFrame, customer_dim: DataFrame, k: int = 8) -> DataFrame:
    return (
        _per(rollup, _BY_CUSTOMER).join(customer_dim.select("customer_key", "customer_name"), "customer_key")
        .groupBy("customer_name").agg(F.sum("sales").alias("total_spent"))
        .orderBy(F.desc_nulls_last("total_spent"), F.asc_nulls_first("customer_name"))
        .limit(k)
    )


def report_quarterly_revenue(rollup: DataFrame) -> DataFrame:
    return (
        _per(rollup, _BY_QUARTER)
        .select("year", "quarter", F.col("sales").alias("quarterly_revenue"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("quarter"))
    )


def report_segment_performance(rollup: DataFrame, customer_dim: DataFrame) -> DataFrame:
    return (
        _per(rollup, _BY_CUSTOMER).join(customer_dim.select("customer_key", "segment"), "customer_key")
        .groupBy("segment")
        .agg(F.sum("sales").alias("total_sales"),
             (F.sum("profit") / F.sum("profit_rows")).alias("avg_profit"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("segment"))
    )


def report_profitable_products(rollup: DataFrame, product_dim: DataFrame, k: int = 15) -> DataFrame:
    return (
        _per(rollup, _BY_PRODUCT).join(product_dim.select("product_key", "product_name"), "product_key")
        .groupBy("product_name").agg(F.sum("profit").alias("total_profit"))
        .orderBy(F.desc_nulls_last("total_profit"), F.asc_nulls_last("product_name"))
        .limit(k)
    )


def report_sales_by_region(rollup: DataFrame, customer_dim: DataFrame) -> DataFrame:
    return (
        _per(rollup, _BY_CUSTOMER).join(customer_dim.select("customer_key", "region"), "customer_key")
        .groupBy("region").agg(F.sum("sales").alias("total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("region"))
    )


def all_reports(rollup: DataFrame, star: "Star") -> dict[str, DataFrame]:
    return {
        "revenue_by_category": report_revenue_by_category(rollup, star.product_dim),
        "top_spenders": report_top_spenders(rollup, star.customer_dim),
        "quarterly_revenue": report_quarterly_revenue(rollup),
        "segment_performance": report_segment_performance(rollup, star.customer_dim),
        "profitable_products": report_profitable_products(rollup, star.product_dim),
        "sales_by_region": report_sales_by_region(rollup, star.customer_dim),
    }


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue per product category, highest first."""
    star = star_frames(spark, tables_dir)
    return report_revenue_by_category(fact_rollup(star.fact, _BY_PRODUCT), star.product_dim)


def top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight customer names with the highest total sales."""
    star = star_frames(spark, tables_dir)
    return report_top_spenders(fact_rollup(star.fact, _BY_CUSTOMER), star.customer_dim)


def quarterly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per year and quarter of the order date, from the fact alone."""
    fact = fact_rows(read_table(spark, tables_dir, "stg_orders"), *_dims(spark, tables_dir))
    return report_quarterly_revenue(fact_rollup(fact, _BY_QUARTER))


def segment_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales and mean profit per customer segment."""
    star = star_frames(spark, tables_dir)
    return report_segment_performance(fact_rollup(star.fact, _BY_CUSTOMER), star.customer_dim)


def profitable_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen product names with the highest total profit."""
    star = star_frames(spark, tables_dir)
    return report_profitable_products(fact_rollup(star.fact, _BY_PRODUCT), star.product_dim)


def sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per customer region, highest first."""
    star = star_frames(spark, tables_dir)
    return report_sales_by_region(fact_rollup(star.fact, _BY_CUSTOMER), star.customer_dim)


# --------------------------------------------------------------------------
# Whole loads
# --------------------------------------------------------------------------

def write_star(spark: SparkSession, tables_dir: str, lake: str, register: bool = True) -> dict[str, DataFrame]:
    """Stage, quarantine, build and write every warehouse table; return scans of them.

    With ``register`` the tables also appear in the session catalog under the
    ``staging`` and ``warehouse`` namespaces (created when absent).
    """
    staged = stage_all(spark, tables_dir)
    rejected = None
    for loaded, rej in staged.values():
        if rej is not None:
            rejected = rej if rejected is None else rejected.unionByName(rej)
    out = {"rejected_rows": replace_table(rejected, table_path(lake, "staging", "rejected_rows"))}
    for name, (loaded, _) in staged.items():
        out[name] = replace_table(loaded, table_path(lake, "staging", name))
    out["customer_dim"] = replace_table(customer_dimension(out["stg_customers"]),
                                        table_path(lake, "warehouse", "customer_dim"))
    out["product_dim"] = replace_table(product_dimension(out["stg_products"]),
                                       table_path(lake, "warehouse", "product_dim"))
    out["date_dim"] = replace_table(date_dimension(out["stg_orders"]),
                                    table_path(lake, "warehouse", "date_dim"))
    out["sales_fact"] = replace_table(
        sales_fact(out["stg_orders"], out["customer_dim"], out["product_dim"], "unknown_customer_id", "unknown_product_id"),
        table_path(lake, "warehouse", "sales_fact"),
    )
    raw = {n: read_table(spark, tables_dir, n) for n in staged}
    out["key_audit"] = replace_table(key_audit(raw), table_path(lake, "warehouse", "key_audit"))
    if register:
        for name in [*staged, "rejected_rows"]:
            register_table(spark, "staging", name, table_path(lake, "staging", name))
        for name in ("customer_dim", "product_dim", "date_dim", "sales_fact", "key_audit"):
            register_table(spark, "warehouse", name, table_path(lake, "warehouse", name))
    return out


def _counts(spark: SparkSession, name_col: str, tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(n).alias(name_col), "rows")
        for n, df in tables.items()
    ])


def build_star_schema(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Stage with quarantine, build the three dimensions and the fact, audit keys.

    Every table is replaced, so a rerun on the same inputs gives the same
    counts.  Returns the row count of each written table.
    """
    written = write_star(spark, tables_dir, lake_dir(spark, lake))
    names = ["customer_dim", "product_dim", "date_dim", "sales_fact", "rejected_rows"]
    return _counts(spark, "table_name", {n: written[n] for n in names})


def warehouse_reports(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Build the star once, then write the six reports as tables; returns their sizes."""
    lake = lake_dir(spark, lake)
    written = write_star(spark, tables_dir, lake)
    star = Star(written["customer_dim"].persist(), written["product_dim"].persist(), written["sales_fact"])
    rollup = fact_rollup(star.fact).persist()
    reports = {}
    for name, df in all_reports(rollup, star).items():
        reports[name] = replace_table(df, table_path(lake, "reports", name))
        register_table(spark, "reports", name, table_path(lake, "reports", name))
    counts = _counts(spark, "report_name", reports).collect()
    for df in (rollup, star.customer_dim, star.product_dim):
        df.unpersist()
    return spark.createDataFrame(counts, "report_name string, rows bigint")
