"""Data-quality audits that return their findings as tables.

Every audit is a single aggregation (partial aggregation first, so a hot key
is combined map-side before the shuffle) or an aggregate joined back to the
rows; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabular_insights.functions.text import is_blank, is_decimal_numeral


def null_profile(df: DataFrame, nan_as_missing: bool = False) -> DataFrame:
    """Per column: type name, missing count and present count, in one scan.

    ``nan_as_missing`` also counts floating NaN as missing.
    """
    fields = df.schema.fields
    missing = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        cond = c.isNull()
        if nan_as_missing and isinstance(f.dataType, (DoubleType, FloatType)):
            cond = cond | F.isnan(c)
        missing.append(F.count_if(cond).alias(f"m{i}"))
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *missing)
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"m{i}").alias("missing"),
        )
        for i, f in enumerate(fields)
    ])
    return (
        totals.select("rows", F.inline(entries))
        .select(
            "column_name",
            "data_type",
            F.col("missing").cast("long").alias("missing"),
            (F.col("rows") - F.col("missing")).cast("long").alias("present"),
        )
    )


def blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, empty or exactly one space."""
    return df.where(is_blank(column))


def repeated_rows(df: DataFrame, content: Sequence[str], copies: str = "copies") -> DataFrame:
    """Every row whose ``content`` columns occur on two or more rows.

    The first occurrence is included; nulls compare equal.  Content groups are
    counted with a partial aggregation and joined back, so a very common
    content value is combined before it is shuffled.
    """
    counted = (
        df.groupBy(*content).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) > 1)
    )
    renamed = counted.select(*[F.col(c).alias(f"__k_{i}") for i, c in enumerate(content)], copies)
    cond = [df[c].eqNullSafe(renamed[f"__k_{i}"]) for i, c in enumerate(content)]
    joined = df.join(renamed, on=cond, how="inner")
    return joined.drop(*[f"__k_{i}" for i in range(len(content))])


def non_numeric_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: values that are not plain decimal numerals (nulls included),
    the nulls among them, and the number of distinct non-null failing texts."""
    stacked = df.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ]))
    )
    failing = ~is_decimal_numeral("value")
    return stacked.groupBy("column_name").agg(
        F.count_if(failing).cast("long").alias("failing"),
        F.count_if(F.col("value").isNull()).cast("long").alias("nulls"),
        F.count_distinct(F.when(failing, F.col("value"))).cast("long").alias("distinct_failing"),
    )


def spelling_map(df: DataFrame, column: str, canonical: Column) -> DataFrame:
    """Each distinct raw value (null included) with its canonical form and row count."""
    return (
        df.groupBy(F.col(column).alias("raw_value"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select("raw_value", canonical.alias("canonical"), "rows")
    )


def primary_key_checks(
    df: DataFrame, table: str, key: str, key_expr: Column | None = None
) -> DataFrame:
    """Three checks of a declared primary key.

    ``null``: rows with a null key.  ``repeated``: distinct keys on two or
    more rows.  ``conflicting``: distinct keys whose rows are not all
    identical over all columns (nulls equal).
    """
    k = key_expr if key_expr is not None else F.col(key)
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).withColumn("__key", k)
    counts = (
        variants.groupBy("__key")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .agg(
            F.sum(F.when(F.col("__key").isNull(), F.col("rows"))).alias("null"),
            F.count_if(F.col("__key").isNotNull() & (F.col("rows") > 1)).alias("repeated"),
            F.count_if(F.col("__key").isNotNull() & (F.col("variants") > 1)).alias("conflicting"),
        )
    )
    return counts.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("violations"))
            for name in ("null", "repeated", "conflicting")
        ])),
    )


def foreign_key_checks(
    df: DataFrame, table: str, column: str, referenced: DataFrame, referenced_key: str
) -> DataFrame:
    """Two checks of a declared foreign key.

    ``null``: rows with a null value.  ``orphan``: rows whose non-null value
    matches no key of the referenced table (exact text).  The referenced keys
    are reduced to distinct values, so the left join never multiplies rows.
    """
    keys = referenced.select(F.col(referenced_key).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    counts = (
        df.select(F.col(column).alias("__v"))
        .join(keys, F.col("__v") == F.col("__ref"), "left")
        .agg(
            F.count_if(F.col("__v").isNull()).alias("null"),
            F.count_if(F.col("__v").isNotNull() & F.col("__ref").isNull()).alias("orphan"),
        )
    )
    return counts.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("violations"))
            for name in ("null", "orphan")
        ])),
    )
