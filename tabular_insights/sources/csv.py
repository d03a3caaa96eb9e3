"""CSV inputs: exported files with a header, and typed staging loads.

``read_csv`` reads header CSV files and turns empty fields and common
not-available tokens into nulls.  ``load_staging_csv`` is the typed bulk
load: values bind to a fixed schema by position, quoted fields may hold
commas and doubled quotes, and a line that does not fit the schema is
returned as a rejected row instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# A comma and the field after it.  A field that starts with a quote runs to its closing quote, and
# two quotes inside mean one; elsewhere quotes are text.  Nothing here backtracks, at any length.
_FIELD = r'(?s),("(?:[^"]++|"")*+"|(?!")[^,]*+)(?=,|\z)'

# Text that exported files use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Header CSV as a DataFrame; string fields equal to a null token become null.

    With a schema, values bind by position under that schema; without one every
    column is read as text (no type inference pass over the data).
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    tokens = [t for t in null_tokens]
    return df.select(*[
        F.when(~F.col(f"`{f.name}`").isin(tokens), F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def load_staging_csv(
    spark: SparkSession, path: str, schema: StructType, reject_column: str = "_rejected_line"
) -> tuple[DataFrame, DataFrame]:
    """Typed load of a headed CSV: (loaded rows, rejected lines with a reason).

    Spark's permissive parser keeps a malformed line's text in a corrupt-record
    column.  Rejected rows keep the fields that did parse next to the raw line;
    a line whose fields are all empty is rejected too.  Every field is parsed
    whichever columns are asked for, so a line's fate never depends on them.
    """
    with_corrupt = StructType([*schema.fields, StructField(reject_column, StringType(), True)])
    parsed = (
        spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE").option("columnPruning", False)
        .option("columnNameOfCorruptRecord", reject_column).schema(with_corrupt).csv(path)
    )
    empty = F.coalesce(*[F.col(f"`{f.name}`").cast("string") for f in schema.fields]).isNull()
    reason = F.when(F.col(reject_column).isNotNull(), "does not match the staging schema").when(empty, "holds no value")
    loaded = parsed.where(reason.isNull()).drop(reject_column)
    rejected = parsed.where(reason.isNotNull()).select(
        reason.alias("reason"),
        F.col(reject_column).alias("line"),
        *[F.col(f"`{f.name}`") for f in schema.fields],
    )
    return loaded, rejected


def split_fields(line: Column) -> Column:
    """Fields of a CSV line as an array; null when a quoted field has no proper end.

    That is when its quote never closes, or when text follows the closing one.  An empty field is
    null, and one that is quoted and empty is empty text.  Everything else is copied exactly.
    """
    whole = F.concat(F.lit(","), line)
    parts = F.regexp_extract_all(whole, F.lit(_FIELD), F.lit(0))
    # Damage leaves a gap between the fields found.
    complete = F.array_join(parts, "") == whole
    quoted = lambda part: F.replace(F.substring(part, F.lit(3), F.length(part) - 3), F.lit('""'), F.lit('"'))
    return F.when(complete, F.transform(parts, lambda part: F.when(F.startswith(part, F.lit(',"')), quoted(part)).when(part != ",", F.substring(part, F.lit(2), F.length(part)))))
