"""Column-level reshaping for exported files.

Exports often carry an index column (``Unnamed: 0``, or ``_c0`` when the
header cell is blank), headers with stray spaces, and repeated header names.
These helpers fix the column list before any row work; all are projections.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that exported index columns receive.
INDEX_COLUMN = r"^(Unnamed: ?\d+|unnamed_\d+|_c0)$"


def _quoted(name: str):
    return F.col(f"`{name}`")


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep and order the named columns; an unknown name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[_quoted(c) for c in columns])


def drop_matching(df: DataFrame, pattern: str = INDEX_COLUMN) -> DataFrame:
    """Drop every column whose name matches ``pattern`` (by default exported index columns)."""
    rx = re.compile(pattern)
    return df.select(*[_quoted(c) for c in df.columns if not rx.search(c)])


def strip_names(df: DataFrame) -> DataFrame:
    """Remove white space around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def drop_repeated_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each repeated name."""
    seen, keep, unique = set(), [], []
    for i, c in enumerate(df.columns):
        unique.append(f"{c}__{i}")
        if c not in seen:
            seen.add(c)
            keep.append((f"{c}__{i}", c))
    renamed = df.toDF(*unique)
    return renamed.select(*[F.col(f"`{u}`").alias(c) for u, c in keep])
