"""Column expressions that label coded values and cut numbers into bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: Column | str, mapping: Mapping, default: str | None = "Other") -> Column:
    """Code to label; an unmatched non-null code gets ``default``, null stays null."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == code, label) if expr is None else expr.when(c == code, label))
    if expr is None:
        return F.when(c.isNotNull(), F.lit(default))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(default)))


def classify(rules: Sequence[tuple[Column, str]]) -> Column:
    """The label of the first rule whose predicate is true; no match gives null."""
    expr = None
    for predicate, label in rules:
        expr = F.when(predicate, label) if expr is None else expr.when(predicate, label)
    return expr


def cut(c: Column | str, uppers: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bands: label i holds values in (upper[i-1], upper[i]].

    ``labels`` has one more entry than ``uppers``; the last band is open above.
    Null stays null.
    """
    if len(labels) != len(uppers) + 1:
        raise ValueError("cut needs one more label than upper bounds")
    c = _col(c)
    expr = None
    for upper, label in zip(uppers, labels):
        expr = F.when(c <= upper, label) if expr is None else expr.when(c <= upper, label)
    return expr.when(c.isNotNull(), labels[-1])


def join_text(cols: Sequence[Column | str], sep: str = " ") -> Column:
    """Concatenate with a separator; null when any part is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)
