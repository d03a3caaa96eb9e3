"""Column expressions for parsing and normalising raw text values.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Currency signs, words and blanks
# are not numbers.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer numeral: optional sign and digits.
INTEGER_NUMERAL = r"^[+-]?[0-9]+$"

# Month/day/year with optional zero padding, four-digit year.
MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Year-month-day, optionally followed by a midnight time.
YMD_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove white space (Unicode spaces included) from both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalize_text(c: Column | str) -> Column:
    """Strip both ends, then lower-case."""
    return F.lower(strip(c))


def is_decimal_numeral(c: Column | str) -> Column:
    """True when the stripped text is a plain decimal numeral; False for null."""
    return F.coalesce(strip(c).rlike(DECIMAL_NUMERAL), F.lit(False))


def to_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal numeral is null."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_NUMERAL), s.try_cast("double"))


def to_int(c: Column | str) -> Column:
    """Text to int; null unless an integer numeral inside the int range."""
    s = strip(c)
    return F.when(s.rlike(INTEGER_NUMERAL), s.try_cast("int"))


def is_blank(c: Column | str) -> Column:
    """Null, the empty string, or exactly one space."""
    c = _col(c)
    return c.isNull() | c.isin("", " ")


def parse_mdy_date(c: Column | str) -> Column:
    """Month/day/year text (zero padding optional) to a date; else null."""
    c = _col(c)
    return F.when(c.rlike(MDY_DATE), F.try_to_date(c, "M/d/yyyy"))


def parse_ymd_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text, optionally with a `` 00:00:00`` time, to a date.

    Impossible calendar days (``2020-02-30``, ``0000-00-00``) give null.
    """
    c = _col(c)
    return F.when(c.rlike(YMD_DATE), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def month_label(date: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(date), "yyyy-MM")


def canonicalize(c: Column | str, synonyms: Mapping[str, str]) -> Column:
    """Strip and lower-case, then replace whole values found in ``synonyms``.

    Values not in the map pass through; null stays null.
    """
    norm = normalize_text(c)
    if not synonyms:
        return norm
    lookup = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, norm), norm)


# Payment method spellings folded by the silver cleaning step (after strip and lower-case).
PAYMENT_SYNONYMS = {
    "credit_card": "credit",
    "cod": "cash",
    "paypal": "wallet",
    "apple pay": "wallet",
}

# Product category spellings folded by the silver cleaning step (after strip and lower-case).
CATEGORY_SYNONYMS = {
    "food & snacks": "snacks",
    "food - snacks": "snacks",
    "electrnics": "electronics",
}
