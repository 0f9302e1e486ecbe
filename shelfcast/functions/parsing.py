"""Parsing of raw text cells: dates, numbers and promotion counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, NumericType

# White space removed at both ends of text cells: the characters Python's str.strip removes
# below U+0100 (tab, line feed, vertical tab, form feed, carriage return, file/group/record/unit
# separators, space, next line, no-break space).
WHITESPACE = "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line ends) at both ends, like Python's strip."""
    return F.btrim(_c(c), F.lit(WHITESPACE))


def parse_date(c: Column | str) -> Column:
    """Trimmed ``YYYY-MM-DD`` text as a date; anything else, or an impossible day, is null."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), t.try_cast("date"))


def as_date(c: Column | str, dtype: DataType) -> Column:
    """A date column from text or date input, so that parsing is idempotent."""
    return _c(c) if isinstance(dtype, DateType) else parse_date(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, infinities included, pass."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


INTEGER = r"^[+-]?\d+$"
# Decimal numbers as people write them; type suffixes and hexadecimal are not numbers.
DECIMAL = r"(?i)^[+-]?(\d+\.?\d*(e[+-]?\d+)?|\.\d+(e[+-]?\d+)?|inf(inity)?)$"


def parse_number(c: Column | str, dtype: DataType | None = None) -> Column:
    """Trimmed text read as a double; unreadable text and NaN are null."""
    if dtype is not None and isinstance(dtype, NumericType):
        d = _c(c).cast("double")
    else:
        text = trim_ws(c)
        d = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return nan_to_null(d)


def parse_cell(text: Column, dtype: str) -> Column:
    """Cell text as a value of ``dtype``; text that is not written as a number of that type is null."""
    if dtype == "string":
        return text
    trimmed = trim_ws(text)
    return F.when(trimmed.rlike(INTEGER if dtype == "bigint" else DECIMAL), trimmed.try_cast(dtype))


def truncate_to_long(d: Column) -> Column:
    """A double truncated toward zero; non-finite or out-of-range values are null."""
    return F.when(~F.isnan(d), d).try_cast("bigint")


def promo_count(c: Column | str, dtype: DataType | None = None) -> Column:
    """Promotion count: trimmed number truncated toward zero; null or unreadable is 0."""
    if dtype is not None and isinstance(dtype, NumericType) and not isinstance(dtype, FractionalType):
        return F.coalesce(_c(c).cast("bigint"), F.lit(0).cast("bigint"))
    return F.coalesce(truncate_to_long(parse_number(c, dtype)), F.lit(0).cast("bigint"))


def is_missing(c: Column | str) -> Column:
    """Null or NaN."""
    c = _c(c)
    return c.isNull() | F.isnan(c)


def is_infinite(c: Column | str) -> Column:
    c = _c(c)
    return F.coalesce(F.abs(c) == F.lit(float("inf")), F.lit(False))


def weekday(date: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(date)
