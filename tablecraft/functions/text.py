"""Text, money and date expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Day-first local time as written on invoices: '3.01.2022 16:16'; day, month and
# hour may have one or two digits, minutes two.
DAY_FIRST = "d.M.yyyy H:mm"


def split_literal(col: Column, sep: str) -> Column:
    """Split on a literal separator (Spark's ``split`` takes a regular expression)."""
    return F.split(col, "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E")


def strip_final_cr(col: Column) -> Column:
    """Remove one carriage return at the very end of a line, if present."""
    return F.regexp_replace(col, r"\r\z", "")


def space_pieces(col: Column) -> Column:
    """Words of a line: split on each single space, empty pieces kept, case kept.

    One trailing carriage return is removed first.  A blank line gives one empty
    word, and a doubled space gives an empty word between.
    """
    return F.split(strip_final_cr(col), " ")


def characters(col: Column) -> Column:
    """The Unicode code points of a string as an array; empty for ``''``."""
    return F.regexp_extract_all(col, F.lit("(?s)."), 0)


def decimal_from_text(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """Money written with a decimal comma ('2,55', ' 4,09 ') as an exact decimal.

    Spaces are trimmed and every comma becomes a dot; text that does not read as a
    number, and NULL, give NULL instead of an error.
    """
    return F.translate(F.trim(col), ",", ".").try_cast(DecimalType(precision, scale))


def has_prefix(col: Column, prefix: str) -> Column:
    """Case-sensitive prefix test, usable as a flag or a filter."""
    return col.startswith(prefix)


def joined(cols: list[Column], sep: str) -> Column:
    """Concatenate with ``sep`` between; any NULL input gives NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(c)
    return F.concat(*parts)


def empty_to_null(col: Column) -> Column:
    """The empty string becomes NULL; everything else is kept."""
    return F.when(col != "", col)


def day_first_timestamp(col: Column, fmt: str = DAY_FIRST) -> Column:
    """Trim and parse day-first text into a timestamp (session time zone).

    Any other layout, trailing text, empty text or NULL gives NULL, never an error.
    """
    return F.try_to_timestamp(F.trim(col), F.lit(fmt))


def day_first_date(col: Column, fmt: str = DAY_FIRST) -> Column:
    """The calendar date of ``day_first_timestamp``."""
    return F.to_date(day_first_timestamp(col, fmt))
