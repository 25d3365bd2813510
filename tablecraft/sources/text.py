"""Raw text lines: reading, header removal, delimited parsing and arity checks.

A line table is any DataFrame with one string column per line (``value`` when read
with ``read_lines``).  Parsing stays inside JVM expressions (``split``,
``from_csv``), so it is code-generated and never passes rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.text import split_literal

# A line holding nothing but whitespace counts as blank.
BLANK_LINE = r"^\s*$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``); blank lines kept.

    Both LF and CRLF endings are recognised by the reader.
    """
    return spark.read.text(path)


def is_blank(line: Column) -> Column:
    """True for empty or whitespace-only lines."""
    return line.rlike(BLANK_LINE)


def drop_header(lines: DataFrame, col: str = "value", header: str | None = None,
                marker: str | None = None, drop_blank: bool = False) -> DataFrame:
    """Remove header lines: every line equal to ``header``, or holding ``marker``.

    Equality is the safe form; the marker form also drops data lines that happen to
    contain the marker, so it is only used when asked for.
    """
    keep = F.lit(True)
    if header is not None:
        keep = keep & (F.col(col) != F.lit(header))
    if marker is not None:
        keep = keep & ~F.col(col).contains(marker)
    if drop_blank:
        keep = keep & ~is_blank(F.col(col))
    return lines.filter(keep)


def field_count(line: Column, sep: str = ",") -> Column:
    """Number of pieces when ``line`` is split on every ``sep`` (quotes ignored)."""
    return F.size(split_literal(line, sep))


def check_arity(lines: DataFrame, n: int, col: str = "value", sep: str = ",",
                fail: bool = False) -> DataFrame:
    """Lines whose field count differs from ``n``, with that count as ``fields``.

    With ``fail=True`` the first offending line raises instead (evaluated on the
    executors with ``raise_error``, so no data is collected).
    """
    counted = lines.withColumn("fields", field_count(F.col(col), sep))
    if fail:
        counted = counted.withColumn(
            "fields",
            F.when(F.col("fields") == n, F.col("fields")).otherwise(
                F.raise_error(F.concat(F.lit("line has a field count other than " + str(n) + ": "), F.col(col)))
            ),
        )
        return counted.filter(F.col("fields") != n)
    return counted.filter(F.col("fields") != n)


def quoted_field_count(line: Column, sep: str = ",", quote: str = '"') -> Column:
    """Number of fields of a delimited line, separators inside quotes not counted."""
    q = "\\Q" + quote + "\\E"
    outside = F.regexp_replace(line, q + "[^" + quote + "]*" + q, "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(sep), F.lit(""))) + 1


def parse_lines(lines: DataFrame, names: list[str], col: str = "value", sep: str = ",",
                quote: str = '"', keep: list[str] | None = None) -> DataFrame:
    """Split delimited lines into string columns ``names``, honouring quotes.

    Quoted fields may hold the separator and lose their surrounding quotes.  Fields
    beyond ``len(names)`` are dropped and missing ones are NULL; a field that is
    present but empty is the empty string (cast with ``try_cast`` to get typed
    NULLs).  ``keep`` lists input columns carried along (for example a line number).
    """
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    options = {"sep": sep, "quote": quote, "mode": "PERMISSIVE"}
    parsed = F.from_csv(F.col(col), ddl, options).alias("_r")
    count = quoted_field_count(F.col(col), sep, quote).alias("_n")
    carried = [F.col(c) for c in (keep or [])]
    fields = [F.when(F.col("_r")[n].isNull() & (F.col("_n") > i), F.lit("")).otherwise(F.col("_r")[n]).alias(n)
              for i, n in enumerate(names)]
    return lines.select(*carried, parsed, count).select(*(keep or []), *fields)
