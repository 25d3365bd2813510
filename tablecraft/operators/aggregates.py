"""Aggregates: counts, sums, keyed reductions and approximate quantiles.

All of them are built-in aggregate expressions, so Spark combines partial results
inside each task before the shuffle; a key holding a third of all rows still sends
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as a one-row table ``rows``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def total(df: DataFrame, col: str, zero=None) -> DataFrame:
    """Global sum of ``col``; empty input gives NULL, or ``zero`` when given."""
    s = F.sum(col)
    if zero is not None:
        s = F.coalesce(s, F.lit(zero))
    return df.agg(s.alias("total"))


def sum_count(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """(sum, count) of the non-NULL values of ``col``, globally or per key, in one pass."""
    aggs = [F.sum(col).alias(f"{col}_sum"), F.count(col).alias(f"{col}_count")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def value_counts(df: DataFrame, cols: list[str] | str, name: str = "count") -> DataFrame:
    """Rows per distinct value (or combination); NULL is a value of its own."""
    cols = [cols] if isinstance(cols, str) else cols
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: list[str] | str, col: str, name: str | None = None) -> DataFrame:
    """Sum of ``col`` per key."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.sum(col).alias(name or f"{col}_sum"))


def mean_by(df: DataFrame, keys: list[str] | str, col: str) -> DataFrame:
    """Rows counted and mean of ``col`` per key, through (sum, count)."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(col).alias("n"), (F.sum(col) / F.count(col)).alias(f"mean_{col}"))


def collect_by(df: DataFrame, keys: list[str] | str, col: str, name: str | None = None) -> DataFrame:
    """All values of ``col`` per key as one ascending list, repeats kept.

    NULL values are kept (first) by collecting one-field structs.  The whole list of
    a key lives in one row, so the largest key bounds the memory needed.
    """
    keys = [keys] if isinstance(keys, str) else keys
    wrapped = F.sort_array(F.collect_list(F.struct(F.col(col).alias("v"))))
    return df.groupBy(*keys).agg(F.transform(wrapped, lambda s: s["v"]).alias(name or col))


def quantiles(col: Column, probs: list[float], rel_error: float = 0.0001) -> Column:
    """Observed values at the given probabilities, never interpolated.

    The result's rank is within ``rel_error * n`` of ``p * n``; NULLs are ignored.
    The sketch needs memory proportional to ``1 / rel_error``, not to the data.
    """
    return F.percentile_approx(col, probs, int(round(1 / rel_error)))
