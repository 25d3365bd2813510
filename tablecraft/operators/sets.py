"""Bag and set operations on whole rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate by position; duplicates stay."""
    return a.union(b)


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present on both sides, each once."""
    return a.intersect(b)


def subtract_all_copies(a: DataFrame, b: DataFrame) -> DataFrame:
    """Drop every row of ``a`` that occurs in ``b``; keep the repeats of the rest.

    This is neither ``EXCEPT`` (which also removes repeats) nor ``EXCEPT ALL``
    (which removes one copy per copy in ``b``).  NULL equals NULL here.  ``b`` is
    reduced to distinct rows before the anti join.
    """
    bd = b.distinct()
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(bd[c2]) for c, c2 in zip(a.columns, bd.columns)])
    return a.join(bd, cond, "left_anti")
