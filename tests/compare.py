"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def assert_same_bag(spark_rows, duck_rows, digits: int = 6):
    a, b = bag(spark_rows, digits), bag(duck_rows, digits)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: {sum(a.values())} vs {sum(b.values())}\n"
                             f"only in Spark: {only_a}\nonly in DuckDB: {only_b}")
