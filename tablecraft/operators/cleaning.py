"""Cleaning steps: NULL filling, column splitting, boolean encodings and recipes.

Every step is a pure function ``DataFrame -> DataFrame`` that rewrites all of its
columns in one projection.  Steps that need a statistic (the median) compute it in
one distributed aggregate and bring back one row.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, IntegralType, NumericType, StringType

from tablecraft.functions.text import split_literal


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def fill_category(df: DataFrame, cols: list[str], token: str = "Missing") -> DataFrame:
    """NULL becomes ``token`` in the listed string columns; other listed columns are skipped."""
    types = _types(df)
    targets = [c for c in cols if isinstance(types.get(c), StringType)]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(token)) for c in targets}) if targets else df


def fill_numeric(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL becomes 0 in integral columns and -1 in fractional ones; types are kept.

    NaN is a value, not NULL, and stays.  Non-numeric listed columns are skipped.
    """
    types = _types(df)
    cols = cols if cols is not None else [c for c, t in types.items() if isinstance(t, NumericType)]
    fills = {}
    for c in cols:
        t = types.get(c)
        if isinstance(t, IntegralType):
            fills[c] = F.coalesce(F.col(c), F.lit(0).cast(t))
        elif isinstance(t, FractionalType):
            fills[c] = F.coalesce(F.col(c), F.lit(-1).cast(t))
    return df.withColumns(fills) if fills else df


def medians(df: DataFrame, cols: list[str], rel_error: float = 0.01, truncate: bool = True) -> dict:
    """Approximate medians of ``cols`` in one pass, as a dict; all-NULL columns map to None."""
    acc = int(round(1 / rel_error))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, acc).alias(c) for c in cols]).first()
    out = {}
    for c in cols:
        m = row[c]
        out[c] = None if m is None else (float(int(m)) if truncate else float(m))
    return out


def fill_median(df: DataFrame, cols: list[str], rel_error: float = 0.01, truncate: bool = True,
                fit_on: DataFrame | None = None) -> DataFrame:
    """NULL becomes the approximate median of the column, by default its integer part.

    The medians are fitted on ``fit_on`` (for example the training table) or on
    ``df`` itself; a column with no value at all is left alone.
    """
    return fill_with(df, medians(fit_on if fit_on is not None else df, cols, rel_error, truncate))


def fill_with(df: DataFrame, values: dict) -> DataFrame:
    """NULL becomes the given value per column, cast to the column's type; None values are skipped."""
    types = _types(df)
    fills = {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items() if v is not None}
    return df.withColumns(fills) if fills else df


def split_column(df: DataFrame, col: str, parts: dict[str, int], sep: str = "/",
                 default: str | None = None, drop: bool = True) -> DataFrame:
    """Split ``col`` on a literal separator into named parts by zero-based position.

    NULL is first replaced by ``default``; a missing part is NULL, never an error.
    """
    src = F.col(col) if default is None else F.coalesce(F.col(col), F.lit(default))
    pieces = split_literal(src, sep)
    out = df.withColumns({name: F.get(pieces, idx) for name, idx in parts.items()})
    return out.drop(col) if drop and col not in parts else out


def bools_to_int(df: DataFrame) -> DataFrame:
    """Every boolean column becomes 1 or 0; NULL stays NULL."""
    types = _types(df)
    fills = {c: F.col(c).cast("int") for c, t in types.items() if isinstance(t, BooleanType)}
    return df.withColumns(fills) if fills else df


def flag_to_int(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """1 where ``col`` is true, 0 where it is false or NULL."""
    return df.withColumn(name or col, F.when(F.col(col).cast("string") == "true", 1).otherwise(0))


def bools_to_text(df: DataFrame) -> DataFrame:
    """Every boolean column becomes 'true' or 'false'; NULL becomes 'none'."""
    types = _types(df)
    fills = {c: F.coalesce(F.col(c).cast("string"), F.lit("none")) for c, t in types.items()
             if isinstance(t, BooleanType)}
    return df.withColumns(fills) if fills else df


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove columns; unknown names are ignored."""
    return df.drop(*cols)


class Recipe:
    """An ordered list of cleaning steps applied to a table.

    ``Recipe().then(fill_category, cols=[...]).then(fill_numeric).apply(df)``.
    Arguments given to ``apply`` override those of every step that accepts them; an
    empty recipe returns its input unchanged.
    """

    def __init__(self, steps: list[tuple[Callable, dict]] | None = None):
        self.steps = list(steps or [])

    def then(self, step: Callable[..., DataFrame], **kwargs) -> "Recipe":
        return Recipe(self.steps + [(step, kwargs)])

    def apply(self, df: DataFrame, **overrides) -> DataFrame:
        for step, kwargs in self.steps:
            accepted = inspect.signature(step).parameters
            args = dict(kwargs)
            args.update({k: v for k, v in overrides.items() if k in accepted})
            df = df.transform(step, **args)
        return df
