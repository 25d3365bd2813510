"""Profiling: column roles, summaries, NULL and distinct counts, distributions.

Every profile scans its input once, whatever the number of columns: per-column
statistics are built as an array of structs inside one aggregate and turned into
rows afterwards with ``inline``.  Distributions (frequencies, histograms, target
rates, densities) are grouped aggregates on a long (column, value) form, combined
partially inside each task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tablecraft.operators.ordering import running_totals
from tablecraft.sources.storage import checkpointed

#: Classes whose histogram edges are sent to every task; with 20 columns they take about 3 MB.
MOST_CLASSES = 10_000


def role_of(dtype) -> str:
    if isinstance(dtype, NumericType):
        return "numeric"
    if isinstance(dtype, BooleanType):
        return "boolean"
    if isinstance(dtype, StringType):
        return "text"
    return "other"


def column_roles(df: DataFrame) -> DataFrame:
    """One row per column: type name, role (numeric, boolean, text) and categorical flag.

    Categorical means string or boolean.  Only the schema is read.
    """
    rows = [(f.name, f.dataType.simpleString(), role_of(f.dataType),
             isinstance(f.dataType, (StringType, BooleanType))) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column string, spark_type string, role string, categorical boolean")


def select_role(df: DataFrame, role: str) -> DataFrame:
    """Narrow a table to its numeric, boolean, text or categorical columns."""
    if role == "categorical":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, (StringType, BooleanType))]
    else:
        keep = [f.name for f in df.schema.fields if role_of(f.dataType) == role]
    return df.select(*keep)


def split_counts(**tables: DataFrame) -> DataFrame:
    """Rows of each named table and of all of them together ('all')."""
    tagged = None
    for name, t in tables.items():
        part = t.select(F.lit(name).alias("part"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counted = tagged.rollup("part").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.coalesce("part", F.lit("all")).alias("part"), "rows")


def summarize(df: DataFrame, cols: list[str], rel_error: float = 0.0001) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column, as numbers."""
    acc = int(round(1 / rel_error))
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], acc)
        stats.append(F.struct(
            F.lit(c).alias("column"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"),
            q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"), F.max(x).alias("max"),
        ))
    return df.agg(F.array(*stats).alias("_s")).select(F.inline("_s"))


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULLs per column and the total row count, in one scan.  NaN and '' are values."""
    cols = cols or df.columns
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("nulls"))
                    for c in cols])
    return df.agg(arr.alias("_s"), F.count(F.lit(1)).alias("rows")).select(F.inline("_s"), "rows")


def distinct_counts(df: DataFrame, cols: list[str] | None = None, approx: bool = False,
                    rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """Number of different non-NULL values per column.

    Exact counting de-duplicates every column (Spark expands the rows once per
    column); ``approx=True`` uses a HyperLogLog++ sketch of relative standard error
    ``rsd`` per column, whose memory does not grow with the data.
    """
    cols = cols or df.columns

    def counted(c: str):
        return F.approx_count_distinct(F.col(c), rsd) if approx else F.count_distinct(F.col(c))

    arr = F.array(*[F.struct(F.lit(c).alias("column"), counted(c).cast("bigint").alias(name)) for c in cols])
    return df.agg(arr.alias("_s")).select(F.inline("_s"))


def group_sizes(df: DataFrame, cols: list[str] | None = None, name: str = "count") -> DataFrame:
    """Rows per combination of ``cols`` (all columns by default); NULL is a value."""
    return df.groupBy(*(cols or df.columns)).agg(F.count(F.lit(1)).alias(name))


def long_form(df: DataFrame, cols: list[str], keep: list[str] | None = None,
              as_text: bool = True) -> DataFrame:
    """(column, value) rows for the listed columns, values as text or double."""
    cast = "string" if as_text else "double"
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(cast).alias("value")) for c in cols])
    return df.select(*(keep or []), F.inline(pairs))


def frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count per non-NULL value of each column; booleans read 'true' / 'false'."""
    return (long_form(df, cols).filter(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))


def histogram(df: DataFrame, cols: list[str], by: str | None = None, bins: int = 40) -> DataFrame:
    """Equal-width histogram of each numeric column, per value of ``by``.

    Edges are the min and max of the column within each class; the maximum falls in
    the last bin and a constant column puts everything in bin 1.  Only non-empty
    bins are listed.

    The edges, one row per class, are written first.  Rows meet them inside the second scan as long as there are at
    most ``MOST_CLASSES`` classes, so only counts per bin are shuffled.
    """
    keys = [by] if by else []
    number = lambda c: F.col(c).cast("double")
    edges = checkpointed(df.groupBy(*[F.col(k).alias("_class") for k in keys]).agg(
        F.array(*[F.struct(F.min(number(c)).alias("lo"), F.max(number(c)).alias("hi")) for c in cols]).alias("_edges")))
    if not keys or edges.count() <= MOST_CLASSES:
        edges = F.broadcast(edges)
    rows = df.join(edges, F.col(by).eqNullSafe(F.col("_class"))) if keys else df.crossJoin(edges)
    values = rows.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), number(c).alias("value"), F.col("_edges")[i]["lo"].alias("lo"), F.col("_edges")[i]["hi"].alias("hi"))
        for i, c in enumerate(cols)]))).filter(F.col("value").isNotNull())
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
    return (values.withColumn("bin", b.cast("int"))
            .groupBy("column", *keys, "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("count")))


def target_rate(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Share of positive targets per value of each column, with its standard error.

    Rows whose value is NULL are left out for that column; the standard error is the
    sample deviation of the 0/1 target over sqrt(n), NULL when n < 2.
    """
    y = F.col(target).cast("int").alias("_y")
    long = long_form(df.select(*cols, y), cols, ["_y"]).filter(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("rate"),
        (F.stddev_samp("_y") / F.sqrt(F.count(F.lit(1)))).alias("se"))


def distribution_shift(a: DataFrame, b: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """How far each column's values in ``b`` are spread differently than in ``a``.

    Returns ``column``, the shares of missing values ``a_missing`` and ``b_missing`` (NULL or NaN; NULL for an empty table), and ``distance``
    of the values present: half the summed differences of the shares of each value (categorical), or the
    greatest difference of the shares up to any value (numeric).  It is NULL if a table has no value.
    """
    def values(df: DataFrame, side: str) -> DataFrame:
        other = F.lit(0).cast("bigint")
        texts = long_form(df, categorical).select("column", F.col("value").alias("text"), F.lit(None).cast("double").alias("number"))
        numbers = long_form(df, numeric, as_text=False).select("column", F.lit(None).cast("string").alias("text"), F.nanvl("value", F.lit(None).cast("double")).alias("number"))
        return texts.union(numbers).groupBy("column", "text", "number").agg(F.count(F.lit(1)).alias("n")).select(
            "column", "text", "number", *[F.col("n").alias(s) if s == side else other.alias(s) for s in ("a", "b")])

    counts = checkpointed(values(a, "a").union(values(b, "b")).groupBy("column", "text", "number").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    missing = F.col("text").isNull() & F.col("number").isNull()
    part = lambda side, some: F.sum(F.when(some, F.col(side)).otherwise(0))
    totals = counts.groupBy("column").agg(*[part(s, missing).alias(f"{s}_gone") for s in "ab"], *[part(s, ~missing).alias(f"{s}_there") for s in "ab"])
    apart = F.abs(F.try_divide("a", "a_there") - F.try_divide("b", "b_there"))
    by_value = counts.where("text IS NOT NULL").join(totals, "column").groupBy("column").agg((F.sum(apart) / 2).alias("distance"))
    up_to = running_totals(counts.where("number IS NOT NULL").select("column", "number", "a", "b"), "column", "number", ["a", "b"])
    by_number = up_to.join(totals, "column").groupBy("column").agg(F.max(apart).alias("distance"))
    return totals.join(by_value.union(by_number), "column", "left").select(
        "column", *[F.try_divide(f"{s}_gone", F.col(f"{s}_gone") + F.col(f"{s}_there")).alias(f"{s}_missing") for s in "ab"], "distance")


def density(df: DataFrame, col: str, points: int = 50, bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced points from min to max.

    Scott's bandwidth ``s * n^(-1/5)`` by default.  The data are first reduced to
    distinct values with counts; each distinct value then adds its kernel to the
    grid points and the partial sums are combined per point.  Empty when the
    bandwidth is 0 or there are fewer than two values.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    st = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"),
                F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    schema = "j int, x double, density double"
    h = bandwidth if bandwidth is not None else (None if s is None or n < 2 else s * n ** (-1 / 5))
    if n is None or n < 2 or not h:
        return spark.createDataFrame([], schema)
    values = df.filter(x.isNotNull()).groupBy(x.alias("a")).agg(F.count(F.lit(1)).alias("c"))
    grid_x = F.lit(lo) + F.col("j") * F.lit(hi - lo) / F.lit(points - 1)
    kernel = F.col("c") * F.exp(-F.pow((grid_x - F.col("a")) / F.lit(h), 2) / 2) / F.lit(math.sqrt(2 * math.pi))
    return (values.select("a", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
            .groupBy("j").agg(F.sum(kernel).alias("_k"))
            .select(F.col("j").cast("int").alias("j"), grid_x.alias("x"),
                    (F.col("_k") / F.lit(n * h)).alias("density")))


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for each pair (a, b), a listed before b, over rows where both exist.

    r is NULL when either column is constant over those rows or fewer than two
    rows remain; it never raises.
    """
    structs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            r = F.try_divide(F.regr_sxy(xb, xa), F.sqrt(F.regr_sxx(xb, xa) * F.regr_syy(xb, xa)))
            structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                    F.count_if(xa.isNotNull() & xb.isNotNull()).alias("n"), r.alias("r")))
    return df.agg(F.array(*structs).alias("_s")).select(F.inline("_s"))


def pair_counts(df: DataFrame, a: str, b: str, name: str = "count") -> DataFrame:
    """Every pair of the non-NULL values of ``a`` and ``b`` with its row count, 0 if unused.

    The rows are grouped once; both value lists and the counts come from the groups.
    """
    groups = df.groupBy(a, b).agg(F.count(F.lit(1)).alias(name))
    va, vb = (groups.select(c).filter(F.col(c).isNotNull()).distinct() for c in (a, b))
    return (va.crossJoin(vb).join(groups, [a, b], "left")
            .select(a, b, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))
