"""Global order, top-k and positions in a sorted table.

Bounded results (top-k) keep ``orderBy`` next to ``limit`` so Spark plans a
``TakeOrderedAndProject``: every task keeps its own k best rows and only those
reach the final merge.  Positions over a whole sorted table are taken from the
order of the written files instead of a window without partitions, which would
move every row into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.sources.storage import checkpointed


def _order(by: list[Column | str], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in by]
    return [c.desc_nulls_last() if descending else c.asc_nulls_first() for c in cols]


def sort(df: DataFrame, by: list[Column | str], descending: bool = False) -> DataFrame:
    """Global order (range partitioned); ascending puts NULLs first, descending last."""
    return df.orderBy(*_order(by, descending))


def top(df: DataFrame, k: int, by: list[Column | str], ties: list[Column | str] | None = None,
        descending: bool = True, rank: str | None = None) -> DataFrame:
    """The ``k`` first rows in the given order, duplicates kept; all rows if fewer.

    ``ties`` are extra ascending sort keys that make the choice deterministic.
    ``rank`` adds a 1-based position column; it is computed on the k kept rows only.
    """
    order = _order(by, descending) + _order(ties or [], False)
    kept = df.orderBy(*order).limit(k)
    if rank:
        kept = kept.withColumn(rank, F.row_number().over(Window.orderBy(*order))).orderBy(rank)
    return kept


def bottom(df: DataFrame, k: int, by: list[Column | str], ties: list[Column | str] | None = None,
           rank: str | None = None) -> DataFrame:
    """The ``k`` smallest rows, ascending; all rows if there are fewer."""
    return top(df, k, by, ties, descending=False, rank=rank)


def head(df: DataFrame, n: int, order_by: list[Column | str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the first ``n`` in that order."""
    return df.orderBy(*_order(order_by, False)).limit(n) if order_by else df.limit(n)


def write_sorted(df: DataFrame, order: list[Column], path: str) -> None:
    """Write ``df`` globally sorted: reading the part files in name order gives the order."""
    df.orderBy(*order).write.mode("errorifexists").parquet(path)


def sort_with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` in order with the 1-based place of each row, sorted once.

    The sorted partitions are stored; a row's place is its place in its partition plus the rows of the partitions before.
    Only one count per partition is broadcast, and rows keep their order when they are collected or written.
    """
    rows = checkpointed(df.orderBy(*order)).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("_part", (before - F.col("_first") + 1).alias("_offset"))
    return rows.join(F.broadcast(offsets), "_part").select((F.col("_row") + F.col("_offset")).alias(name), *df.columns)


def running_totals(df: DataFrame, group: str, order: str, cols: list[str]) -> DataFrame:
    """``df`` with each of ``cols`` summed up to and including its row, in order within its group.

    ``order`` must not repeat in a group.  Rows are sorted into partitions once; sums inside a partition start from the totals of
    those before, so no task needs a whole group.
    """
    rows = checkpointed(df.orderBy(group, order)).withColumn("_part", F.spark_partition_id())
    parts = rows.groupBy(group, "_part").agg(*[F.sum(c).alias(f"_{c}") for c in cols])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(F.col(group), "_part", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in cols])
    inside = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, [group, "_part"]).select(*[(F.sum(c).over(inside) + F.col(f"_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])


def read_with_position(spark: SparkSession, path: str, name: str = "position") -> DataFrame:
    """Read a folder written by ``write_sorted`` and add the 1-based global position.

    Each row's position is its index inside its file plus the rows of all files
    whose names sort before it.  Only the per-file counts (one row per file) are
    combined in a single task; the rows themselves stay distributed.
    """
    rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"),
                                           F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.select(
        "_file",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    data_cols = [c for c in rows.columns if c not in ("_file", "_row")]
    return (rows.join(F.broadcast(offsets), "_file")
            .select((F.col("_offset") + F.col("_row") + 1).cast("bigint").alias(name), *data_cols))
