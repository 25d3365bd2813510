"""Parquet tables, in-memory rows and integer ranges (the S1-S4 style sources)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` inside the folder ``tables`` (one parquet per table)."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read one parquet table; with ``schema`` the declared types are used, not the file's."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables, name))


def from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Scalars, tuples or lists become a distributed table under a declared schema."""
    rows = [r if isinstance(r, (tuple, list, dict)) else (r,) for r in rows]
    return spark.createDataFrame(rows, schema)


def from_pandas(spark: SparkSession, pdf) -> DataFrame:
    """A pandas frame becomes a table with the same column names (Arrow transfer)."""
    return spark.createDataFrame(pdf)


def from_rdd(rdd, schema: StructType | str | list[str] | None = None) -> DataFrame:
    """Name the fields of an RDD of tuples or rows; without names they are ``_1``, ``_2``..."""
    return rdd.toDF(schema) if schema is not None else rdd.toDF()


def number_range(spark: SparkSession, start: int, end: int, step: int = 1) -> DataFrame:
    """Integer series ``start, start+step, ...`` with ``end`` excluded, column ``id``."""
    return spark.range(start, end, step)
