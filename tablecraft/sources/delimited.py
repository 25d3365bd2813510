"""Delimited files (CSV and friends): typed reads and faithful round-trip writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Marker written for NULL so that NULL and the empty string survive a round trip.
NULL_MARK = "\\N"


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None,
             infer: bool = False, header: bool = True, null_value: str | None = None) -> DataFrame:
    """Read delimited files with a header.

    With ``schema`` the declared types apply and a field that does not parse is NULL
    (permissive mode).  ``infer=True`` lets Spark scan the data to guess types;
    without either every column is a string.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def one_line(text: Column) -> Column:
    """Text without line breaks: they become ``\\n`` and ``\\r``, and a backslash is doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def original_text(line: Column) -> Column:
    """The text that ``one_line`` was given."""
    pieces = F.transform(F.split(line, r"\\\\"), lambda p: F.replace(
        F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(line.isNotNull(), F.array_join(pieces, "\\"))


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Write ``df`` as a new CSV folder with a header, keeping spaces and NULLs.

    Leading and trailing spaces are kept, NULL is written as ``\\N`` and an empty
    string as ``""``.  Each row stays on one line (see ``one_line``), so large files can be read
    in parts, and ``read_csv_exact`` gives back the same rows.  ``single_file``
    funnels everything through one task and is only for small results.
    """
    lines = _texts(df, one_line)
    out = lines.coalesce(1) if single_file else lines
    (out.write.mode("errorifexists")
        .option("header", True).option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"').option("nullValue", NULL_MARK).option("emptyValue", '""')
        .csv(path))


def read_csv_exact(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Read a folder written by ``write_csv`` back under its schema."""
    return _texts(spark.read.option("header", True).option("sep", sep).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARK).option("emptyValue", "")
            .schema(schema).csv(path), original_text)
