"""People-register jobs over the raw people file, one text line per row.

Lines are split on commas (the file uses no quoting); header lines may repeat,
because the file is a concatenation of blocks that each start with the header.
Fields beyond the eighth are surplus and ignored, missing ones are NULL.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.text import empty_to_null, joined, split_literal
from tablecraft.functions.udf import apply_scalar
from tablecraft.sources.delimited import read_csv_exact, write_csv
from tablecraft.sources.storage import checkpointed, replaces_output
from tablecraft.sources.tables import read_table
from tablecraft.sources.text import drop_header, field_count, is_blank, read_lines

# Header of the people file: row number, name, age, gender, job, city, monthly income, assets.
PEOPLE_HEADER = "sirano,isim,yas,cinsiyet,meslek,sehir,aylik_gelir,mal_mulk"
PEOPLE_FIELDS = PEOPLE_HEADER.split(",")
# Replacement for a missing city ("unknown") and for a missing gender.
UNKNOWN_CITY = "BİLİNMİYOR"
UNKNOWN_GENDER = "U"
#: What a readable number looks like; Spark's casts also take texts like ``4250d`` or ``NaN``.
NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def people_feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "people_feed")


def data_lines(feed: DataFrame) -> DataFrame:
    """Lines that are neither a header nor blank."""
    return feed.filter((F.col("line") != PEOPLE_HEADER) & ~is_blank(F.col("line")))


def fields(feed: DataFrame) -> DataFrame:
    """The eight raw fields of each data line as text, by header name (NULL when missing)."""
    pieces = split_literal(F.col("line"), ",")
    return data_lines(feed).select("line_no", *[F.get(pieces, i).alias(n) for i, n in enumerate(PEOPLE_FIELDS)])


def number(col: Column, dtype: str) -> Column:
    """A numeric field with a dot as decimal mark; empty or unreadable gives NULL."""
    return F.when(col.rlike(NUMBER), col.try_cast(dtype))


# --- jobs -------------------------------------------------------------------------------


def people_csv_read(spark: SparkSession, tables: str) -> DataFrame:
    """The people file as a typed table; empty text fields are NULL, spaces kept."""
    f = fields(people_feed(spark, tables))
    return f.select(
        number(F.col("sirano"), "bigint").alias("sirano"),
        empty_to_null(F.col("isim")).alias("isim"),
        number(F.col("yas"), "int").alias("yas"),
        empty_to_null(F.col("cinsiyet")).alias("cinsiyet"),
        empty_to_null(F.col("meslek")).alias("meslek"),
        empty_to_null(F.col("sehir")).alias("sehir"),
        number(F.col("aylik_gelir"), "double").alias("aylik_gelir"),
        empty_to_null(F.col("mal_mulk")).alias("mal_mulk"),
    )


def people_string_ops(spark: SparkSession, tables: str) -> DataFrame:
    """String functions on people fields; an empty field is NULL and stays NULL."""
    f = fields(people_feed(spark, tables)).select(
        number(F.col("sirano"), "bigint").alias("sirano"),
        *[empty_to_null(F.col(c)).alias(c) for c in ("isim", "meslek", "sehir", "mal_mulk")],
        number(F.col("aylik_gelir"), "double").alias("aylik_gelir"))
    city = F.col("sehir")
    return f.select(
        "sirano",
        joined([F.col("meslek"), city], "-").alias("job_city"),
        F.format_number("aylik_gelir", 2).alias("income_text"),
        F.lower("meslek").alias("job_lower"),
        F.initcap("isim").alias("name_cap"),
        F.length(city).alias("city_length"),
        F.ltrim(city).alias("city_ltrim"),
        F.rtrim(city).alias("city_rtrim"),
        F.trim(city).alias("city_trim"),
        F.regexp_replace(city, "Ist", "İST").alias("city_ist"),
        F.substring_index("mal_mulk", "|", 1).alias("first_asset"),
    )


def mean_income_by_job(spark: SparkSession, tables: str) -> DataFrame:
    """Mean monthly income per job text as written; unreadable incomes left out."""
    feed = people_feed(spark, tables).filter(F.col("line") != PEOPLE_HEADER)
    pieces = split_literal(F.col("line"), ",")
    rows = feed.select(F.get(pieces, 4).alias("job"), number(F.get(pieces, 6), "double").alias("income"))
    return (rows.filter(F.col("income").isNotNull()).groupBy("job")
            .agg(F.count(F.lit(1)).alias("people"), F.sum("income").alias("_sum"))
            .select("job", "people", (F.col("_sum") / F.col("people")).alias("mean_income")))


def city_head_counts(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k most frequent raw city values, counted in SQL; ties by city."""
    return spark.sql("""
        SELECT get(split(line, ','), 5) AS city, count(*) AS people
        FROM {lines}
        GROUP BY get(split(line, ','), 5)
        ORDER BY people DESC, city ASC
        LIMIT {k}""", lines=data_lines(people_feed(spark, tables)), k=int(k))


def ragged_people_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines (headers included) whose comma field count is not eight."""
    feed = people_feed(spark, tables)
    counted = feed.select("line_no", "line", field_count(F.col("line")).alias("fields"))
    return counted.filter(F.col("fields") != len(PEOPLE_FIELDS))


@replaces_output
def people_text_read(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """The people file written as plain text, read back line by line and parsed.

    Each part file is written in line order; the reader keeps blank lines, header lines are
    dropped by equality, and the rest are typed as in ``people_csv_read``.
    """
    people_feed(spark, tables).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(out)
    lines = drop_header(read_lines(spark, out), header=PEOPLE_HEADER, drop_blank=True)
    pieces = split_literal(F.col("value"), ",")
    return lines.select(
        number(F.get(pieces, 0), "bigint").alias("sirano"), empty_to_null(F.get(pieces, 1)).alias("isim"),
        number(F.get(pieces, 2), "int").alias("yas"), empty_to_null(F.get(pieces, 3)).alias("cinsiyet"),
        empty_to_null(F.get(pieces, 4)).alias("meslek"), empty_to_null(F.get(pieces, 5)).alias("sehir"),
        number(F.get(pieces, 6), "double").alias("aylik_gelir"), empty_to_null(F.get(pieces, 7)).alias("mal_mulk"))


CLEAN_SCHEMA = ("sirano bigint, name string, age int, gender string, job string, city string, "
                "income double, assets string")


def standardize_people(feed: DataFrame) -> DataFrame:
    """Names capitalised, gender and city defaulted, city upper case, income numeric."""
    f = fields(feed)
    city = F.upper(F.trim(F.col("sehir")))
    return f.select(
        number(F.col("sirano"), "bigint").alias("sirano"),
        F.initcap(F.trim(F.col("isim"))).alias("name"),
        number(F.col("yas"), "int").alias("age"),
        F.coalesce(empty_to_null(F.col("cinsiyet")), F.lit(UNKNOWN_GENDER)).alias("gender"),
        F.col("meslek").alias("job"),
        F.coalesce(empty_to_null(city), F.lit(UNKNOWN_CITY)).alias("city"),
        number(F.col("aylik_gelir"), "double").alias("income"),
        F.col("mal_mulk").alias("assets"),
    )


def people_income_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Per standardised city: people, people with an income, mean, min and max income."""
    std = standardize_people(people_feed(spark, tables))
    inc = F.col("income")
    return std.groupBy("city").agg(F.count(F.lit(1)).alias("people"), F.count(inc).alias("with_income"),
                                   F.avg(inc).alias("mean_income"), F.min(inc).alias("min_income"),
                                   F.max(inc).alias("max_income"))


def people_income_quartiles_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Quartiles of income per standardised city, each an income that occurs (rank error 0.1%)."""
    quartiles = F.percentile_approx("income", [0.25, 0.5, 0.75], 1000)
    return (standardize_people(people_feed(spark, tables)).groupBy("city")
            .agg(F.count("income").alias("incomes"), quartiles.alias("q"))
            .select("city", "incomes", *[F.get("q", F.lit(i)).alias(n) for i, n in enumerate(("q1", "median", "q3"))]))


def infer_people_types(spark: SparkSession, tables: str) -> DataFrame:
    """The people file read without a declared schema: the type found for each column."""
    return column_types(people_feed(spark, tables))


def column_types(feed: DataFrame) -> DataFrame:
    """For each column of people lines, the narrowest type that fits every filled field."""
    whole = r"^[+-]?[0-9]+$"

    def found(name: str) -> Column:
        text = empty_to_null(F.col(name))
        filled = F.count(text)
        fits = {"int": text.rlike(whole) & text.try_cast("int").isNotNull(),
                "bigint": text.rlike(whole) & text.try_cast("bigint").isNotNull(),
                "double": text.rlike(NUMBER), "boolean": F.lower(text).isin("true", "false")}
        kind = F.coalesce(*[F.when((filled > 0) & (F.count_if(fit) == filled), t) for t, fit in fits.items()], F.lit("string"))
        return F.struct(F.lit(name).alias("column"), kind.alias("type"), filled.alias("filled"))

    return fields(feed).agg(F.array(*map(found, PEOPLE_FIELDS)).alias("_c")).select(F.inline("_c"))


@replaces_output
def clean_people(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Standardise the people file, write it as CSV with a header, and read it back."""
    write_csv(standardize_people(people_feed(spark, tables)), out)
    return read_csv_exact(spark, out, CLEAN_SCHEMA)


def corrections(forms: DataFrame, times: int = 10) -> DataFrame:
    """``form``, its ``replacement`` and ``people`` for each form that looks like a typing error.

    ``forms`` has each ``form`` once with its number of ``people``.  A form is replaced by one that is a single added, missing or
    other character away and at least ``times`` as frequent; the most frequent counts, ties to the first in code-point order.
    Two such forms become equal when a character is left out of one or both, so a join finds them without comparing all pairs.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length("form")), lambda i: F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, F.length("form"))))
    listed = forms.select("form", "people", F.explode(F.array_distinct(F.concat(F.array("form"), shorter))).alias("part"))
    others = listed.select(F.col("form").alias("other"), F.col("people").alias("others"), "part")
    found = (listed.join(others, "part").where((F.col("others") >= times * F.col("people")) & (F.levenshtein("form", "other") == 1))
             .select("form", "people", "other", "others").distinct())
    return found.groupBy("form", "people").agg(F.min(F.struct(-F.col("others"), "other"))["other"].alias("replacement")).select("form", "replacement", "people")


@replaces_output
def repair_job_and_city_names(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Job and city of every person in one spelling; the replaced forms are written to ``replaced``.

    Case, outer spaces and the encoding of accents are evened out first.
    """
    composed = functools.partial(unicodedata.normalize, "NFC")
    rows = people_csv_read(spark, tables).select("sirano", *[F.upper(F.trim(F.col(c))).alias(n) for c, n in (("meslek", "job"), ("sehir", "city"))])
    for column in ("job", "city"):
        rows = apply_scalar(rows.withColumn(column, empty_to_null(F.col(column))), column, composed, "string")
    rows = checkpointed(rows)
    replaced = None
    for column in ("job", "city"):
        forms = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("form")).agg(F.count(F.lit(1)).alias("people"))
        part = corrections(forms).select(F.lit(column).alias("column"), "*")
        replaced = replaced.unionByName(part) if replaced else part
    replaced.write.mode("errorifexists").parquet(f"{out}/replaced")
    replaced = spark.read.parquet(f"{out}/replaced")
    for column in ("job", "city"):
        own = replaced.where(F.col("column") == column).select(F.col("form").alias(column), "replacement")
        rows = rows.join(own, column, "left").withColumn(column, F.coalesce("replacement", column)).drop("replacement")
    return rows.select("sirano", "job", F.coalesce("city", F.lit(UNKNOWN_CITY)).alias("city"))


# --- expected results as DuckDB SQL ------------------------------------------------

_DATA = ("FROM people_feed WHERE line <> 'sirano,isim,yas,cinsiyet,meslek,sehir,aylik_gelir,mal_mulk' "
         "AND NOT regexp_matches(line, '^\\s*$')")


def _f(i: int) -> str:
    return f"string_split(line, ',')[{i + 1}]"


def _n(i: int, kind: str) -> str:
    """A numeric field; anything but digits, a dot and an exponent is unreadable."""
    return f"CASE WHEN regexp_full_match({_f(i)}, '{NUMBER}') THEN TRY_CAST({_f(i)} AS {kind}) END"


PEOPLE_CSV_READ_SQL = f"""
SELECT {_n(0, 'BIGINT')} AS sirano, NULLIF({_f(1)}, '') AS isim, {_n(2, 'INTEGER')} AS yas,
       NULLIF({_f(3)}, '') AS cinsiyet, NULLIF({_f(4)}, '') AS meslek, NULLIF({_f(5)}, '') AS sehir,
       {_n(6, 'DOUBLE')} AS aylik_gelir, NULLIF({_f(7)}, '') AS mal_mulk
{_DATA}"""

PEOPLE_TEXT_READ_SQL = PEOPLE_CSV_READ_SQL

MEAN_INCOME_BY_JOB_SQL = f"""
SELECT {_f(4)} AS job, count(*) AS people, SUM({_n(6, 'DOUBLE')}) / count(*) AS mean_income
FROM people_feed WHERE line <> 'sirano,isim,yas,cinsiyet,meslek,sehir,aylik_gelir,mal_mulk'
  AND {_n(6, 'DOUBLE')} IS NOT NULL
GROUP BY 1"""

CITY_HEAD_COUNTS_SQL = f"""
SELECT {_f(5)} AS city, count(*) AS people {_DATA}
GROUP BY 1 ORDER BY people DESC, city LIMIT 10"""

PEOPLE_INCOME_BY_CITY_SQL = f"""
WITH c AS (SELECT COALESCE(NULLIF(upper(trim({_f(5)}, ' ')), ''), 'BİLİNMİYOR') AS city,
                  {_n(6, 'DOUBLE')} AS income {_DATA})
SELECT city, count(*) AS people, count(income) AS with_income, avg(income) AS mean_income,
       min(income) AS min_income, max(income) AS max_income FROM c GROUP BY city"""

RAGGED_PEOPLE_LINES_SQL = """
SELECT line_no, line, CAST(len(string_split(line, ',')) AS INTEGER) AS fields
FROM people_feed WHERE len(string_split(line, ',')) <> 8"""
