"""Small column expressions and helpers on rows the tests build, odd values included."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tablecraft.functions import text
from tablecraft.functions.udf import apply_scalar
from tablecraft.operators import aggregates, cleaning, ordering
from tablecraft.sources.tables import from_rdd, from_rows


def test_decimal_from_text(spark):
    # Made-up price texts for the test, including deliberately unreadable ones.
    rows = [("2,55",), (" 4,09 ",), ("2.75",), ("0,6",), ("0,00",), ("",), ("1.234,56",), ("abc",), (None,)]
    got = [r.p for r in from_rows(spark, rows, "s string").select(text.decimal_from_text(F.col("s")).alias("p"))
           .collect()]
    assert got == [Decimal("2.55"), Decimal("4.09"), Decimal("2.75"), Decimal("0.60"), Decimal("0.00"),
                   None, None, None, None]


def test_day_first_parsing(spark):
    # Made-up invoice dates for the test, including other layouts and an impossible day.
    rows = [("3.01.2022 16:16",), ("13.1.2023 6:05",), (" 3.01.2022 16:16 ",), ("2022-01-03 08:27",), ("",),
            (None,), ("3.01.2022 16:16 x",), ("31.02.2022 10:00",)]
    df = from_rows(spark, rows, "s string")
    got = [(r.ts, r.d) for r in df.select(text.day_first_timestamp(F.col("s")).alias("ts"),
                                            text.day_first_date(F.col("s")).alias("d")).collect()]
    assert got[0] == (datetime.datetime(2022, 1, 3, 16, 16), datetime.date(2022, 1, 3))
    assert got[1] == (datetime.datetime(2023, 1, 13, 6, 5), datetime.date(2023, 1, 13))
    assert got[2][0] == datetime.datetime(2022, 1, 3, 16, 16)
    assert all(t == (None, None) for t in got[3:])


def test_words_and_characters(spark):
    rows = [("a  b ",), ("",), ("x\r",), ("tab\there",), ("İi ı",)]
    df = from_rows(spark, rows, "v string")
    pieces = [r.p for r in df.select(text.space_pieces(F.col("v")).alias("p")).collect()]
    assert pieces == [["a", "", "b", ""], [""], ["x"], ["tab\there"], ["İi", "ı"]]
    chars = [r.c for r in df.select(text.characters(F.col("v")).alias("c")).collect()]
    assert chars[1] == [] and chars[2] == ["x", "\r"] and chars[4] == ["İ", "i", " ", "ı"]


def test_joined_split_and_prefix(spark):
    df = from_rows(spark, [("a", "b"), ("a", None), ("a|b", "c.d")], "x string, y string")
    out = df.select(text.joined([F.col("x"), F.col("y")], "-").alias("j"),
                    text.split_literal(F.col("x"), "|").alias("s"), text.split_literal(F.col("y"), ".").alias("t"),
                    text.has_prefix(F.col("x"), "a|").alias("p")).collect()
    assert [r.j for r in out] == ["a-b", None, "a|b-c.d"]
    assert out[2].s == ["a", "b"] and out[2].t == ["c", "d"] and out[2].p and not out[0].p


def test_sort_head_and_counts(spark):
    df = from_rows(spark, [(3,), (None,), (1,), (2,), (None,)], "k long")
    assert [r.k for r in ordering.sort(df, ["k"]).collect()] == [None, None, 1, 2, 3]
    assert [r.k for r in ordering.sort(df, ["k"], descending=True).collect()] == [3, 2, 1, None, None]
    assert [r.k for r in ordering.head(df, 2, ["k"]).collect()] == [None, None]
    assert aggregates.row_count(df).first().rows == 5


def test_mean_by_and_quantiles(spark):
    df = from_rows(spark, [("a", 1.0), ("a", 3.0), ("b", None), ("b", 4.0)], "g string, v double")
    got = {r.g: (r.n, r.mean_v) for r in aggregates.mean_by(df, "g", "v").collect()}
    assert got == {"a": (2, 2.0), "b": (1, 4.0)}
    nums = from_rows(spark, [(float(i),) for i in range(1, 101)], "x double")
    q = nums.agg(aggregates.quantiles(F.col("x"), [0.25, 0.5]).alias("q")).first().q
    assert abs(q[0] - 25) <= 1 and abs(q[1] - 50) <= 1


def test_split_column_without_default_and_drop(spark):
    df = from_rows(spark, [("A/1/P",), (None,), ("B",)], "cabin string")
    out = cleaning.split_column(df, "cabin", {"deck": 0, "side": 2}, "/").collect()
    assert [(r.deck, r.side) for r in out] == [("A", "P"), (None, None), ("B", None)]
    assert cleaning.drop_columns(df, ["cabin", "missing"]).columns == []


def test_apply_scalar_keeps_nulls(spark):
    df = from_rows(spark, [("ab",), (None,)], "s string")
    assert [r.n for r in apply_scalar(df, "s", len, "int", "n").collect()] == [2, None]


def test_from_rdd_names_fields(spark):
    rdd = spark.sparkContext.parallelize([(1, "a"), (2, "b")])
    assert from_rdd(rdd).columns == ["_1", "_2"]
    assert from_rdd(rdd, ["k", "v"]).columns == ["k", "v"]
