"""Text and delimited sources and sinks, on files the tests write."""

from pyspark.sql import functions as F

from tablecraft.plans import people, retail
from tablecraft.sources import delimited, text
from tablecraft.sources.tables import from_pandas, from_rows


def test_read_lines_keeps_blank_lines_and_crlf(spark, tmp_path):
    path = tmp_path / "notes.txt"
    # Made-up text for the test: CRLF endings, a blank line, a tab and no final newline.
    path.write_bytes(b"first line\r\n\r\n  indented\twith tab \r\nlast")
    rows = [r.value for r in text.read_lines(spark, str(path)).collect()]
    assert rows == ["first line", "", "  indented\twith tab ", "last"]


def test_drop_header_by_equality_and_marker(spark):
    lines = from_rows(spark, ["h,a", "1,x", "h,a", "2,h,a"], "value string")
    assert [r.value for r in text.drop_header(lines, header="h,a").collect()] == ["1,x", "2,h,a"]
    assert [r.value for r in text.drop_header(lines, marker="h,a").collect()] == ["1,x"]


def test_check_arity_reports_counts(spark):
    lines = from_rows(spark, ["a,b,c", "a,b", "", "a,b,c,d"], "value string")
    got = sorted((r.value, r.fields) for r in text.check_arity(lines, 3).collect())
    assert got == [("", 1), ("a,b", 2), ("a,b,c,d", 4)]


def test_csv_round_trip_keeps_spaces_empty_and_null(spark, tmp_path):
    df = from_rows(spark, [(" padded ", "", None, 1.5), ("x", "y", "z", None)], "a string, b string, c string, d double")
    path = str(tmp_path / "out")
    delimited.write_csv(df, path, sep=";")
    back = delimited.read_csv_exact(spark, path, "a string, b string, c string, d double", sep=";")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_retail_lines_round_trip_through_semicolon_csv(spark, odd, tmp_path):
    raw = retail.retail_lines(spark, odd)
    path = str(tmp_path / "retail")
    delimited.write_csv(raw, path, sep=";")
    back = delimited.read_csv_exact(spark, path, retail.RETAIL_SCHEMA, sep=";")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_typed_and_inferred_csv_reads(spark, tmp_path):
    path = tmp_path / "people.csv"
    # Made-up people rows for the test, with one unreadable income.
    path.write_text("id,name,income\n1,Ada,4250\n2,Bo,4.800\n3,Cy,oops\n", encoding="utf-8")
    typed = delimited.read_csv(spark, str(path), schema="id int, name string, income double").collect()
    assert [r.income for r in typed] == [4250.0, 4.8, None]
    strings = delimited.read_csv(spark, str(path))
    assert all(t == "string" for _, t in strings.dtypes)
    inferred = delimited.read_csv(spark, str(path), infer=True)
    assert dict(inferred.dtypes)["id"] == "int"


def test_from_pandas_keeps_names(spark):
    import pandas as pd
    df = from_pandas(spark, pd.DataFrame({"k": [1, 2], "v": ["a", None]}))
    assert df.columns == ["k", "v"] and df.filter(F.col("v").isNull()).count() == 1


def test_people_lines_from_text_files(spark, odd, tmp_path):
    feed = people.people_feed(spark, odd).orderBy("line_no")
    path = tmp_path / "people.txt"
    path.write_text("\r\n".join(r.line for r in feed.collect()) + "\r\n", encoding="utf-8")
    lines = text.read_lines(spark, str(path))
    data = text.drop_header(lines, header=people.PEOPLE_HEADER, drop_blank=True)
    assert data.count() == people.data_lines(feed).count()
