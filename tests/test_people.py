"""Number fields of people lines that look like numbers to a cast but are none."""

import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from tablecraft.plans import people, retail
from tablecraft.sources.storage import current_output
from tests.compare import assert_same_bag
from tests.conftest import duck


def test_only_plain_numbers_are_read(spark, tmp_path):
    # Made-up incomes, some deliberately unreadable.
    incomes = {"4250": 4250.0, "4250.5": 4250.5, "1e3": 1000.0, " 7 ": 7.0, "4250d": None, "4250f": None, "NaN": None, "Infinity": None, "-inf": None, "": None, "4.8.0": None}
    lines = [(0, people.PEOPLE_HEADER)] + [(i + 1, f"{i},Ada,30,K,cook,Rize,{x},car") for i, x in enumerate(incomes)]
    tables = str(tmp_path)
    spark.createDataFrame(lines, "line_no long, line string").coalesce(1).write.parquet(f"{tables}/people_feed.parquet")
    read = people.people_csv_read(spark, tables)
    assert [r.aylik_gelir for r in read.orderBy("sirano").collect()] == [*incomes.values()]
    assert people.mean_income_by_job(spark, tables).first().people == 4
    with duck(tables) as db:
        db.execute(f"CREATE OR REPLACE VIEW people_feed AS SELECT * FROM read_parquet('{tables}/people_feed.parquet/*.parquet')")
        assert_same_bag(read.collect(), db.sql(people.PEOPLE_CSV_READ_SQL).fetchall())
        assert_same_bag(people.mean_income_by_job(spark, tables).collect(), db.sql(people.MEAN_INCOME_BY_JOB_SQL).fetchall())


def test_views_of_the_caller_stay(spark, odd):
    for name in ("retail_lines", "people_lines", "lines"):
        spark.range(3).createOrReplaceTempView(name)
    assert retail.country_price_sums(spark, odd).count() and people.city_head_counts(spark, odd, 4).count() == 4
    assert all(spark.table(name).agg(F.sum("id")).first()[0] == 3 for name in ("retail_lines", "people_lines", "lines"))
    for name in ("retail_lines", "people_lines", "lines"):
        spark.catalog.dropTempView(name)


def one_error_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_names_get_one_spelling(spark, tmp_path):
    # Made-up people lines with deliberate typing errors, other case, spaces and decomposed accents.
    jobs = ["cook"] * 30 + ["Cook ", "COOC", "cok", "cooks", "coook", "kook", "", " ", "nurse"] + ["nurze"] * 2 + ["e\u0301te\u0301"] * 12 + ["\u00e9t\u00e9", "et\u00e9", "a", "b"]
    cities = ["Izmir", "izmir", "\u0130zmir", "I\u0307zmir", "Rize"] * 12
    lines = [(0, people.PEOPLE_HEADER)] + [(i + 1, f"{i},Ada,30,K,{j},{cities[i]},1,car") for i, j in enumerate(jobs)]
    tables = str(tmp_path / "tables")
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(f"{tables}/people_feed.parquet")

    def repaired(values: list[str]) -> list[str | None]:
        forms = [unicodedata.normalize("NFC", v.strip(" ").upper().replace("\u0131", "I")) or None for v in values]
        counts = Counter(f for f in forms if f)
        better = {f: min((-m, o) for o, m in counts.items() if m >= 10 * n and one_error_apart(f, o))[1]
                  for f, n in counts.items() if any(m >= 10 * n and one_error_apart(f, o) for o, m in counts.items())}
        return [better.get(f, f) for f in forms]

    out = str(tmp_path / "out")
    got = {r.sirano: (r.job, r.city) for r in people.repair_job_and_city_names(spark, tables, out).collect()}
    assert got == dict(enumerate(zip(repaired(jobs), repaired(cities))))
    replaced = {r.form: (r.replacement, r.people) for r in spark.read.parquet(f"{current_output(spark, out)}/replaced").where("column = 'job'").collect()}
    assert replaced["COOC"] == ("COOK", 1) and "NURSE" not in replaced
