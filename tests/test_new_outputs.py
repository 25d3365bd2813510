"""Reruns into one output folder, saved models, exact CSV text, repeatable samples and job laws without SQL."""

import pytest

from tablecraft.plans import classifier, corpus, people, retail, sales
from tablecraft.sources.delimited import read_csv_exact, write_csv
from tablecraft.sources.storage import current_output, replaces_output


def test_a_stopped_rerun_leaves_the_earlier_output_current(spark, odd, tmp_path):
    out = str(tmp_path)
    want = sorted(corpus.word_counts(spark, odd, out).collect())
    assert sorted(corpus.word_counts(spark, odd, out).collect()) == want
    current = current_output(spark, out)

    @replaces_output
    def stops(spark, tables, out):
        spark.range(3).write.parquet(out)
        raise RuntimeError("stopped halfway")

    with pytest.raises(RuntimeError):
        stops(spark, odd, out)
    assert current_output(spark, out) == current
    assert sorted(spark.read.parquet(current).collect()) == want


def test_csv_keeps_line_breaks_backslashes_and_null(spark, tmp_path):
    # Invented texts with every character that CSV files treat specially.
    texts = ["a\nb", "a\rb", "\r\n", "\\N", "\\n", "\\\\n", "ends in \\", 'a "quoted"; b', '"', "", " pad ", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    write_csv(df, f"{tmp_path}/t", sep=";")
    assert dict(read_csv_exact(spark, f"{tmp_path}/t", df.schema, sep=";").collect()) == dict(enumerate(texts))


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    def drawn():
        return retail.retail_sample_fraction(spark, sf001).groupBy(*retail.COLUMNS).count().collect()
    want, split = sorted(drawn(), key=str), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sorted(drawn(), key=str) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    n = retail.retail_lines(spark, sf001).count()
    assert abs(sum(r["count"] for r in want) - 0.7 * n) <= 4 * (0.7 * n) ** 0.5 + 1


def test_evaluation_and_scoring_use_the_saved_model(spark, odd, tmp_path):
    classifier.train_passenger_forest(spark, odd, str(tmp_path))
    saved = current_output(spark, str(tmp_path))
    row = classifier.evaluate_passenger_model(spark, odd, str(tmp_path)).first()
    assert current_output(spark, str(tmp_path)) == saved and abs(row.recall - row.accuracy) < 1e-9
    scores = classifier.score_passengers(spark, odd, model_dir=str(tmp_path))
    assert scores.count() == spark.read.parquet(f"{odd}/passenger_test.parquet").count()


@pytest.mark.parametrize("tune,grid", [(classifier.tune_boosted_trees, "rounds"), (classifier.tune_passenger_forest, "trees")])
def test_tuning_chooses_the_best_and_saves_it(spark, odd, tmp_path, tune, grid):
    rows = tune(spark, odd, str(tmp_path), folds=3, **{grid: (2, 4)}).collect()
    best = max(rows, key=lambda r: (r.mean_auc, -r[0]))
    assert [r[0] for r in rows if r.chosen] == [best[0]]
    model = classifier.models.load_model(f"{current_output(spark, str(tmp_path))}/model")
    assert len(model.stages[-1].trees) == best[0]


def test_recommended_codes_are_new_to_the_customer(spark, sf001):
    rows = sales.recommend_products(spark, sf001).collect()
    lines = retail.retail_lines(spark, sf001).where("customer_id IS NOT NULL AND NOT startswith(invoice_no, 'C')")
    bought = {(r.customer_id, r.stock_code) for r in lines.select("customer_id", "stock_code").distinct().collect()}
    codes, by_customer = {c for _, c in bought}, {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.rank)):
        by_customer.setdefault(r.customer_id, []).append(r)
    assert set(by_customer) == {c for c, _ in bought}
    for customer, some in by_customer.items():
        have = sum((customer, c) in bought for c in codes)
        assert [r.rank for r in some] == list(range(1, min(10, len(codes) - have) + 1))
        assert not any((customer, r.stock_code) in bought for r in some)
        assert all(a.score >= b.score for a, b in zip(some, some[1:]))


def test_city_quartiles_are_incomes_of_the_right_rank(spark, sf001):
    incomes = {}
    for r in people.standardize_people(people.people_feed(spark, sf001)).select("city", "income").collect():
        incomes.setdefault(r.city, []).extend([] if r.income is None else [r.income])
    rows = people.people_income_quartiles_by_city(spark, sf001).collect()
    assert {r.city: r.incomes for r in rows} == {c: len(v) for c, v in incomes.items()}
    for r in rows:
        n, values = r.incomes, sorted(incomes[r.city])
        for p, q in zip((0.25, 0.5, 0.75), r[2:]):
            assert q is None if n == 0 else any(v == q and abs(i - p * n) <= 0.01 * n + 1 for i, v in enumerate(values, 1))


def test_found_types_are_the_narrowest_that_fit(spark):
    lines = [people.PEOPLE_HEADER, "1,a,30,true,x,,4250,", "2,b,3000000000,FALSE,7,,4.800,", ",,,,,,,", "3,c,,,y,,4250.0,,more"]
    feed = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    found = {r.column: (r.type, r.filled) for r in people.column_types(feed).collect()}
    assert found == {"sirano": ("int", 3), "isim": ("string", 3), "yas": ("bigint", 2), "cinsiyet": ("boolean", 2),
                     "meslek": ("string", 3), "sehir": ("string", 0), "aylik_gelir": ("double", 3), "mal_mulk": ("string", 0)}
