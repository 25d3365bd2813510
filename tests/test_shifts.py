"""Drift, feature importance and demand forecasts: exact parts against plain Python, the rest by their laws."""

from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecraft.operators.profile import distribution_shift
from tablecraft.plans import classifier, passengers, retail, sales


def plain_shift(a: list, b: list, numeric: bool) -> tuple:
    there = [[x for x in side if x is not None and x == x] for side in (a, b)]
    shares = [Counter(side) for side in there]
    gone = [1 - len(t) / len(side) for t, side in zip(there, (a, b))]
    if not all(there):
        return *gone, None
    share = lambda i, test: sum(n for x, n in shares[i].items() if test(x)) / len(there[i])
    values = set(there[0]) | set(there[1])
    if numeric:
        return *gone, max(abs(share(0, lambda x: x <= v) - share(1, lambda x: x <= v)) for v in values)
    return *gone, sum(abs(share(0, lambda x: x == v) - share(1, lambda x: x == v)) for v in values) / 2


def test_drift_matches_plain_shares(spark, odd):
    columns = ["home_planet", "cryo_sleep", "destination", "vip", "age", "spa"]
    a, b = ([[None if pd.isna(x) else x for x in frame[c]] for c in columns]
            for frame in (pd.read_parquet(f"{odd}/passenger_{t}.parquet").drop_duplicates("passenger_id") for t in ("train", "test")))
    got = {r.column: r[1:] for r in passengers.passenger_drift_report(spark, odd).collect()}
    assert len(got) == 12
    for name, x, y in zip(columns, a, b):
        assert got[name] == pytest.approx(plain_shift(x, y, name in ("age", "spa"))), name


def test_drift_laws(spark):
    a = spark.createDataFrame([("x", 1.0), ("y", float("nan")), (None, 3.0)], "t string, n double")
    b = spark.createDataFrame([("z", 9.0)], "t string, n double")
    distance = lambda x, y: {r.column: r.distance for r in distribution_shift(x, y, ["t"], ["n"]).collect()}
    assert distance(a, a) == {"t": 0, "n": 0} and distance(a, b) == distance(b, a) == {"t": 1, "n": 1}
    assert distance(a, b.where("t IS NULL")) == {"t": None, "n": None}


def test_importance_laws(spark, sf001):
    rows = {r.column: r for r in classifier.passenger_feature_importance(spark, sf001).collect()}
    assert set(rows) == {"home_planet", "cryo_sleep", "cabin", "destination", "age", "vip", "room_service", "food_court", "shopping_mall", "spa", "vr_deck"}
    assert len({r.auc for r in rows.values()}) == 1 and rows["age"].auc >= 0.72
    assert all(abs(r.importance - (r.auc - r.shuffled_auc)) < 1e-12 for r in rows.values())
    assert max(r.importance for r in rows.values()) > 0.02


def test_forecast_beats_the_last_span_and_ignores_the_test_span(spark, sf001, tmp_path):
    rows = {r.product_code: r for r in sales.forecast_product_demand(spark, sf001).collect()}
    lines = (retail.retail_lines(spark, sf001).distinct().where("quantity IS NOT NULL AND invoice_no NOT LIKE 'C%'")
             .withColumn("day", F.to_date(retail.invoice_ts())).where("day IS NOT NULL"))
    last = lines.agg(F.max("day")).first()[0]
    spans = defaultdict(Counter)
    for r in lines.select(F.upper(F.trim("stock_code")).alias("c"), "quantity", F.datediff(F.lit(last), "day").alias("ago")).collect():
        spans[r.c][r.ago // 28] += r.quantity
    assert {c: r.sold for c, r in rows.items()} == {c: s[0] for c, s in spans.items()}
    assert all((r.backtest is None) == (set(spans[c]) == {0}) and r.forecast is not None for c, r in rows.items())
    error = lambda guess: sum((guess(c) - s[0]) ** 2 for c, s in spans.items())
    assert error(lambda c: rows[c].backtest or 0) <= error(lambda c: spans[c][1])
    changed = retail.retail_lines(spark, sf001).withColumn("quantity", F.when(
        F.datediff(F.lit(last), F.to_date(retail.invoice_ts())) < 28, F.col("quantity") * 3).otherwise(F.col("quantity")))
    changed.write.parquet(f"{tmp_path}/retail_lines.parquet")
    again = {r.product_code: r.backtest for r in sales.forecast_product_demand(spark, str(tmp_path)).collect()}
    assert again == {c: r.backtest for c, r in rows.items()}
