"""Classifier stages, metrics and model storage."""

import itertools
import random

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablecraft.ml import features as feat
from tablecraft.plans import classifier
from tablecraft.sources.storage import current_output


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_target_rejected_as_feature():
    with pytest.raises(ValueError):
        feat.feature_stages(numeric=["age", "transported"])


def test_evaluation_laws(spark, sf001):
    r = classifier.evaluate_passenger_model(spark, sf001).first()
    assert r.rows >= 400 and r.auc >= 0.72
    for v in (r.auc, r.accuracy, r.precision, r.recall, r.f1):
        assert 0.0 <= v <= 1.0
    assert r.recall == pytest.approx(r.accuracy, abs=1e-12)


def test_classify_writes_every_stage(spark, odd, tmp_path):
    r = classifier.classify_passengers(spark, odd, str(tmp_path)).first()
    out = Path(current_output(spark, str(tmp_path)))
    assert r.recall == pytest.approx(r.accuracy, abs=1e-12)
    for part in ("typed/train", "typed/test", "cleaned/train", "cleaned/test", "features", "model", "predictions"):
        assert (out / part).exists()
    preds = spark.read.parquet(str(out / "predictions"))
    assert preds.count() == spark.read.parquet(f"{odd}/passenger_test.parquet").count()
    again = classifier.classify_passengers(spark, odd, str(tmp_path)).first()
    assert again == r and Path(current_output(spark, str(tmp_path))) != out


def test_model_round_trip_and_scores(spark, odd):
    assert classifier.model_store_roundtrip(spark, odd).first().changed == 0
    scores = classifier.score_passengers(spark, odd)
    rows = scores.collect()
    assert len(rows) == spark.read.parquet(f"{odd}/passenger_test.parquet").count()
    by_id = {}
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
        assert by_id.setdefault(r.passenger_id, (r.probability, r.prediction)) == (r.probability, r.prediction)


def test_scoring_after_other_jobs_in_the_same_session(spark, odd):
    from tablecraft.plans import retail
    retail.retail_validation_report(spark, odd).collect()
    assert classifier.model_store_roundtrip(spark, odd).first().changed == 0


def test_scoring_after_observed_metrics_in_the_session(spark, odd):
    from pyspark.sql import Observation
    seen = Observation("rows_seen")
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 5
    assert classifier.model_store_roundtrip(spark, odd).first().changed == 0
