"""Scoring texts by quality, learned from pairs of a good and a poor document.

A Bradley-Terry model says how likely one document is preferred to another: the logistic
function of the difference of their scores, here weighted sums of text features.  The weights
minimise the logistic loss over pairs of a good and a poor labelled document.  A second
logistic fit turns scores into the probability of the label "good".

Missing or repeated values: a missing text is scored like an empty one; rows without a label
or an id are scored but teach nothing.  With labels of one kind only, every score is their share.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the weights are fitted on, at most; they are drawn by a hash of their id.
TRAINING_ROWS = 20_000
#: Pairs that the weights are fitted on; each draws a good and a poor document.
PAIRS = 200_000
#: Scores from here on count as good.
GOOD = 0.3
SIGNS = str.maketrans("", "", "#*$%&|<>!")


def features(text: str | None) -> list[float]:
    """Shares of signs, capitals and repetition in a text, each also as whether it is more than a trace."""
    text = text or ""
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, size = max(1, len(words)), max(1, len(text))
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    shares = [
        (len(text) - len(text.translate(SIGNS))) / size, sum(w.isupper() and len(w) > 1 for w in words) / n,
        1 - np.log1p(len(counts)) / np.log1p(n), 1 - pairs / max(1, n - 1), max(counts.values(), default=0) / n,
        1 - len(set(lines)) / max(1, len(lines)), sum(map(str.isdigit, text)) / size,
        sum(not w[-1].isalnum() for w in words) / n]
    return [*shares, *(min(1, 20 * x) for x in shares), *(np.sqrt(x) for x in shares), np.log1p(n), float(n < 5),
            min(20, size / n) / 10]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights that minimise the logistic loss of labels ``y``, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + ridge * np.eye(len(w)), x.T @ (p - y) / len(y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


class PairwiseModel:
    """Feature weights learned from preference pairs, with the fit that turns scores into probabilities.

    ``cut`` lies midway between the scores that all but 1 in 200 good documents reach and all but 1 in 200 poor ones miss.
    """

    def __init__(self, x: np.ndarray, good: np.ndarray, seed: int = 7):
        self.share, whole = float(good.mean()) if len(good) else 0.5, x
        self.weights = None
        if len(good) and 0 < self.share < 1:
            self.center, self.scale = x.mean(0), x.std(0) + 1e-9
            x = (x - self.center) / self.scale
            draw = np.random.default_rng(seed)
            better, worse = draw.choice(np.flatnonzero(good), PAIRS), draw.choice(np.flatnonzero(~good), PAIRS)
            turned = draw.random(PAIRS) < 0.5
            difference = np.where(turned[:, None], x[worse] - x[better], x[better] - x[worse])
            self.weights = fit_logistic(difference, ~turned, 1e-4)
            self.line = fit_logistic(np.stack([x @ self.weights, np.ones(len(x))], 1), good, 1e-6)
        scores = self.score(whole)
        self.cut = float(np.quantile(scores[good], 0.005) + np.quantile(scores[~good], 0.995)) / 2 if self.weights is not None else 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.weights is None or not len(x):
            return np.full(len(x), self.share)
        value = (x - self.center) / self.scale @ self.weights * self.line[0] + self.line[1]
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"good": batch["good"], "x": pa.array([features(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))})


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          rows: int = TRAINING_ROWS) -> PairwiseModel:
    """Fit a model on at most ``rows`` labelled documents."""
    drawn = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, (F.col(label) == 1).alias("good"))
             .orderBy(F.xxhash64(key), key).limit(rows))
    found = (docs.select(key, text).join(F.broadcast(drawn), key).select("good", F.col(text).alias("text"))
             .mapInArrow(with_features, "good boolean, x array<double>").toArrow())
    x = np.array(found["x"].to_pylist(), float).reshape(len(found), len(features("")))
    return PairwiseModel(x, found["good"].to_numpy().astype(bool))


def score_quality(docs: DataFrame, model: PairwiseModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), in place of any column of that name."""
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch[text]], float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(x))], [*batch.schema.names, "score"])

    return kept.mapInArrow(score, kept.withColumn("score", F.lit(0.0)).schema)


def best_share(scored: DataFrame, share: float, error: float = 0.001) -> DataFrame:
    """The rows of the highest scores: those from the quantile ``1 - share`` on."""
    cut = scored.agg(F.percentile_approx("score", 1 - share, int(1 / error))).first()[0]
    return scored.where(F.col("score") >= F.lit(cut))


def held_out(key: str = "doc_id"):
    """Whether a document's label is kept for testing: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and verdict of every document; a fifth of the labels is held out of training."""
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    model = train(docs, labels.where(~held_out()))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
