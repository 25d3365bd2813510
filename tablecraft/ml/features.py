"""Feature pipelines: category indexes, indicator vectors, hashed booleans, assembly, scaling.

Every stage is a built-in ``pyspark.ml`` transformer, so fitting is a handful of
distributed aggregations (category counts, column moments) and transforming is a
per-row JVM expression.  Multi-column estimators fit all columns in one pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (FeatureHasher, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATEGORICAL = ["home_planet", "destination", "cabin_deck", "cabin_side"]
BOOLEAN = ["cryo_sleep", "vip"]
NUMERIC = ["age", "room_service", "food_court", "shopping_mall", "spa", "vr_deck"]
HASH_WIDTH = 16


def index_categories(cols: list[str], suffix: str = "_index") -> StringIndexer:
    """Category to index, most frequent first, ties alphabetical; NULL and unseen get k."""
    return StringIndexer(inputCols=cols, outputCols=[c + suffix for c in cols], handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def one_hot(cols: list[str], suffix: str = "_onehot") -> OneHotEncoder:
    """Index to indicator vector with no slot dropped (width k + 1 after ``index_categories``)."""
    return OneHotEncoder(inputCols=cols, outputCols=[c.replace("_index", "") + suffix for c in cols], dropLast=False)


def hash_booleans(cols: list[str], width: int = HASH_WIDTH, suffix: str = "_hashed") -> list[FeatureHasher]:
    """Each boolean column hashed alone: its value sets one of ``width`` slots, NULL sets none."""
    return [FeatureHasher(inputCols=[c], outputCol=c + suffix, numFeatures=width) for c in cols]


def flag_booleans(cols: list[str], suffix: str = "_flag") -> SQLTransformer:
    """Each boolean column as 1.0 / 0.0, NULL counted as 0.0."""
    exprs = ", ".join(f"CAST(COALESCE(`{c}`, false) AS DOUBLE) AS `{c}{suffix}`" for c in cols)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def assemble(cols: list[str], output: str = "features") -> VectorAssembler:
    """One vector from the listed columns; a NULL number becomes NaN, rows are never dropped."""
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="keep")


def scale(input_col: str = "features", output: str = "scaled") -> StandardScaler:
    """Divide each feature by its sample standard deviation, without centring (0 where it is 0)."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=False, withStd=True)


def feature_stages(categorical: list[str] = CATEGORICAL, boolean: list[str] = BOOLEAN,
                   numeric: list[str] = NUMERIC, boolean_encoding: str = "hash",
                   forbidden: tuple[str, ...] = ("transported", "passenger_id", "name", "label")) -> list:
    """Stages that turn cleaned rows into a scaled feature vector ``scaled``.

    Order in the vector: indicator vectors, boolean encodings, numeric columns.
    The target and identifiers are rejected as features.
    """
    used = set(categorical) | set(boolean) | set(numeric)
    bad = used & set(forbidden)
    if bad:
        raise ValueError(f"not allowed among features: {sorted(bad)}")
    stages: list = []
    inputs: list[str] = []
    if categorical:
        idx = index_categories(categorical)
        stages += [idx, one_hot(idx.getOutputCols())]
        inputs += [c + "_onehot" for c in categorical]
    if boolean:
        if boolean_encoding == "hash":
            stages += hash_booleans(boolean)
            inputs += [c + "_hashed" for c in boolean]
        else:
            stages.append(flag_booleans(boolean))
            inputs += [c + "_flag" for c in boolean]
    inputs += list(numeric)
    stages += [assemble(inputs), scale()]
    return stages


def fit_features(df: DataFrame, **kwargs) -> PipelineModel:
    """Fit the feature stages on ``df`` (for example the training rows) as one model."""
    return Pipeline(stages=feature_stages(**kwargs)).fit(df)


def as_array(col: str, name: str | None = None):
    """A vector column as array<double> (for storage in plain formats or comparison)."""
    return vector_to_array(F.col(col)).alias(name or col)


def write_features(df: DataFrame, path: str, id_col: str, cols: list[str]) -> None:
    """Store typed vectors with their id as parquet (vectors keep their type and every bit)."""
    df.select(id_col, *cols).write.mode("errorifexists").parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
