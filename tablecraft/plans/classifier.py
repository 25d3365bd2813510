"""The passenger classifier: type, clean, encode, train, evaluate.

Stages hand DataFrames to each other and also persist their outputs (typed,
cleaned and feature tables, the saved model, predictions) in a run folder, so a
stopped run can be repeated and every output is replaced by the new run's copy.
Statistics are fitted on training rows only: medians on ``passenger_train``,
encoders and the classifier on the training part of the hashed id split.  Features
and classifier are saved together as one pipeline model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.ml import features as feat
from tablecraft.ml import models
from tablecraft.ml.folds import grow_boosted, grow_forest
from tablecraft.ml.metrics import class_metrics, exact_auc
from tablecraft.operators import cleaning
from tablecraft.operators.joins import lookup
from tablecraft.operators.ordering import sort_with_position
from tablecraft.operators.sampling import hash_split
from tablecraft.plans.passengers import (CABIN_PARTS, ID, MISSING_CABIN, NUMERIC, SPENDS, TARGET, age_as_int,
                                         test_table, train_table)
from tablecraft.sources.storage import checkpointed, current_output, fresh_dir, replaces_output

TYPED_COLUMNS = ["passenger_id", "home_planet", "cryo_sleep", "cabin", "destination", "age", "vip", "room_service",
                 "food_court", "shopping_mall", "spa", "vr_deck", "name", "transported"]
CLEAN_COLUMNS = ["passenger_id", "home_planet", "cryo_sleep", "destination", "age", "vip", "room_service",
                 "food_court", "shopping_mall", "spa", "vr_deck", "transported", "cabin_deck", "cabin_side"]
SPLIT_SEED = 47
TRAIN_SHARE = 0.75


# --- stage functions (DataFrame in, DataFrame out) ---------------------------------------


def typed(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage 1: age as integer; the test table gains an empty label column."""
    test = test if TARGET in test.columns else test.withColumn(TARGET, F.lit(None).cast("boolean"))
    return age_as_int(train).select(*TYPED_COLUMNS), age_as_int(test).select(*TYPED_COLUMNS)


def cleaned(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage 2: median age fitted on train, cabin split, category and spend fills.

    The name is dropped; the id stays as a non-feature; NULL booleans stay NULL.
    """
    fitted = cleaning.medians(train, ["age"], rel_error=0.01)

    def clean(df: DataFrame) -> DataFrame:
        out = cleaning.fill_with(df, fitted)
        out = cleaning.split_column(out, "cabin", CABIN_PARTS, "/", MISSING_CABIN)
        out = cleaning.fill_category(out, ["home_planet", "destination"])
        out = cleaning.fill_numeric(out, SPENDS)
        return out.drop("name").select(*CLEAN_COLUMNS)
    return clean(train), clean(test)


def with_part(df: DataFrame) -> DataFrame:
    """Adds 'part': the hashed id split of the training table into train and test."""
    return df.withColumn("part", hash_split(df, ID, TRAIN_SHARE, SPLIT_SEED))


def held_out_metrics(scored: DataFrame) -> DataFrame:
    """One row: rows, exact AUC and the weighted class metrics of scored labelled rows.

    The narrow scored rows (label, probability, prediction) are checkpointed once so
    the metrics do not score the data again; each metric is a one-row aggregate and
    the bounded values are combined on the driver.
    """
    spark = scored.sparkSession
    narrow = checkpointed(scored.select("label", "probability", "prediction"))
    auc = exact_auc(narrow, "label", "probability").first()
    cls = class_metrics(narrow, "label", "prediction").first()
    return spark.createDataFrame(
        [(auc["positives"] + auc["negatives"], auc["auc"], cls["accuracy"], cls["precision"], cls["recall"],
          cls["f1"])],
        "rows bigint, auc double, accuracy double, precision double, recall double, f1 double")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _stage1(spark: SparkSession, tables: str, out: str) -> tuple[DataFrame, DataFrame]:
    tr, te = typed(train_table(spark, tables), test_table(spark, tables))
    return _write(tr, f"{out}/typed/train"), _write(te, f"{out}/typed/test")


def _stage2(tr: DataFrame, te: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    ctr, cte = cleaned(tr, te)
    return _write(ctr, f"{out}/cleaned/train"), _write(cte, f"{out}/cleaned/test")


def _tagged(train: DataFrame, test: DataFrame) -> DataFrame:
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


# --- jobs ------------------------------------------------------------------------------


@replaces_output
def prepare_passenger_schema(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Typed train and test rows (age as integer), written apart and read back."""
    tr, te = _stage1(spark, tables, out)
    return _tagged(tr, te).select("split", *TYPED_COLUMNS)


@replaces_output
def prepare_passengers(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Cleaned train and test rows (medians from train), written apart and read back."""
    tr, te = _stage2(*typed(train_table(spark, tables), test_table(spark, tables)), out)
    return _tagged(tr, te).select("split", *CLEAN_COLUMNS)


@replaces_output
def passenger_features(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Feature vectors of train and test rows from encoders fitted on cleaned train rows."""
    tr, te = cleaned(*typed(train_table(spark, tables), test_table(spark, tables)))
    model = feat.fit_features(tr)
    rows = model.transform(_tagged(tr, te))
    stored = _write(rows.select("split", ID, F.col(TARGET).cast("double").alias("label"), "features", "scaled"),
                    f"{out}/features")
    return stored.select("split", ID, "label", feat.as_array("features"), feat.as_array("scaled"))


@replaces_output
def train_passenger_forest(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Forest (20 trees, depth 5, seed 1) on the training part, saved with its features.

    Returns one row per tree: its weight, node count and depth.
    """
    tr, _ = cleaned(*typed(train_table(spark, tables), test_table(spark, tables)))
    part = models.with_label(with_part(tr).filter(F.col("part") == "train"), TARGET)
    model = models.train(part, feat.feature_stages(), models.forest())
    models.save_model(model, f"{out}/model")
    rf = model.stages[-1]
    rows = [(i, float(w), t.numNodes, t.depth) for i, (t, w) in enumerate(zip(rf.trees, rf.treeWeights))]
    return spark.createDataFrame(rows, "tree int, weight double, nodes int, depth int")


def evaluate_passenger_model(spark: SparkSession, tables: str, model_dir: str | None = None) -> DataFrame:
    """Held-out quality of the saved forest: rows, AUC, accuracy, weighted P/R/F1.

    ``model_dir`` is the output folder of ``train_passenger_forest``; that stage runs first
    only where the folder holds no model yet.
    """
    model_dir = model_dir or fresh_dir(spark, "evaluate_passenger_model")
    if current_output(spark, model_dir) is None:
        train_passenger_forest(spark, tables, model_dir)
    model = models.load_model(f"{current_output(spark, model_dir)}/model")
    tr, _ = cleaned(*typed(train_table(spark, tables), test_table(spark, tables)))
    held_out = models.with_label(with_part(tr), TARGET).filter(F.col("part") == "test")
    return held_out_metrics(models.predict(model, held_out, ["label"]))


@replaces_output
def classify_passengers(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """All five stages end to end, persisting every stage; returns held-out metrics.

    Also writes predictions for every passenger_test row to ``predictions``.
    """
    tr, te = _stage2(*_stage1(spark, tables, out), out)
    labelled = models.with_label(with_part(tr), TARGET)
    fit_rows = labelled.filter(F.col("part") == "train")
    feature_model = feat.fit_features(fit_rows)
    stored = _write(feature_model.transform(labelled).select(ID, "part", "label", "scaled"), f"{out}/features")
    forest_model = models.forest().fit(stored.filter(F.col("part") == "train"))
    model = models.combine(feature_model, forest_model)
    models.save_model(model, f"{out}/model")
    models.predict(model, te, [ID]).write.mode("errorifexists").parquet(f"{out}/predictions")
    scored = models.predict(model, labelled.filter(F.col("part") == "test"), ["label"])
    return held_out_metrics(scored)


def fitted_forest(spark: SparkSession, tables: str):
    """Forest with its features, fitted on all cleaned training rows; and cleaned test rows."""
    tr, te = cleaned(*typed(train_table(spark, tables), test_table(spark, tables)))
    model = models.train(models.with_label(tr, TARGET), feat.feature_stages(), models.forest())
    return model, te


@replaces_output
def score_passengers(spark: SparkSession, tables: str, out: str, model_dir: str | None = None) -> DataFrame:
    """Probability and predicted class for every passenger_test row, written and read back.

    Scores with the forest saved in ``model_dir``, an output folder of ``train_passenger_forest``,
    or else with one fitted on all training rows and saved beside the predictions.
    """
    if model_dir is None:
        model, te = fitted_forest(spark, tables)
        models.save_model(model, f"{out}/model")
        saved = out
    else:
        _, te = cleaned(*typed(train_table(spark, tables), test_table(spark, tables)))
        saved = current_output(spark, model_dir)
    return _write(models.predict(models.load_model(f"{saved}/model"), te, [ID]), f"{out}/predictions")


@replaces_output
def model_store_roundtrip(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Scores of the fitted model and of its saved-and-loaded copy: rows and changed rows."""
    model, te = fitted_forest(spark, tables)
    models.save_model(model, f"{out}/model")
    before = models.predict(model, te, [ID])
    after = (models.predict(models.load_model(f"{out}/model"), te, [ID]).dropDuplicates([ID])
             .select(ID, F.col("probability").alias("p2"), F.col("prediction").alias("c2")))
    joined = lookup(before, after, ID, "left")
    changed = ~(F.col("probability").eqNullSafe(F.col("p2")) & F.col("prediction").eqNullSafe(F.col("c2")))
    return joined.agg(F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("changed"))


def _gbt_rows(spark: SparkSession, tables: str) -> DataFrame:
    tr, _ = cleaned(*typed(train_table(spark, tables), test_table(spark, tables)))
    return models.with_label(with_part(tr), TARGET)


@replaces_output
def train_boosted_trees(spark: SparkSession, tables: str, out: str, rounds: int = 100) -> DataFrame:
    """Gradient-boosted trees (seed 1) on the training part; rows, AUC and accuracy held out."""
    rows = _gbt_rows(spark, tables)
    train = rows.filter(F.col("part") == "train")
    features = feat.fit_features(train, boolean_encoding="flag")
    _, grown = grow_boosted(tree_rows(features, train), [rounds], ID, folds=0)
    model = models.with_trees(features, grown, rounds, boosts=True)
    models.save_model(model, f"{out}/model")
    scored = models.predict(model, rows.filter(F.col("part") == "test"), ["label"])
    return held_out_metrics(scored).select("rows", "auc", "accuracy")


def tree_rows(features: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with the ``features`` that trees are grown on.

    Fitting the stages on all rows gives a fold nothing of its held-out rows: a category that only they have is an
    indicator that is 0 wherever the fold learns, and ``features`` are taken before scaling.
    """
    return features.transform(rows).select(ID, "label", "features")


@replaces_output
def tune_boosted_trees(spark: SparkSession, tables: str, out: str, rounds: tuple[int, ...] = (100, 200, 300),
                       folds: int = 10) -> DataFrame:
    """Boosting rounds chosen by k-fold cross-validated exact AUC on the training part.

    The trees of all folds and those of an ensemble on the whole training part grow together (``ml.folds``); the first
    trees of the latter, as many as chosen, are saved.
    """
    rows = _gbt_rows(spark, tables).filter(F.col("part") == "train").drop("part")
    features = feat.fit_features(rows, boolean_encoding="flag")
    scores, grown = grow_boosted(tree_rows(features, rows), list(rounds), ID, folds=folds)
    best = models.best_setting(scores)
    models.save_model(models.with_trees(features, grown, best, boosts=True), f"{out}/model")
    return spark.createDataFrame([(r, auc, r == best) for r, auc in scores], "rounds int, mean_auc double, chosen boolean")


@replaces_output
def tune_passenger_forest(spark: SparkSession, tables: str, out: str, trees: tuple[int, ...] = (100, 200, 300),
                          folds: int = 10) -> DataFrame:
    """Number of forest trees chosen by k-fold cross-validated exact AUC.

    A forest on the whole training part grows along with those of the folds; its first trees, as many as chosen, are saved.
    """
    rows = _gbt_rows(spark, tables).filter(F.col("part") == "train").drop("part")
    features = feat.fit_features(rows, boolean_encoding="flag")
    scores, grown = grow_forest(tree_rows(features, rows), list(trees), ID, folds=folds)
    best = models.best_setting(scores)
    models.save_model(models.with_trees(features, grown, best, boosts=False), f"{out}/model")
    return spark.createDataFrame([(n, auc, n == best) for n, auc in scores], "trees int, mean_auc double, chosen boolean")


#: The raw column behind each group of cleaned ones.
RAW_COLUMNS = {c: [c] for c in ("home_planet", "cryo_sleep", "destination", "age", "vip", *SPENDS)} | {"cabin": ["cabin_deck", "cabin_side"]}


def passenger_feature_importance(spark: SparkSession, tables: str, turns: int = 5, seed: int = 1) -> DataFrame:
    """How much held-out AUC the forest loses when the values of one raw column are exchanged among the passengers.

    In each turn the passengers stand in a random circle and take every value from the next one.  All columns and turns are
    scored in one pass.
    """
    rows, _ = cleaned(*typed(train_table(spark, tables), test_table(spark, tables)))
    rows = models.with_label(with_part(rows), TARGET)
    model = models.train(rows.where("part = 'train'"), feat.feature_stages(), models.forest())
    own = [c for cols in RAW_COLUMNS.values() for c in cols]
    held_out = checkpointed(rows.where("part = 'test'").select("label", ID, *own))
    n, everything = held_out.count(), held_out.select(F.lit("").alias("column"), F.lit(0).alias("turn"), "label", *own)
    for turn in range(turns if n else 0):
        circle = sort_with_position(held_out, [F.xxhash64(F.lit(seed), F.lit(turn), ID), F.col(ID)])
        given = circle.select((F.col("position") % n + 1).alias("position"), F.struct(*own).alias("given"))
        mixed = circle.join(given, "position").withColumn("column", F.explode(F.array(*map(F.lit, RAW_COLUMNS))))
        raw = {c: name for name, cols in RAW_COLUMNS.items() for c in cols}
        everything = everything.union(mixed.select("column", F.lit(turn), "label", *[
            F.when(F.col("column") == raw[c], F.col("given")[c]).otherwise(F.col(c)).alias(c) for c in own]))
    areas = checkpointed(exact_auc(models.predict(model, everything, ["column", "turn", "label"]), "label", "probability", by=["column", "turn"]))
    names = spark.createDataFrame([(c,) for c in RAW_COLUMNS], "column string")
    whole = areas.where("column = ''").agg(F.max("auc").alias("auc"))  # one row
    return (names.crossJoin(F.broadcast(whole)).join(areas.groupBy("column").agg(F.avg("auc").alias("shuffled_auc")), "column", "left")
            .withColumn("importance", F.col("auc") - F.col("shuffled_auc")))


# --- single feature steps --------------------------------------------------------------


def index_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Home planet and destination indexes fitted on train, applied to train and test."""
    cols = ["home_planet", "destination"]
    model = feat.index_categories(cols).fit(train_table(spark, tables))
    both = _tagged(train_table(spark, tables).select(ID, *cols), test_table(spark, tables).select(ID, *cols))
    return model.transform(both).select("split", ID, "home_planet_index", "destination_index")


def one_hot_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Indicator vector of the indexed home planet, width k + 1."""
    df = train_table(spark, tables)
    idx = feat.index_categories(["home_planet"]).fit(df).transform(df)
    enc = feat.one_hot(["home_planet_index"]).fit(idx).transform(idx)
    return enc.select(ID, feat.as_array("home_planet_onehot"))


def hash_boolean_features(spark: SparkSession, tables: str) -> DataFrame:
    """Sleep and VIP flags each hashed into a 16-slot vector, with the count of set slots."""
    df = train_table(spark, tables)
    for h in feat.hash_booleans(["cryo_sleep", "vip"]):
        df = h.transform(df)
    out = df.select(ID, vector_to_array("cryo_sleep_hashed").alias("cryo_hashed"),
                    vector_to_array("vip_hashed").alias("vip_hashed"))
    ones = F.size(F.filter(F.concat("cryo_hashed", "vip_hashed"), lambda x: x == 1.0))
    return out.withColumn("nonzeros", ones.cast("int"))


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """The six numeric columns as one vector, NULL as NaN."""
    df = train_table(spark, tables)
    return feat.assemble(NUMERIC).transform(df).select(ID, feat.as_array("features"))


def scaled_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Filled numeric features divided by their sample deviation (vector column ``scaled``)."""
    df = cleaning.fill_numeric(age_as_int(train_table(spark, tables)), NUMERIC)
    assembled = feat.assemble(NUMERIC).transform(df)
    return feat.scale().fit(assembled).transform(assembled).select(ID, "scaled")


def scale_features(spark: SparkSession, tables: str) -> DataFrame:
    """Scaled numeric features as arrays."""
    return scaled_vectors(spark, tables).select(ID, feat.as_array("scaled"))


@replaces_output
def feature_store_roundtrip(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Scaled vectors stored with their id and read back unchanged."""
    feat.write_features(scaled_vectors(spark, tables), out, ID, ["scaled"])
    return feat.read_features(spark, out).select(ID, feat.as_array("scaled"))


def attach_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each scaled feature row with its own label, labels taken once per passenger."""
    labels = (train_table(spark, tables).select(ID, F.col(TARGET).cast("double").alias("label"))
              .dropDuplicates([ID]))
    return lookup(scale_features(spark, tables), labels, ID, "inner").select(ID, "scaled", "label")


def auc_of_spend_score(spark: SparkSession, tables: str) -> DataFrame:
    """Exact AUC of minus the summed service spends against the label."""
    df = train_table(spark, tables)
    spend = sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("room_service", "spa", "vr_deck"))
    return exact_auc(df.select((-spend).alias("s"), F.col(TARGET).cast("int").alias("y")), "y", "s")


def weighted_class_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of 'asleep means transported'."""
    df = train_table(spark, tables).select(
        F.when(F.col("cryo_sleep"), 1.0).otherwise(0.0).alias("prediction"),
        F.col(TARGET).cast("double").alias("label"))
    return class_metrics(df, "label", "prediction")


# --- expected results as DuckDB SQL ------------------------------------------------

PREPARE_PASSENGER_SCHEMA_SQL = """
SELECT 'train' AS split, * REPLACE (CAST(trunc(age) AS INTEGER) AS age) FROM passenger_train
UNION ALL
SELECT 'test', passenger_id, home_planet, cryo_sleep, cabin, destination, CAST(trunc(age) AS INTEGER), vip,
       room_service, food_court, shopping_mall, spa, vr_deck, name, NULL FROM passenger_test"""

ASSEMBLE_FEATURES_SQL = """
SELECT passenger_id, [COALESCE(age, 'NaN'::DOUBLE), COALESCE(room_service, 'NaN'::DOUBLE),
       COALESCE(food_court, 'NaN'::DOUBLE), COALESCE(shopping_mall, 'NaN'::DOUBLE),
       COALESCE(spa, 'NaN'::DOUBLE), COALESCE(vr_deck, 'NaN'::DOUBLE)] AS features
FROM passenger_train"""

_FILLED = """
SELECT passenger_id, COALESCE(CAST(trunc(age) AS INTEGER), 0)::DOUBLE AS age,
       COALESCE(room_service, -1)::DOUBLE AS room_service, COALESCE(food_court, -1)::DOUBLE AS food_court,
       COALESCE(shopping_mall, -1)::DOUBLE AS shopping_mall, COALESCE(spa, -1)::DOUBLE AS spa,
       COALESCE(vr_deck, -1)::DOUBLE AS vr_deck FROM passenger_train"""

SCALE_FEATURES_SQL = f"""
WITH f AS ({_FILLED}),
s AS (SELECT stddev_samp(age) a, stddev_samp(room_service) b, stddev_samp(food_court) c,
             stddev_samp(shopping_mall) d, stddev_samp(spa) e, stddev_samp(vr_deck) g FROM f)
SELECT passenger_id, [CASE WHEN a = 0 THEN 0 ELSE age / a END, CASE WHEN b = 0 THEN 0 ELSE room_service / b END,
       CASE WHEN c = 0 THEN 0 ELSE food_court / c END, CASE WHEN d = 0 THEN 0 ELSE shopping_mall / d END,
       CASE WHEN e = 0 THEN 0 ELSE spa / e END, CASE WHEN g = 0 THEN 0 ELSE vr_deck / g END] AS scaled
FROM f, s"""

FEATURE_STORE_ROUNDTRIP_SQL = SCALE_FEATURES_SQL

ATTACH_LABELS_SQL = f"""
WITH sc AS ({SCALE_FEATURES_SQL}),
l AS (SELECT DISTINCT passenger_id, CASE WHEN transported THEN 1.0 ELSE 0.0 END::DOUBLE AS label FROM passenger_train)
SELECT sc.passenger_id, sc.scaled, l.label FROM sc JOIN l USING (passenger_id)"""

AUC_OF_SPEND_SCORE_SQL = """
WITH s AS (SELECT -(COALESCE(room_service, 0)::DOUBLE + COALESCE(spa, 0)::DOUBLE + COALESCE(vr_deck, 0)::DOUBLE) AS s,
                  transported AS y FROM passenger_train),
r AS (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS rk FROM s),
c AS (SELECT count(*) FILTER (WHERE y) AS p, count(*) FILTER (WHERE NOT y) AS n,
             sum(rk) FILTER (WHERE y) AS rs FROM r)
SELECT p AS positives, n AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc FROM c"""

WEIGHTED_CLASS_METRICS_SQL = """
WITH d AS (SELECT CASE WHEN cryo_sleep THEN 1 ELSE 0 END AS p, CASE WHEN transported THEN 1 ELSE 0 END AS t
           FROM passenger_train),
k AS (SELECT c, (SELECT count(*) FROM d WHERE t = c) AS tc, (SELECT count(*) FROM d WHERE p = c) AS pc,
             (SELECT count(*) FROM d WHERE t = c AND p = c) AS tp FROM (VALUES (0), (1)) v(c)),
m AS (SELECT tc, tp, CASE WHEN pc > 0 THEN tp / pc ELSE 0 END AS pr, CASE WHEN tc > 0 THEN tp / tc ELSE 0 END AS rc
      FROM k),
f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM m)
SELECT sum(tp) / sum(tc) AS accuracy, sum(pr * tc) / sum(tc) AS precision, sum(rc * tc) / sum(tc) AS recall,
       sum(f1 * tc) / sum(tc) AS f1 FROM f"""
