"""Passenger jobs: profiling, cleaning steps, samples and splits.

The passenger tables (``passenger_train`` with the ``transported`` label and
``passenger_test`` without it) are small per row but are treated as arbitrarily
long: each profile is one scan with one aggregate, and statistics fitted on the
training table (medians, category indexes) are single rows or short label lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import cleaning, profile
from tablecraft.operators.sampling import hash_split, sample_n
from tablecraft.sources.tables import read_table

NUMERIC = ["age", "room_service", "food_court", "shopping_mall", "spa", "vr_deck"]
SPENDS = ["room_service", "food_court", "shopping_mall", "spa", "vr_deck"]
BOOLEAN = ["cryo_sleep", "vip"]
TEXT = ["home_planet", "destination", "cabin"]
TARGET = "transported"
ID = "passenger_id"
# A missing cabin is read as three missing parts: deck, number and side.
MISSING_CABIN = "Missing/Missing/Missing"
CABIN_PARTS = {"cabin_deck": 0, "cabin_side": 2}


def train_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "passenger_train")


def test_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "passenger_test")


def age_as_int(df: DataFrame) -> DataFrame:
    """Age cast to an integer toward zero; NULL stays NULL."""
    return df.withColumn("age", F.col("age").cast("int"))


# --- encodings and fills -----------------------------------------------------------------


def flag_to_int(spark: SparkSession, tables: str) -> DataFrame:
    """Sleep flag as 1 when true, else 0 (NULL counts as 0)."""
    return cleaning.flag_to_int(train_table(spark, tables), "cryo_sleep", "cryo_flag").select(ID, "cryo_flag")


def bools_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Boolean columns of the test table as 'true', 'false' or 'none'."""
    return cleaning.bools_to_text(test_table(spark, tables)).select(ID, *BOOLEAN)


def bools_to_int(spark: SparkSession, tables: str) -> DataFrame:
    """Every boolean column as 1 / 0 with NULL kept."""
    return cleaning.bools_to_int(train_table(spark, tables)).select(ID, *BOOLEAN, TARGET)


def fill_missing_categories(spark: SparkSession, tables: str) -> DataFrame:
    """NULL in the text columns becomes 'Missing'; everything else unchanged."""
    df = train_table(spark, tables)
    return cleaning.fill_category(df, TEXT).select(*df.columns)


def fill_missing_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """NULL age becomes 0 (age as integer) and NULL spends -1, types kept."""
    df = age_as_int(train_table(spark, tables))
    return cleaning.fill_numeric(df, NUMERIC).select(ID, *NUMERIC)


def fill_median_age(spark: SparkSession, tables: str) -> DataFrame:
    """NULL ages of both tables become the integer part of the training median age."""
    train, test = train_table(spark, tables), test_table(spark, tables)
    rows = (train.select(F.lit("train").alias("split"), ID, "age")
            .unionByName(test.select(F.lit("test").alias("split"), ID, "age")))
    return cleaning.fill_median(rows, ["age"], rel_error=0.01, fit_on=train)


def split_cabin(spark: SparkSession, tables: str) -> DataFrame:
    """Cabin split into deck (part 0) and side (part 2); a missing cabin reads 'Missing'."""
    df = cleaning.split_column(train_table(spark, tables), "cabin", CABIN_PARTS, "/", MISSING_CABIN)
    return df.select(ID, *CABIN_PARTS)


# --- profiles ---------------------------------------------------------------------------


def passenger_column_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Type, role and categorical flag of every training column, from the schema."""
    return profile.column_roles(train_table(spark, tables))


def numeric_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each numeric column."""
    return profile.summarize(train_table(spark, tables), NUMERIC)


def null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """NULLs in every column of the training table, in one scan."""
    return profile.null_counts(train_table(spark, tables))


def distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct non-NULL values of every training column."""
    return profile.distinct_counts(train_table(spark, tables))


def group_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Passengers per (home planet, destination, VIP) combination, NULL a value."""
    return profile.group_sizes(train_table(spark, tables), ["home_planet", "destination", "vip"], "passengers")


def category_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Count per non-NULL value of each categorical column."""
    return profile.frequencies(train_table(spark, tables), ["home_planet", "destination", *BOOLEAN, TARGET])


def spend_histograms(spark: SparkSession, tables: str, bins: int = 40) -> DataFrame:
    """Equal-width histograms of age and the spends per label class."""
    h = profile.histogram(train_table(spark, tables), NUMERIC, by=TARGET, bins=bins)
    return h.select("column", TARGET, "bin", "lo", "hi", "count")


def target_rate_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Share transported per category value, with its standard error."""
    return profile.target_rate(train_table(spark, tables), ["home_planet", "destination", *BOOLEAN], TARGET)


def age_density(spark: SparkSession, tables: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of age on an equally spaced grid (Scott's bandwidth)."""
    return profile.density(train_table(spark, tables), "age", points)


def spend_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson r for every pair of numeric columns over rows where both exist."""
    return profile.correlations(train_table(spark, tables), NUMERIC)


def route_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Every (home planet, destination) pair with its passenger count, 0 if unused."""
    return profile.pair_counts(train_table(spark, tables), "home_planet", "destination", "passengers")


def passenger_split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of train, test and both together."""
    return profile.split_counts(train=train_table(spark, tables), test=test_table(spark, tables))


def passenger_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each column's spread in the test table against the training table, to see whether a model still fits.

    Passengers count once; a cabin is compared by its deck and its side.
    """
    pieces = F.split("cabin", "/")
    parts = [t.dropDuplicates([ID]).withColumns({"cabin_deck": F.get(pieces, 0), "cabin_side": F.get(pieces, 2)})
             for t in (train_table(spark, tables), test_table(spark, tables))]
    found = profile.distribution_shift(*parts, ["home_planet", "cryo_sleep", "cabin_deck", "cabin_side", "destination", "vip"], NUMERIC)
    return found.withColumnsRenamed({"a_missing": "train_missing", "b_missing": "test_missing"})


# --- samples and splits ----------------------------------------------------------------


def passenger_sample_n(spark: SparkSession, tables: str, n: int = 100, seed: int = 45) -> DataFrame:
    """Exactly n distinct passengers drawn by hashed id, repeatable."""
    df = train_table(spark, tables)
    return sample_n(df, n, seed, ID).select(*df.columns)


def split_train_test(spark: SparkSession, tables: str, train_size: float = 0.75, seed: int = 47) -> DataFrame:
    """'train' or 'test' per passenger row, by hashing the id with the seed."""
    df = train_table(spark, tables)
    return df.select(ID, hash_split(df, ID, train_size, seed).alias("part"))


# --- expected results as DuckDB SQL ------------------------------------------------

FLAG_TO_INT_SQL = "SELECT passenger_id, CASE WHEN cryo_sleep THEN 1 ELSE 0 END AS cryo_flag FROM passenger_train"

BOOLS_TO_TEXT_SQL = """
SELECT passenger_id, COALESCE(CAST(cryo_sleep AS VARCHAR), 'none') AS cryo_sleep,
       COALESCE(CAST(vip AS VARCHAR), 'none') AS vip FROM passenger_test"""

BOOLS_TO_INT_SQL = """
SELECT passenger_id, CAST(cryo_sleep AS INTEGER) AS cryo_sleep, CAST(vip AS INTEGER) AS vip,
       CAST(transported AS INTEGER) AS transported FROM passenger_train"""

FILL_MISSING_CATEGORIES_SQL = """
SELECT passenger_id, COALESCE(home_planet, 'Missing') AS home_planet, cryo_sleep,
       COALESCE(cabin, 'Missing') AS cabin, COALESCE(destination, 'Missing') AS destination, age, vip,
       room_service, food_court, shopping_mall, spa, vr_deck, name, transported FROM passenger_train"""

FILL_MISSING_NUMBERS_SQL = """
SELECT passenger_id, COALESCE(CAST(trunc(age) AS INTEGER), 0) AS age,
       COALESCE(room_service, -1::FLOAT) AS room_service, COALESCE(food_court, -1::FLOAT) AS food_court,
       COALESCE(shopping_mall, -1::FLOAT) AS shopping_mall, COALESCE(spa, -1::FLOAT) AS spa,
       COALESCE(vr_deck, -1::FLOAT) AS vr_deck FROM passenger_train"""

SPLIT_CABIN_SQL = """
SELECT passenger_id, string_split(COALESCE(cabin, 'Missing/Missing/Missing'), '/')[1] AS cabin_deck,
       string_split(COALESCE(cabin, 'Missing/Missing/Missing'), '/')[3] AS cabin_side FROM passenger_train"""

NULL_COUNTS_SQL = """
SELECT "column", nulls, rows FROM (UNPIVOT (SELECT count(*) FILTER (WHERE passenger_id IS NULL) AS passenger_id,
   count(*) FILTER (WHERE home_planet IS NULL) AS home_planet, count(*) FILTER (WHERE cryo_sleep IS NULL) AS cryo_sleep,
   count(*) FILTER (WHERE cabin IS NULL) AS cabin, count(*) FILTER (WHERE destination IS NULL) AS destination,
   count(*) FILTER (WHERE age IS NULL) AS age, count(*) FILTER (WHERE vip IS NULL) AS vip,
   count(*) FILTER (WHERE room_service IS NULL) AS room_service, count(*) FILTER (WHERE food_court IS NULL) AS food_court,
   count(*) FILTER (WHERE shopping_mall IS NULL) AS shopping_mall, count(*) FILTER (WHERE spa IS NULL) AS spa,
   count(*) FILTER (WHERE vr_deck IS NULL) AS vr_deck, count(*) FILTER (WHERE name IS NULL) AS name,
   count(*) FILTER (WHERE transported IS NULL) AS transported, count(*) AS rows FROM passenger_train)
ON COLUMNS(* EXCLUDE (rows)) INTO NAME "column" VALUE nulls)"""

DISTINCT_COUNTS_SQL = """
UNPIVOT (SELECT count(DISTINCT passenger_id) AS passenger_id, count(DISTINCT home_planet) AS home_planet,
   count(DISTINCT cryo_sleep) AS cryo_sleep, count(DISTINCT cabin) AS cabin, count(DISTINCT destination) AS destination,
   count(DISTINCT age) AS age, count(DISTINCT vip) AS vip, count(DISTINCT room_service) AS room_service,
   count(DISTINCT food_court) AS food_court, count(DISTINCT shopping_mall) AS shopping_mall,
   count(DISTINCT spa) AS spa, count(DISTINCT vr_deck) AS vr_deck, count(DISTINCT name) AS name,
   count(DISTINCT transported) AS transported FROM passenger_train)
ON COLUMNS(*) INTO NAME "column" VALUE "distinct"
"""

GROUP_SIZES_SQL = """
SELECT home_planet, destination, vip, count(*) AS passengers FROM passenger_train GROUP BY ALL"""

CATEGORY_FREQUENCIES_SQL = """
SELECT "column", value, count(*) AS count FROM (
  SELECT 'home_planet' AS "column", home_planet AS value FROM passenger_train
  UNION ALL SELECT 'destination', destination FROM passenger_train
  UNION ALL SELECT 'cryo_sleep', CAST(cryo_sleep AS VARCHAR) FROM passenger_train
  UNION ALL SELECT 'vip', CAST(vip AS VARCHAR) FROM passenger_train
  UNION ALL SELECT 'transported', CAST(transported AS VARCHAR) FROM passenger_train)
WHERE value IS NOT NULL GROUP BY ALL"""

_LONG_NUMERIC = """
  SELECT 'age' AS "column", transported, CAST(age AS DOUBLE) AS x FROM passenger_train
  UNION ALL SELECT 'room_service', transported, room_service FROM passenger_train
  UNION ALL SELECT 'food_court', transported, food_court FROM passenger_train
  UNION ALL SELECT 'shopping_mall', transported, shopping_mall FROM passenger_train
  UNION ALL SELECT 'spa', transported, spa FROM passenger_train
  UNION ALL SELECT 'vr_deck', transported, vr_deck FROM passenger_train"""

SPEND_HISTOGRAMS_SQL = f"""
WITH v AS (SELECT * FROM ({_LONG_NUMERIC}) WHERE x IS NOT NULL),
e AS (SELECT "column", transported, min(x) AS lo, max(x) AS hi FROM v GROUP BY ALL)
SELECT "column", transported,
       CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 40)) + 1, 40) END AS INTEGER) AS bin,
       lo, hi, count(*) AS count
FROM v JOIN e USING ("column", transported) GROUP BY ALL"""

TARGET_RATE_BY_CATEGORY_SQL = """
SELECT "column", value, count(*) AS n, avg(y) AS rate, stddev_samp(y) / sqrt(count(*)) AS se FROM (
  SELECT 'home_planet' AS "column", home_planet AS value, CAST(transported AS INTEGER) AS y FROM passenger_train
  UNION ALL SELECT 'destination', destination, CAST(transported AS INTEGER) FROM passenger_train
  UNION ALL SELECT 'cryo_sleep', CAST(cryo_sleep AS VARCHAR), CAST(transported AS INTEGER) FROM passenger_train
  UNION ALL SELECT 'vip', CAST(vip AS VARCHAR), CAST(transported AS INTEGER) FROM passenger_train)
WHERE value IS NOT NULL GROUP BY ALL"""

AGE_DENSITY_SQL = """
WITH s AS (SELECT count(age) AS n, stddev_samp(age) AS sd, min(age) AS lo, max(age) AS hi FROM passenger_train),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 49 AS x, n, h FROM p, range(50) t(j))
SELECT g.j, g.x, sum(exp(-pow((g.x - a.age) / g.h, 2) / 2) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g, (SELECT age FROM passenger_train WHERE age IS NOT NULL) a GROUP BY g.j, g.x, g.n, g.h"""

_PAIRS = [("age", "room_service"), ("age", "food_court"), ("age", "shopping_mall"), ("age", "spa"),
          ("age", "vr_deck"), ("room_service", "food_court"), ("room_service", "shopping_mall"),
          ("room_service", "spa"), ("room_service", "vr_deck"), ("food_court", "shopping_mall"),
          ("food_court", "spa"), ("food_court", "vr_deck"), ("shopping_mall", "spa"),
          ("shopping_mall", "vr_deck"), ("spa", "vr_deck")]

SPEND_CORRELATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM passenger_train" for a, b in _PAIRS)

ROUTE_MATRIX_SQL = """
WITH h AS (SELECT DISTINCT home_planet FROM passenger_train WHERE home_planet IS NOT NULL),
d AS (SELECT DISTINCT destination FROM passenger_train WHERE destination IS NOT NULL),
c AS (SELECT home_planet, destination, count(*) AS n FROM passenger_train
      WHERE home_planet IS NOT NULL AND destination IS NOT NULL GROUP BY ALL)
SELECT h.home_planet, d.destination, COALESCE(c.n, 0) AS passengers
FROM h CROSS JOIN d LEFT JOIN c ON c.home_planet = h.home_planet AND c.destination = d.destination"""

PASSENGER_SPLIT_COUNTS_SQL = """
SELECT 'train' AS part, count(*) AS rows FROM passenger_train
UNION ALL SELECT 'test', count(*) FROM passenger_test
UNION ALL SELECT 'all', (SELECT count(*) FROM passenger_train) + (SELECT count(*) FROM passenger_test)"""

PASSENGER_SAMPLE_N_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT DISTINCT ON (passenger_id) *, md5('45:' || passenger_id) AS k FROM passenger_train)
ORDER BY k, passenger_id LIMIT 100"""

SPLIT_TRAIN_TEST_SQL = """
SELECT passenger_id,
       CASE WHEN CAST(('0x' || substr(md5('47:' || passenger_id), 1, 8)) AS UBIGINT) < 3221225472
            THEN 'train' ELSE 'test' END AS part
FROM passenger_train"""
