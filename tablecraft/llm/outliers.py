"""Rejecting texts whose statistics are unlike those of their language and source.

Each group of texts gets a robust centre and covariance by the minimum covariance
determinant: starting from medians and quartile ranges, the three quarters of the texts
nearest to the centre are averaged anew until the estimates settle.  A text far from the
centre, measured with that covariance (Mahalanobis distance), is rejected.  All steps are
DataFrame expressions and aggregates; a group's estimates are one row.

Missing or repeated values: a missing text has no words and fails the base rules; missing
languages or sources form groups of their own; repeated rows get equal results.  The fewer texts
a group has, the less they say about what is usual, so its estimates are mixed with those of its language, and
those with the estimates of the whole corpus: a group of n texts counts with the weight n / (n + ``PRIOR``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.storage import checkpointed

BLANKS = " \t\n\x0b\f\r"
SIGNS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÂÄÇÈÉÊËÍÑÓÖÚÜ"
PRIOR = 100
STEPS = 4
#: Variance added to every statistic, so that one that hardly varies does not reject small deviations.
FLOOR = 0.02
#: Squared distance beyond which a text is rejected; about 1 in 100,000 normal ones are.
FARTHEST = 30.0


def without(text: Column, signs: str) -> Column:
    return F.translate(text, signs, "")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``n_capitals``."""
    value = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(value, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(value, "\n"), lambda x: without(x, BLANKS) != "")
    counted = docs.withColumns({"_words": words, "_lines": lines}).withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(without(value, BLANKS)).cast("long"),
        "n_symbols": (F.length(value) - F.length(without(value, SIGNS))).cast("long"),
        "n_capitals": (F.length(value) - F.length(without(value, CAPITALS))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # Hashes of three words with the number of the first, sorted: equal runs become neighbours.
        "_runs": F.expr("""sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)),
            (w, i) -> struct(xxhash64(w, _words[i + 1], _words[i + 2]) AS run, i AS at)))""")})
    return counted.withColumn("n_repeat_words", F.expr("""cast(size(array_distinct(flatten(transform(
        filter(_runs, (r, i) -> (i > 0 AND _runs[greatest(i - 1, 0)].run = r.run)
                                OR (i + 1 < size(_runs) AND _runs[least(i + 1, size(_runs) - 1)].run = r.run)),
        r -> array(r.at, r.at + 1, r.at + 2))))) AS long)""")).drop("_words", "_lines", "_runs")


def squared_distance(x: list[Column], stats: str = "s") -> Column:
    """Mahalanobis distance to a group's centre ``m0, m1, ..`` with the triangular root ``l00, l10, ..`` of its covariance."""
    solved: list[Column] = []
    for i, value in enumerate(x):
        rest = value - F.col(f"{stats}.m{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"{stats}.l{i}{j}") * y
        solved.append(rest / F.col(f"{stats}.l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def root_of_covariance(estimates: DataFrame, n: int) -> DataFrame:
    """Cholesky factors ``lij`` from the covariances ``cij`` of each row."""
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(FLOOR / 4))) if i == j else rest / F.col(f"l{j}{j}"))
    return estimates


def beside(rows: DataFrame, found: DataFrame, groups: list[str]) -> DataFrame:
    """``rows`` with what was found for their group; without ``groups``, one row holds for all."""
    return rows.join(found, groups) if groups else rows.crossJoin(F.broadcast(found))


def measured(rows: DataFrame, estimates: DataFrame, groups: list[str], values: list[str]) -> DataFrame:
    """``rows`` with ``distance``, squared, from the centre of their group."""
    packed = estimates.select(*groups, F.struct(*(c for c in estimates.columns if c not in groups)).alias("s"))
    return beside(rows, packed, groups).withColumn("distance", squared_distance([F.col(v) for v in values])).drop("s")


def robust_estimates(rows: DataFrame, groups: list[str], values: list[str]) -> DataFrame:
    """Centre ``mi`` and covariance ``cij`` of each group, mixed with those of the group without the last column."""
    n = len(values)
    cells = [(i, j) for i in range(n) for j in range(i + 1)]
    quartiles = checkpointed(rows.groupBy(*groups).agg(  # one row per group
        F.count("*").alias("rows"), *(F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, v in enumerate(values))))
    estimates = quartiles.where("rows > 0").select(
        *groups, *(F.element_at(f"q{i}", 2).alias(f"m{i}") for i in range(n)),
        *((F.pow((F.element_at(f"q{i}", 3) - F.element_at(f"q{i}", 1)) / 1.349, 2) + FLOOR if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in cells))
    for _ in range(STEPS):
        near = measured(rows, checkpointed(root_of_covariance(estimates, n)), groups, values)
        cuts = near.groupBy(*groups).agg(F.percentile_approx("distance", 0.75, 1000).alias("cut"))
        half = beside(near, cuts, groups).where("distance <= cut")
        sums = half.groupBy(*groups).agg(*(F.avg(v).alias(f"m{i}") for i, v in enumerate(values)),
                                         *(F.covar_pop(values[i], values[j]).alias(f"v{i}{j}") for i, j in cells))
        # The nearest three quarters vary less than all; 1.6 makes up for that with four normal statistics.
        estimates = sums.select(*groups, *(f"m{i}" for i in range(n)),
                                *((F.col(f"v{i}{j}") * 1.6 + (FLOOR if i == j else 0)).alias(f"c{i}{j}") for i, j in cells))
    if not groups:
        return checkpointed(estimates)
    wider = robust_estimates(rows, groups[:-1], values)
    wider = wider.withColumnsRenamed({c: f"w{c}" for c in wider.columns if c not in groups})
    own = F.col("rows") / (F.col("rows") + PRIOR)
    mixed = lambda c: own * F.col(c) + (1 - own) * F.col(f"w{c}")
    return checkpointed(beside(estimates.join(quartiles.select(*groups, "rows"), groups), wider, groups[:-1]).select(
        *groups, *(mixed(c).alias(c) for c in [*(f"m{i}" for i in range(n)), *(f"c{i}{j}" for i, j in cells)])))


def robust_distances(rows: DataFrame, groups: list[str], values: list[str]) -> DataFrame:
    """``rows`` with ``distance``, squared, from the robust centre of their group.

    ``groups`` go from wide to narrow and must not hold NULLs.
    """
    return measured(rows, checkpointed(root_of_covariance(robust_estimates(rows, groups, values), len(values))), groups, values)


RESULTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]


def judge_texts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep``, text statistics, ``base_failed``, ``kept`` and ``distance`` of every row; results replace columns of their name."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    keep = tuple(c for c in keep if c not in RESULTS)
    inner = [f"_keep{i}" for i in range(len(keep))]
    counted = text_statistics(docs.select(*(docs[f"`{c}`"].alias(i) for c, i in zip(keep, inner)), F.col(text).alias("_text"),
                                          F.coalesce(lang, F.lit("")).alias("_lang"), F.coalesce(source, F.lit("")).alias("_source")), "_text").drop("_text")
    rows = checkpointed(counted.withColumns({
        "base_failed": F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"),
        "_length": F.log1p(share("word_chars", "n_words")) * 2, "_signs": F.log1p(share("n_symbols", "word_chars") * 100),
        "_capitals": F.log1p(share("n_capitals", "word_chars") * 20), "_repeats": F.sqrt(share("n_repeat_words", "n_words"))}))
    judged = robust_distances(rows.where("NOT base_failed"), ["_lang", "_source"], ["_length", "_signs", "_capitals", "_repeats"])
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    verdict = ~F.col("base_failed") & F.coalesce(F.col("distance") <= FARTHEST, F.lit(True))
    return judged.unionByName(failed).withColumn("kept", verdict).select(*inner, *RESULTS).toDF(*keep, *RESULTS)


def usual_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of all documents, and whether each is usual for its language and source."""
    return judge_texts(spark.read.parquet(os.path.join(tables, "documents.parquet")))
