"""Word and character statistics over plain-text documents stored one line per row.

Words are the pieces of a line split on each single space, after removing one
trailing carriage return; empty pieces (blank lines, doubled spaces) are words
too, and case and punctuation are kept.  Counting is one grouped aggregate on
the exploded pieces; the empty word and common words are hot keys, which the
per-task partial aggregation absorbs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.text import characters, space_pieces
from tablecraft.operators.ordering import top
from tablecraft.sources.storage import replaces_output
from tablecraft.sources.tables import read_table


def text_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per word occurrence (column ``word``)."""
    return lines.select(F.explode(space_pieces(F.col(col))).alias("word"))


def count_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every distinct word."""
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


@replaces_output
def word_counts(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Count of every distinct word, written as a parquet table and read back."""
    count_words(text_lines(spark, tables)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def top_words(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word in code-point order."""
    return top(count_words(text_lines(spark, tables)), k, ["count"], ties=["word"]).select("word", "count")


def text_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: lines, words and distinct words.

    Words are first counted per (document, word), which spreads a large document
    over many tasks; a line is counted through its first piece.
    """
    pieces = text_lines(spark, tables).select("doc", F.posexplode(space_pieces(F.col("value"))).alias("pos", "word"))
    per_word = pieces.groupBy("doc", "word").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pos") == 0).alias("l"))
    return per_word.groupBy("doc").agg(
        F.sum("l").alias("lines"), F.sum("n").alias("words"), F.count(F.lit(1)).alias("distinct_words"))


def corpus_totals(spark: SparkSession, tables: str) -> DataFrame:
    """One row for the whole corpus: lines, words and distinct words.

    Words are counted per distinct word first (a line is counted through its first
    piece), then the per-word rows are summed.
    """
    pieces = text_lines(spark, tables).select(F.posexplode(space_pieces(F.col("value"))).alias("pos", "word"))
    per_word = pieces.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("pos") == 0).alias("l"))
    return per_word.agg(F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("lines"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("words"),
                        F.count(F.lit(1)).alias("distinct_words"))


def document_keywords(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each document with the highest count times rarity in the corpus.

    Words are runs of letters and digits, upper-cased.  Counts are made per document and word
    first, so what is joined and ranked is one row for each.
    """
    lines = text_lines(spark, tables)
    runs = F.regexp_extract_all(F.upper("value"), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    counts = lines.select("doc", F.explode(runs).alias("word")).groupBy("doc", "word").agg(F.count(F.lit(1)).alias("count"))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    total = lines.agg(F.count_distinct("doc").alias("total"))
    rarity = F.log((F.col("total") + 1) / (F.col("holders") + 1))
    scored = counts.join(holders, "word").join(F.broadcast(total)).withColumn("score", F.round(F.col("count") * rarity, 6))
    order = Window.partitionBy("doc").orderBy(F.col("score").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "doc", "rank", "word", "count", "score")


def character_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every Unicode code point over all lines, no case folding."""
    chars = text_lines(spark, tables).select(F.explode(characters(F.col("value"))).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("count"))


# --- expected results as DuckDB SQL ------------------------------------------------

_WORDS = ("SELECT doc, line_no, unnest(string_split(regexp_replace(value, '\\r$', ''), ' ')) AS word "
          "FROM text_lines")

WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({_WORDS}) GROUP BY word"

TOP_WORDS_SQL = f"SELECT word, count(*) AS count FROM ({_WORDS}) GROUP BY word ORDER BY count DESC, word LIMIT 20"

TEXT_STATS_SQL = f"""
SELECT doc, count(DISTINCT line_no) AS lines, count(*) AS words, count(DISTINCT word) AS distinct_words
FROM ({_WORDS}) GROUP BY doc"""

CORPUS_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM text_lines) AS lines, count(*) AS words, count(DISTINCT word) AS distinct_words
FROM ({_WORDS})"""

CHARACTER_COUNTS_SQL = """
SELECT ch, count(*) AS count FROM (SELECT unnest(string_split(value, '')) AS ch FROM text_lines WHERE value <> '')
GROUP BY ch"""

DOCUMENT_KEYWORDS_SQL = r"""
WITH w AS (SELECT doc, unnest(regexp_extract_all(replace(upper(value), 'ı', 'I'), '[\p{L}\p{Nd}]+')) AS word FROM text_lines),
c AS (SELECT doc, word, count(*) AS count FROM w GROUP BY doc, word),
s AS (SELECT doc, word, count, round(count * ln(((SELECT count(DISTINCT doc) FROM text_lines) + 1)
                                               / (count(*) OVER (PARTITION BY word) + 1)), 6) AS score FROM c)
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY score DESC, word)::INTEGER AS rank, word, count, score
FROM s QUALIFY rank <= 10"""
