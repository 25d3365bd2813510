"""Turn raw documents into training tokens.

Five stages, each a function of the session, the documents kept so far and the folder of
tables: drop documents of poor quality, keep one document of each group of near copies, cut
strings known from earlier documents, drop documents that contain benchmark items, and encode
what is left.  ``run`` stores the result of each stage as Parquet and reads it for the next.
Documents keep all their further columns up to the last stage.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import bytepairs, fingerprints, quality, suffixes, tiling
from tablecraft.sources.storage import fresh_dir


def keeps_columns(stage):
    """Let a stage take documents with further columns of any name, which it gives back unchanged."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        numbered = docs.toDF(*(c if c in ("doc_id", "text", "n_chars") else f"_{i}" for i, c in enumerate(docs.columns)))
        return stage(spark, numbered, tables).select(numbered.columns).toDF(*docs.columns)
    return run


@keeps_columns
def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones among them, finds good."""
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    model = quality.train(docs, labels)
    return quality.score_quality(docs, model).where(F.col("score") >= model.cut)


@keeps_columns
def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return fingerprints.one_of_each_group(docs)


def whole_characters(text: Column) -> Column:
    """UTF-8 text without the halves of characters that were cut; replacement characters of the text itself stay."""
    escape, halved = chr(0xE000), chr(0xFFFD)
    for old, new in ((escape, escape + "0"), (halved, escape + "1")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.replace(F.make_valid_utf8(text), F.lit(halved), F.lit(""))
    for old, new in ((escape + "1", halved), (escape + "0", escape)):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


@keeps_columns
def new_strings(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the strings that earlier ones hold; those of which nothing is left go.

    A document that had no text stays as it is.
    """
    kept = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    done = suffixes.remove_repeated_strings(docs.withColumn("missing", F.col("text").isNull()), keep=(*kept, "missing"))
    text = F.when(~F.col("missing"), whole_characters(F.col("kept").cast("string")))
    return (done.withColumn("text", text).where((F.col("n_removed") == 0) | (F.col("text") != ""))
            .withColumn("n_chars", F.length("text").cast("long")))


@keeps_columns
def documents_without_test_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that do not contain a benchmark item."""
    items = spark.read.parquet(os.path.join(tables, "benchmark.parquet"))
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))  # ids may be missing, or shared by different texts
    return keyed.join(tiling.contained_items(keyed, items, key="_row").select("_row").distinct(), "_row", "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers, and their number."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bytepairs.encode_texts(docs.select("doc_id", "text"), ranks).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("repeated strings", new_strings),
    ("benchmark items", documents_without_test_items),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``tables``."""
    docs, folder = spark.read.parquet(os.path.join(tables, "documents.parquet")), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
