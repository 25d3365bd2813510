"""Streaming jobs over the text and retail tables, read as folders of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.text import space_pieces
from tablecraft.plans.retail import RETAIL_SCHEMA, amount
from tablecraft.sources.storage import checkpointed, fresh_dir
from tablecraft.streaming.running import folder_stream, run_running_aggregate

TEXT_SCHEMA = "doc string, line_no bigint, value string"


def word_count_stream(lines: DataFrame) -> tuple[DataFrame, list[str], list]:
    words = lines.select(F.explode(space_pieces(F.col("value"))).alias("word"))
    return words, ["word"], [F.count(F.lit(1)).alias("count")]


def country_revenue_stream(lines: DataFrame) -> tuple[DataFrame, list[str], list]:
    rows = lines.select("country", amount().alias("amount"))
    return rows, ["country"], [F.count(F.lit(1)).alias("lines"),
                               F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(38,2)")).alias("net")]


def stream_word_count(spark: SparkSession, tables: str, out_dir: str | None = None,
                      file_glob: str = "text_lines.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts over text-line files arriving in ``tables``.

    Words as in the batch word count.  Pass the same ``out_dir`` to resume after a
    stop; the returned table equals the batch counts over all files seen.
    """
    out = out_dir or fresh_dir(spark, "stream_word_count")
    src = folder_stream(spark, tables, spark.createDataFrame([], TEXT_SCHEMA).schema, file_glob, max_files_per_trigger)
    rows, keys, aggs = word_count_stream(src)
    return run_running_aggregate(rows, keys, aggs, out)


def stream_country_revenue(spark: SparkSession, tables: str, out_dir: str | None = None,
                           file_glob: str = "retail_lines.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running line count and net amount per country over retail-line files."""
    out = out_dir or fresh_dir(spark, "stream_country_revenue")
    src = folder_stream(spark, tables, RETAIL_SCHEMA, file_glob, max_files_per_trigger)
    rows, keys, aggs = country_revenue_stream(src)
    return run_running_aggregate(rows, keys, aggs, out)


def stream_order_totals(spark: SparkSession, tables: str, out_dir: str | None = None, lines_glob: str = "order_lines.parquet",
                        headers_glob: str = "order_headers.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders put together from streams of headers and of items that arrive in any order and with copies.

    Both streams keep a running table, of items by item id and of headers by order id, so copies and late rows change nothing.
    Returns the orders that have a header and an item; the others are listed in a new folder below ``waiting`` with what they lack.
    Pass the same ``out_dir`` to resume after a stop.
    """
    out = out_dir or fresh_dir(spark, "stream_order_totals")
    stream = lambda schema, glob: folder_stream(spark, tables, spark.createDataFrame([], schema).schema, glob, max_files_per_trigger)
    items = run_running_aggregate(stream("item_id bigint, order_id bigint, subtotal double", lines_glob), ["item_id"], [
        F.min("order_id").alias("order_id"), F.min(F.col("subtotal").cast("decimal(18,2)")).alias("subtotal")], f"{out}/items")
    placed = F.try_to_timestamp(F.trim("order_date"), F.lit("yyyy-MM-dd HH:mm:ss"))
    headers = run_running_aggregate(stream("order_id bigint, order_date string", headers_glob), ["order_id"], [
        F.min(placed).alias("ordered_at"), F.lit(True).alias("known")], f"{out}/headers")
    orders = checkpointed(items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), F.sum("subtotal").alias("revenue")).join(headers, "order_id", "full"))
    lacking = F.when(F.col("known").isNull(), "header").when(F.col("items").isNull(), "items")
    orders.select("order_id", lacking.alias("lacks")).where("lacks IS NOT NULL").write.parquet(fresh_dir(spark, "orders", f"{out}/waiting"))
    return orders.where("known AND items > 0").select("order_id", "ordered_at", "items", "revenue")


# --- expected results as DuckDB SQL ------------------------------------------------

STREAM_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(regexp_replace(value, '\\r$', ''), ' ')) AS word FROM text_lines) GROUP BY word"""

STREAM_COUNTRY_REVENUE_SQL = """
SELECT country, count(*) AS lines,
       COALESCE(SUM(quantity * TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2))), 0)::DECIMAL(38,2) AS net
FROM retail_lines GROUP BY country"""

STREAM_ORDER_TOTALS_SQL = """
WITH lines AS (SELECT item_id, min(order_id) AS order_id, min(CAST(subtotal AS DECIMAL(18,2))) AS subtotal FROM order_lines GROUP BY item_id),
     totals AS (SELECT order_id, count(*) AS items, sum(subtotal)::DECIMAL(28,2) AS revenue FROM lines GROUP BY order_id),
     headers AS (SELECT order_id, min(CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                           THEN TRY_CAST(trim(order_date) AS TIMESTAMP) END) AS ordered_at FROM order_headers GROUP BY order_id)
SELECT order_id, ordered_at, items, revenue FROM totals JOIN headers USING (order_id)"""
