"""Online-shop sales jobs over raw invoice lines.

``retail_lines`` keeps every field as written: prices with a decimal comma, day-first
dates, a leading ``C`` on cancelled invoice numbers.  Prices are read once into
exact decimals (so sums do not depend on summation order) and dates with a strict
day-first parser; unreadable values become NULL instead of failing the job.

The table is skewed: one stock code holds about a tenth of all lines and a few
countries hold most of them.  Every aggregate here is a built-in one, so tasks
combine their rows per key before the shuffle and a hot key costs one partial row
per task.  Distinct counts are planned by Spark as a two-level aggregation keyed
first by (key, value), which spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablecraft.functions.text import day_first_timestamp, decimal_from_text, has_prefix
from tablecraft.functions.udf import combine_by
from tablecraft.operators.ordering import bottom, sort_with_position, top
from tablecraft.operators.profile import distinct_counts
from tablecraft.operators.sampling import repeat_rows
from tablecraft.sources.delimited import read_csv_exact, write_csv
from tablecraft.sources.storage import replaces_output
from tablecraft.sources.tables import read_table

# Declared layout of the raw invoice lines; prices and dates stay text until parsed.
RETAIL_SCHEMA = StructType([
    StructField("invoice_no", StringType()),
    StructField("stock_code", StringType()),
    StructField("description", StringType()),
    StructField("quantity", IntegerType()),
    StructField("invoice_date", StringType()),
    StructField("unit_price", StringType()),
    StructField("customer_id", IntegerType()),
    StructField("country", StringType()),
])
COLUMNS = [f.name for f in RETAIL_SCHEMA.fields]


def retail_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The raw invoice lines under their declared schema."""
    return read_table(spark, tables, "retail_lines", RETAIL_SCHEMA)


def price() -> Column:
    """Unit price as decimal(18,2): trimmed, decimal comma to dot, unreadable is NULL."""
    return decimal_from_text(F.col("unit_price"))


def cancelled() -> Column:
    """An invoice number starting with a capital C marks a cancelled invoice."""
    return has_prefix(F.col("invoice_no"), "C")


def amount() -> Column:
    """Exact line amount, quantity x price; NULL when either is missing."""
    return F.col("quantity") * price()


def invoice_ts() -> Column:
    """Invoice time from day-first text ('3.01.2022 16:16'); other layouts give NULL."""
    return day_first_timestamp(F.col("invoice_date"))


def _sum0(x: Column) -> Column:
    return F.coalesce(F.sum(x), F.lit(0).cast("decimal(38,2)"))


# --- bags, totals, order --------------------------------------------------------


def distinct_retail_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct line once; all eight columns compared, NULL equal to NULL."""
    return retail_lines(spark, tables).distinct()


def retail_global_totals(spark: SparkSession, tables: str) -> DataFrame:
    """One row: rows, quantity sum and count, zero-default sum, distinct invoices."""
    q = F.col("quantity")
    return retail_lines(spark, tables).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(q).alias("quantity_sum"),
        F.count(q).alias("quantity_count"),
        F.coalesce(F.sum(q), F.lit(0).cast("bigint")).alias("quantity_total"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
    )


def unit_price_quantiles(spark: SparkSession, tables: str,
                         probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Observed prices at the given probabilities (rank error at most 1e-4 of n)."""
    probs = list(probs)
    q = F.percentile_approx(price(), probs, 10000)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), q.alias("value"))
    return retail_lines(spark, tables).agg(pairs.alias("_q")).select(F.inline("_q"))


def top_line_quantities(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k largest line quantities, repeats each taking a place, with their rank."""
    q = retail_lines(spark, tables).select("quantity").filter(F.col("quantity").isNotNull())
    return top(q, k, ["quantity"], rank="rank").select(F.col("rank").cast("int"), "quantity")


def smallest_line_quantities(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k smallest line quantities (cancellations first), with their rank."""
    q = retail_lines(spark, tables).select("quantity").filter(F.col("quantity").isNotNull())
    return bottom(q, k, ["quantity"], rank="rank").select(F.col("rank").cast("int"), "quantity")


def customer_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer, the summed line amounts (cancellations included), 0 when none."""
    return (retail_lines(spark, tables).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(_sum0(amount()).alias("spend")))


@replaces_output
def customers_by_spend(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """All customers by spend, largest first (ties by id), with their 1-based position.

    The table is sorted once and written in that order, so reading its files in name order gives the order too.
    """
    ranked = sort_with_position(customer_spend(spark, tables), [F.col("spend").desc(), F.col("customer_id").asc()])
    ranked.write.mode("errorifexists").parquet(out)
    return ranked


# --- keyed groups --------------------------------------------------------------------


def customer_invoice_cogroup(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer, sorted distinct cancelled and other invoice numbers (never NULL lists).

    One scan: distinct (customer, invoice) pairs, then one grouping that collects
    each side; a side without invoices is an empty list.
    """
    pairs = (retail_lines(spark, tables).filter(F.col("customer_id").isNotNull())
             .select("customer_id", "invoice_no").distinct())
    inv = F.col("invoice_no")
    return pairs.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.when(cancelled(), inv))).alias("cancelled"),
        F.sort_array(F.collect_list(F.when(~cancelled(), inv))).alias("other"))


def customer_line_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per customer number; lines without a customer form one group."""
    return retail_lines(spark, tables).groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))


def customer_sum_count(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer, sum and count of non-NULL quantities and their mean, in one pass."""
    q = F.col("quantity")
    return (retail_lines(spark, tables).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum(q).alias("quantity_sum"), F.count(q).alias("quantity_count"))
            .withColumn("mean_quantity", F.try_divide(F.col("quantity_sum").cast("double"),
                                                      F.col("quantity_count").cast("double"))))


def customer_cancellation_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer, distinct invoices, cancelled ones, and their share."""
    inv = F.col("invoice_no")
    return (retail_lines(spark, tables).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_distinct(inv).alias("invoices"),
                 F.count_distinct(F.when(cancelled(), inv)).alias("cancelled_invoices"))
            .withColumn("rate", F.col("cancelled_invoices").cast("double") / F.col("invoices").cast("double")))


def invoice_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per invoice number, its lines and summed amount (NULL when no line has both parts)."""
    return retail_lines(spark, tables).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(amount()).alias("total"))


def invoice_stock_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Per invoice, all its stock codes as one ascending list, repeats kept."""
    return retail_lines(spark, tables).groupBy("invoice_no").agg(
        F.sort_array(F.collect_list("stock_code")).alias("codes"))


def invoice_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row per invoice: customer, country, time, distinct lines, units and amount."""
    lines = retail_lines(spark, tables).repartition("invoice_no").distinct()
    return lines.groupBy("invoice_no").agg(
        F.first(cancelled()).alias("cancelled"),
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        F.min(invoice_ts()).alias("ts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(amount()).alias("amount"),
    )


def stock_description_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Stock codes written with more than one description text."""
    return (retail_lines(spark, tables).filter(F.col("description").isNotNull())
            .groupBy("stock_code")
            .agg(F.count_distinct("description").alias("variants"), F.count(F.lit(1)).alias("lines"))
            .filter(F.col("variants") >= 2))


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct non-NULL values per column with fixed-size sketches."""
    return distinct_counts(retail_lines(spark, tables), COLUMNS, approx=True, rsd=0.01, name="approx_distinct")


# --- filters -------------------------------------------------------------------------


def coffee_bulk_lines(spark: SparkSession, tables: str, keyword: str = "COFFEE", quantity_over: int = 30) -> DataFrame:
    """Lines whose description holds the keyword (case-sensitive) with quantity above a bound."""
    return retail_lines(spark, tables).filter(
        F.col("description").contains(keyword) & (F.col("quantity") > quantity_over))


def coffee_pricey_lines(spark: SparkSession, tables: str, keyword: str = "COFFEE", price_over: int = 20) -> DataFrame:
    """Lines whose description holds the keyword with a parsed unit price above a bound."""
    return (retail_lines(spark, tables).withColumn("price", price())
            .filter(F.col("description").contains(keyword) & (F.col("price") > price_over)))


def missing_customer_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines without a customer number."""
    return retail_lines(spark, tables).filter(F.col("customer_id").isNull())


def retail_sample_fraction(spark: SparkSession, tables: str, fraction: float = 0.7, seed: int = 45) -> DataFrame:
    """Seeded sample with replacement, ``fraction`` of the lines expected."""
    return repeat_rows(retail_lines(spark, tables), fraction, seed)


# --- money -----------------------------------------------------------------------------


def cancelled_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and summed amounts of cancelled and of other invoices, always two rows.

    One scan with conditional sums; the two rows are unfolded from that one result.
    """
    valid = F.col("quantity").isNotNull() & price().isNotNull()

    def side(flag: bool) -> Column:
        on = valid & (cancelled() if flag else ~cancelled())
        return F.struct(F.lit(flag).alias("cancelled"), F.count_if(on).alias("lines"),
                        _sum0(F.when(on, amount())).alias("total"))

    return retail_lines(spark, tables).agg(F.array(side(True), side(False)).alias("_s")).select(F.inline("_s"))


def country_price_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of parsed unit prices per country, largest first, answered in SQL."""
    return spark.sql("""
        SELECT country,
               SUM(try_cast(translate(trim(unit_price), ',', '.') AS DECIMAL(18,2))) AS unit_price_sum
        FROM {lines}
        GROUP BY country
        ORDER BY unit_price_sum DESC NULLS LAST, country ASC""", lines=retail_lines(spark, tables))


def monthly_country_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Net and cancelled amounts per country and invoice month."""
    lines = (retail_lines(spark, tables)
             .select("country", F.trunc(invoice_ts(), "month").alias("month"), amount().alias("amount"),
                     cancelled().alias("c"))
             .filter(F.col("month").isNotNull() & F.col("amount").isNotNull()))
    return lines.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("net"),
        _sum0(F.when(F.col("c"), F.col("amount"))).alias("cancelled"),
    )


# --- time ----------------------------------------------------------------------------


def retail_time_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed invoice time and values derived from it, NULL where the date does not read."""
    ts = F.col("ts")
    day = F.col("invoice_day")
    return (retail_lines(spark, tables)
            .select("invoice_no", "invoice_date", invoice_ts().alias("ts"))
            .withColumn("invoice_day", F.to_date(ts))
            .select("invoice_no", "invoice_date", "ts", "invoice_day",
                    F.date_format(ts, "dd/MM/yyyy HH:mm:ss").alias("tr_text"),
                    F.date_format(ts, "MM-dd-yyyy HH:mm:ss").alias("en_text"),
                    F.unix_timestamp(ts).alias("epoch"),
                    F.date_add(day, 365).alias("plus_365"),
                    F.year(ts).alias("year"),
                    F.datediff(F.date_add(day, 365), day).alias("diff_days")))


def code_years(lines: DataFrame, first: int, second: int) -> DataFrame:
    """Lines of each stock code in the first and in the second year, counted in one scan."""
    year = F.year(invoice_ts())
    return (lines.select("stock_code", year.alias("year")).where(F.col("year").isin(first, second)).groupBy("stock_code")
            .agg(F.count_if(F.col("year") == first).alias("first"), F.count_if(F.col("year") == second).alias("second")))


def stock_codes_both_years(spark: SparkSession, tables: str, first: int = 2022, second: int = 2023) -> DataFrame:
    """Stock codes with lines dated in both years, each once."""
    return code_years(retail_lines(spark, tables), first, second).where("first > 0 AND second > 0").select("stock_code")


def stock_codes_dropped(spark: SparkSession, tables: str, first: int = 2022, second: int = 2023) -> DataFrame:
    """The first year's bag of codes minus every code seen in the second year, counted.

    Neither set nor multiset difference: a code seen at all in the second year is
    removed with all its copies, the others keep every copy.
    """
    return code_years(retail_lines(spark, tables), first, second).where("second = 0").select(
        "stock_code", F.col("first").alias("lines"))


def stock_code_bag_union(spark: SparkSession, tables: str, first: int = 2022, second: int = 2023) -> DataFrame:
    """Lines per stock code over the union of both years' bags, repeats kept."""
    return code_years(retail_lines(spark, tables), first, second).select(
        "stock_code", (F.col("first") + F.col("second")).alias("lines"))


def customer_mean_quantity_udaf(spark: SparkSession, tables: str) -> DataFrame:
    """Mean line quantity per customer through a user-supplied (sum, count) accumulator.

    Shows the mergeable-accumulator interface on real data; each partition folds
    its rows into one state per customer before the states are shuffled.
    """
    lines = (retail_lines(spark, tables).filter(F.col("customer_id").isNotNull() & F.col("quantity").isNotNull())
             .select("customer_id", "quantity"))
    return combine_by(lines, ["customer_id"], "quantity",
                      create=lambda v: (int(v), 1), add=lambda s, v: (s[0] + int(v), s[1] + 1),
                      merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), result="double",
                      finish=lambda s: s[0] / s[1], name="mean_quantity")


@replaces_output
def retail_csv_roundtrip(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Raw invoice lines written as a semicolon CSV and read back under the declared schema.

    Padded codes, long descriptions, empty strings and NULLs come back unchanged.
    """
    write_csv(retail_lines(spark, tables), out, sep=";")
    return read_csv_exact(spark, out, RETAIL_SCHEMA, sep=";")


# --- schema repair and validation -----------------------------------------------------


@replaces_output
def repair_retail_schema(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Conform raw lines to the typed schema (decimal unit price) and write them.

    Every row is written once, partitioned by ``status``: ``status=typed`` for
    rows whose price reads (or is empty or NULL) and ``status=quarantined`` for rows
    whose non-empty price text does not read, which keep that text in
    ``raw_unit_price`` for follow-up.  The whole typed table (both partitions) is
    returned under the declared columns.

    Each partition is a filtered write of its own: a single partitioned write would first sort
    all rows of a task by ``status``, in memory that grows with the size of the files.
    """
    bad = (F.trim(F.col("unit_price")) != "") & price().isNull()
    rows = retail_lines(spark, tables).select(
        *[price().alias(c) if c == "unit_price" else F.col(c) for c in COLUMNS],
        F.when(bad, F.col("unit_price")).alias("raw_unit_price"))
    for status, own in (("typed", F.col("raw_unit_price").isNull()), ("quarantined", F.col("raw_unit_price").isNotNull())):
        rows.where(own).write.mode("errorifexists").parquet(f"{out}/status={status}")
    return spark.read.parquet(out).select(*COLUMNS)


@replaces_output
def retail_validation_report(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Per column: NULL, empty and unreadable values, in one aggregate.

    Rows with an unreadable date or price go to a quarantine folder with the reason.
    (The counts are one aggregate over the table and the quarantine a filtered write,
    so the table is scanned twice; Spark's observed metrics would share one scan but
    leave the session unable to serialise fitted tree models afterwards.)
    """
    raw = retail_lines(spark, tables)
    bad_price = (F.trim(F.col("unit_price")) != "") & price().isNull()
    bad_date = (F.trim(F.col("invoice_date")) != "") & invoice_ts().isNull()
    stats = []
    for f in RETAIL_SCHEMA.fields:
        c = F.col(f.name)
        empties = F.count_if(F.trim(c) == "") if isinstance(f.dataType, StringType) else F.lit(0).cast("bigint")
        unreadable = (F.count_if(bad_price) if f.name == "unit_price"
                      else F.count_if(bad_date) if f.name == "invoice_date" else F.lit(0).cast("bigint"))
        stats.append(F.struct(F.lit(f.name).alias("column"), F.count_if(c.isNull()).alias("nulls"),
                              empties.alias("empties"), unreadable.alias("unreadable")))
    report = raw.agg(F.count(F.lit(1)).alias("rows"), F.array(*stats).alias("_s")).select("rows", F.inline("_s"))
    reason = F.concat_ws("; ", F.when(bad_price, F.lit("unreadable unit_price")),
                         F.when(bad_date, F.lit("unreadable invoice_date")))
    raw.filter(bad_price | bad_date).withColumn("reason", reason).write.mode("errorifexists").parquet(
        f"{out}/quarantine")
    return report.select("column", "rows", "nulls", "empties", "unreadable")


# --- expected results as DuckDB SQL ------------------------------------------------

PRICE_EXPR = "TRY_CAST(replace(trim(unit_price), ',', '.') AS DECIMAL(18,2))"
INVOICE_TS_EXPR = ("CASE WHEN regexp_matches(trim(invoice_date), '^[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4} [0-9]{1,2}:[0-9]{2}$') "
          "THEN TRY_STRPTIME(trim(invoice_date), '%d.%m.%Y %H:%M') END")

DISTINCT_RETAIL_LINES_SQL = "SELECT DISTINCT * FROM retail_lines"

RETAIL_CSV_ROUNDTRIP_SQL = "SELECT * FROM retail_lines"

STOCK_CODE_BAG_UNION_SQL = f"""
SELECT stock_code, count(*) AS lines FROM retail_lines WHERE year({INVOICE_TS_EXPR}) IN (2022, 2023) GROUP BY stock_code"""

CUSTOMER_MEAN_QUANTITY_UDAF_SQL = """
SELECT customer_id, avg(quantity) AS mean_quantity FROM retail_lines
WHERE customer_id IS NOT NULL AND quantity IS NOT NULL GROUP BY customer_id"""

RETAIL_GLOBAL_TOTALS_SQL = """
SELECT count(*) AS rows, SUM(quantity)::BIGINT AS quantity_sum, count(quantity) AS quantity_count,
       COALESCE(SUM(quantity), 0)::BIGINT AS quantity_total, count(DISTINCT invoice_no) AS distinct_invoices
FROM retail_lines"""

CUSTOMER_INVOICE_COGROUP_SQL = """
WITH pairs AS (SELECT DISTINCT customer_id, invoice_no FROM retail_lines WHERE customer_id IS NOT NULL)
SELECT customer_id,
       COALESCE(list_sort(list(invoice_no) FILTER (WHERE starts_with(invoice_no, 'C'))), []) AS cancelled,
       COALESCE(list_sort(list(invoice_no) FILTER (WHERE NOT starts_with(invoice_no, 'C'))), []) AS other
FROM pairs GROUP BY customer_id"""

CUSTOMER_LINE_COUNTS_SQL = "SELECT customer_id, count(*) AS lines FROM retail_lines GROUP BY customer_id"

CUSTOMER_SUM_COUNT_SQL = """
SELECT customer_id, SUM(quantity)::BIGINT AS quantity_sum, count(quantity) AS quantity_count,
       SUM(quantity)::DOUBLE / NULLIF(count(quantity), 0) AS mean_quantity
FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_CANCELLATION_RATES_SQL = """
SELECT customer_id, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT invoice_no) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancelled_invoices,
       (count(DISTINCT invoice_no) FILTER (WHERE starts_with(invoice_no, 'C')))::DOUBLE
         / count(DISTINCT invoice_no) AS rate
FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""

INVOICE_TOTALS_SQL = f"""
SELECT invoice_no, count(*) AS lines, SUM(quantity * {PRICE_EXPR})::DECIMAL(38,2) AS total
FROM retail_lines GROUP BY invoice_no"""

INVOICE_STOCK_LISTS_SQL = "SELECT invoice_no, list_sort(list(stock_code)) AS codes FROM retail_lines GROUP BY invoice_no"

INVOICE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM retail_lines)
SELECT invoice_no, starts_with(invoice_no, 'C') AS cancelled, min(customer_id) AS customer_id,
       min(country) AS country, min({INVOICE_TS_EXPR}) AS ts, count(*) AS lines, SUM(quantity)::BIGINT AS units,
       SUM(quantity * {PRICE_EXPR})::DECIMAL(38,2) AS amount
FROM d GROUP BY invoice_no"""

STOCK_DESCRIPTION_VARIANTS_SQL = """
SELECT stock_code, count(DISTINCT description) AS variants, count(*) AS lines
FROM retail_lines WHERE description IS NOT NULL GROUP BY stock_code HAVING count(DISTINCT description) >= 2"""

COFFEE_BULK_LINES_SQL = "SELECT * FROM retail_lines WHERE contains(description, 'COFFEE') AND quantity > 30"

COFFEE_PRICEY_LINES_SQL = f"""
SELECT *, {PRICE_EXPR} AS price FROM retail_lines WHERE contains(description, 'COFFEE') AND {PRICE_EXPR} > 20"""

MISSING_CUSTOMER_LINES_SQL = "SELECT * FROM retail_lines WHERE customer_id IS NULL"

TOP_LINE_QUANTITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC) AS INTEGER) AS rank, quantity
FROM retail_lines WHERE quantity IS NOT NULL ORDER BY quantity DESC LIMIT 10"""

SMALLEST_LINE_QUANTITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY quantity) AS INTEGER) AS rank, quantity
FROM retail_lines WHERE quantity IS NOT NULL ORDER BY quantity LIMIT 20"""

CUSTOMERS_BY_SPEND_SQL = f"""
WITH s AS (
  SELECT customer_id, COALESCE(SUM(quantity * {PRICE_EXPR}), 0)::DECIMAL(38,2) AS spend
  FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY spend DESC, customer_id) AS position, customer_id, spend FROM s"""

CANCELLED_TOTALS_SQL = f"""
WITH flags(cancelled) AS (VALUES (true), (false)),
l AS (SELECT starts_with(invoice_no, 'C') AS cancelled, quantity * {PRICE_EXPR} AS amount
      FROM retail_lines WHERE quantity IS NOT NULL AND {PRICE_EXPR} IS NOT NULL)
SELECT f.cancelled, count(l.amount) AS lines, COALESCE(SUM(l.amount), 0)::DECIMAL(38,2) AS total
FROM flags f LEFT JOIN l ON f.cancelled = l.cancelled GROUP BY f.cancelled"""

COUNTRY_PRICE_SUMS_SQL = f"""
SELECT country, SUM({PRICE_EXPR})::DECIMAL(28,2) AS unit_price_sum
FROM retail_lines GROUP BY country"""

MONTHLY_COUNTRY_REVENUE_SQL = f"""
WITH l AS (SELECT country, date_trunc('month', {INVOICE_TS_EXPR})::DATE AS month, quantity * {PRICE_EXPR} AS amount,
                  starts_with(invoice_no, 'C') AS c FROM retail_lines)
SELECT country, month, count(*) AS lines, SUM(amount)::DECIMAL(38,2) AS net,
       COALESCE(SUM(amount) FILTER (WHERE c), 0)::DECIMAL(38,2) AS cancelled
FROM l WHERE month IS NOT NULL AND amount IS NOT NULL GROUP BY country, month"""

RETAIL_TIME_FIELDS_SQL = f"""
WITH t AS (SELECT invoice_no, invoice_date, {INVOICE_TS_EXPR} AS ts FROM retail_lines)
SELECT invoice_no, invoice_date, ts, ts::DATE AS invoice_day, strftime(ts, '%d/%m/%Y %H:%M:%S') AS tr_text,
       strftime(ts, '%m-%d-%Y %H:%M:%S') AS en_text, epoch(ts)::BIGINT AS epoch,
       (ts::DATE + INTERVAL 365 DAY)::DATE AS plus_365, year(ts)::INTEGER AS year,
       CASE WHEN ts IS NOT NULL THEN 365 END AS diff_days
FROM t"""

STOCK_CODES_BOTH_YEARS_SQL = f"""
SELECT stock_code FROM retail_lines WHERE year({INVOICE_TS_EXPR}) = 2022
INTERSECT SELECT stock_code FROM retail_lines WHERE year({INVOICE_TS_EXPR}) = 2023"""

STOCK_CODES_DROPPED_SQL = f"""
SELECT stock_code, count(*) AS lines FROM retail_lines
WHERE year({INVOICE_TS_EXPR}) = 2022
  AND stock_code NOT IN (SELECT stock_code FROM retail_lines WHERE year({INVOICE_TS_EXPR}) = 2023)
GROUP BY stock_code"""

REPAIR_RETAIL_SCHEMA_SQL = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, {PRICE_EXPR} AS unit_price, customer_id, country
FROM retail_lines"""

RETAIL_VALIDATION_REPORT_SQL = f"""
WITH r AS (SELECT *, trim(unit_price) <> '' AND {PRICE_EXPR} IS NULL AS bad_price,
                  trim(invoice_date) <> '' AND ({INVOICE_TS_EXPR}) IS NULL AS bad_date FROM retail_lines),
n AS (SELECT count(*) AS rows FROM r)
SELECT c.column, n.rows, c.nulls, c.empties, c.unreadable FROM n, (
  SELECT 'invoice_no' AS column, count(*) FILTER (WHERE invoice_no IS NULL) AS nulls,
         count(*) FILTER (WHERE trim(invoice_no) = '') AS empties, 0::BIGINT AS unreadable FROM r
  UNION ALL SELECT 'stock_code', count(*) FILTER (WHERE stock_code IS NULL),
         count(*) FILTER (WHERE trim(stock_code) = ''), 0 FROM r
  UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL),
         count(*) FILTER (WHERE trim(description) = ''), 0 FROM r
  UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL), 0, 0 FROM r
  UNION ALL SELECT 'invoice_date', count(*) FILTER (WHERE invoice_date IS NULL),
         count(*) FILTER (WHERE trim(invoice_date) = ''), count(*) FILTER (WHERE bad_date) FROM r
  UNION ALL SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL),
         count(*) FILTER (WHERE trim(unit_price) = ''), count(*) FILTER (WHERE bad_price) FROM r
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), 0, 0 FROM r
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL),
         count(*) FILTER (WHERE trim(country) = ''), 0 FROM r) c"""
