"""Sales analysis over the raw invoice lines: a clean sales mart, returns, baskets, customers.

A line is *cancelled* (a return) when its invoice number starts with a capital C and a
*sale* otherwise.  Prices and dates are read as in ``plans.retail``.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators.ordering import read_with_position, write_sorted
from tablecraft.plans.retail import INVOICE_TS_EXPR, PRICE_EXPR, amount, cancelled, invoice_ts, price, retail_lines
from tablecraft.sources.storage import checkpointed, fresh_dir, replaces_output


@replaces_output
def build_sales_mart(spark: SparkSession, tables: str, out: str) -> DataFrame:
    """Sales facts with one name per product, written beside product, customer and quarantine tables.

    Repeated raw lines count once.  A line without a readable quantity, price or date goes to
    ``quarantine`` with the reason; every other one is a fact in ``sales``.  A product's name is
    the description most of its facts carry, ties to the smallest.
    """
    reason = F.concat_ws("; ", F.when(F.col("quantity").isNull(), "no quantity"),
                         F.when(price().isNull(), "no readable price"), F.when(invoice_ts().isNull(), "no readable date"))
    lines = checkpointed(retail_lines(spark, tables).distinct().withColumn("reason", reason))
    lines.where("reason <> ''").write.parquet(f"{out}/quarantine")
    facts = lines.where("reason = ''").select(
        "invoice_no", cancelled().alias("cancelled"), F.upper(F.trim("stock_code")).alias("product_code"),
        F.upper(F.trim("description")).alias("name"), "customer_id", "country", invoice_ts().alias("ts"), "quantity",
        price().alias("price"), amount().cast("decimal(38,2)").alias("amount"))

    named = facts.groupBy("product_code", "name").agg(F.count(F.lit(1)).alias("lines"))
    usable = F.when(F.col("name") != "", F.struct(-F.col("lines"), F.col("name").alias("name")))
    named.groupBy("product_code").agg(F.min(usable)["name"].alias("product_name"), F.sum("lines").alias("lines")).write.parquet(
        f"{out}/products")
    products = spark.read.parquet(f"{out}/products").select("product_code", "product_name")
    facts.join(products, "product_code", "left").select(
        "invoice_no", "cancelled", "product_code", "product_name", "customer_id", "country", "ts", "quantity", "price",
        "amount").write.parquet(f"{out}/sales")

    sales = spark.read.parquet(f"{out}/sales")
    sales.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.min("country").alias("country"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.sum("amount").alias("spend")).write.parquet(f"{out}/customers")
    return sales


def match_returns_to_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct cancelled line with the same customer's latest earlier sale of that code.

    Sales and returns of a customer and code are put in one order of time, and each return takes
    the last sale before it.  Returns that cannot match, for want of a customer or a date, are
    spread over the tasks instead of forming one large group.
    """
    lines = retail_lines(spark, tables).withColumn("ts", invoice_ts())
    key, open_end = ["customer_id", "stock_code"], F.col("customer_id").isNull() | F.col("ts").isNull()
    sales = lines.where(~cancelled() & ~open_end).groupBy(*key, "ts").agg(F.max("invoice_no").alias("sale"))
    returns = lines.where(cancelled()).distinct().withColumn("apart", F.when(open_end, F.xxhash64("invoice_no", "description", "quantity")))
    # In one moment NULL invoice numbers, those of the sales, come first, so a sale at the time of the return counts.
    earlier = Window.partitionBy(*key, "apart").orderBy("ts", F.col("invoice_no").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    match = F.last(F.when(F.col("sale").isNotNull(), F.struct("sale", "ts")), ignorenulls=True).over(earlier)
    both = returns.unionByName(sales, allowMissingColumns=True).withColumn("match", match)
    return both.where("invoice_no IS NOT NULL").select(
        "invoice_no", "stock_code", "customer_id", "quantity", F.col("ts").alias("returned_at"),
        F.col("match.sale").alias("sale_invoice_no"), F.col("match.ts").alias("sold_at"),
        F.datediff("ts", "match.ts").alias("days"))


def products_bought_together(spark: SparkSession, tables: str, one_in: int = 1000) -> DataFrame:
    """Rules between stock codes sold on the same invoice, for pairs on at least one in ``one_in`` invoices.

    A pair is never on more invoices than either of its codes, so rare codes leave before pairs
    are formed; that loses no pair and bounds the pairs of an invoice by the number of common codes.
    """
    items = checkpointed(retail_lines(spark, tables).where(~cancelled()).select("invoice_no", "stock_code").distinct())
    total = items.agg(F.count_distinct("invoice_no").alias("total"))
    holders = (items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("holders")).join(F.broadcast(total))
               .where(F.col("holders") * one_in >= F.col("total")))
    common = items.join(holders, "stock_code")
    other = common.select("invoice_no", F.col("stock_code").alias("other_code"), F.col("holders").alias("other_holders"))
    pairs = (common.join(other, "invoice_no").where("stock_code < other_code")
             .groupBy("stock_code", "other_code", "holders", "other_holders", "total")
             .agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") * one_in >= F.col("total")))

    def rule(a: str, b: str, a_holders: str, b_holders: str) -> Column:
        shared, confidence = F.col("baskets"), F.col("baskets") / F.col(a_holders)
        # The lift is worked out from whole numbers, so both directions give the same one.
        lift = shared.cast("double") * F.col("total") / (F.col("holders") * F.col("other_holders")).cast("double")
        return F.struct(F.col(a).alias("stock_code"), F.col(b).alias("other_code"), shared.alias("baskets"),
                        (shared / F.col("total")).alias("support"), confidence.alias("confidence"), lift.alias("lift"))

    return pairs.select(F.inline(F.array(rule("stock_code", "other_code", "holders", "other_holders"),
                                         rule("other_code", "stock_code", "other_holders", "holders"))))


def recommend_products(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` codes each customer most likely wants among those not bought so far.

    Ten factors per customer and code are learned from who bought what, invoices counting as
    confidence.  A customer who bought b codes needs the best b + k to have k new ones, so
    customers are asked for in groups of like b, and the whole answer stays in line with the input.
    """
    bought = (retail_lines(spark, tables).where(F.col("customer_id").isNotNull() & ~cancelled())
              .groupBy("customer_id", "stock_code").agg(F.count_distinct("invoice_no").cast("float").alias("invoices")))
    folder = fresh_dir(spark, "recommend_products")
    write_sorted(bought.select("stock_code").distinct(), [F.col("stock_code")], folder)
    codes = read_with_position(spark, folder).select("stock_code", F.col("position").cast("int").alias("item"))
    known = checkpointed(bought.join(codes, "stock_code").select("customer_id", "item", "invoices"))
    needed = checkpointed(known.groupBy("customer_id").agg(F.ceil(F.log2(F.count(F.lit(1)) + k)).cast("int").alias("power")))
    powers = [row.power for row in needed.select("power").distinct().collect()]
    if not powers:
        return spark.createDataFrame([], "customer_id int, rank int, stock_code string, score double")
    model = ALS(rank=10, implicitPrefs=True, alpha=1.0, seed=1, userCol="customer_id", itemCol="item",
                ratingCol="invoices").fit(known)
    best = None
    for power in powers:
        some = model.recommendForUserSubset(needed.where(F.col("power") == power), 2 ** power)
        best = some if best is None else best.unionByName(some)
    new = best.select("customer_id", F.inline("recommendations")).join(known, ["customer_id", "item"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.col("rating").desc(), "item")
    return (new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(codes, "item")
            .select("customer_id", "rank", "stock_code", F.col("rating").cast("double").alias("score")))


def share_below(rows: DataFrame, column: str, worst_first: Column, better, parts: int = 5) -> Column:
    """Score 1 to ``parts`` of each row: one more than the whole ``parts``-ths of all rows that are strictly worse.

    The column is written in order, and only the values at the borders are looked up there, so no
    task ranks all rows.
    """
    spark, folder = rows.sparkSession, fresh_dir(rows.sparkSession, "scores")
    write_sorted(rows.select(column), [worst_first], folder)
    n = spark.read.parquet(folder).count()
    borders = [-(-part * n // parts) for part in range(1, parts)]
    at = {r["position"]: r[column] for r in
          read_with_position(spark, folder).where(F.col("position").isin(borders)).collect()}
    return sum((F.when(better(F.col(column), F.lit(at[b])), 1).otherwise(0) for b in borders if b in at), F.lit(1))


def customer_rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Recency, frequency and spend of every customer with a dated sale, each scored 1 to 5."""
    lines = retail_lines(spark, tables).withColumn("sold", F.when(~cancelled(), F.to_date(invoice_ts())))
    end = lines.agg(F.max("sold").alias("end"))
    spend = F.coalesce(F.sum(amount()), F.lit(0)).cast("decimal(38,2)")
    customers = checkpointed(
        lines.where("customer_id IS NOT NULL").groupBy("customer_id")
        .agg(F.max("sold").alias("last"), F.count_distinct(F.when(F.col("sold").isNotNull(), F.col("invoice_no"))).alias("frequency"),
             spend.alias("spend"))
        .where("last IS NOT NULL").join(F.broadcast(end))
        .select("customer_id", F.datediff("end", "last").alias("recency_days"), "frequency", "spend"))

    def higher(value: Column, border: Column) -> Column:
        return value > border

    return customers.select(
        "*", share_below(customers, "recency_days", F.col("recency_days").desc(), lambda v, b: v < b).alias("recency_score"),
        share_below(customers, "frequency", F.col("frequency").asc(), higher).alias("frequency_score"),
        share_below(customers, "spend", F.col("spend").asc(), higher).alias("spend_score"))


def customer_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month."""
    months = (retail_lines(spark, tables).where(F.col("customer_id").isNotNull() & ~cancelled())
              .select("customer_id", F.trunc(invoice_ts(), "month").alias("month")).where("month IS NOT NULL")
              .groupBy("customer_id").agg(F.collect_set("month").alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    later = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).alias("months_later")
    active = months.groupBy("cohort", later).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("customers", size).select(
        "cohort", "months_later", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"))


def cancelled_share_by_stock_code(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each stock code's units that were cancelled, with its number of lines."""
    units = F.abs(F.col("quantity").cast("bigint"))
    return retail_lines(spark, tables).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(units), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(cancelled(), units)), F.lit(0)).alias("cancelled_units"),
    ).withColumn("cancelled_share", F.try_divide(F.col("cancelled_units").cast("double"), F.col("units").cast("double")))


#: Days in a span of the forecast, how many spans it looks back, and the weights it chooses from for each span further back.
SPAN_DAYS, SPANS, FADING = 28, 13, (0.3, 0.5, 0.7, 0.85, 1.0)


def span_forecast(sold: DataFrame, key: str) -> DataFrame:
    """``key`` and ``expected`` units of the next span from ``key``, ``ago`` (1 for the latest span) and ``units``.

    The forecast is a mean of the spans since a product's first sale, older ones counting less.  How much less is
    chosen by how well the latest span would have been foretold from those before it.
    """
    spans = F.transform(F.sequence(F.lit(1), F.lit(SPANS)), lambda i: F.coalesce(F.element_at("by_span", i), F.lit(0)).cast("double"))
    history = checkpointed(sold.groupBy(key, "ago").agg(F.sum("units").alias("units")).groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("ago") <= SPANS, F.struct(F.col("ago").cast("int"), "units")))).alias("by_span"),
        F.least(F.max("ago"), F.lit(SPANS)).cast("int").alias("length")).select(key, spans.alias("u"), "length"))

    def mean(fading: float, skip: int) -> Column:
        weight = lambda i: F.when(i + skip < F.col("length"), F.pow(F.lit(fading), i)).otherwise(0.0)
        values = F.slice("u", skip + 1, SPANS - skip)
        total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
        return F.try_divide(total(F.transform(values, lambda x, i: x * weight(i))), total(F.transform(values, lambda x, i: weight(i))))

    errors = history.agg(*[F.sum(F.pow(mean(f, 1) - F.col("u")[0], 2)).alias(str(i)) for i, f in enumerate(FADING)]).first()
    best = min(range(len(FADING)), key=lambda i: (errors[i] is None, errors[i]))
    return history.select(key, mean(FADING[best], 0).alias("expected"))


def forecast_product_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Units each product will sell in the four weeks after the last sale, with a test on the last four weeks.

    ``backtest`` foretells the last four weeks from earlier sales alone; ``sold`` is what was sold then.
    """
    sales = checkpointed(retail_lines(spark, tables).distinct().where(F.col("quantity").isNotNull() & ~cancelled()).select(
        F.upper(F.trim("stock_code")).alias("product_code"), F.to_date(invoice_ts()).alias("day"), F.col("quantity").alias("units")).where("day IS NOT NULL"))
    last = sales.agg(F.max("day")).first()[0]
    ago = F.floor(F.datediff(F.lit(last).cast("date"), "day") / SPAN_DAYS)
    dated = sales.withColumn("ago", ago + 1)
    sold = dated.groupBy("product_code").agg(F.coalesce(F.sum(F.when(F.col("ago") == 1, F.col("units"))), F.lit(0)).cast("bigint").alias("sold"))
    earlier = span_forecast(dated.where("ago > 1").withColumn("ago", F.col("ago") - 1), "product_code")
    return (sold.join(earlier.withColumnRenamed("expected", "backtest"), "product_code", "left")
            .join(span_forecast(dated, "product_code").withColumnRenamed("expected", "forecast"), "product_code"))


# --- expected results as DuckDB SQL ------------------------------------------------

BUILD_SALES_MART_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM retail_lines),
f AS (SELECT invoice_no, starts_with(invoice_no, 'C') AS cancelled, upper(trim(stock_code, ' ')) AS product_code,
             upper(trim(description, ' ')) AS name, customer_id, country, {INVOICE_TS_EXPR} AS ts, quantity,
             {PRICE_EXPR} AS price FROM d),
g AS (SELECT * FROM f WHERE quantity IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT product_code, name FROM g WHERE name <> '' GROUP BY product_code, name
      QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, name) = 1)
SELECT invoice_no, cancelled, product_code, n.name AS product_name, customer_id, country, ts, quantity, price,
       (quantity * price)::DECIMAL(38,2) AS amount FROM g LEFT JOIN n USING (product_code)"""

MATCH_RETURNS_TO_SALES_SQL = f"""
WITH d AS (SELECT DISTINCT *, {INVOICE_TS_EXPR} AS ts FROM retail_lines),
r AS (SELECT *, row_number() OVER () AS id FROM d WHERE starts_with(invoice_no, 'C')),
s AS (SELECT * FROM d WHERE NOT starts_with(invoice_no, 'C'))
SELECT r.invoice_no, r.stock_code, r.customer_id, r.quantity, r.ts AS returned_at, s.invoice_no AS sale_invoice_no,
       s.ts AS sold_at, date_diff('day', s.ts::DATE, r.ts::DATE)::INTEGER AS days
FROM r LEFT JOIN s ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND s.ts <= r.ts
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY s.ts DESC, s.invoice_no DESC) = 1"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM retail_lines WHERE NOT starts_with(invoice_no, 'C')),
n AS (SELECT count(DISTINCT invoice_no) AS total FROM b),
h AS (SELECT stock_code, count(*) AS holders FROM b GROUP BY stock_code),
p AS (SELECT x.stock_code, y.stock_code AS other_code, count(*) AS baskets
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code GROUP BY ALL)
SELECT p.stock_code, p.other_code, baskets, baskets / total AS support, baskets / h.holders AS confidence,
       baskets::DOUBLE * total / (h.holders * o.holders) AS lift
FROM p, n, h, h o WHERE h.stock_code = p.stock_code AND o.stock_code = p.other_code AND 1000 * baskets >= total"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH l AS (SELECT *, CASE WHEN NOT starts_with(invoice_no, 'C') THEN ({INVOICE_TS_EXPR})::DATE END AS sold,
                  quantity * {PRICE_EXPR} AS amount FROM retail_lines),
c AS (SELECT customer_id, date_diff('day', max(sold), (SELECT max(sold) FROM l))::INTEGER AS recency_days,
             count(DISTINCT invoice_no) FILTER (WHERE sold IS NOT NULL) AS frequency,
             COALESCE(sum(amount), 0)::DECIMAL(38,2) AS spend
      FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(sold) IS NOT NULL)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score FROM c"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', {INVOICE_TS_EXPR})::DATE AS month FROM retail_lines
           WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C') AND ({INVOICE_TS_EXPR}) IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m),
n AS (SELECT cohort, count(DISTINCT customer_id) AS customers FROM c GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_later, customers, count(*) AS active,
       count(*) / customers AS retention FROM c JOIN n USING (cohort) GROUP BY cohort, month, customers"""

CANCELLED_SHARE_BY_STOCK_CODE_SQL = """
WITH u AS (SELECT stock_code, count(*) AS lines, COALESCE(sum(abs(quantity)), 0)::BIGINT AS units,
                  COALESCE(sum(abs(quantity)) FILTER (WHERE starts_with(invoice_no, 'C')), 0)::BIGINT AS cancelled_units
           FROM retail_lines GROUP BY stock_code)
SELECT *, cancelled_units / NULLIF(units, 0) AS cancelled_share FROM u"""
