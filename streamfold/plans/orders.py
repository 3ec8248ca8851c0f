"""Order jobs: decode, validate, encode, route and aggregate the order topic.

Every job starts from the valid orders of ``streamfold.plans.inputs``; a
copy of a landed batch (same partition and offset) counts once, while a
redelivery at a later offset is a separate record unless a job says it keeps
the first delivery of each order id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.functions import records as R
from streamfold.functions.scalars import UNKNOWN_TIER, id_number, routing_key
from streamfold.operators.eventtime import tumbling_window_start
from streamfold.operators.joins import lookup_join
from streamfold.operators.scans import prefix_scans, time_bucket
from streamfold.operators.tables import fold_keep_max, latest_by_key
from streamfold.plans import inputs
from streamfold.plans.enrichment import asof_tier, bucket_for, final_tiers, first_delivery
from streamfold.session import new_run_dir, stored
from streamfold.sources.logs import PRODUCT_CATALOG, load_table
from streamfold.sources.topics import read_topic, write_topic

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "amount", "timestamp"]
LARGE_ORDER_THRESHOLD = 250.0
HOUR = 3600
DAY = 86400
TOP_PRODUCTS = 10
ORDER_BUCKETS = 64


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.orders(spark, tables_dir)


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing order record once, with the first broken rule, set aside in a quarantine folder."""
    return stored(R.rejects(inputs.order_log(spark, tables_dir), R.ORDER).distinct(), "order-quarantine")


def canonical_order(order_id: Column, customer_id: Column, product_id: Column, amount: Column, ts: Column) -> Column:
    """The canonical Order JSON: timestamp as epoch seconds with nine places."""
    return R.encode_json(
        order_id.alias("orderId"), customer_id.alias("customerId"), product_id.alias("productId"),
        amount.alias("amount"), R.timestamp_to_epoch_seconds(ts).alias("timestamp"),
    )


def canonical_order_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = inputs.orders(spark, tables_dir)
    value = canonical_order(F.col("order_id"), F.col("customer_id"), F.col("product_id"), F.col("amount"), F.col("timestamp"))
    return o.select("partition", "offset", F.col("order_id").alias("key"), value.alias("value"))


def filter_large_orders(spark: SparkSession, tables_dir: str, threshold: float = LARGE_ORDER_THRESHOLD) -> DataFrame:
    o = inputs.orders(spark, tables_dir)
    return o.where(F.col("amount") >= F.lit(threshold)).select("partition", "offset", *ORDER_COLUMNS)


def rekey_orders_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key = the payload's customer id; the value text is passed through untouched."""
    o = inputs.orders(spark, tables_dir, keep=["value"])
    return o.select("partition", "offset", F.col("customer_id").alias("key"), "value")


def order_number_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = inputs.orders(spark, tables_dir)
    n = id_number(F.col("order_id"), "ORD")
    return o.select("partition", "offset", "order_id", F.when(n.isNotNull(), routing_key(n)).alias("bucket"))


def order_count_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = inputs.orders(spark, tables_dir)
    return o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))


def order_totals_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = inputs.orders(spark, tables_dir)
    return o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        (F.sum("amount") / F.count(F.lit(1))).alias("avg_amount"),
    )


def order_totals_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: order records, revenue and distinct customers.

    Distinct customers are counted by first reducing to (product, customer)
    pairs, so a hot product never holds a set of all its customers in memory.
    """
    o = inputs.orders(spark, tables_dir)
    per_pair = o.groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    return per_pair.groupBy("product_id").agg(
        F.sum("n").alias("orders"), F.sum("s").alias("total_amount"), F.count(F.lit(1)).alias("customers")
    )


def largest_order_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold each customer's orders in (record time, partition, offset) order,
    keeping the current order unless the next is strictly larger."""
    o = inputs.orders(spark, tables_dir)
    out = fold_keep_max(o, "customer_id", "amount", ["record_time", "partition", "offset"], ["order_id", "amount"])
    return out.withColumnRenamed("rows", "orders")


def running_order_total_changelog(spark: SparkSession, tables_dir: str, bucket_seconds: int | None = None) -> DataFrame:
    """Per order: the customer's running count and total after it, and the total before it."""
    bucket_seconds = bucket_seconds or bucket_for(spark, tables_dir)
    o = inputs.orders(spark, tables_dir)
    scanned = prefix_scans(
        o, ["customer_id"], time_bucket(F.col("record_time"), bucket_seconds),
        [F.col("record_time"), F.col("partition"), F.col("offset")],
        [
            (F.lit(1), "count", "orders", True),
            (F.col("amount"), "sum", "total_amount", True),
            (F.col("amount"), "sum", "previous_total", False),
        ],
    )
    return scanned.select("customer_id", "partition", "offset", "orders", "total_amount", "previous_total")


def order_window_totals(spark: SparkSession, tables_dir: str, size_seconds: int = HOUR) -> DataFrame:
    o = inputs.orders(spark, tables_dir)
    return o.groupBy("customer_id", tumbling_window_start(F.col("record_time"), size_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")
    )


def approx_distinct_customers_per_hour(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customers per hour from a HyperLogLog++ sketch
    (relative standard deviation ``rsd``), with the exact order count."""
    o = inputs.orders(spark, tables_dir)
    return o.groupBy(tumbling_window_start(F.col("record_time"), HOUR).alias("window_start")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"), F.count(F.lit(1)).alias("orders")
    )


def dedupe_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery (lowest partition, offset) of each order id, with the number of copies."""
    o = inputs.orders(spark, tables_dir)
    kept = first_delivery(o, with_copies=True)
    return kept.select(*ORDER_COLUMNS, "record_time", "partition", "offset", "copies")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank",
                    spread: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their rank (1..k).

    With ``spread`` (e.g. a hash of the row's id modulo N) each group is first
    cut to its top k inside N sub-groups, so a large group is ranked in
    parallel and the final ranking sees at most N * k rows per group.
    """
    if spread is not None:
        sub = Window.partitionBy(*group, spread).orderBy(*order)
        df = df.withColumn("_tk_rn", F.row_number().over(sub)).where(F.col("_tk_rn") <= k).drop("_tk_rn")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def product_revenue_top_k(spark: SparkSession, tables_dir: str, k: int = TOP_PRODUCTS) -> DataFrame:
    """The k products with the most revenue per UTC day (first delivery of each order)."""
    o = first_delivery(inputs.orders(spark, tables_dir))
    daily = o.groupBy(F.to_date(F.col("record_time")).alias("day"), "product_id").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    ranked = top_k_per_group(
        daily, ["day"], [F.desc("revenue"), F.asc("product_id")], k, spread=F.pmod(F.xxhash64("product_id"), F.lit(64))
    )
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "product_id", "revenue", "orders")


def tier_revenue_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = first_delivery(inputs.orders(spark, tables_dir))
    t = asof_tier(o, inputs.updates(spark, tables_dir), bucket_seconds=bucket_for(spark, tables_dir))
    return t.groupBy(F.col("tier_at_order").alias("customer_tier"), tumbling_window_start(F.col("record_time"), HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")
    )


def approx_order_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of amount per tier at order time, from a
    mergeable quantile sketch with rank error about 1/accuracy."""
    t = asof_tier(inputs.orders(spark, tables_dir), inputs.updates(spark, tables_dir), bucket_seconds=bucket_for(spark, tables_dir))
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    agg = t.groupBy(F.col("tier_at_order").alias("customer_tier")).agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select("customer_tier", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def unknown_tier_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose orders found no tier at order time, and whether they
    have any valid update at all."""
    updates = inputs.updates(spark, tables_dir)
    t = asof_tier(inputs.orders(spark, tables_dir), updates, bucket_seconds=bucket_for(spark, tables_dir))
    unknown = t.where(F.col("tier_at_order") == UNKNOWN_TIER).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("unknown_orders"), F.min("record_time").alias("first_unknown")
    )
    profiles = updates.select("customer_id").distinct().withColumn("has_profile", F.lit(True))
    out = unknown.join(profiles, "customer_id", "left")
    return out.select("customer_id", "unknown_orders", "first_unknown", F.coalesce("has_profile", F.lit(False)).alias("has_profile"))


def tier_drift_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    updates = inputs.updates(spark, tables_dir)
    t = asof_tier(inputs.orders(spark, tables_dir), updates, bucket_seconds=bucket_for(spark, tables_dir))
    final = final_tiers(updates).select(F.col("customer_id").alias("f_customer_id"), F.col("tier").alias("f_tier"))
    j = lookup_join(t, final, t["customer_id"] == final["f_customer_id"], "left")
    final_tier = F.coalesce(F.col("f_tier"), F.lit(UNKNOWN_TIER))
    return j.select(
        "partition", "offset", "customer_id", "tier_at_order", final_tier.alias("final_tier"),
        (F.col("tier_at_order") != final_tier).alias("changed"),
    )


def customer_bucket(customer_id: Column, buckets: int = ORDER_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(buckets)).cast("int")


def orders_with_bucket(orders: DataFrame, buckets: int = ORDER_BUCKETS) -> DataFrame:
    return orders.select("partition", "offset", *ORDER_COLUMNS, customer_bucket(F.col("customer_id"), buckets).alias("bucket"))


def repartition_orders_by_customer(spark: SparkSession, tables_dir: str, buckets: int = ORDER_BUCKETS,
                                   folder: str | None = None) -> DataFrame:
    """Valid orders laid out in ``buckets`` output partitions by customer;
    returns the rows read back, ``bucket`` being the folder holding each."""
    folder = folder or new_run_dir(spark, "orders-by-customer-bucket")
    write_orders_by_customer(orders_with_bucket(inputs.orders(spark, tables_dir), buckets), folder, buckets)
    back = spark.read.parquet(folder)
    return back.select("partition", "offset", *ORDER_COLUMNS, F.col("bucket").cast("int").alias("bucket"))


def write_orders_by_customer(orders: DataFrame, path: str, buckets: int = ORDER_BUCKETS) -> None:
    """Write one folder per bucket; all orders of a customer land in one bucket."""
    # Ranges follow the data, so a large bucket is written by several tasks.
    laid = orders.repartitionByRange("bucket", "partition", "offset")
    laid.write.partitionBy("bucket").parquet(path)


def through_intermediate_topic(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Rekey valid orders by customer, write them to an intermediate topic
    folder and continue from what is read back."""
    folder = folder or new_run_dir(spark, "orders-by-customer")
    o = inputs.orders(spark, tables_dir)
    value = canonical_order(F.col("order_id"), F.col("customer_id"), F.col("product_id"), F.col("amount"), F.col("timestamp"))
    records = o.select(F.col("customer_id").alias("key"), value.alias("value"), F.col("record_time").alias("timestamp"))
    write_topic(records, folder)
    back = read_topic(spark, folder)
    v = F.try_parse_json(F.col("value"))
    return back.select("key", *R.order_columns(v), F.col("timestamp").alias("record_time"))


def current_catalog(catalog: DataFrame) -> DataFrame:
    """Per product the version with the latest updated_at, columns unchanged."""
    return latest_by_key(catalog, "product_id", ["updated_at"], ["name", "category", "unit_price", "updated_at"])


def orders_with_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid order with its product's current catalog row (nulls when unknown)."""
    o = inputs.orders(spark, tables_dir)
    cat = current_catalog(load_table(spark, tables_dir, PRODUCT_CATALOG)).select(
        F.col("product_id").alias("c_product_id"), F.col("name").alias("product_name"), "category", "unit_price"
    )
    j = lookup_join(o, cat, o["product_id"] == cat["c_product_id"], "left")
    return j.select("partition", "offset", "order_id", "product_id", "amount", "product_name", "category", "unit_price")




# ---- the same results in SQL ------------------------------------------------
# DuckDB statements used as independent checks (tables registered as views).

_ORDERS_SQL = "WITH " + inputs.VALID_ORDERS_SQL
_TIERED_SQL = "WITH " + inputs.VALID_ORDERS_SQL + ",\n" + inputs.VALID_UPDATES_SQL + """,
pairs AS (
    SELECT o."partition" AS op, o."offset" AS oo, u.tier, u.record_time AS ut, u."offset" AS uo, u."partition" AS up
    FROM {orders} o JOIN updates u ON o.customer_id = u.customer_id AND u.record_time <= o.record_time),
best AS (
    SELECT op, oo, tier FROM (
        SELECT *, row_number() OVER (PARTITION BY op, oo ORDER BY ut DESC, uo DESC, up DESC) AS rn FROM pairs)
    WHERE rn = 1),
tiered AS (
    SELECT o.*, coalesce(b.tier, 'Unknown') AS tier_at_order
    FROM {orders} o LEFT JOIN best b ON o."partition" = b.op AND o."offset" = b.oo)"""
_FIRSTS_SQL = """firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "partition", "offset") AS rn FROM orders)
    WHERE rn = 1)"""

DECODED_ORDERS_SQL = _ORDERS_SQL + """
SELECT "partition", "offset", record_time, key, order_id, customer_id, product_id, amount, "timestamp" FROM orders"""

ORDER_REJECTS_SQL = "WITH " + inputs.ORDER_CHECKS_SQL + """
SELECT topic, "partition", "offset", reason FROM order_checked WHERE reason IS NOT NULL"""

LARGE_ORDERS_SQL = _ORDERS_SQL + """
SELECT "partition", "offset", order_id, customer_id, product_id, amount, "timestamp" FROM orders WHERE amount >= 250"""

REKEYED_ORDERS_SQL = _ORDERS_SQL + """
SELECT "partition", "offset", customer_id AS key, value FROM orders"""

ORDER_NUMBER_BUCKETS_SQL = _ORDERS_SQL + """
SELECT "partition", "offset", order_id,
       CASE WHEN n IS NULL THEN NULL WHEN n % 10 = 0 THEN '10x' WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS bucket
FROM (SELECT *, TRY_CAST(regexp_extract(order_id, '^ORD([0-9]+)$', 1) AS DECIMAL(38,0)) AS n FROM orders)"""

ORDER_COUNT_BY_CUSTOMER_SQL = _ORDERS_SQL + """
SELECT customer_id, count(*) AS orders FROM orders GROUP BY customer_id"""

ORDER_TOTALS_BY_CUSTOMER_SQL = _ORDERS_SQL + """
SELECT customer_id, count(*) AS orders, sum(amount) AS total_amount, min(amount) AS min_amount,
       max(amount) AS max_amount, sum(amount) / count(*) AS avg_amount
FROM orders GROUP BY customer_id"""

ORDER_TOTALS_BY_PRODUCT_SQL = _ORDERS_SQL + """
SELECT product_id, count(*) AS orders, sum(amount) AS total_amount, count(DISTINCT customer_id) AS customers
FROM orders GROUP BY product_id"""

LARGEST_ORDER_BY_CUSTOMER_SQL = _ORDERS_SQL + """
SELECT customer_id, order_id, amount, orders FROM (
    SELECT customer_id, order_id, amount, count(*) OVER (PARTITION BY customer_id) AS orders,
           row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, record_time, "partition", "offset") AS rn
    FROM orders)
WHERE rn = 1"""

RUNNING_ORDER_TOTALS_SQL = _ORDERS_SQL + """
SELECT customer_id, "partition", "offset",
       count(*) OVER w AS orders, sum(amount) OVER w AS total_amount,
       sum(amount) OVER (PARTITION BY customer_id ORDER BY record_time, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_total
FROM orders
WINDOW w AS (PARTITION BY customer_id ORDER BY record_time, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ORDER_WINDOW_TOTALS_SQL = _ORDERS_SQL + """
SELECT customer_id, date_trunc('hour', record_time) AS window_start, count(*) AS orders, sum(amount) AS total_amount
FROM orders GROUP BY ALL"""

FIRST_DELIVERIES_SQL = _ORDERS_SQL + ",\n" + _FIRSTS_SQL + """,
copies AS (SELECT order_id, count(*) AS copies FROM orders GROUP BY order_id)
SELECT f.order_id, customer_id, product_id, amount, "timestamp", record_time, "partition", "offset", c.copies
FROM firsts f JOIN copies c USING (order_id)"""

PRODUCT_REVENUE_TOP_K_SQL = _ORDERS_SQL + ",\n" + _FIRSTS_SQL + """,
daily AS (SELECT CAST(record_time AS DATE) AS day, product_id, sum(amount) AS revenue, count(*) AS orders
          FROM firsts GROUP BY ALL)
SELECT day, rank, product_id, revenue, orders FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM daily)
WHERE rank <= 10"""

TIER_REVENUE_BY_HOUR_SQL = (_TIERED_SQL.replace("{orders}", "firsts").replace(
    "pairs AS (", _FIRSTS_SQL + ",\npairs AS (", 1)) + """
SELECT tier_at_order AS customer_tier, date_trunc('hour', record_time) AS window_start, count(*) AS orders,
       sum(amount) AS revenue
FROM tiered GROUP BY ALL"""

UNKNOWN_TIER_ORDERS_SQL = _TIERED_SQL.replace("{orders}", "orders") + """
SELECT customer_id, count(*) AS unknown_orders, min(record_time) AS first_unknown,
       customer_id IN (SELECT customer_id FROM updates) AS has_profile
FROM tiered WHERE tier_at_order = 'Unknown' GROUP BY customer_id"""

TIER_DRIFT_SQL = _TIERED_SQL.replace("{orders}", "orders") + """,
final AS (SELECT customer_id, arg_max(tier, "offset") AS tier FROM updates GROUP BY customer_id)
SELECT t."partition", t."offset", t.customer_id, t.tier_at_order, coalesce(f.tier, 'Unknown') AS final_tier,
       t.tier_at_order <> coalesce(f.tier, 'Unknown') AS changed
FROM tiered t LEFT JOIN final f USING (customer_id)"""

ORDERS_WITH_CATALOG_SQL = _ORDERS_SQL + """,
cat AS (SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn FROM product_catalog)
        WHERE rn = 1)
SELECT o."partition", o."offset", o.order_id, o.product_id, o.amount, c.name AS product_name, c.category, c.unit_price
FROM orders o LEFT JOIN cat c ON o.product_id = c.product_id"""

ORDER_COUNT_AND_TOTAL_SQL = _ORDERS_SQL + """
SELECT customer_id, count(*) AS orders, sum(amount) AS total_amount FROM orders GROUP BY customer_id"""

# Hourly totals without the orders whose topic partition's stream time had
# passed their window's end plus 600 s of grace.
ORDER_WINDOW_TOTALS_ON_TIME_SQL = _ORDERS_SQL + """,
clock AS (
    SELECT "partition", "offset",
           max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
    FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM order_log))
SELECT customer_id, date_trunc('hour', record_time) AS window_start, count(*) AS orders, sum(amount) AS total_amount
FROM orders JOIN clock USING ("partition", "offset")
WHERE epoch_us(stream_time) <= epoch_us(date_trunc('hour', record_time)) + 3600000000 + 600000000
GROUP BY ALL"""
