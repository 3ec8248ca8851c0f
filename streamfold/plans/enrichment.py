"""Order enrichment: give each order its customer's tier.

Five join modes over the order and customer-update topics:

* window joins (inner, left, outer): every same-customer update whose record
  time lies within the join window of the order's record time;
* table joins (inner, left): the customer's tier as of the order's record
  time, i.e. the latest update at or before it (an as-of join);

plus a lookup in a static snapshot of the final tier table.  Outputs are
CustomerOrder rows keyed by order id (the outer join is keyed by customer id
and carries both sides as nullable structs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions import records as R
from streamfold.functions.scalars import UNKNOWN_TIER, match_kind
from streamfold.operators.eventtime import is_late, stream_time
from streamfold.operators.joins import asof_join, lookup_join, window_join
from streamfold.operators.scans import bucket_seconds_for
from streamfold.operators.tables import latest_by_key
from streamfold.plans import inputs
from streamfold.session import new_run_dir
from streamfold.sources.logs import ORDER_LOG, RECORD_ID, distinct_records
from streamfold.sources.topics import decode_topic, publish

# Join window of the window joins and bucket width of the as-of join.
JOIN_WINDOW_SECONDS = 10
GRACE_SECONDS = 0
ASOF_BUCKET_SECONDS = 3600

CUSTOMER_ORDER_COLUMNS = ["key", "orderId", "customerId", "customerTier", "productId", "amount", "timestamp"]


def customer_order(order_id: Column, customer_id: Column, tier: Column, product_id: Column, amount: Column, ts: Column) -> list[Column]:
    """The CustomerOrder record: the order's fields plus the customer's tier, keyed by order id."""
    return [
        order_id.alias("key"),
        order_id.alias("orderId"),
        customer_id.alias("customerId"),
        tier.alias("customerTier"),
        product_id.alias("productId"),
        amount.alias("amount"),
        ts.alias("timestamp"),
    ]


def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("order_id").alias("o_order_id"),
        F.col("customer_id").alias("o_customer_id"),
        F.col("product_id").alias("o_product_id"),
        F.col("amount").alias("o_amount"),
        F.col("timestamp").alias("o_timestamp"),
        F.col("record_time").alias("o_record_time"),
    )


def _update_side(updates: DataFrame) -> DataFrame:
    return updates.select(
        F.col("customer_id").alias("u_customer_id"),
        F.col("tier").alias("u_tier"),
        F.col("timestamp").alias("u_timestamp"),
        F.col("record_time").alias("u_record_time"),
    )


def _from_pairs(pairs: DataFrame, tier: Column) -> DataFrame:
    return pairs.select(
        *customer_order(F.col("o_order_id"), F.col("o_customer_id"), tier, F.col("o_product_id"), F.col("o_amount"), F.col("o_timestamp"))
    )


def window_enrich(orders: DataFrame, updates: DataFrame, how: str, window_seconds: float = JOIN_WINDOW_SECONDS) -> DataFrame:
    """Window join of decoded orders and updates as CustomerOrder rows (inner or left)."""
    pairs = window_join(
        _order_side(orders), _update_side(updates), "o_customer_id", "u_customer_id", "o_record_time", "u_record_time",
        window_seconds, how,
    )
    return _from_pairs(pairs, F.coalesce(F.col("u_tier"), F.lit(UNKNOWN_TIER)))


def window_outer(orders: DataFrame, updates: DataFrame, window_seconds: float = JOIN_WINDOW_SECONDS) -> DataFrame:
    """Full outer window join: key = customer id of the present side, nullable
    ``order`` and ``customer`` structs copying the decoded payload fields."""
    pairs = window_join(
        _order_side(orders), _update_side(updates), "o_customer_id", "u_customer_id", "o_record_time", "u_record_time",
        window_seconds, "full",
    )
    order = F.when(
        F.col("o_order_id").isNotNull(),
        F.struct(
            F.col("o_order_id").alias("orderId"), F.col("o_customer_id").alias("customerId"),
            F.col("o_product_id").alias("productId"), F.col("o_amount").alias("amount"),
            F.col("o_timestamp").alias("timestamp"),
        ),
    )
    customer = F.when(
        F.col("u_customer_id").isNotNull(),
        F.struct(
            F.col("u_customer_id").alias("customerId"), F.col("u_tier").alias("tier"),
            F.col("u_timestamp").alias("timestamp"),
        ),
    )
    return pairs.select(
        F.coalesce(F.col("o_customer_id"), F.col("u_customer_id")).alias("key"),
        order.alias("order"),
        customer.alias("customer"),
    )


def asof_tier(orders: DataFrame, updates: DataFrame, how: str = "left", bucket_seconds: int | None = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Orders with ``tier_at_order``: the tier of the same-customer update with
    the greatest (record time, offset) at or before the order's record time,
    else 'Unknown' (``how='inner'`` drops those orders instead).

    ``bucket_seconds`` bounds the rows of one customer that one task orders;
    ``bucket_for`` derives it from the size of the input."""
    upd = updates.select("customer_id", "tier", "record_time", "offset", "partition")
    joined = asof_join(
        orders, upd, "customer_id", "customer_id", "record_time", "record_time",
        right_order=["offset", "partition"], right_as="_u", how=how, bucket_seconds=bucket_seconds,
    )
    return joined.withColumn("tier_at_order", F.coalesce(F.col("_u.tier"), F.lit(UNKNOWN_TIER))).drop("_u")


_BUCKET_WIDTHS: dict[tuple[str, str], int] = {}


def bucket_for(spark: SparkSession, tables_dir: str) -> int:
    """As-of bucket width for the order log at hand (at most one hour).

    Measured once per application and tables folder; the width only shapes
    the work, never the result, so a folder that grows later is still
    answered correctly."""
    key = (spark.sparkContext.applicationId, tables_dir)
    if key not in _BUCKET_WIDTHS:
        _BUCKET_WIDTHS[key] = bucket_seconds_for(inputs.raw_log(spark, tables_dir, ORDER_LOG), max_seconds=ASOF_BUCKET_SECONDS)
    return _BUCKET_WIDTHS[key]


def table_enrich(orders: DataFrame, updates: DataFrame, how: str, bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    with_tier = asof_tier(orders, updates, how, bucket_seconds)
    return with_tier.select(
        *customer_order(F.col("order_id"), F.col("customer_id"), F.col("tier_at_order"), F.col("product_id"), F.col("amount"), F.col("timestamp"))
    )


def final_tiers(updates: DataFrame) -> DataFrame:
    """The final tier table: per customer the update with the highest offset."""
    return latest_by_key(updates, "customer_id", ["offset", "partition"], ["tier", "timestamp", "record_time", "partition", "offset"])


# ---- queries -------------------------------------------------------------


def enriched(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    """Run the join ``mode`` with its writes; returns the topic as read back."""
    records = spark.read.parquet(f"{run_order_enrichment(spark, tables_dir, mode)}/{MODE_FOLDERS[mode]}")
    return read_outer_results(records) if mode == "window_outer" else read_customer_orders(records)


def orders_window_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with each update of its customer within the window."""
    return enriched(spark, tables_dir, "window_inner")


def orders_window_join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same, and once each order without such an update."""
    return enriched(spark, tables_dir, "window_left")


def orders_window_join_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and updates within the window, and once each record without a partner."""
    return enriched(spark, tables_dir, "window_outer")


def outer_join_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the outer window join counted by match kind."""
    rows = window_outer(inputs.orders(spark, tables_dir), inputs.updates(spark, tables_dir))
    kind = match_kind(F.col("order").isNotNull(), F.col("customer").isNotNull())
    return rows.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def orders_table_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its customer's tier at order time; orders without one are left out."""
    return enriched(spark, tables_dir, "table_inner")


def orders_table_join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its customer's tier at order time, or 'Unknown'."""
    return enriched(spark, tables_dir, "table_left")


def orders_with_final_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup in a static snapshot of the final tier table (a later update
    does affect earlier orders here).  The snapshot has one row per customer."""
    orders = inputs.orders(spark, tables_dir)
    updates = inputs.updates(spark, tables_dir)
    snapshot = final_tiers(updates).select(F.col("customer_id").alias("s_customer_id"), F.col("tier").alias("s_tier"))
    joined = lookup_join(orders, snapshot, orders["customer_id"] == snapshot["s_customer_id"], "left")
    return joined.select(
        *customer_order(F.col("order_id"), F.col("customer_id"), F.coalesce(F.col("s_tier"), F.lit(UNKNOWN_TIER)),
                        F.col("product_id"), F.col("amount"), F.col("timestamp"))
    )


def orders_window_join_grace(spark: SparkSession, tables_dir: str, size_seconds: float = JOIN_WINDOW_SECONDS,
                             grace_seconds: float = GRACE_SECONDS) -> DataFrame:
    """Inner window join that drops records arriving after window plus grace.

    Stream time is kept per topic partition over every record (valid or
    not); a record is late when stream time > record time + size + grace.
    """
    def non_late(log: DataFrame) -> DataFrame:
        st = stream_time(distinct_records(log.select(*RECORD_ID, "timestamp")), ["topic", "partition"])
        return st.where(~is_late(F.col("timestamp"), F.col("stream_time"), size_seconds, grace_seconds)).select("partition", "offset")

    orders = inputs.orders(spark, tables_dir).join(non_late(inputs.order_log(spark, tables_dir)), ["partition", "offset"], "left_semi")
    updates = inputs.updates(spark, tables_dir).join(non_late(inputs.customer_log(spark, tables_dir)), ["partition", "offset"], "left_semi")
    return window_enrich(orders, updates, "inner", size_seconds)


def clean_enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean enriched table, written with its rejects and read back."""
    return run_clean_enriched_orders(spark, tables_dir, new_run_dir(spark, "clean-enriched-orders"))


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order id (first delivery by partition, offset) with the
    as-of tier and record time."""
    orders = first_delivery(inputs.orders(spark, tables_dir))
    with_tier = asof_tier(orders, inputs.updates(spark, tables_dir), bucket_seconds=bucket_for(spark, tables_dir))
    return with_tier.select(
        F.col("order_id").alias("orderId"), F.col("customer_id").alias("customerId"),
        F.col("tier_at_order").alias("customerTier"), F.col("product_id").alias("productId"),
        "amount", "timestamp", "record_time",
    )


def first_delivery(orders: DataFrame, with_copies: bool = False) -> DataFrame:
    """Among orders with equal order id keep the lowest (partition, offset).

    A grouped min_by with partial aggregation: retried copies of a hot
    customer's orders are spread by order id, which is unique per order.
    """
    cols = [c for c in orders.columns if c != "order_id"]
    agg = [F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct("partition", "offset")).alias("_r")]
    if with_copies:
        agg.append(F.count(F.lit(1)).alias("copies"))
    out = orders.groupBy("order_id").agg(*agg)
    return out.select("order_id", *[F.col("_r")[c].alias(c) for c in cols], *(["copies"] if with_copies else []))


def customer_order_value() -> list[Column]:
    """CustomerOrder JSON fields; the time is epoch seconds with nine places."""
    return [F.col(c) for c in CUSTOMER_ORDER_COLUMNS[1:-1]] + [R.timestamp_to_epoch_seconds(F.col("timestamp")).alias("timestamp")]


def write_customer_orders(rows: DataFrame, path: str) -> DataFrame:
    """Write CustomerOrder JSON records keyed by order id; returns the records as read back."""
    return publish(rows, F.col("key"), customer_order_value(), path)


def write_outer_results(rows: DataFrame, path: str) -> DataFrame:
    """Write OuterJoinResult JSON keyed by customer id, an absent side as null."""
    def side(c: str, fields: list[str]) -> Column:
        parts = [F.col(f"{c}.{f}") for f in fields if f != "timestamp"]
        parts.append(R.timestamp_to_epoch_seconds(F.col(f"{c}.timestamp")).alias("timestamp"))
        return F.when(F.col(c).isNotNull(), F.struct(*parts)).alias(c)

    order = side("order", ["orderId", "customerId", "productId", "amount", "timestamp"])
    customer = side("customer", ["customerId", "tier", "timestamp"])
    return publish(rows, F.col("key"), [order, customer], path)


CUSTOMER_ORDER_JSON = "orderId string, customerId string, customerTier string, productId string, amount double, timestamp decimal(38,9)"
OUTER_RESULT_JSON = (
    "order struct<orderId:string, customerId:string, productId:string, amount:double, timestamp:decimal(38,9)>, "
    "customer struct<customerId:string, tier:string, timestamp:decimal(38,9)>"
)


def read_customer_orders(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """CustomerOrder JSON records as typed rows, with the columns ``keep`` beside them."""
    rows = decode_topic(records, CUSTOMER_ORDER_JSON, keep)
    return rows.withColumn("timestamp", R.epoch_seconds_to_timestamp(F.col("timestamp")))


def read_outer_results(records: DataFrame) -> DataFrame:
    """OuterJoinResult JSON records as typed rows; an absent side is null."""
    def typed(side: str) -> Column:
        time = R.epoch_seconds_to_timestamp(F.col(f"{side}.timestamp"))
        return F.when(F.col(side).isNotNull(), F.col(side).withField("timestamp", time)).alias(side)

    return decode_topic(records, OUTER_RESULT_JSON).select("key", typed("order"), typed("customer"))


# Output folder of each join mode.
MODE_FOLDERS = {
    "window_inner": "stream-stream-inner",
    "window_left": "stream-stream-left",
    "window_outer": "stream-stream-outer",
    "table_inner": "stream-table-inner",
    "table_left": "stream-table-left",
}


def run_order_enrichment(spark: SparkSession, tables_dir: str, mode: str = "table_left", out_dir: str | None = None) -> str:
    """Decode both topics, set invalid records aside with a reason, join in
    ``mode`` and write the keyed JSON output.  Returns the output folder,
    holding the mode's topic folder and a quarantine folder."""
    out_dir = out_dir or new_run_dir(spark, "order-enrichment")
    orders_log, updates_log = inputs.order_log(spark, tables_dir), inputs.customer_log(spark, tables_dir)
    quarantine = R.rejects(orders_log, R.ORDER).unionByName(R.rejects(updates_log, R.CUSTOMER)).distinct()
    quarantine.write.parquet(f"{out_dir}/quarantine")
    orders, updates = inputs.orders(spark, tables_dir), inputs.updates(spark, tables_dir)
    folder = f"{out_dir}/{MODE_FOLDERS[mode]}"
    if mode == "window_outer":
        write_outer_results(window_outer(orders, updates), folder)
    elif mode.startswith("window_"):
        write_customer_orders(window_enrich(orders, updates, mode.split("_")[1]), folder)
    else:
        write_customer_orders(table_enrich(orders, updates, mode.split("_")[1], bucket_for(spark, tables_dir)), folder)
    return out_dir


def run_clean_enriched_orders(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the clean enriched order table and the rejects; a rerun into a
    new folder gives the same table.  Returns the table as read back."""
    orders_log, updates_log = inputs.order_log(spark, tables_dir), inputs.customer_log(spark, tables_dir)
    rejects = R.rejects(orders_log, R.ORDER).unionByName(R.rejects(updates_log, R.CUSTOMER)).distinct()
    rejects.write.parquet(f"{out_dir}/rejects")
    clean_rows(spark, tables_dir).write.parquet(f"{out_dir}/orders")
    return spark.read.parquet(f"{out_dir}/orders")


# ---- the same results in SQL ------------------------------------------------
# DuckDB statements used as independent checks (tables registered as views).

_ENRICH_INPUTS_SQL = "WITH " + inputs.VALID_ORDERS_SQL + ",\n" + inputs.VALID_UPDATES_SQL

_AS_OF_MATCH_SQL = """,
pairs AS (
    SELECT o."partition" AS op, o."offset" AS oo, u.tier, u.record_time AS ut, u."offset" AS uo, u."partition" AS up
    FROM orders o JOIN updates u ON o.customer_id = u.customer_id AND u.record_time <= o.record_time),
best AS (
    SELECT op, oo, tier FROM (
        SELECT *, row_number() OVER (PARTITION BY op, oo ORDER BY ut DESC, uo DESC, up DESC) AS rn FROM pairs)
    WHERE rn = 1)"""

ORDER_TIER_AS_OF_LEFT_SQL = _ENRICH_INPUTS_SQL + _AS_OF_MATCH_SQL + """
SELECT o.order_id AS key, o.order_id AS "orderId", o.customer_id AS "customerId",
       coalesce(b.tier, 'Unknown') AS "customerTier", o.product_id AS "productId", o.amount, o."timestamp"
FROM orders o LEFT JOIN best b ON o."partition" = b.op AND o."offset" = b.oo"""

ORDER_TIER_AS_OF_INNER_SQL = _ENRICH_INPUTS_SQL + _AS_OF_MATCH_SQL + """
SELECT o.order_id AS key, o.order_id AS "orderId", o.customer_id AS "customerId",
       b.tier AS "customerTier", o.product_id AS "productId", o.amount, o."timestamp"
FROM orders o JOIN best b ON o."partition" = b.op AND o."offset" = b.oo"""

_WITHIN_WINDOW_SQL = "o.customer_id = u.customer_id AND abs(epoch_us(o.record_time) - epoch_us(u.record_time)) <= 10000000"

ORDER_WINDOW_PAIRS_SQL = _ENRICH_INPUTS_SQL + f"""
SELECT o.order_id AS key, o.order_id AS "orderId", o.customer_id AS "customerId", u.tier AS "customerTier",
       o.product_id AS "productId", o.amount, o."timestamp"
FROM orders o JOIN updates u ON {_WITHIN_WINDOW_SQL}"""

ORDER_WINDOW_PAIRS_LEFT_SQL = _ENRICH_INPUTS_SQL + f"""
SELECT o.order_id AS key, o.order_id AS "orderId", o.customer_id AS "customerId",
       coalesce(u.tier, 'Unknown') AS "customerTier", o.product_id AS "productId", o.amount, o."timestamp"
FROM orders o LEFT JOIN updates u ON {_WITHIN_WINDOW_SQL}"""

OUTER_WINDOW_MATCH_COUNTS_SQL = _ENRICH_INPUTS_SQL + f"""
SELECT CASE WHEN o.order_id IS NOT NULL AND u.customer_id IS NOT NULL THEN 'BOTH'
            WHEN o.order_id IS NOT NULL THEN 'ORDER_ONLY' ELSE 'CUSTOMER_ONLY' END AS kind,
       count(*) AS rows
FROM orders o FULL OUTER JOIN updates u ON {_WITHIN_WINDOW_SQL}
GROUP BY 1"""

ORDER_FINAL_TIER_SQL = _ENRICH_INPUTS_SQL + """,
final AS (SELECT customer_id, arg_max(tier, "offset") AS tier FROM updates GROUP BY customer_id)
SELECT o.order_id AS key, o.order_id AS "orderId", o.customer_id AS "customerId",
       coalesce(f.tier, 'Unknown') AS "customerTier", o.product_id AS "productId", o.amount, o."timestamp"
FROM orders o LEFT JOIN final f ON o.customer_id = f.customer_id"""

CLEAN_ENRICHED_ORDERS_SQL = _ENRICH_INPUTS_SQL + """,
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "partition", "offset") AS rn FROM orders)
    WHERE rn = 1)""" + _AS_OF_MATCH_SQL.replace("FROM orders o JOIN", "FROM firsts o JOIN") + """
SELECT o.order_id AS "orderId", o.customer_id AS "customerId", coalesce(b.tier, 'Unknown') AS "customerTier",
       o.product_id AS "productId", o.amount, o."timestamp", o.record_time
FROM firsts o LEFT JOIN best b ON o."partition" = b.op AND o."offset" = b.oo"""

# Pairs of records that are not late for their own topic partition: stream
# time is the greatest record time over all records at or below the offset.
ORDER_WINDOW_PAIRS_NOT_LATE_SQL = _ENRICH_INPUTS_SQL + """,
clock AS (
    SELECT topic, "partition", "offset",
           epoch_us(max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - epoch_us("timestamp") AS behind
    FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM order_log
          UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM customer_log)),
on_time AS (SELECT topic, "partition", "offset" FROM clock WHERE behind <= 10000000),
o2 AS (SELECT * FROM orders WHERE ("partition", "offset") IN (SELECT ("partition", "offset") FROM on_time WHERE topic = 'orders-topic')),
u2 AS (SELECT * FROM updates WHERE ("partition", "offset") IN (SELECT ("partition", "offset") FROM on_time WHERE topic = 'customers-topic'))
SELECT o.order_id AS key, o.order_id AS "orderId", o.customer_id AS "customerId", u.tier AS "customerTier",
       o.product_id AS "productId", o.amount, o."timestamp"
FROM o2 o JOIN u2 u ON """ + _WITHIN_WINDOW_SQL
