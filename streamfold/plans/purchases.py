"""Purchases of an event table, published as orders for the order jobs to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions import records as R
from streamfold.functions.scalars import format_id
from streamfold.session import apply_conf, new_run_dir
from streamfold.sources.logs import load_table
from streamfold.sources.topics import decode_topic, publish

PURCHASE = "purchase"
ORDER_JSON = "orderId string, customerId string, productId string, amount double, timestamp decimal(38,9)"


def checked_purchases(events: DataFrame) -> DataFrame:
    """The purchases, each different row once, with their product number ``k`` and the first ``reason`` not to publish them."""
    rows = events.where(F.col("event_type") == PURCHASE).distinct().withColumn("_props", R.parse(F.col("props")))
    k = F.when(R.field_kind(F.col("_props"), "k").isin("BIGINT"), F.try_variant_get("_props", "$.k", "bigint"))
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    unset = lambda c: F.coalesce(F.col(c) < 0, F.lit(True))
    reason = (
        F.when(F.col("ts").isNull(), "no_time").when(~finite, "no_amount").when(unset("event_id"), "no_event_id")
        .when(unset("user_id"), "no_user_id").when(unset("k"), "no_product")
    )
    return rows.withColumn("k", k).withColumn("reason", reason).drop("_props")


def publish_purchases(events: DataFrame, folder: str) -> DataFrame:
    """Write publishable purchases as Order JSON keyed by order id to ``folder``/orders, and the others to ``folder``/rejects.

    Returns the orders as read back from the topic folder.
    """
    rows = checked_purchases(events)
    rows.where("reason IS NOT NULL").drop("k").write.parquet(f"{folder}/rejects")
    good = rows.where("reason IS NULL").withColumn("orderId", format_id(F.col("event_id")))
    time = R.timestamp_to_epoch_seconds(F.col("ts").cast("timestamp")).alias("timestamp")
    value = [F.col("orderId"), format_id(F.col("user_id"), "CUST", 3).alias("customerId"), format_id(F.col("k"), "PROD", 3).alias("productId"),
             F.col("value").alias("amount"), time]
    records = publish(good, F.col("orderId"), value, f"{folder}/orders")
    return decode_topic(records, ORDER_JSON).withColumn("timestamp", R.epoch_seconds_to_timestamp(F.col("timestamp")))


def publish_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_conf(spark)
    return publish_purchases(load_table(spark, tables_dir, "events"), new_run_dir(spark, "purchase-orders"))


# The published purchases in SQL, an independent check (DuckDB, tables as views).
PURCHASE_ORDERS_SQL = """
WITH purchases AS (
    SELECT DISTINCT *, CASE WHEN json_valid(props) THEN json_extract(props, '$.k') END AS k FROM events WHERE event_type = 'purchase')
SELECT 'ORD' || lpad(event_id::VARCHAR, greatest(6, len(event_id::VARCHAR))::INTEGER, '0') AS key, key AS "orderId",
       'CUST' || lpad(user_id::VARCHAR, greatest(3, len(user_id::VARCHAR))::INTEGER, '0') AS "customerId",
       'PROD' || lpad(k::VARCHAR, greatest(3, len(k::VARCHAR))::INTEGER, '0') AS "productId", value AS amount, ts AS "timestamp"
FROM purchases
WHERE ts IS NOT NULL AND isfinite(value) AND event_id >= 0 AND user_id >= 0 AND json_type(k) = 'UBIGINT'"""
