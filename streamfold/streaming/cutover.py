"""Moving the running order enrichment to a topic with more partitions.

The enrichment reads the old topic up to one offset per partition, its *cut*, and
stops.  Every record is copied to the new topic with the partition and offset that it
had before, and the enrichment goes on there with the records past the cuts.  As both
runs go by the same cuts, no order is lost or repeated, wherever the copy puts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamfold.functions import records as R
from streamfold.plans import inputs
from streamfold.plans.enrichment import (
    ASOF_BUCKET_SECONDS,
    CUSTOMER_ORDER_COLUMNS,
    asof_tier,
    bucket_for,
    customer_order,
    customer_order_value,
    read_customer_orders,
)
from streamfold.plans.logs import migrate_records, write_migrated
from streamfold.session import new_run_dir
from streamfold.sources.logs import distinct_records, read_log
from streamfold.sources.topics import to_records
from streamfold.streaming.runner import run_available, start_batch_sink

NEW_PARTITIONS = 16
MOVED = "key string, value string, timestamp timestamp, old_partition int, old_offset bigint, new_offset bigint, new_partition int"
ENRICHED = "key string, value string, partition int, offset bigint, batch_id bigint, read_from string"


def halfway(log: DataFrame) -> DataFrame:
    """(partition, cut): half of each partition's greatest offset."""
    return log.groupBy("partition").agg(F.shiftright(F.max("offset"), 1).alias("cut"))


def old_records(spark: SparkSession, topic: str, cuts: DataFrame) -> DataFrame:
    """The stream of the old topic's records up to the cuts."""
    return read_log(spark, topic, streaming=True).join(cuts, "partition").where("offset <= cut").drop("cut")


def moved_records(spark: SparkSession, topic: str, cuts: DataFrame) -> DataFrame:
    """The stream of the new topic's records past the cuts, under their old partition and offset.

    A partition without a cut was not read before, so all of it counts.
    """
    log = spark.readStream.schema(MOVED).parquet(topic)
    log = log.select("key", "value", "timestamp", F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"))
    return log.join(cuts, "partition", "left").where("cut IS NULL OR offset > cut").drop("cut")


def start_enrichment(orders: DataFrame, updates: DataFrame, folder: str, read_from: str,
                     bucket_seconds: int = ASOF_BUCKET_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Start or resume the enrichment of a stream of order records.

    Writes CustomerOrder JSON keyed by order id to ``folder/enriched``, with the
    record's place in the old topic.  ``updates`` are all tier updates so far.  A
    micro-batch that is repeated after a failure replaces its own output.  Copies of
    a record count once: what earlier micro-batches wrote tells which orders are done.
    """
    output = f"{folder}/enriched/read_from={read_from}"

    def emit(batch: DataFrame, batch_id: int) -> None:
        new = R.decode_orders(batch).distinct()
        if batch_id > 0:
            done = batch.sparkSession.read.schema("offset bigint, partition int, batch_id bigint").parquet(output)
            new = new.join(done.where(F.col("batch_id") < batch_id), ["offset", "partition"], "left_anti")
        # The tier lookup reads its orders twice; they are decoded once.
        found = asof_tier(new := new.persist(), updates, bucket_seconds=bucket_seconds)
        names = ("order_id", "customer_id", "tier_at_order", "product_id", "amount", "timestamp")
        rows = found.select("partition", "offset", *customer_order(*map(F.col, names)))
        record = to_records(rows, F.col("key"), customer_order_value(), keep=["partition", "offset"])
        record.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        new.unpersist()

    return start_batch_sink(orders, f"enrichment-{read_from}", f"{folder}/checkpoint-{read_from}", emit, "append", available_now)


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """What both runs have written, as typed rows with their place in the old topic."""
    records = spark.read.schema(ENRICHED).parquet(f"{folder}/enriched")
    return read_customer_orders(records, keep=["partition", "offset", "read_from"]).select("partition", "offset", "read_from", *CUSTOMER_ORDER_COLUMNS[1:])


def cut_over(topic: str, updates: DataFrame, folder: str, partitions: int = NEW_PARTITIONS, bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Enrich the old topic up to halfway, move it to ``folder/orders-topic-new`` and go on there."""
    spark, moved = updates.sparkSession, f"{folder}/orders-topic-new"
    log = read_log(spark, topic)
    halfway(log).write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")
    run_available(lambda: start_enrichment(old_records(spark, topic, cuts), updates, folder, "old", bucket_seconds))
    write_migrated(migrate_records(distinct_records(log), partitions), moved)
    run_available(lambda: start_enrichment(moved_records(spark, moved, cuts), updates, folder, "new", bucket_seconds))
    return read_enriched(spark, folder)


def enrichment_topic_cutover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its customer's tier at order time, and the topic that the enrichment read it from."""
    folder = new_run_dir(spark, "topic-cutover")
    # The order log as a topic folder that files are added to.
    inputs.order_log(spark, tables_dir).write.parquet(f"{folder}/orders-topic")
    inputs.updates(spark, tables_dir).write.parquet(f"{folder}/updates")
    return cut_over(f"{folder}/orders-topic", spark.read.parquet(f"{folder}/updates"), folder, bucket_seconds=bucket_for(spark, tables_dir))


ORDERS_ACROSS_CUT_SQL = "WITH " + inputs.VALID_ORDERS_SQL + ",\n" + inputs.VALID_UPDATES_SQL + """,
cuts AS (SELECT "partition", max("offset") // 2 AS cut FROM order_log GROUP BY "partition"),
tiers AS (
    SELECT o."partition", o."offset", arg_max(u.tier, (u.record_time, u."offset")) AS tier
    FROM orders o JOIN updates u ON o.customer_id = u.customer_id AND u.record_time <= o.record_time GROUP BY ALL)
SELECT "partition", "offset", CASE WHEN "offset" <= cut THEN 'old' ELSE 'new' END AS read_from, order_id AS "orderId",
       customer_id AS "customerId", coalesce(tier, 'Unknown') AS "customerTier", product_id AS "productId", amount, "timestamp"
FROM orders JOIN cuts USING ("partition") LEFT JOIN tiers USING ("partition", "offset")"""
