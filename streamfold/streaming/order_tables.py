"""Tables kept current from the order log read as a stream.

Each micro-batch stores its new orders, so a copy of a record counts once
whenever it arrives, and updates the rows that these orders change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions import records as R
from streamfold.plans.enrichment import first_delivery
from streamfold.session import apply_conf, new_run_dir
from streamfold.sources.logs import ORDER_LOG, load_log, read_log
from streamfold.streaming.history import History, advance_clock, with_stream_time
from streamfold.streaming.runner import replay_in_batches, run_available, start_batch_sink

HOUR_SECONDS = 3600
TOTALS_GRACE_SECONDS = 600


def totals(orders: DataFrame, *keys: str) -> DataFrame:
    return orders.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"))


def ingest(batch: DataFrame, history: History) -> None:
    """Add valid orders to the table ``orders`` and the others, with a reason, to ``rejects``."""
    history.store_new("orders", R.decode_orders(batch))
    history.store_new("rejects", R.rejects(batch, R.ORDER))


def customer_totals(batch: DataFrame, history: History) -> None:
    """Write the new total of each customer with new orders."""
    new = totals(history.store_new("orders", R.decode_orders(batch)), "customer_id")
    old = history.latest("totals", "customer_id").join(new, "customer_id", "left_semi")
    history.store("totals", new.unionByName(old).groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.sum("total_amount").alias("total_amount")))


def hourly_totals(batch: DataFrame, history: History) -> None:
    """Write what the new orders add to each customer's hours.

    An order is dropped if its own topic partition had passed the end of its
    hour by more than the grace period.  Hours need no state: their parts add up.
    Record ids are kept, to tell copies, until a copy would be dropped as well.
    """
    closes = F.unix_micros(F.window("timestamp", f"{HOUR_SECONDS} seconds").end) + TOTALS_GRACE_SECONDS * 1_000_000
    rid = ["topic", "partition", "offset"]
    on_time = with_stream_time(batch, history).where(F.unix_micros("stream_time") <= closes).select(*rid)
    seen = history.kept("open_records")
    new = batch.dropDuplicates(rid).join(on_time, rid, "left_semi").join(seen, rid, "left_anti").persist()
    orders = R.decode_orders(new)
    reached = advance_clock(batch, history)
    still = seen.unionByName(new.select(*seen.columns)).join(reached, ["topic", "partition"])
    history.keep("open_records", still.where(F.unix_micros("stream_time") <= closes).select(*seen.columns))
    hour = F.window("record_time", f"{HOUR_SECONDS} seconds").start.alias("window_start")
    history.store("hourly_totals", totals(orders.select("customer_id", hour, "amount"), "customer_id", "window_start"))
    new.unpersist()


def first_deliveries(batch: DataFrame, history: History) -> None:
    """Write the first delivery of each order id in the batch, and how many there have been."""
    new = history.store_new("orders", R.decode_orders(batch))
    now = first_delivery(new, with_copies=True).drop("key")
    old = history.latest("deliveries", "order_id").join(now, "order_id", "left_semi")
    both = now.unionByName(old)
    columns = [c for c in both.columns if c not in ("order_id", "copies")]
    first = F.min_by(F.struct(*columns), F.struct("partition", "offset")).alias("r")
    history.store("deliveries", both.groupBy("order_id").agg(first, F.sum("copies").alias("copies")).select("order_id", "r.*", "copies"))


def start_order_table(spark: SparkSession, source: str, folder: str, update: Callable[[DataFrame, History], None], available_now: bool = True):
    """Start or resume a query that hands each micro-batch of an order log to ``update``."""

    made: set[str] = set()

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            update(batch, History(batch.sparkSession, folder, batch_id, made))
        finally:
            batch.unpersist()

    log = read_log(spark, source, streaming=True)
    return start_batch_sink(log, update.__name__.replace("_", "-"), f"{folder}/checkpoint", emit, "append", available_now)


def replay_table(spark: SparkSession, tables_dir: str, update: Callable[[DataFrame, History], None], batches: int = 3) -> History:
    """Offer the order log in offset order, in successive files, to a query that stops and resumes in between."""
    apply_conf(spark)
    folder = new_run_dir(spark, update.__name__)
    source = f"{folder}/order-log"
    run = lambda: run_available(lambda: start_order_table(spark, source, folder, update))
    replay_in_batches({"orders": (load_log(spark, tables_dir, ORDER_LOG), source)}, "offset", batches, run, by_time=False)
    return History(spark, folder)


def ingest_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table of valid orders."""
    return replay_table(spark, tables_dir, ingest).before("orders")


def order_totals_by_customer_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders and total amount of each customer."""
    return replay_table(spark, tables_dir, customer_totals).latest("totals", "customer_id")


def order_window_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders and total amount of each customer and hour, without orders that came too late."""
    parts = replay_table(spark, tables_dir, hourly_totals).before("hourly_totals")
    return parts.groupBy("customer_id", "window_start").agg(F.sum("orders").alias("orders"), F.sum("total_amount").alias("total_amount"))


def dedupe_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery of each order id, and its number of deliveries."""
    return replay_table(spark, tables_dir, first_deliveries).latest("deliveries", "order_id")
