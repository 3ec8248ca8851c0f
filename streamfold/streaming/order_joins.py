"""The order and customer-update joins as continuous queries.

One query reads both logs.  Each micro-batch joins its new records with those
that are still open, using the batch operators: new orders with all open updates,
and open orders with new updates.

How long a record stays open follows the slowest topic partition of both logs.  A
record may trail its partition's newest one by ``max_delay_seconds``; once even
the slowest partition can deliver no partner any more, the record leaves, and a
left or outer window join writes it if it found none.  A partition that lags
behind the others, however far, thus loses nothing.  Records that trail by more
are put aside in the folder ``too_late``.

Output is keyed JSON with the ids of the records it comes from.  In a table join a
late update can change what was written for an order: the stream then appends a
new record, and ``read_joined`` lets it replace the old one.  Every micro-batch
writes folders of its own, which a repeated batch overwrites, so nothing is lost
or doubled by a restart.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamfold.functions import records as R
from streamfold.functions.scalars import UNKNOWN_TIER
from streamfold.operators.eventtime import is_late
from streamfold.operators.joins import window_join
from streamfold.plans.enrichment import GRACE_SECONDS, JOIN_WINDOW_SECONDS, MODE_FOLDERS, asof_tier, read_customer_orders, read_outer_results
from streamfold.session import apply_conf, new_run_dir
from streamfold.sources.logs import CUSTOMER_LOG, ORDER_LOG, RECORD_ID, load_log, read_log
from streamfold.streaming.history import History, advance_clock, low_watermark, with_stream_time
from streamfold.streaming.runner import replay_in_batches, run_available, start_batch_sink

# How far a record may trail the newest one of its topic partition.
MAX_DELAY_SECONDS = 24 * 3600
# A record's id with the offset first: offsets differ most, so sorts by id seldom compare more than that.
BY_ID = ["offset", "partition", "topic"]
# More orders of one customer in a micro-batch than one task should put in order.
BUSY_ROWS = 500_000


def _at(prefix: str) -> Column:
    return F.struct(F.col(f"{prefix}.partition"), F.col(f"{prefix}.offset"))


def _record(mode: str) -> list[Column]:
    """Key, JSON value and record ids of a row with structs ``o`` (order) and ``u`` (update), either of them null."""
    seconds = lambda c: R.timestamp_to_epoch_seconds(F.col(c)).alias("timestamp")
    o_fields = [F.col("o.order_id").alias("orderId"), F.col("o.customer_id").alias("customerId")]
    tail = [F.col("o.product_id").alias("productId"), F.col("o.amount").alias("amount"), seconds("o.timestamp")]
    if mode == "window_outer":
        key = F.coalesce("o.customer_id", "u.customer_id")
        customer = F.struct(F.col("u.customer_id").alias("customerId"), F.col("u.tier").alias("tier"), seconds("u.timestamp"))
        value = R.encode_json(
            F.when(F.col("o").isNotNull(), F.struct(*o_fields, *tail)).alias("order"), F.when(F.col("u").isNotNull(), customer).alias("customer")
        )
    else:
        key = F.col("o.order_id")
        value = R.encode_json(*o_fields, F.coalesce("u.tier", F.lit(UNKNOWN_TIER)).alias("customerTier"), *tail)
    return [
        key.alias("key"),
        value.alias("value"),
        F.when(F.col("o").isNotNull(), _at("o")).alias("order_at"),
        F.when(F.col("u").isNotNull(), _at("u")).alias("update_at"),
    ]


def _side(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(F.struct(*rows.columns).alias(name), F.col("customer_id").alias(f"{name}_id"), F.col("record_time").alias(f"{name}_time"))


def _pairs(orders: DataFrame, updates: DataFrame, seconds: float) -> DataFrame:
    return window_join(_side(orders, "o"), _side(updates, "u"), "o_id", "u_id", "o_time", "u_time", seconds).select("o", "u")


def busy_customers(orders: DataFrame, rows: int = BUSY_ROWS) -> list[str]:
    """Customers with more than ``rows`` orders, so at most one for each ``rows`` of them."""
    return [r[0] for r in orders.groupBy("customer_id").count().where(F.col("count") > rows).select("customer_id").collect()]


def _tiers(orders: DataFrame, updates: DataFrame, how: str) -> DataFrame:
    """Orders with the update that was in force as struct ``u``; null if there is none.

    Only the orders of busy customers are dealt out by time; those of others fit one task each.
    """
    busy = busy_customers(orders)
    is_busy = F.col("customer_id").isin(busy)
    found = asof_tier(orders.where(~is_busy), updates.where(~is_busy), how, bucket_seconds=None)
    if busy:
        found = found.unionByName(asof_tier(orders.where(is_busy), updates.where(is_busy), how))
    tier = F.when(F.col("tier_at_order") != UNKNOWN_TIER, F.col("tier_at_order")) if how == "left" else F.col("tier_at_order")
    u = F.struct(F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), tier.alias("tier"))
    return found.select(F.struct(*orders.columns).alias("o"), u.alias("u"))


@dataclass(frozen=True)
class Limits:
    """What closes a record: see ``start_order_join``."""

    window_seconds: float = JOIN_WINDOW_SECONDS
    max_delay_seconds: float = MAX_DELAY_SECONDS
    partitions: int | None = None

    def horizon(self, clock: DataFrame) -> int | None:
        """No record from before this time is still to come, in microseconds."""
        low = low_watermark(clock, self.partitions)
        return None if low is None else low - round(self.max_delay_seconds * 1_000_000)


def record_ids(batch: DataFrame, history: History, horizon: int | None, limits: Limits, drop_late: bool) -> DataFrame:
    """The id, time and side of each record of the micro-batch, how many ``copies`` it has there, and whether it ``is_new``.

    Not new are copies of earlier records and those from before the horizon.  Ids of
    both are brought together in one aggregation, and no payloads.
    """
    here = batch.select(*BY_ID, "timestamp", (F.col("side") == "order").alias("is_order"), F.lit(1).alias("here"))
    seen = history.kept("open_records").select(*BY_ID, "timestamp", F.lit(None).cast("boolean").alias("is_order"), F.lit(0).alias("here"))
    ids = here.unionByName(seen).groupBy(*BY_ID).agg(
        F.max("timestamp").alias("timestamp"), F.max("is_order").alias("is_order"), F.sum("here").alias("copies"), F.min("here").alias("is_new"))
    side = F.when(F.col("is_order"), "order").otherwise("update")
    ids = ids.where("copies > 0").select(*RECORD_ID, "timestamp", side.alias("side"), "copies", (F.col("is_new") == 1).alias("is_new"))
    if horizon is not None:
        too_late = F.unix_micros("timestamp") < horizon
        history.store("too_late", batch.where(too_late).drop("side").dropDuplicates(BY_ID).join(history.kept("open_records"), BY_ID, "left_anti"))
        ids = ids.withColumn("is_new", F.col("is_new") & ~too_late)
    if drop_late:
        late = is_late(F.col("timestamp"), F.col("stream_time"), limits.window_seconds, GRACE_SECONDS)
        timed = with_stream_time(ids, history).where(late).select(*BY_ID, F.lit(True).alias("late"))
        ids = ids.join(timed, BY_ID, "left").withColumn("is_new", F.col("is_new") & F.col("late").isNull()).drop("late")
    return ids.select(*RECORD_ID, "timestamp", "side", "copies", "is_new")


def only_new(ids: DataFrame) -> DataFrame:
    return ids.where("is_new").select(*RECORD_ID, "timestamp", "side")


def new_records(batch: DataFrame, history: History, horizon: int | None, limits: Limits, drop_late: bool) -> DataFrame:
    """The ids and times of the micro-batch's records, without copies of earlier ones and those from before the horizon."""
    return only_new(record_ids(batch, history, horizon, limits, drop_late))


def report_progress(records: DataFrame, orders: DataFrame, rows: DataFrame, history: History) -> None:
    """What this micro-batch adds to each order partition's counts; an order that gets its tier late moves over."""
    read = records.where("side = 'order'").groupBy("partition").agg(F.count("*").alias("records"))
    valid = orders.groupBy("partition").agg(F.count("*").alias("valid"))
    has, had, new = F.col("u.tier").isNotNull(), F.coalesce("o.met", F.lit(False)), F.col("o.met").isNull()
    found = rows.groupBy("o.partition").agg(F.count_if(has & ~had).alias("matched"), F.count_if(new).alias("orders"))
    both = read.join(valid, "partition", "left").join(found, "partition", "full").na.fill(0)
    history.store("progress", both.select("partition", "records", (F.col("records") - F.col("valid")).alias("invalid"), "matched",
                                          (F.col("orders") - F.col("matched")).alias("unknown")))


def join_batch(batch: DataFrame, history: History, mode: str, limits: Limits, drop_late: bool = False) -> None:
    """Join one micro-batch with itself and with what is open, and close what can find no more partners."""
    ids = record_ids(batch, history, limits.horizon(history.kept("clock")), limits, drop_late).persist()
    records = only_new(ids)
    horizon = limits.horizon(advance_clock(records, history))
    # Few records are copied or not new, so the others need not be shuffled to be told from them.
    odd = ids.where("copies > 1 OR NOT is_new").select(*BY_ID, "is_new").persist()
    odd.count()
    held = [ids, odd]

    def decoded(side: str, decode: Callable) -> DataFrame:
        """New valid records; ``met`` is null in them and then tells whether a partner was found.

        They are decoded where they are read; copies are equal in all columns.
        """
        found = decode(batch.where(F.col("side") == side), ["topic"]).drop("key")
        found = found.join(odd, BY_ID, "left").where("is_new IS NULL OR is_new").persist()
        held.append(found)
        # Held before it is read twice, or tasks of one reading wait for those of the other.
        found.count()
        new = found.where("is_new IS NULL").unionByName(found.where("is_new").distinct())
        return new.drop("topic", "is_new").withColumn("met", F.lit(None).cast("boolean"))

    orders, updates = decoded("order", R.decode_orders), decoded("update", R.decode_customers)
    old_orders, old_updates = history.kept("open_orders"), history.kept("open_updates")
    columns = old_orders.columns
    orders, updates = orders.select(*columns), updates.select(*old_updates.columns)
    every_order, every_update = old_orders.unionByName(orders), old_updates.unionByName(updates)
    if by_table := mode.startswith("table_"):
        # A new update can only change orders of its customer from its own time on, so few updates can change any.
        newest = old_orders.agg(F.max("record_time")).first()[0]
        since = updates.where(F.col("record_time") <= F.lit(newest)).groupBy("customer_id").agg(F.min("record_time").alias("since"))
        old = old_orders.join(since, "customer_id", "left").withColumn("affected", F.coalesce(F.col("record_time") >= F.col("since"), F.lit(False)))
        touched, untouched = (old.where(c).select(*columns) for c in ("affected", "NOT affected"))
        held.append(rows := _tiers(orders.unionByName(touched), every_update, mode.removeprefix("table_")).persist())
        if mode == "table_left":
            report_progress(records, orders, rows, history)
            met = F.col("u.tier").isNotNull() | F.coalesce("o.met", F.lit(False))
            every_order = rows.select("o.*", met.alias("now")).drop("met").withColumnRenamed("now", "met").unionByName(untouched)
        else:
            every_order = every_order.withColumn("met", F.coalesce("met", F.lit(False)))
        # ``met`` is null in new orders only; what was written for others is replaced.
        history.store("corrected", rows.where("o.met IS NOT NULL").select(*_record(mode)))
        written = rows.where("o.met IS NULL")
    else:
        rows = _pairs(orders, every_update, limits.window_seconds).unionByName(_pairs(old_orders, updates, limits.window_seconds))
        if mode != "window_inner":
            held.append(rows := rows.persist())
        written = rows
    history.store("output", written.select(*_record(mode)))

    def noted(side: DataFrame, name: str) -> DataFrame:
        met = rows.select(f"{name}.offset", f"{name}.partition", F.lit(True).alias("now")).distinct()
        side = side.join(met, ["offset", "partition"], "left").withColumn("met", F.coalesce("now", "met", F.lit(False))).select(*side.columns)
        held.append(side := side.persist())
        return side

    # Who met nobody matters only where such records are written.
    if mode in ("window_left", "window_outer"):
        every_order = noted(every_order, "o")
    if mode == "window_outer":
        every_update = noted(every_update, "u")
    # A partner may be as far away as the window; for a table join it is never later than the order.
    reach = 0 if by_table else round(limits.window_seconds * 1_000_000)
    closed = F.lit(False) if horizon is None else F.unix_micros("record_time") < horizon - reach
    if mode in ("window_left", "window_outer"):
        history.store("unmatched", lonely(every_order.where(closed), every_update.where(closed), mode))
    history.keep("open_orders", every_order.where(~closed))
    open_updates = every_update.where(~closed)
    if by_table:
        # The last update before the horizon is still in force.
        last = F.max_by(F.struct(*every_update.columns), F.struct("record_time", "offset", "partition")).alias("r")
        open_updates = open_updates.unionByName(every_update.where(closed).groupBy("customer_id").agg(last).select("r.*"))
    history.keep("open_updates", open_updates)
    ids = history.kept("open_records")
    ids = ids.unionByName(records.select(*ids.columns))
    history.keep("open_records", ids if horizon is None else ids.where(F.unix_micros("timestamp") >= horizon))
    for frame in held:
        frame.unpersist()


def lonely(orders: DataFrame, updates: DataFrame, mode: str) -> DataFrame:
    """Records for the orders, and in an outer join the updates, that met nobody."""
    orders, updates = _side(orders.where("NOT met"), "o"), _side(updates.where("NOT met"), "u")
    rows = orders.select("o", F.lit(None).cast(updates.schema["u"].dataType).alias("u"))
    if mode == "window_outer":
        rows = rows.unionByName(updates.select(F.lit(None).cast(orders.schema["o"].dataType).alias("o"), "u"))
    return rows.select(*_record(mode))


def start_order_join(spark: SparkSession, order_source: str, customer_source: str, folder: str, mode: str = "table_left",
                     limits: Limits = Limits(), drop_late: bool = False, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the join ``mode`` over two log folders.

    ``folder`` holds the checkpoint, the open records and the output.  ``limits``
    has the window; how far a record may trail the newest one of its partition;
    and the number of topic partitions of both logs together, without which
    nothing ever closes.  With ``drop_late`` records that are late for their own
    topic partition, by window and grace, take no part.
    """
    if mode not in MODE_FOLDERS:
        raise ValueError(f"mode must be one of {sorted(MODE_FOLDERS)}")
    sides = [read_log(spark, source, streaming=True).withColumn("side", F.lit(s)) for source, s in ((order_source, "order"), (customer_source, "update"))]
    made: set[str] = set()

    def emit(batch: DataFrame, batch_id: int) -> None:
        join_batch(batch, History(batch.sparkSession, folder, batch_id, made), mode, limits, drop_late)

    return start_batch_sink(sides[0].unionByName(sides[1]), f"order-join-{mode}", f"{folder}/checkpoint", emit, "append", available_now)


def last_batch(spark: SparkSession, folder: str) -> int:
    return History(spark, folder).all("clock").agg(F.max("batch_id")).first()[0]


def flush_unmatched(spark: SparkSession, folder: str, mode: str) -> None:
    """At the end of a bounded run, write what is open and met nobody as if all windows had closed.

    The records stay open: if the query is resumed, they can still find a partner,
    and what was flushed no longer counts.
    """
    batch = last_batch(spark, folder)
    now = History(spark, folder, batch + 1)
    History(spark, folder, batch).store("flushed", lonely(now.kept("open_orders"), now.kept("open_updates"), mode))


def read_joined(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    """The current result, after ``flush_unmatched`` for a left or outer window join: of a table join each order's newest record, else all."""
    history = History(spark, folder)
    output = history.all("output")
    if mode in ("window_left", "window_outer"):
        output = output.unionByName(history.all("unmatched"))
        output = output.unionByName(history.all("flushed").where(F.col("batch_id") == last_batch(spark, folder)))
    if mode.startswith("table_"):
        at = ["offset", "partition"]
        output, corrected = (rows.select("order_at.*", "key", "value", "batch_id") for rows in (output, history.all("corrected")))
        last = corrected.groupBy(*at).agg(F.max_by(F.struct("key", "value"), "batch_id").alias("r")).select("r.*")
        output = output.join(corrected.select(*at), at, "left_anti").select("key", "value").unionByName(last)
    return read_outer_results(output) if mode == "window_outer" else read_customer_orders(output)


def replay_join(spark: SparkSession, tables_dir: str, mode: str, batches: int = 3, drop_late: bool = False) -> str:
    """The folder of a join that has read both logs to their end.

    Offers both logs in offset order, in successive files, to a query that stops and resumes in between.
    """
    apply_conf(spark)
    folder = new_run_dir(spark, MODE_FOLDERS[mode])
    orders, customers = f"{folder}/order-log", f"{folder}/customer-log"

    def run() -> None:
        run_available(lambda: start_order_join(spark, orders, customers, folder, mode, limits, drop_late))

    # Late records are left out by a rule of their own, so that none trails its partition by more than the window.
    delay = JOIN_WINDOW_SECONDS + GRACE_SECONDS if drop_late else MAX_DELAY_SECONDS
    partitions = sum(load_log(spark, tables_dir, log).select("partition").distinct().count() for log in (ORDER_LOG, CUSTOMER_LOG))
    limits = Limits(max_delay_seconds=delay, partitions=partitions)
    # Each log is cut at its own offsets.
    sources = {"orders": (load_log(spark, tables_dir, ORDER_LOG), orders), "customers": (load_log(spark, tables_dir, CUSTOMER_LOG), customers)}
    replay_in_batches(sources, "offset", batches, run, by_time=False, own_cuts=True)
    if mode in ("window_left", "window_outer"):
        flush_unmatched(spark, folder, mode)
    return folder


def replayed(spark: SparkSession, tables_dir: str, mode: str, drop_late: bool = False) -> DataFrame:
    return read_joined(spark, replay_join(spark, tables_dir, mode, drop_late=drop_late), mode)


def order_enrichment_progress_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sum of the join's progress reports: records read, invalid, given a tier and left without one, by partition."""
    reports = History(spark, replay_join(spark, tables_dir, "table_left")).before("progress")
    return reports.groupBy("partition").agg(*(F.sum(c).alias(c) for c in ("records", "invalid", "matched", "unknown")))


def orders_table_join_left_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its customer's tier at order time, or 'Unknown'."""
    return replayed(spark, tables_dir, "table_left")


def orders_table_join_inner_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same without orders whose customer had no tier yet."""
    return replayed(spark, tables_dir, "table_inner")


def orders_window_join_inner_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and updates within the window, without records that are late for their own partition."""
    return replayed(spark, tables_dir, "window_inner", drop_late=True)


def orders_window_join_left_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with each update within the window, and once those without any."""
    return replayed(spark, tables_dir, "window_left")


def orders_window_join_outer_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and updates within the window, and once each record without a partner."""
    return replayed(spark, tables_dir, "window_outer")
