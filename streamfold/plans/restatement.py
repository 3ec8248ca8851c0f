"""Orders loaded hour by hour with their customer's tier, and corrected when a tier update arrives late.

A record belongs to the load of the hour that its topic partition had reached when
it arrived.  Its record time is never later than that hour, so a load knows from the
record times of its own updates which earlier loads it may have to correct, and reads
no others.  The tiers in force at the start of each day are kept, so it does not read
the whole history of updates either.

The table of enriched orders has one folder for each load.  It holds the orders that
are new, and earlier ones again if one of the load's updates now decides their tier.
Of an order's rows the one of the latest load is valid.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions import records as R
from streamfold.functions.scalars import UNKNOWN_TIER
from streamfold.operators.eventtime import stream_time
from streamfold.operators.joins import asof_join
from streamfold.operators.scans import time_bucket
from streamfold.operators.tables import latest_by_key
from streamfold.plans import inputs
from streamfold.plans.enrichment import ASOF_BUCKET_SECONDS, bucket_for
from streamfold.session import new_run_dir

HOUR_MICROS = 3_600_000_000
HOURS_A_DAY = 24
DAY_MICROS = HOURS_A_DAY * HOUR_MICROS
# Loads of a backfill that run at the same time; they do not depend on each other.
LOADS_AT_ONCE = 8
# Customers are told apart by a hash of so many values where a rough choice of rows will do.
SLOTS = 1 << 23
ORDER = ["partition", "offset", "order_id", "customer_id", "amount"]
UPDATE_COLUMNS = ["customer_id", "tier", "record_time", "offset", "partition"]
UPDATE = "customer_id string, tier string, record_time timestamp, offset bigint, partition int, load int"


def land(log: DataFrame, decode: Callable, columns: list[str], folder: str) -> DataFrame:
    """Store a log's valid records, each once, in one folder per load (hours since 1970), and read them back."""
    timed = stream_time(log, ["topic", "partition"])
    rows = decode(timed, ["stream_time"]).withColumn("load", time_bucket(F.col("stream_time"), 3600).cast("int"))
    rows = rows.select(*columns, "load").distinct()
    rows.hint("rebalance", "load").write.partitionBy("load").parquet(folder)
    return log.sparkSession.read.schema(rows.schema).parquet(folder)


@dataclass
class Landed:
    """Records that wait for their load, and the tiers in force at the end of the days ``until``."""

    orders: DataFrame
    updates: DataFrame
    tiers: DataFrame
    until: list[int]

    def known_updates(self, since_micros: int, load: int) -> DataFrame:
        """The updates loaded up to ``load`` that can decide the tier of an order placed at or after ``since_micros``."""
        updates = self.updates.where(F.col("load") <= load)
        full = [day for day in self.until if day * DAY_MICROS <= since_micros]
        if not full:
            return updates
        # Each day's table holds all customers so far, so only the last one is read.
        return updates.where(F.col("load") >= full[-1] * HOURS_A_DAY).unionByName(self.tiers.where(F.col("until") == full[-1]).drop("until"))


def daily_tiers(updates: DataFrame, folder: str) -> list[int]:
    """For each day with updates, store the last update of every customer among those loaded before the day's end."""
    spark, day = updates.sparkSession, F.floor(F.col("load") / HOURS_A_DAY)
    before, until = spark.createDataFrame([], UPDATE), []
    for (d,) in sorted(updates.select(day).distinct().collect()):
        loads = (F.col("load") >= d * HOURS_A_DAY) & (F.col("load") < (d + 1) * HOURS_A_DAY)
        path = f"{folder}/until={d + 1}"
        latest = latest_by_key(before.unionByName(updates.where(loads)), "customer_id", ["record_time", "offset", "partition"])
        latest.select(*before.columns).write.parquet(path)
        before = spark.read.schema(UPDATE).parquet(path)
        until.append(d + 1)
    return until


def slotted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("slot", F.pmod(F.xxhash64("customer_id"), F.lit(SLOTS)))


def of_customers_in(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The rows of all customers that ``others`` has, and of a few that share a slot with one.

    Every task gets the slots, at most ``SLOTS`` numbers, so no row that is left out is shuffled.
    """
    return slotted(rows).join(F.broadcast(slotted(others).select("slot").distinct()), "slot", "left_semi").drop("slot")


def load_hour(landed: Landed, table: str, load: int, since: int, updated: int | None, bucket_seconds: int = ASOF_BUCKET_SECONDS) -> None:
    """Add the orders of one load to the table, and correct those that its updates change.

    ``since`` and ``updated`` are the earliest record times, in microseconds, of all
    its records and of its updates.  What a load writes depends on the records up to
    its hour only; a repeated load adds equal rows, which count once.
    """
    orders = landed.orders.where(F.col("load") == load)
    if updated is not None:
        # Which of these orders an update of this load really decides is seen below.
        touched = slotted(landed.updates.where(F.col("load") == load)).groupBy("slot").agg(F.min("record_time").alias("since"))
        earlier = landed.orders.where((F.col("load") < load) & (F.col("load") >= updated // HOUR_MICROS))
        earlier = slotted(earlier).join(F.broadcast(touched), "slot").where("record_time >= since")
        orders = orders.unionByName(earlier.drop("slot", "since"))
    known = of_customers_in(landed.known_updates(since, load), orders)
    found = asof_join(orders, known, "customer_id", "customer_id", "record_time", "record_time", ["offset", "partition"], "u", bucket_seconds=bucket_seconds)
    rows = found.where((F.col("load") == load) | (F.col("u.load") == load))
    rows = rows.select(*ORDER, F.col("load").alias("first_load"), F.coalesce("u.tier", F.lit(UNKNOWN_TIER)).alias("tier"))
    rows.write.mode("append").parquet(f"{table}/load={load}")


def read_restated(spark: SparkSession, table: str) -> DataFrame:
    """Each order with the tier it was loaded with, and the valid one."""
    rows = spark.read.parquet(table).groupBy(*ORDER, "first_load").agg(F.min_by("tier", "load").alias("first_tier"), F.max_by("tier", "load").alias("customer_tier"))
    hour = F.timestamp_seconds(F.col("first_load") * 3600).alias("load_hour")
    return rows.select(*ORDER, hour, "first_tier", "customer_tier", (F.col("first_tier") != F.col("customer_tier")).alias("restated"))


def restate(orders: DataFrame, updates: DataFrame, folder: str, bucket_seconds: int = ASOF_BUCKET_SECONDS) -> DataFrame:
    """Land both logs in ``folder`` and run every load; returns the table of enriched orders."""
    spark, table = orders.sparkSession, f"{folder}/orders"
    orders = land(orders, R.decode_orders, [*ORDER, "record_time"], f"{folder}/landed/orders")
    updates = land(updates, R.decode_customers, UPDATE_COLUMNS, f"{folder}/landed/updates")
    until = daily_tiers(updates, f"{folder}/landed/tiers")
    tiers = spark.read.schema(f"{UPDATE}, until int").parquet(f"{folder}/landed/tiers") if until else updates
    landed = Landed(orders, updates, tiers, until)
    times = orders.select("load", "record_time", F.lit(False).alias("u")).unionByName(updates.select("load", "record_time", F.lit(True).alias("u")))
    micros = F.unix_micros("record_time")
    loads = times.groupBy("load").agg(F.min(micros), F.min(F.when(F.col("u"), micros))).collect()
    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        for done in [pool.submit(load_hour, landed, table, *hour, bucket_seconds) for hour in loads]:
            done.result()
    return read_restated(spark, table)


def hourly_enrichment_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the tier known when it was loaded and the tier after all corrections."""
    folder = new_run_dir(spark, "hourly-orders")
    return restate(inputs.order_log(spark, tables_dir), inputs.customer_log(spark, tables_dir), folder, bucket_for(spark, tables_dir))


def _loads_sql(log: str) -> str:
    return f"""
    SELECT "partition", "offset", date_trunc('hour', max("timestamp") OVER (
        PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS load_hour
    FROM (SELECT DISTINCT "partition", "offset", "timestamp" FROM {log})"""


RESTATED_ORDERS_SQL = "WITH " + inputs.VALID_ORDERS_SQL + ",\n" + inputs.VALID_UPDATES_SQL + f""",
order_loads AS ({_loads_sql("order_log")}),
update_loads AS ({_loads_sql("customer_log")}),
o AS (SELECT * FROM orders JOIN order_loads USING ("partition", "offset")),
u AS (SELECT * FROM updates JOIN update_loads USING ("partition", "offset")),
tiers AS (
    SELECT o."partition", o."offset",
           arg_max(u.tier, (u.record_time, u."offset")) FILTER (WHERE u.load_hour <= o.load_hour) AS first_tier,
           arg_max(u.tier, (u.record_time, u."offset")) AS customer_tier
    FROM o JOIN u ON o.customer_id = u.customer_id AND u.record_time <= o.record_time GROUP BY ALL)
SELECT "partition", "offset", order_id, customer_id, amount, load_hour, coalesce(first_tier, 'Unknown') AS first_tier,
       coalesce(customer_tier, 'Unknown') AS customer_tier,
       coalesce(first_tier, 'Unknown') <> coalesce(customer_tier, 'Unknown') AS restated
FROM o LEFT JOIN tiers USING ("partition", "offset")"""
