"""What the micro-batches of a query have stored so far.

Each micro-batch writes folders of its own and reads those of earlier ones.  A
batch that is repeated after a failure overwrites its folders and sees the same
history, so its effect is that of one run.

Besides tables that only grow there are tables kept whole: each micro-batch writes
all rows that later ones still need, and older versions are removed, so their size
and cost follow what is open, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamfold.operators.eventtime import stream_time

RECORD = "partition int, offset bigint, record_time timestamp, key string"
STORED = {
    "orders": f"{RECORD}, order_id string, customer_id string, product_id string, amount double, timestamp timestamp",
    "updates": f"{RECORD}, customer_id string, tier string, timestamp timestamp",
    "clock": "topic string, partition int, stream_time timestamp",
    "open_records": "topic string, partition int, offset bigint, timestamp timestamp",
    "too_late": "key string, value string, topic string, partition int, offset bigint, timestamp timestamp",
    "tier_status": "customer_id string, tier string, previous_tier string, updates bigint, changes bigint, since timestamp",
    "progress": "partition int, records bigint, invalid bigint, matched bigint, unknown bigint",
    "output": "key string, value string, order_at struct<partition:int,offset:bigint>, update_at struct<partition:int,offset:bigint>",
    "rejects": "topic string, partition int, offset bigint, reason string",
    "totals": "customer_id string, orders bigint, total_amount double",
    "hourly_totals": "customer_id string, window_start timestamp, orders bigint, total_amount double",
    "deliveries": "order_id string, customer_id string, product_id string, amount double, timestamp timestamp, "
    "record_time timestamp, partition int, offset bigint, copies bigint",
}
STORED |= {
    "open_orders": f"{STORED['orders']}, met boolean".replace(", key string", ""),
    "open_updates": f"{STORED['updates']}, met boolean".replace(", key string", ""),
    "corrected": STORED["output"],
    "unmatched": STORED["output"],
    "flushed": STORED["output"],
}
# The number of a last step after all micro-batches.
FLUSH_BATCH = 2**31 - 1


class History:
    """Reads what was stored before micro-batch ``batch_id``, and stores what that one adds."""

    def __init__(self, spark: SparkSession, folder: str, batch_id: int = FLUSH_BATCH, made: set[str] | None = None,
                 tables: dict[str, str | StructType] = STORED):
        """``made`` is shared by the micro-batches of one run: the versions of whole tables that it has written.

        ``tables`` has the columns of each table.
        """
        self.spark, self.folder, self.batch_id, self.tables = spark, folder, batch_id, tables
        self.made = set() if made is None else made

    def all(self, name: str) -> DataFrame:
        """All rows so far, with the batch_id that stored them."""
        return self.spark.read.schema(f"{self.tables[name]}, batch_id int").parquet(f"{self.folder}/{name}")

    def before(self, name: str) -> DataFrame:
        if self.batch_id == 0:
            return self.spark.createDataFrame([], self.tables[name])
        return self.all(name).where(F.col("batch_id") < self.batch_id).drop("batch_id")

    def latest(self, name: str, key: str) -> DataFrame:
        """Per key the row of the last batch before this one that stored it."""
        if self.batch_id == 0:
            return self.before(name)
        rows = self.all(name).where(F.col("batch_id") < self.batch_id)
        columns = [c for c in rows.columns if c not in (key, "batch_id")]
        return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "batch_id").alias("r")).select(key, "r.*")

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}/batch_id={self.batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.tables[name]).parquet(path)

    def kept(self, name: str) -> DataFrame:
        """A whole table as the micro-batch before this one left it."""
        if self.batch_id == 0:
            # No rows by the plan itself, so joins with them are left out.
            return self.spark.createDataFrame([], self.tables[name]).limit(0)
        return self.spark.read.schema(self.tables[name]).parquet(f"{self.folder}/{name}/batch_id={self.batch_id - 1}")

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Store a whole table for the next micro-batch.

        The version before the last is removed if this run wrote it; the last one
        stays, as this micro-batch may have to be repeated.  A restart leaves up to
        two versions behind.
        """
        rows = self.store(name, rows)
        self.made.add(f"{self.folder}/{name}/batch_id={self.batch_id}")
        old = f"{self.folder}/{name}/batch_id={self.batch_id - 2}"
        if old in self.made:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.made.remove(old)
        return rows

    def store_new(self, name: str, rows: DataFrame) -> DataFrame:
        """Store the records that no earlier batch has, each once, and return them."""
        rid = ["partition", "offset"]
        return self.store(name, rows.dropDuplicates(rid).join(self.before(name).select(*rid), rid, "left_anti"))


def with_stream_time(batch: DataFrame, history: History) -> DataFrame:
    """(topic, partition, offset, timestamp, stream_time) of a micro-batch's records.

    Stream time goes on from what each topic partition had reached before; one
    ``advance_clock`` keeps that for the next one.
    """
    records = batch.select("topic", "partition", "offset", "timestamp").distinct()
    before = history.kept("clock").withColumnRenamed("stream_time", "reached")
    now = stream_time(records, ["topic", "partition"]).join(before, ["topic", "partition"], "left")
    return now.withColumn("stream_time", F.greatest("stream_time", "reached")).drop("reached")


def advance_clock(batch: DataFrame, history: History) -> DataFrame:
    """Store and return the stream time that each topic partition has reached with this micro-batch."""
    seen = batch.select("topic", "partition", F.col("timestamp").alias("stream_time")).unionByName(history.kept("clock"))
    return history.keep("clock", seen.groupBy("topic", "partition").agg(F.max("stream_time").alias("stream_time")))


def low_watermark(clock: DataFrame, partitions: int | None) -> int | None:
    """The stream time of the slowest topic partition, in microseconds.

    There is none until all ``partitions`` have delivered something, so a silent
    one holds everything open.
    """
    reached, slowest = clock.agg(F.count("*"), F.min(F.unix_micros("stream_time"))).first()
    return slowest if partitions and reached >= partitions else None
