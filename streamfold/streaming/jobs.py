"""Streaming jobs over topic logs read as file streams.

Each job is a function that builds and starts a named query from source
folders, a sink folder and a checkpoint folder.  The ``*_replay`` functions
replay the project's tables through those jobs in batches (stopping and
resuming from the checkpoint between batches) and return the sink's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamfold.functions import records as R
from streamfold.operators.eventtime import ANCHORED_CHANGES, ANCHORED_STATE, anchored_step
from streamfold.plans import posts as P
from streamfold.session import apply_conf, new_run_dir
from streamfold.sources.logs import CUSTOMER_LOG, POST_LOG, load_log, read_log
from streamfold.sources.topics import decode_topic, to_records
from streamfold.streaming.keyed import KeyedStream
from streamfold.streaming.runner import replay_in_batches, run_available, start_batch_sink, start_file_sink

REPLAY_BATCHES = 3


# ---- post entity sentiment ------------------------------------------------

def start_entity_sentiment(spark: SparkSession, source: str, sink: str, checkpoint: str, name: str = "post-entity-sentiment"):
    """Stateless: posts to keyed JSON entity records appended to ``sink``."""
    posts = R.decode_posts(read_log(spark, source, streaming=True))
    rows = P.entity_sentiment(posts)
    records = to_records(rows, F.col("key"), [F.col(c) for c in P.ENTITY_SENTIMENT_COLUMNS[1:]])
    return start_file_sink(records, name, sink, checkpoint)


def read_entity_sentiment(spark: SparkSession, sink: str) -> DataFrame:
    return decode_topic(spark.read.parquet(sink), P.SENTIMENT_VALUE_SCHEMA)


def post_entity_sentiment_stream(spark: SparkSession, tables_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    apply_conf(spark)
    run_dir = new_run_dir(spark, "post-entity-sentiment")
    src, sink, ckpt = f"{run_dir}/source", f"{run_dir}/crypto-sentiment", f"{run_dir}/checkpoint"
    log = load_log(spark, tables_dir, POST_LOG)
    replay_in_batches({"posts": (log, src)}, "offset", batches,
                      lambda: run_available(lambda: start_entity_sentiment(spark, src, sink, ckpt)), by_time=False)
    return read_entity_sentiment(spark, sink)


# ---- latest tier table -------------------------------------------------------

TABLE_COLUMNS = ["customer_id", "tier", "timestamp", "record_time", "partition", "offset"]


def tier_table_stream(updates: DataFrame) -> DataFrame:
    """Latest update per customer by arrival (highest offset), in update mode."""
    row = F.struct(*[F.col(c) for c in TABLE_COLUMNS[1:]])
    agg = updates.groupBy("customer_id").agg(F.max_by(row, F.struct("offset", "partition")).alias("r"))
    return agg.select("customer_id", *[F.col("r")[c].alias(c) for c in TABLE_COLUMNS[1:]])


def start_tier_table(spark: SparkSession, source: str, changes: str, checkpoint: str, name: str = "customer-tier-table"):
    updates = R.decode_customers(read_log(spark, source, streaming=True))

    def emit(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id, overwritten on replay: idempotent.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    return start_batch_sink(tier_table_stream(updates), name, checkpoint, emit, mode="update")


def read_tier_table(spark: SparkSession, changes: str) -> DataFrame:
    """The table as of the last batch: per key, its row from the latest batch that changed it."""
    ch = spark.read.parquet(changes)
    last = ch.groupBy("customer_id").agg(F.max_by(F.struct(*[F.col(c) for c in TABLE_COLUMNS[1:]]), F.col("batch_id")).alias("r"))
    return last.select("customer_id", *[F.col("r")[c].alias(c) for c in TABLE_COLUMNS[1:]])


def _tier_table_run(spark: SparkSession, tables_dir: str, batches: int) -> tuple[str, str]:
    apply_conf(spark)
    run_dir = new_run_dir(spark, "customer-tier-table")
    src, changes, ckpt = f"{run_dir}/customers", f"{run_dir}/changes", f"{run_dir}/checkpoint"
    log = load_log(spark, tables_dir, CUSTOMER_LOG)
    replay_in_batches({"customers": (log, src)}, "offset", batches,
                      lambda: run_available(lambda: start_tier_table(spark, src, changes, ckpt)), by_time=False)
    return changes, ckpt


def customer_tier_table_stream(spark: SparkSession, tables_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    changes, _ = _tier_table_run(spark, tables_dir, batches)
    return read_tier_table(spark, changes)


def query_table(spark: SparkSession, checkpoint: str, key_col: str, keys: list) -> DataFrame:
    """Current rows of a materialised table for some keys, read from a
    running or stopped query's state store (not from its input)."""
    st = spark.read.format("statestore").load(checkpoint)
    return st.where(F.col(f"key.{key_col}").isin(*keys))


def read_tier_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The tier table straight from the stopped query's state store."""
    st = spark.read.format("statestore").load(checkpoint)
    return st.select(F.col("key.customer_id").alias("customer_id"), F.col("value").alias("v"))


def query_customer_tier_table(spark: SparkSession, tables_dir: str, keys=None, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Current rows for a list of customer ids, read from the materialised
    table's stored state rather than from the input log."""
    from streamfold.plans.customers import LOOKUP_KEYS

    keys = list(keys or LOOKUP_KEYS)
    _, ckpt = _tier_table_run(spark, tables_dir, batches)
    st = read_tier_state(spark, ckpt).where(F.col("customer_id").isin(*keys))
    # The aggregation buffer of max_by holds (value, ordering); take the value.
    buf = st.select("customer_id", F.col("v").getField(st.schema["v"].dataType.fieldNames()[0]).alias("r"))
    return buf.select("customer_id", *[F.col("r")[c].alias(c) for c in TABLE_COLUMNS[1:]])


# ---- routing a stream to several sinks -----------------------------------------------


def start_route_stream(df: DataFrame, cases, default: str, handlers: dict, folder: str, checkpoint: str,
                       name: str = "route"):
    """Give each branch of a stream its own transform and folder.

    Each micro-batch is read once (persisted), labelled, and every branch is
    written to ``folder/<branch>/batch_id=<id>``, overwritten when a batch is
    replayed after a failure, so the sinks stay exactly once.
    """
    from streamfold.operators.transforms import branch_label

    def emit(batch: DataFrame, batch_id: int) -> None:
        labelled = batch.withColumn("_branch", branch_label(cases, default)).persist()
        try:
            for branch in [n for n, _ in cases] + [default]:
                part = labelled.where(F.col("_branch") == branch).drop("_branch")
                out = handlers.get(branch, lambda d: d)(part)
                out.write.mode("overwrite").parquet(f"{folder}/{branch}/batch_id={batch_id}")
        finally:
            labelled.unpersist()

    return start_batch_sink(df, name, checkpoint, emit, mode="append")


def route_posts_stream(spark: SparkSession, source: str, folder: str, checkpoint: str):
    """Non-retweet posts of a post-log stream to an 'english' folder (text
    unchanged) and an 'other' folder (text marked as translated)."""
    from streamfold.functions.text import is_english, translate_text

    posts = R.decode_posts(read_log(spark, source, streaming=True)).where(~F.col("retweet"))
    rows = posts.select("partition", "offset", "id", "lang", "text")
    handlers = {
        "english": lambda d: d.select("partition", "offset", "id", "text"),
        "other": lambda d: d.select("partition", "offset", "id", translate_text(F.col("text")).alias("text")),
    }
    return start_route_stream(rows, [("english", is_english(F.col("lang")))], "other", handlers, folder, checkpoint,
                              name="route-posts")


# ---- anchored update windows on a stream ---------------------------------------------


def anchored_windows_stream(updates: DataFrame, size_seconds: float, grace_seconds: float) -> KeyedStream:
    """Anchored windows per customer kept as state (open windows, stream time,
    newest start); each micro-batch emits the windows it changed."""
    narrow = updates.select(F.col("customer_id").alias("key"), "offset", F.unix_micros("record_time").alias("t"), F.col("offset").alias("at"))
    step = anchored_step(int(round(size_seconds * 1e6)), int(round(grace_seconds * 1e6)))
    return KeyedStream(narrow, "key", step, StructType.fromDDL(ANCHORED_STATE), StructType.fromDDL(ANCHORED_CHANGES))


def start_anchored_windows(spark: SparkSession, source: str, changes: str, checkpoint: str,
                           size_seconds: float = 3600, grace_seconds: float = 300, name: str = "anchored-windows"):
    updates = R.decode_customers(read_log(spark, source, streaming=True))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    return start_batch_sink(anchored_windows_stream(updates, size_seconds, grace_seconds), name, checkpoint, emit,
                            mode="update")


def read_anchored_windows(spark: SparkSession, changes: str) -> DataFrame:
    """Each window's latest state from the emitted changes."""
    ch = spark.read.parquet(changes)
    last = ch.groupBy("key", "window_start_us").agg(
        F.max_by(F.struct("records", "first_offset", "last_offset"), F.col("batch_id")).alias("r")
    )
    return last.select(
        F.col("key").alias("customer_id"), F.timestamp_micros("window_start_us").alias("window_start"),
        "r.records", "r.first_offset", "r.last_offset",
    )


def anchored_update_windows_stream(spark: SparkSession, tables_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
    """Anchored windows of each customer's tier updates kept as stream state,
    over the customer log replayed in offset order; the final windows."""
    apply_conf(spark)
    run_dir = new_run_dir(spark, "anchored-windows")
    src, changes, ckpt = f"{run_dir}/customers", f"{run_dir}/changes", f"{run_dir}/checkpoint"
    log = load_log(spark, tables_dir, CUSTOMER_LOG)
    replay_in_batches({"customers": (log, src)}, "offset", batches,
                      lambda: run_available(lambda: start_anchored_windows(spark, src, changes, ckpt)), by_time=False)
    return read_anchored_windows(spark, changes)
