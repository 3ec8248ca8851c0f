"""A fold over each key's records in the order of arrival, kept as the state of a stream.

The reducer may be any function, also one that is not associative: a key's records
are folded one by one in offset order, so the result does not depend on how the
stream is cut into micro-batches.  The records of one key must share a topic
partition, which is what gives them an order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamfold.functions import records as R
from streamfold.session import apply_conf, new_run_dir
from streamfold.sources.logs import CUSTOMER_LOG, load_log, read_log
from streamfold.streaming.history import History
from streamfold.streaming.keyed import KeyedStream
from streamfold.streaming.runner import replay_in_batches, run_available, start_batch_sink


def fold_by_key(rows: DataFrame, key: str, seed: Callable[[tuple], tuple], reduce: Callable[[tuple, tuple], tuple], result: StructType) -> KeyedStream:
    """Fold a stream's rows by ``key``; emits the keys that changed, each with its new accumulator.

    ``rows`` needs a column ``offset``; a row at or below the last folded offset
    of its key is a copy and is left out.  The other columns reach ``seed``, which
    makes an accumulator of a key's first row, and ``reduce`` as one tuple.
    ``result`` has the accumulator's fields.  A null key has no fold.
    """
    def fold(now: tuple | None, new: Iterator[tuple]) -> tuple[tuple, list[tuple]]:
        for row in new:
            now = seed(row) if now is None else reduce(now, row)
        return now, [now]

    return KeyedStream(rows, key, fold, result, result)


def begin_status(row: tuple) -> tuple:
    tier, at = row
    return tier, at, None, 1, 0


def next_status(status: tuple, row: tuple) -> tuple:
    """Tier, since when, the tier before, number of updates and of changes, after one more update."""
    (tier, since, previous, updates, changes), (new, at) = status, row
    if new == tier:
        return tier, since, previous, updates + 1, changes
    return new, at, tier, updates + 1, changes + 1


STATUS = StructType().add("tier", "string").add("since_micros", "long").add("previous_tier", "string").add("updates", "long").add("changes", "long")


def start_tier_status(spark: SparkSession, source: str, folder: str, available_now: bool = True):
    """Start or resume the fold over a customer log; each micro-batch stores the customers that it changed."""
    updates = R.decode_customers(read_log(spark, source, streaming=True))
    updates = updates.select("customer_id", "offset", "tier", F.unix_micros("record_time").alias("at"))
    status = fold_by_key(updates, "customer_id", begin_status, next_status, STATUS)

    def emit(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("since", F.timestamp_micros("since_micros")).drop("since_micros")
        History(batch.sparkSession, folder, batch_id).store("tier_status", timed)

    return start_batch_sink(status, "tier-status", f"{folder}/checkpoint", emit, "update", available_now)


def replay_tier_status(spark: SparkSession, log: DataFrame, batches: int) -> DataFrame:
    """Each customer's status after a log was offered in ``batches`` parts to a query that resumes in between."""
    apply_conf(spark)
    folder = new_run_dir(spark, "tier-status")
    source = f"{folder}/customer-log"
    replay_in_batches({"customers": (log, source)}, "offset", batches, lambda: run_available(lambda: start_tier_status(spark, source, folder)), by_time=False)
    table = History(spark, folder).latest("tier_status", "customer_id")
    return table.select("customer_id", "tier", "since", "previous_tier", "updates", "changes")


def customer_tier_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's tier, since when it holds, the tier before, and how often it was updated and changed."""
    return replay_tier_status(spark, load_log(spark, tables_dir, CUSTOMER_LOG), 3)
