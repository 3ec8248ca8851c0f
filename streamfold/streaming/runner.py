"""Running checkpointed streaming queries over replayed log folders.

``replay_in_batches`` writes a log into a source folder in successive
batches and, after each batch, runs the same named query to the end of the
available input (``availableNow``) from its checkpoint.  Every run after the
first is therefore a restart: the file source remembers the files it has
read, stateful operators restore their state, and the file sink commits each
micro-batch exactly once, so nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamfold.streaming.keyed import KeyedStream

# Tasks share a file by its row groups.  A cut of a log can lie in few files, so these are small.
ROW_GROUP_BYTES = 16 << 20


def run_available(writer_factory: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes everything available, and wait for it."""
    q = writer_factory()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def start_file_sink(df: DataFrame, name: str, path: str, checkpoint: str, mode: str = "append",
                    partition_by: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder; exactly once through the sink's log."""
    w = df.writeStream.queryName(name).format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(partition_by)
    w = w.outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def start_batch_sink(df: DataFrame | KeyedStream, name: str, checkpoint: str, fn: Callable[[DataFrame, int], None],
                     mode: str = "update", available_now: bool = True) -> StreamingQuery:
    """Hand each micro-batch to ``fn(batch_df, batch_id)``; ``fn`` must be
    idempotent per batch id, since a batch can be replayed after a failure.
    Of a keyed stream it gets what the micro-batch emits."""
    if isinstance(df, KeyedStream):
        df, fn = df.rows, df.emitting(checkpoint, fn)
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode).foreachBatch(fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def batch_boundaries(spark: SparkSession, frames: Sequence[DataFrame], column: str, batches: int) -> list:
    """Cut points splitting ``column`` into about equal batches (approximate
    quantiles; only ``batches - 1`` values reach the driver)."""
    if batches <= 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    values = None
    for f in frames:
        v = f.select(F.unix_micros(F.col(column)).alias("c")) if dict(f.dtypes)[column].startswith("timestamp") else f.select(F.col(column).alias("c"))
        values = v if values is None else values.unionByName(v)
    cuts = values.approxQuantile("c", probs, 0.001)
    return sorted(set(cuts))


def in_batch(name: str, cuts: list, number: int, is_time: bool = True) -> Column:
    """Whether a row is in a batch, by the cut points below and above it; rows without a value are in the first.

    The column is compared as it is stored, so a reader can skip what lies outside.
    """
    value = F.col(name)
    points = [F.timestamp_micros(F.lit(ceil(c))) if is_time else F.lit(ceil(c)) for c in cuts]
    inside = F.lit(True) if number == len(points) else value < points[number]
    return inside | value.isNull() if number == 0 else inside & (value >= points[number - 1])


def replay_in_batches(
    sources: dict[str, tuple[DataFrame, str]],
    order_column: str,
    batches: int,
    run: Callable[[], None],
    by_time: bool = True,
    own_cuts: bool = False,
) -> None:
    """Write each source log into its folder batch by batch, in ``order_column``
    order, running the query after each batch.

    ``sources`` maps a name to (log rows, source folder).  All sources share
    the same cut points, so batch i of every log covers the same range; with
    ``own_cuts`` each log is cut into about equal parts of its own range.
    """
    spark = next(iter(sources.values()))[0].sparkSession
    frames = [df for df, _ in sources.values()]
    groups = [[f] for f in frames] if own_cuts else [frames] * len(frames)
    cuts = [batch_boundaries(spark, g, order_column, batches) for g in groups]
    for i in range(max(map(len, cuts)) + 1):
        for (df, folder), own in zip(sources.values(), cuts):
            part = df.where(in_batch(order_column, own, i, by_time))
            part.write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
        run()
