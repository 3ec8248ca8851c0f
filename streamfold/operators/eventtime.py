"""Event time: stream time, lateness, anchored windows and tumbling windows.

Stream time of a record is the greatest record time seen so far in its
scope (a topic partition, in offset order); it only moves when records
arrive.  A record is late when ``stream_time > time + size + grace``: its
window has ended and the grace period has passed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.operators.scans import offset_block, prefix_scan

# Offsets per bucket of the stream-time scan; bounds the rows one task sorts.
DEFAULT_OFFSET_BLOCK = 100_000


def stream_time(
    df: DataFrame,
    scope: list[str],
    time: str = "timestamp",
    offset: str = "offset",
    out: str = "stream_time",
    block: int = DEFAULT_OFFSET_BLOCK,
) -> DataFrame:
    """Running maximum of ``time`` over the records of the same scope with
    offset at or below this one.  Offsets must be unique within a scope."""
    return prefix_scan(
        df,
        keys=scope,
        bucket=offset_block(F.col(offset), block),
        order=[F.col(offset)],
        value=F.col(time),
        agg="max",
        out=out,
    )


def is_late(time: Column, stream_time_col: Column, size_seconds: float, grace_seconds: float) -> Column:
    micros = int(round((size_seconds + grace_seconds) * 1_000_000))
    return F.unix_micros(stream_time_col) > F.unix_micros(time) + F.lit(micros)


def lateness_status(time: Column, stream_time_col: Column, size_seconds: float, grace_seconds: float) -> Column:
    """'late', 'in_order' (stream time equals record time) or 'out_of_order'."""
    return (
        F.when(is_late(time, stream_time_col, size_seconds, grace_seconds), F.lit("late"))
        .when(stream_time_col == time, F.lit("in_order"))
        .otherwise(F.lit("out_of_order"))
    )


def tumbling_window_start(time: Column, size_seconds: int) -> Column:
    """Start of the aligned window [start, start + size) holding ``time``."""
    return F.window(time, f"{size_seconds} seconds").start


def window_aggregate(df: DataFrame, keys: list[str], time: str, size_seconds: int, aggs: list[Column]) -> DataFrame:
    """Aggregate per key and aligned tumbling window of ``time``."""
    return (
        df.groupBy(*keys, tumbling_window_start(F.col(time), size_seconds).alias("window_start"))
        .agg(*aggs)
    )


ANCHORED_SCHEMA = "key string, window_start_us long, records long, first_offset long, last_offset long"


class _AnchoredState:
    """Open and closed windows of one key while its records stream past."""

    def __init__(self, key, size_us: int, grace_us: int):
        self.key, self.size, self.grace = key, size_us, grace_us
        self.stream_t = None
        self.newest = None
        self.open: list[list[int]] = []  # [start, records, first_offset, last_offset]
        self.done: list[list[int]] = []

    def add(self, t: int, off: int) -> None:
        self.stream_t = t if self.stream_t is None or t > self.stream_t else self.stream_t
        limit = self.stream_t - self.size - self.grace
        if self.open and self.open[0][0] < limit:
            self.done.extend(w for w in self.open if w[0] < limit)
            self.open = [w for w in self.open if w[0] >= limit]
        for w in self.open:
            if w[0] <= t <= w[0] + self.size:
                w[1] += 1
                w[3] = off
                return
        if self.newest is None or t > self.newest + self.size:
            self.open.append([t, 1, off, off])
            self.newest = t

    def to_state(self) -> tuple:
        """Open windows, stream time and newest start as a state row."""
        return (self.stream_t, self.newest, json.dumps(self.open))

    @classmethod
    def from_state(cls, key, size_us: int, grace_us: int, row) -> "_AnchoredState":
        st = cls(key, size_us, grace_us)
        if row is not None:
            st.stream_t, st.newest, st.open = row[0], row[1], json.loads(row[2])
        return st

    def drain(self, final: bool) -> list[list[int]]:
        out, self.done = self.done, []
        if final:
            out, self.open = out + self.open, []
        return out


def _anchored(size_us: int, grace_us: int):
    """Scan rows sorted by (key, offset) batch by batch, keeping only the
    current key's open windows; closed windows are emitted as they close."""

    def frame(key, rows):
        return pd.DataFrame(
            {
                "key": pd.Series([key] * len(rows), dtype=object),
                "window_start_us": pd.Series([w[0] for w in rows], dtype="int64"),
                "records": pd.Series([w[1] for w in rows], dtype="int64"),
                "first_offset": pd.Series([w[2] for w in rows], dtype="int64"),
                "last_offset": pd.Series([w[3] for w in rows], dtype="int64"),
            }
        )

    def run(batches):
        state = None
        for pdf in batches:
            out = []
            for key, t, off in zip(pdf["key"].to_numpy(), pdf["t"].to_numpy(), pdf["offset"].to_numpy()):
                if state is None or key != state.key:
                    if state is not None:
                        out.append(frame(state.key, state.drain(final=True)))
                    state = _AnchoredState(key, size_us, grace_us)
                state.add(int(t), int(off))
            if state is not None:
                out.append(frame(state.key, state.drain(final=False)))
            if out:
                yield pd.concat(out, ignore_index=True)
        if state is not None:
            yield frame(state.key, state.drain(final=True))

    return run


def anchored_windows(df: DataFrame, key: str, time: str, offset: str, size_seconds: float, grace_seconds: float) -> DataFrame:
    """Windows opened by their first record and held open for the grace period.

    Per key, in offset order: raise stream time; close windows with
    ``stream_time > start + size + grace``; add the record to an open window
    with ``start <= t <= start + size``; else open a window at ``t`` if none
    has opened yet or ``t`` is past the newest window's end; else drop it.

    The rule is sequential per key.  Rows (two longs and the key) are
    clustered by key and sorted by offset within each partition, then
    scanned batch by batch: memory holds one Arrow batch and the current
    key's open windows, never a whole key's records.
    """
    narrow = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.unix_micros(F.col(time)).alias("t"), F.col(offset).alias("offset")
    )
    laid = narrow.repartition("key").sortWithinPartitions("key", "offset")
    fn = _anchored(int(round(size_seconds * 1e6)), int(round(grace_seconds * 1e6)))
    out = laid.mapInPandas(fn, ANCHORED_SCHEMA)
    return out.select(
        F.col("key").alias(key),
        F.timestamp_micros("window_start_us").alias("window_start"),
        "records",
        "first_offset",
        "last_offset",
    )


def with_grace(df: DataFrame, time: str, size_seconds: float, grace_seconds: float) -> DataFrame:
    """Bound how long a streaming join or window waits for late records,
    separately from which records match: state for a record is dropped once
    the watermark passes time + size + grace.  Spark drops rows at or below
    the watermark, hence the extra millisecond.  No effect on batch input."""
    delay_ms = int(round((size_seconds + grace_seconds) * 1000)) + 1
    return df.withWatermark(time, f"{delay_ms} milliseconds")


ANCHORED_STATE = "stream_t long, newest long, open string"
ANCHORED_CHANGES = "window_start_us long, records long, first_offset long, last_offset long"


def anchored_step(size_us: int, grace_us: int):
    """Continue a key's anchored windows from its stored state with new (time,
    offset) rows; returns the new state and every window that changed or closed."""

    def step(state: tuple | None, rows: Iterator[tuple]) -> tuple[tuple, list[tuple]]:
        st = _AnchoredState.from_state(None, size_us, grace_us, state)
        before = {w[0]: tuple(w) for w in st.open}
        for t, off in rows:
            st.add(t, off)
        changed = [tuple(w) for w in st.drain(final=False) + st.open if before.get(w[0]) != tuple(w)]
        return st.to_state(), changed

    return step
