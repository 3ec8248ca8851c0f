"""Stream time, lateness and anchored windows."""

from pyspark.sql import functions as F

from streamfold.operators.eventtime import anchored_windows, lateness_status, stream_time
from tests.logs import at


def windows(spark, times, size, grace):
    rows = [("k", i, at(t)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "key string, offset long, time timestamp")
    out = anchored_windows(df, "key", "time", "offset", size, grace).orderBy("first_offset").collect()
    return [(r.first_offset, r.last_offset, r.records) for r in out]


def test_anchored_windows_size_5_grace_0(spark):
    # Events 1..5 at 0, 2, 5, 3, 6 s: {1, 2, 3, 4} and {5}.
    assert windows(spark, [0, 2, 5, 3, 6], 5, 0) == [(0, 3, 4), (4, 4, 1)]


def test_anchored_windows_size_4_grace_1_drops_the_very_late_event(spark):
    # Events 1..6 at 0, 2, 5, 3, 6, 3 s: {1, 2, 4} and {3, 5}; event 6 is dropped.
    assert windows(spark, [0, 2, 5, 3, 6, 3], 4, 1) == [(0, 3, 3), (2, 4, 2)]


def test_stream_time_and_status(spark):
    times = [0, 2, 5, 3, 6, 3, 30, 1]
    rows = [("t", 0, i, at(s)) for i, s in enumerate(times)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    st = stream_time(df, ["topic", "partition"], block=3)
    st = st.withColumn("status", lateness_status(F.col("timestamp"), F.col("stream_time"), 5, 0)).orderBy("offset").collect()
    assert [r.stream_time for r in st] == [at(s) for s in [0, 2, 5, 5, 6, 6, 30, 30]]
    assert [r.status for r in st] == ["in_order", "in_order", "in_order", "out_of_order", "in_order",
                                     "out_of_order", "in_order", "late"]


def _brute_anchored(seq, size, grace):
    """Straight transcription of the rule for one key's (time, offset) list."""
    st, wins, newest = None, [], None
    for t, off in seq:
        st = t if st is None or t > st else st
        for w in wins:
            if w["open"] and st > w["start"] + size + grace:
                w["open"] = False
        target = next((w for w in wins if w["open"] and w["start"] <= t <= w["start"] + size), None)
        if target:
            target["n"] += 1
            target["last"] = off
        elif newest is None or t > newest + size:
            wins.append({"start": t, "n": 1, "first": off, "last": off, "open": True})
            newest = t
    return [(w["start"], w["n"], w["first"], w["last"]) for w in wins]


def test_anchored_windows_on_update_log_match_brute_force(spark, sf001):
    from streamfold.plans import inputs

    updates = inputs.updates(spark, sf001)
    got = anchored_windows(updates, "customer_id", "record_time", "offset", 3600, 300).collect()
    got = sorted((r.customer_id, r.window_start, r.records, r.first_offset, r.last_offset) for r in got)
    seqs = {}
    for r in updates.select("customer_id", "record_time", "offset").collect():
        seqs.setdefault(r.customer_id, []).append((r.offset, r.record_time))
    import datetime as dt

    want = []
    for k, rows in seqs.items():
        rows.sort()
        seq = [(int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000), off) for off, t in rows]
        for start, n, first, last in _brute_anchored(seq, 3600 * 10**6, 300 * 10**6):
            want.append((k, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start), n, first, last))
    assert got == sorted(want)
