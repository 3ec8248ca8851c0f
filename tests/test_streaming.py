"""Streaming jobs over small replayed logs: equal to the batch jobs, and
stopping and resuming from the checkpoint loses and repeats nothing."""

import pytest

from streamfold.functions import records as R
from streamfold.plans.enrichment import table_enrich, window_enrich, window_outer
from streamfold.session import new_run_dir
from streamfold.streaming import jobs as J
from streamfold.streaming import order_joins as J2
from streamfold.streaming import order_tables as T
from streamfold.streaming.history import History
from streamfold.streaming.runner import replay_in_batches, run_available
from tests.logs import customer_json, log, order_json

UPDATES = [("CUST001", "GOLD", 0), ("CUST002", "SILVER", 0), ("CUST001", "BRONZE", 5), ("CUST002", "GOLD", 45),
           ("CUST003", "gold ", 70)]
ORDERS = [("ORD000001", "CUST001", 2), ("ORD000002", "CUST003", 4), ("ORD000003", "CUST001", 5),
          ("ORD000004", "CUST002", 10), ("ORD000005", "CUST001", 12), ("ORD000006", "CUST002", 20),
          ("ORD000007", "CUST003", 71), ("ORD000008", "CUST002", 50)]


@pytest.fixture(scope="module")
def logs(spark):
    upd = log(spark, "customers-topic", [(c, customer_json(c, t, s), 0, i, s) for i, (c, t, s) in enumerate(UPDATES)])
    recs = [(o, order_json(o, c, s), 1, i, s) for i, (o, c, s) in enumerate(ORDERS)]
    # A landed record copied twice, and a record that breaks the contract.
    recs += [recs[2], ("ORD9", '{"orderId":"ORD9"', 1, 99, 30)]
    return log(spark, "orders-topic", recs), upd


def run_join(spark, parts, mode, drop_late=False):
    """Offer (order log, update log) parts one after the other to a query that stops in between."""
    folder = new_run_dir(spark, f"test-{mode}")
    for orders_log, updates_log in parts:
        orders_log.write.mode("append").parquet(f"{folder}/o")
        updates_log.write.mode("append").parquet(f"{folder}/c")
        run_available(lambda: J2.start_order_join(spark, f"{folder}/o", f"{folder}/c", folder, mode, drop_late=drop_late))
    if mode in ("window_left", "window_outer"):
        J2.flush_unmatched(spark, folder, mode)
    return J2.read_joined(spark, folder, mode)


@pytest.mark.parametrize("mode", ["table_left", "table_inner", "window_inner", "window_left", "window_outer"])
def test_joins_do_not_depend_on_the_order_of_arrival(spark, logs, mode):
    orders_log, updates_log = logs
    # All updates arrive after the first orders, and the copy of a record in a later batch than the record.
    first, none = orders_log.where("offset < 5").distinct(), updates_log.limit(0)
    streamed = run_join(spark, [(first, none), (orders_log.where("offset >= 2"), updates_log)], mode)
    orders, updates = R.decode_orders(orders_log.distinct()), R.decode_customers(updates_log)
    if mode == "window_outer":
        batch = window_outer(orders, updates)
    else:
        kind, how = mode.split("_")
        batch = (table_enrich if kind == "table" else window_enrich)(orders, updates, how)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def hours_apart(spark):
    """Partition 0 of each log reaches hour 40 before partition 1 delivers its first record, of hour 2."""
    late, early = 2 * 3600, 40 * 3600
    parts = []
    for partition, at, name in ((0, early, "CUST001"), (1, late, "CUST002")):
        o, u = f"ORD00000{partition}", log(spark, "customers-topic", [(name, customer_json(name, "GOLD", at), partition, 0, at)])
        parts.append((log(spark, "orders-topic", [(o, order_json(o, name, at + 3), partition, 0, at + 3)]), u))
    return parts


def test_a_partition_far_ahead_makes_no_other_record_late(spark):
    parts = hours_apart(spark)
    assert [r.orderId for r in run_join(spark, parts, "window_inner", drop_late=True).orderBy("orderId").collect()] == ["ORD000000", "ORD000001"]
    folder = new_run_dir(spark, "test-hours")
    for orders_log, _ in parts:
        orders_log.write.mode("append").parquet(f"{folder}/o")
        run_available(lambda: T.start_order_table(spark, f"{folder}/o", folder, T.hourly_totals))
    assert History(spark, folder).before("hourly_totals").count() == 2


def test_unknown_mode_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        J2.start_order_join(spark, str(tmp_path), str(tmp_path), str(tmp_path), "window_right")


def test_tier_table_state_is_readable_after_stop(spark, logs):
    _, updates_log = logs
    run_dir = new_run_dir(spark, "test-tier-table")
    src, changes, ckpt = f"{run_dir}/c", f"{run_dir}/changes", f"{run_dir}/ckpt"
    replay_in_batches({"c": (updates_log, src)}, "offset", 2,
                      lambda: run_available(lambda: J.start_tier_table(spark, src, changes, ckpt)), by_time=False)
    table = {r.customer_id: r.tier for r in J.read_tier_table(spark, changes).collect()}
    assert table == {"CUST001": "BRONZE", "CUST002": "GOLD", "CUST003": "gold "}
    state = J.read_tier_state(spark, ckpt)
    assert state.count() == 3
    assert J.query_table(spark, ckpt, "customer_id", ["CUST002", "nobody"]).count() == 1


@pytest.fixture(scope="module")
def small(data_root):
    import os

    return os.path.join(data_root, "sf0.001")


def _same(a, b):
    cols = a.columns
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*cols).collect()))


def test_hourly_totals_stream_drops_by_partition_stream_time(spark, small):
    from streamfold.plans import orders as O
    from tests.support import assert_same, duck

    assert_same(T.order_window_totals_stream(spark, small), duck(small, O.ORDER_WINDOW_TOTALS_ON_TIME_SQL))


def test_inner_window_stream_drops_by_partition_stream_time(spark, small):
    from streamfold.plans import enrichment as E
    from tests.support import assert_same, duck

    assert_same(J2.orders_window_join_inner_stream(spark, small), duck(small, E.ORDER_WINDOW_PAIRS_NOT_LATE_SQL))


def test_routed_post_stream_equals_batch_routing(spark, small):
    from pyspark.sql import functions as F

    from streamfold.plans import posts as P
    from streamfold.sources.logs import POST_LOG, load_log

    run_dir = new_run_dir(spark, "test-route")
    src, folder, ckpt = f"{run_dir}/posts", f"{run_dir}/routed", f"{run_dir}/ckpt"
    replay_in_batches({"p": (load_log(spark, small, POST_LOG), src)}, "offset", 2,
                      lambda: run_available(lambda: J.route_posts_stream(spark, src, folder, ckpt)), by_time=False)
    parts = [spark.read.parquet(f"{folder}/{n}").select(F.lit(n).alias("sink"), "partition", "offset", "id", "text")
             for n in ("english", "other")]
    streamed = parts[0].unionByName(parts[1])
    batch = P.route_posts_to_sinks(spark, small)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.select(*streamed.columns).collect()))


def test_a_copied_update_counts_once_in_its_window(spark):
    # The second part brings a record of the first one again.
    folder, updates = new_run_dir(spark, "test-anchored-copy"), [("a", customer_json("a", "GOLD", 0), 0, i, i) for i in range(3)]
    for part in (updates[:2], updates[1:]):
        log(spark, "customers-topic", part).write.mode("append").parquet(f"{folder}/in")
        run_available(lambda: J.start_anchored_windows(spark, f"{folder}/in", f"{folder}/changes", f"{folder}/checkpoint"))
    assert [(r.records, r.first_offset, r.last_offset) for r in J.read_anchored_windows(spark, f"{folder}/changes").collect()] == [(3, 0, 2)]


def test_topics_replayed_as_a_stream_equal_the_batch_replay(spark, small):
    from streamfold.plans import logs as L
    from streamfold.sources.logs import CUSTOMER_LOG, ORDER_LOG, POST_LOG, load_log, replay_topics

    run_dir = new_run_dir(spark, "test-replay")
    folders = {n: f"{run_dir}/{n}" for n in (ORDER_LOG, CUSTOMER_LOG, POST_LOG)}
    sink, ckpt = f"{run_dir}/sink", f"{run_dir}/ckpt"

    def run():
        stream = replay_topics(spark, list(folders.values()), streaming=True)
        run_available(lambda: J.start_file_sink(stream, "replay", sink, ckpt))

    replay_in_batches({n: (load_log(spark, small, n), f) for n, f in folders.items()}, "offset", 2, run, by_time=False)
    streamed = spark.read.parquet(sink)
    batch = L.replay_topics(spark, small)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.select(*streamed.columns).collect()))


def test_grace_sets_the_watermark_past_window_plus_grace(spark, tmp_path):
    from streamfold.operators.eventtime import with_grace
    from streamfold.sources.logs import read_log

    stream = read_log(spark, str(tmp_path), streaming=True)
    plan = with_grace(stream, "timestamp", 10, 0)._jdf.queryExecution().logical().toString()
    assert "EventTimeWatermark" in plan and "10.001 seconds" in plan


def run_left_join(spark, folder, orders, updates, limits):
    """One more micro-batch of a left window join: records (id, partition, offset, seconds)."""
    log(spark, "orders-topic", [(i, order_json(i, f"C{i}", at), p, n, at) for i, p, n, at in orders]).write.mode("append").parquet(f"{folder}/o")
    log(spark, "customers-topic", [(i, customer_json(f"C{i}", "GOLD", at), p, n, at) for i, p, n, at in updates]).write.mode("append").parquet(f"{folder}/c")
    run_available(lambda: J2.start_order_join(spark, f"{folder}/o", f"{folder}/c", folder, "window_left", limits))


def tiers(spark, folder):
    return sorted((r.orderId, r.customerTier) for r in J2.read_joined(spark, folder, "window_left").collect())


def test_a_flushed_order_that_finds_its_update_later_counts_once(spark):
    folder, limits = new_run_dir(spark, "test-flush"), J2.Limits(max_delay_seconds=60, partitions=2)
    run_left_join(spark, folder, [("a", 0, 0, 100), ("b", 0, 1, 100)], [("x", 0, 0, 100)], limits)
    J2.flush_unmatched(spark, folder, "window_left")
    assert tiers(spark, folder) == [("a", "Unknown"), ("b", "Unknown")]
    run_left_join(spark, folder, [("c", 0, 2, 101)], [("a", 0, 1, 105)], limits)
    J2.flush_unmatched(spark, folder, "window_left")
    assert tiers(spark, folder) == [("a", "GOLD"), ("b", "Unknown"), ("c", "Unknown")]


def test_open_records_stay_level_and_unmatched_orders_come_by_themselves(spark):
    folder, limits = new_run_dir(spark, "test-level"), J2.Limits(max_delay_seconds=60, partitions=2)
    held = []
    for i in range(6):
        # Every other order has an update; two orders are delivered again, one of them when it has long been closed.
        orders = [(f"{j}-{k}", 0, 4 * j + k, 200 * j + k) for j, ks in ((i - 2, [0]), (i - 1, [0]), (i, range(4))) for k in ks if j >= 0]
        run_left_join(spark, folder, orders, [(f"{i}-{k}", 0, 2 * i + k // 2, 200 * i + k) for k in (0, 2)], limits)
        now = History(spark, folder, i + 1)
        held.append([now.kept(t).count() for t in ("open_orders", "open_updates", "open_records")])
    assert held == [[4, 2, 6]] * 6
    written = History(spark, folder)
    assert written.before("unmatched").count() == 5 * 2 and written.before("too_late").count() == 4
    J2.flush_unmatched(spark, folder, "window_left")
    assert tiers(spark, folder) == sorted((f"{i}-{k}", "Unknown" if k % 2 else "GOLD") for i in range(6) for k in range(4))


def test_a_silent_partition_keeps_everything_open(spark):
    folder, limits = new_run_dir(spark, "test-silent"), J2.Limits(max_delay_seconds=60, partitions=3)
    run_left_join(spark, folder, [("a", 0, 0, 0), ("b", 0, 1, 90_000)], [("x", 0, 0, 90_000)], limits)
    run_left_join(spark, folder, [("c", 0, 2, 90_000)], [("a", 1, 0, 5)], limits)
    J2.flush_unmatched(spark, folder, "window_left")
    assert tiers(spark, folder) == [("a", "GOLD"), ("b", "Unknown"), ("c", "Unknown")]


def test_progress_counts_equal_the_batch_join(spark, small):
    orders = R.decode_orders(T.load_log(spark, small, "order_log").distinct())
    joined = J2.asof_tier(orders, R.decode_customers(J2.load_log(spark, small, "customer_log").distinct()))
    want = {}
    for r in joined.collect():
        counts = want.setdefault(r.partition, [0, 0])
        counts[r.tier_at_order == "Unknown"] += 1
    found = J2.order_enrichment_progress_stream(spark, small).collect()
    assert {r.partition: [r.matched, r.unknown] for r in found} == want
    assert all(r.records == r.invalid + r.matched + r.unknown for r in found) and sum(r.invalid for r in found) > 0


def test_records_are_told_apart_by_their_ids_alone(spark, logs):
    # The log holds a copy of one record; payloads take no part in finding it.
    batch = logs[0].selectExpr("*", "'order' AS side")
    new = J2.new_records(batch, History(spark, new_run_dir(spark, "test-ids"), 0), None, J2.Limits(), False)
    assert new.columns == ["topic", "partition", "offset", "timestamp", "side"]
    assert new.count() == len(ORDERS) + 1


def test_records_are_decoded_before_they_are_shuffled(spark, logs, monkeypatch):
    plans, decode = [], R.decode_orders
    monkeypatch.setattr(R, "decode_orders", lambda rows, keep=None: (plans.append(rows._jdf.queryExecution().analyzed().toString()), decode(rows, keep))[1])
    run_join(spark, [logs], "window_inner")
    assert plans and not any("Join" in p or "Deduplicate" in p for p in plans)


@pytest.mark.parametrize("mode, busy", [("table_left", []), ("table_inner", []), ("table_left", ["b"])])
def test_a_late_update_replaces_only_what_was_written_for_its_orders(spark, monkeypatch, mode, busy):
    monkeypatch.setattr(J2, "busy_customers", lambda orders: busy)
    folder = new_run_dir(spark, "test-corrected")
    # Customer b's first tier arrives after its orders, and so does an update that belongs between the orders of a.
    parts = [([("a", 0, 10), ("a", 1, 30), ("b", 2, 30), ("b", 2, 30)], [("a", "GOLD", 0, 0)]),
             ([("a", 1, 30), ("a", 3, 40)], [("a", "SILVER", 1, 20), ("b", "BRONZE", 2, 30)])]
    for orders, updates in parts:
        log(spark, "orders-topic", [("k", order_json(f"o{n}", c, t), 0, n, t) for c, n, t in orders]).write.mode("append").parquet(f"{folder}/o")
        log(spark, "customers-topic", [("k", customer_json(c, tier, t), 0, n, t) for c, tier, n, t in updates]).write.mode("append").parquet(f"{folder}/c")
        run_available(lambda: J2.start_order_join(spark, f"{folder}/o", f"{folder}/c", folder, mode))
    found = sorted((r.orderId, r.customerTier) for r in J2.read_joined(spark, folder, mode).collect())
    assert found == [("o0", "GOLD"), ("o1", "SILVER"), ("o2", "BRONZE"), ("o3", "SILVER")]
    assert sorted(r.order_at.offset for r in History(spark, folder).before("corrected").collect()) == [1, 2]


def test_only_customers_with_many_orders_are_busy(spark):
    orders = spark.createDataFrame([("a",)] * 3 + [("b",)] * 2, "customer_id string")
    assert J2.busy_customers(orders, 2) == ["a"]
