"""Hourly loads that are corrected by late updates, and an enrichment that moves to another topic."""

from streamfold.functions import records as R
from streamfold.plans import restatement
from streamfold.plans.restatement import load_hour, read_restated, restate
from streamfold.session import new_run_dir
from streamfold.sources.logs import read_log
from streamfold.streaming.cutover import cut_over, read_enriched, start_enrichment
from streamfold.streaming.runner import run_available
from tests.logs import at, customer_json, log, order_json

HOUR = 3600


def test_late_updates_correct_loaded_orders(spark, monkeypatch):
    orders = log(spark, "orders-topic", [("k", order_json(f"o{i}", c, 0), 0, i, t) for i, (c, t) in enumerate(
        [("a", 10), ("a", HOUR + 10), ("b", HOUR + 20), ("a", 50 * HOUR), ("a", HOUR + 30), ("c", 50 * HOUR + 1)])])
    # Offset 2 comes three hours late; so does offset 3, between two that are known; offset 5 restores what was.
    updates = log(spark, "customers-topic", [("k", customer_json(c, tier, 0), 0, i, t) for i, (c, tier, t) in enumerate(
        [("a", "BRONZE", 5), ("b", "GOLD", 4 * HOUR), ("a", "GOLD", HOUR), ("b", "SILVER", 0), ("a", "SILVER", 5 * HOUR), ("b", "Unknown", 1)])])
    # An invalid record moves stream time too.
    orders = orders.union(log(spark, "orders-topic", [("k", "{}", 1, 0, 9 * HOUR), ("k", order_json("late", "a", 0), 1, 1, 7)]))
    calls = []
    monkeypatch.setattr(restatement, "load_hour", lambda *a: (calls.append(a), load_hour(*a)))
    rows = restate(orders.union(orders), updates, new_run_dir(spark, "test-loads"))

    def found():
        return {r.order_id: (r.load_hour, r.first_tier, r.customer_tier, r.restated) for r in read_restated(spark, calls[0][1]).collect()}

    want = {
        "o0": (at(0), "BRONZE", "BRONZE", False), "o1": (at(HOUR), "BRONZE", "GOLD", True), "o2": (at(HOUR), "Unknown", "Unknown", False),
        "o3": (at(50 * HOUR), "SILVER", "SILVER", False), "o4": (at(50 * HOUR), "GOLD", "GOLD", False),
        "o5": (at(50 * HOUR), "Unknown", "Unknown", False), "late": (at(9 * HOUR), "BRONZE", "BRONZE", False)}
    assert rows.count() == len(want) and found() == want
    for call in calls[::-1]:
        load_hour(*call)
    assert found() == want


def test_no_order_is_lost_or_repeated_across_the_cut(spark):
    folder = new_run_dir(spark, "test-cutover")
    records = log(spark, "orders-topic", [(f"k{i % 5}" if i % 7 else None, order_json(f"o{i}", "a", i), i % 2, i // 2, i) for i in range(41)])
    records.union(records.limit(3)).write.parquet(f"{folder}/topic")
    updates = R.decode_customers(log(spark, "customers-topic", [("k", customer_json("a", "GOLD", 0), 0, 0, 30)]))
    rows = cut_over(f"{folder}/topic", updates, folder, partitions=3).collect()
    assert sorted((r.partition, r.offset, r.read_from, r.orderId, r.customerTier) for r in rows) == sorted(
        (i % 2, i // 2, "old" if i // 2 <= (10, 9)[i % 2] else "new", f"o{i}", "GOLD" if i >= 30 else "Unknown") for i in range(41))
    moved = spark.read.parquet(f"{folder}/orders-topic-new")
    assert moved.count() == 41
    assert moved.where("key IS NOT NULL").select("key", "new_partition").distinct().count() == 5


def test_a_load_reads_on_only_with_its_own_customers(spark):
    known = spark.range(2000).selectExpr("concat('c', id) AS customer_id", "id").union(spark.createDataFrame([(None, 1)], "customer_id string, id long"))
    kept = restatement.of_customers_in(known, known.where("id % 100 = 7").select("customer_id"))
    assert "c7" in {r.customer_id for r in kept.collect()} and kept.where("id % 100 = 7").count() == 20 and kept.count() < 30
    # The customers left out are not shuffled.
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()


def test_a_copy_in_a_later_micro_batch_is_enriched_once_without_state(spark):
    folder = new_run_dir(spark, "test-copies")
    updates = R.decode_customers(log(spark, "customers-topic", [("k", customer_json("a", "GOLD", 0), 0, 0, 0)]))
    for offsets in ([0, 1, 1], [1, 2], [0, 3]):
        log(spark, "orders-topic", [("k", order_json(f"o{i}", "a", i), 0, i, i) for i in offsets]).write.mode("append").parquet(f"{folder}/topic")
        run_available(lambda: start_enrichment(read_log(spark, f"{folder}/topic", streaming=True), updates, folder, "old"))
    assert sorted((r.offset, r.customerTier) for r in read_enriched(spark, folder).collect()) == [(i, "GOLD") for i in range(4)]
