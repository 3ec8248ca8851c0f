"""Keyed tables: latest value, fold, compaction, upsert and partition migration."""

from streamfold.operators.tables import compact_log, fold_keep_max, latest_by_key, upsert_latest
from streamfold.plans.logs import migrate_records
from tests.logs import log


def test_latest_value_wins_by_arrival(spark):
    # (a, 1), (b, 1), (a, 2) gives a = 2, b = 1.
    df = spark.createDataFrame([("a", 1, 0), ("b", 1, 1), ("a", 2, 2)], "key string, value int, seq long")
    got = {r.key: r.value for r in latest_by_key(df, "key", ["seq"], ["value"]).collect()}
    assert got == {"a": 2, "b": 1}


def test_fold_keeps_earlier_on_ties(spark):
    df = spark.createDataFrame(
        [("c", "o1", 5.0, 1), ("c", "o2", 9.0, 2), ("c", "o3", 9.0, 3), ("d", "o4", -1.0, 1)],
        "k string, id string, amount double, t long",
    )
    got = {r.k: (r.id, r.rows) for r in fold_keep_max(df, "k", "amount", ["t"], ["id", "amount"]).collect()}
    assert got == {"c": ("o2", 3), "d": ("o4", 1)}


def test_compaction_is_idempotent_and_drops_null_keys(spark):
    recs = [("a", "1", 0, 0, 0), ("b", None, 0, 1, 1), ("a", "2", 0, 2, 2), (None, "x", 0, 3, 3), ("a", "3", 1, 0, 4)]
    df = log(spark, "t", recs)
    once = compact_log(df)
    got = sorted((r.partition, r.key, r.offset, r.value) for r in once.collect())
    assert got == [(0, "a", 2, "2"), (0, "b", 1, None), (1, "a", 0, "3")]
    twice = compact_log(once.select("key", "value", "topic", "partition", "offset", "timestamp"))
    assert sorted(twice.collect()) == sorted(once.collect())


def test_upsert_is_idempotent(spark):
    cols = "customer_id string, tier string, partition int, offset long"
    target = spark.createDataFrame([("a", "GOLD", 0, 5), ("b", "SILVER", 0, 1)], cols)
    incoming = spark.createDataFrame([("a", "BRONZE", 0, 3), ("b", "GOLD", 0, 7), ("c", "GOLD", 1, 0)], cols)
    once = upsert_latest(target, incoming, "customer_id", ["partition", "offset"])
    twice = upsert_latest(once, incoming, "customer_id", ["partition", "offset"])
    expect = {("a", "GOLD"), ("b", "GOLD"), ("c", "GOLD")}
    assert {(r.customer_id, r.tier) for r in once.collect()} == expect
    assert sorted(once.collect()) == sorted(twice.collect())


def test_migration_keeps_keys_together_and_numbers_without_gaps(spark):
    recs = []
    for p in range(3):
        for o in range(40):
            key = None if o % 9 == 0 else f"k{(o * 7 + p) % 11}"
            recs.append((key, f"v{p}-{o}", p, o, o))
    out = migrate_records(log(spark, "t", recs), 4, block=5).collect()
    assert len(out) == len(recs)
    part_of_key = {}
    by_part = {}
    for r in out:
        if r.key is not None:
            assert part_of_key.setdefault(r.key, r.new_partition) == r.new_partition
        by_part.setdefault(r.new_partition, []).append(r)
    for rows in by_part.values():
        assert sorted(r.new_offset for r in rows) == list(range(len(rows)))
        ordered = sorted(rows, key=lambda r: r.new_offset)
        last = {}
        for r in ordered:
            if r.key is not None:
                assert (r.old_partition, r.old_offset) > last.get(r.key, (-1, -1))
                last[r.key] = (r.old_partition, r.old_offset)
