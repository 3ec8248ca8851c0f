"""Folds of a stream in arrival order, whatever the cut into micro-batches."""

import pytest
from pyspark.sql.types import StructType

from streamfold.session import new_run_dir
from streamfold.sources.logs import read_log
from streamfold.streaming.folds import fold_by_key, replay_tier_status
from streamfold.streaming.runner import replay_in_batches, run_available, start_batch_sink
from tests.logs import at, customer_json, log

TIERS = ["GOLD", "GOLD", "gold", "BRONZE", "BRONZE", "GOLD", "BRONZE"]


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_status_follows_offsets_not_times(spark, batches):
    # Later offsets have earlier record times.
    records = [("k", customer_json("a", tier, 0), 0, i, 100 - i) for i, tier in enumerate(TIERS)]
    records += [("k", customer_json("b", "GOLD", 0), 1, 5, 7), ("k", "{}", 1, 6, 8), (None, None, 1, 7, 9)]
    rows = replay_tier_status(spark, log(spark, "customers-topic", records + records[2:4]), batches).collect()
    assert sorted(tuple(r) for r in rows) == [("a", "BRONZE", at(94), "GOLD", 7, 4), ("b", "GOLD", at(7), None, 1, 0)]


def test_a_reducer_need_not_be_associative(spark):
    folder = new_run_dir(spark, "test-fold")
    values = [3, 1, 4, 1, 5, 9, 2, 6]
    records = log(spark, "t", [("k", str(v), 0, i, i) for i, v in enumerate(values)])
    found = {}

    def start():
        rows = read_log(spark, f"{folder}/in", streaming=True).selectExpr("key", "offset", "CAST(value AS bigint) AS v")
        folded = fold_by_key(rows, "key", lambda r: r, lambda a, r: (r[0] - 2 * a[0],), StructType.fromDDL("v bigint"))
        return start_batch_sink(folded, "fold", f"{folder}/checkpoint", lambda b, _: found.update({r.key: r.v for r in b.collect()}))

    replay_in_batches({"t": (records, f"{folder}/in")}, "offset", 3, lambda: run_available(start), by_time=False)
    want = values[0]
    for v in values[1:]:
        want = v - 2 * want
    assert found == {"k": want}


def test_keys_are_scanned_together(spark):
    # One pass over each partition: the cost follows the rows, not the number of keys.
    rows = spark.range(3000).selectExpr("CAST(id % 1000 AS string) AS key", "id AS offset", "id AS v")
    folded = fold_by_key(rows, "key", lambda r: r, lambda a, r: (a[0] * 2 + r[0],), StructType.fromDDL("v bigint"))
    none = spark.createDataFrame([], folded._table())
    first = folded.advance(rows.where("offset < 2000"), none)
    assert "FlatMapGroups" not in first._jdf.queryExecution().toString()
    # The rows of the first part come again and count once; keys without new rows emit nothing.
    then = {r.key: r for r in folded.advance(rows.where("offset < 2500"), first.localCheckpoint()).collect()}
    assert len(then) == 1000
    assert (then["7"].state_0, then["7"].offset, then["7"].emitted) == ((7 * 2 + 1007) * 2 + 2007, 2007, [(((7 * 2 + 1007) * 2 + 2007),)])
    assert (then["900"].state_0, then["900"].offset, then["900"].emitted) == (900 * 2 + 1900, 1900, None)
