"""Window joins, as-of joins and lookups on a small fixed case.

Times are seconds after 2024-01-01; the join window is 10 s.  CUST003 orders
but has no profile; CUST002's GOLD update comes long after its orders.
"""

import random

import pytest

from streamfold.functions import records as R
from streamfold.operators.joins import asof_join
from streamfold.plans.enrichment import final_tiers, table_enrich, window_enrich, window_outer
from tests.logs import at, customer_json, log, order_json

UPDATES = [("CUST001", "GOLD", 0), ("CUST002", "SILVER", 0), ("CUST001", "BRONZE", 5), ("CUST002", "GOLD", 45)]
ORDERS = [("ORD000001", "CUST001", 2), ("ORD000002", "CUST003", 4), ("ORD000003", "CUST001", 5),
          ("ORD000004", "CUST002", 10), ("ORD000005", "CUST001", 12), ("ORD000006", "CUST002", 20)]


@pytest.fixture(scope="module")
def inputs(spark):
    upd = log(spark, "customers-topic", [(c, customer_json(c, t, s), 0, i, s) for i, (c, t, s) in enumerate(UPDATES)])
    # The order log carries a copy of one landed record (same offset).
    recs = [(o, order_json(o, c, s), 0, i, s) for i, (o, c, s) in enumerate(ORDERS)]
    orders = log(spark, "orders-topic", recs + [recs[0]])
    return R.decode_orders(orders).dropDuplicates(["partition", "offset"]), R.decode_customers(upd)


def tiers(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.orderId, []).append(r.customerTier)
    return {k: sorted(v) for k, v in out.items()}


def test_window_inner_and_left(inputs):
    orders, updates = inputs
    inner = window_enrich(orders, updates, "inner")
    assert inner.count() == 6
    left = window_enrich(orders, updates, "left")
    assert left.count() == 8
    assert tiers(left) == {
        "ORD000001": ["BRONZE", "GOLD"], "ORD000002": ["Unknown"], "ORD000003": ["BRONZE", "GOLD"],
        "ORD000004": ["SILVER"], "ORD000005": ["BRONZE"], "ORD000006": ["Unknown"],
    }


def test_window_outer(inputs):
    orders, updates = inputs
    out = window_outer(orders, updates).collect()
    kinds = {}
    for r in out:
        k = "BOTH" if r.order and r.customer else ("ORDER_ONLY" if r.order else "CUSTOMER_ONLY")
        kinds[k] = kinds.get(k, 0) + 1
    assert kinds == {"BOTH": 6, "ORDER_ONLY": 2, "CUSTOMER_ONLY": 1}
    lonely = [r for r in out if r.order is None][0]
    assert lonely.key == "CUST002" and lonely.customer.tier == "GOLD"


def test_table_joins(inputs):
    orders, updates = inputs
    left = table_enrich(orders, updates, "left")
    assert tiers(left) == {
        "ORD000001": ["GOLD"], "ORD000002": ["Unknown"], "ORD000003": ["BRONZE"],
        "ORD000004": ["SILVER"], "ORD000005": ["BRONZE"], "ORD000006": ["SILVER"],
    }
    assert table_enrich(orders, updates, "inner").count() == 5


def test_final_snapshot(inputs):
    _, updates = inputs
    final = {r.customer_id: r.tier for r in final_tiers(updates).collect()}
    assert final == {"CUST001": "BRONZE", "CUST002": "GOLD"}


def test_asof_matches_brute_force_across_bucket_edges(spark):
    """Random times with one-second buckets: most matches lie in an earlier bucket."""
    rnd = random.Random(7)
    right = [(rnd.choice("abc"), at(rnd.randint(0, 60)), i, f"v{i}") for i in range(60)]
    left = [(rnd.choice("abcd"), at(rnd.randint(0, 70)), i) for i in range(80)]
    r = spark.createDataFrame(right, "k string, t timestamp, off long, v string")
    lf = spark.createDataFrame(left, "k string, t timestamp, id long")
    got = asof_join(lf, r, "k", "k", "t", "t", ["off"], "m", "left", bucket_seconds=1)
    got = {row.id: (row.m.v if row.m else None) for row in got.collect()}
    for k, t, i in left:
        cands = [(rt, ro, v) for rk, rt, ro, v in right if rk == k and rt <= t]
        want = max(cands)[2] if cands else None
        assert got[i] == want


def test_asof_skips_null_keys(spark):
    lf = spark.createDataFrame([(None, at(5), 1)], "k string, t timestamp, id long")
    r = spark.createDataFrame([(None, at(1), 0, "x")], "k string, t timestamp, off long, v string")
    row = asof_join(lf, r, "k", "k", "t", "t", ["off"], "m").collect()[0]
    assert row.m is None
    assert asof_join(lf, r, "k", "k", "t", "t", ["off"], "m", "inner").count() == 0
