"""Approximate reports stay within their stated bounds of the exact answers."""

import bisect
import os

import pytest

from streamfold.plans import inputs
from streamfold.plans import orders as O
from streamfold.plans import posts as P
from tests.support import duck


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_customers_per_hour(spark, tables):
    got = {r.window_start: (r.customers, r.orders) for r in O.approx_distinct_customers_per_hour(spark, tables).collect()}
    exact = duck(tables, "WITH " + inputs.VALID_ORDERS_SQL + """
        SELECT date_trunc('hour', record_time) AS h, count(DISTINCT customer_id) AS c, count(*) AS n FROM orders GROUP BY 1""")
    assert len(got) == len(exact)
    for h, c, n in exact.itertuples(index=False):
        customers, orders = got[h.to_pydatetime().replace(tzinfo=None)]
        assert orders == n
        assert abs(customers - c) <= (1 if c < 20 else 0.05 * c)


def test_amount_quantiles_by_tier(spark, tables):
    tiered = O.asof_tier(inputs.orders(spark, tables), inputs.updates(spark, tables))
    amounts = {}
    for r in tiered.select("tier_at_order", "amount").collect():
        amounts.setdefault(r.tier_at_order, []).append(r.amount)
    for r in O.approx_order_amount_quantiles(spark, tables).collect():
        vals = sorted(amounts[r.customer_tier])
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_tokens(spark, tables):
    got = {r.token: r.occurrences for r in P.approx_top_tokens(spark, tables).collect()}
    posts = P.drop_retweets(spark, tables).collect()
    counts = {}
    total = 0
    for p in posts:
        for t in p.text.lower().replace("#", "").split(" "):
            if t:
                counts[t] = counts.get(t, 0) + 1
                total += 1
    assert len(got) == 20
    for t, c in got.items():
        assert abs(c - counts[t]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    for t, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert t in got
