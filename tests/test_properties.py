"""Properties of the order joins on generated inputs: inner pairs lie within
the left join, left rows within the outer join, and the table join gives
exactly one row per order."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamfold.functions import records as R
from streamfold.plans.enrichment import table_enrich, window_enrich, window_outer
from tests.logs import customer_json, log, order_json

customers = st.sampled_from(["C1", "C2", "C3"])
times = st.integers(min_value=0, max_value=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    orders=st.lists(st.tuples(customers, times), min_size=1, max_size=12),
    updates=st.lists(st.tuples(customers, st.sampled_from(["GOLD", "SILVER", "gold "]), times), max_size=10),
)
def test_join_containment(spark, orders, updates):
    o_log = log(spark, "orders-topic", [(f"O{i}", order_json(f"O{i}", c, t), 0, i, t) for i, (c, t) in enumerate(orders)])
    u_log = log(spark, "customers-topic", [(c, customer_json(c, tier, t), 0, i, t) for i, (c, tier, t) in enumerate(updates)])
    o, u = R.decode_orders(o_log), R.decode_customers(u_log)
    inner = [(r.orderId, r.customerTier) for r in window_enrich(o, u, "inner").collect()]
    left = [(r.orderId, r.customerTier) for r in window_enrich(o, u, "left").collect()]
    outer = window_outer(o, u).collect()
    assert set(inner) <= set(left)
    assert len(left) == len(inner) + len({i for i, _ in left} - {i for i, _ in inner})
    assert {(r.order.orderId, r.customer.tier if r.customer else "Unknown") for r in outer if r.order} == set(left)
    assert len([r for r in outer if r.order]) == len(left)
    table = [r.orderId for r in table_enrich(o, u, "left").collect()]
    assert sorted(table) == sorted(f"O{i}" for i in range(len(orders)))
