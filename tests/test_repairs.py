"""Repairs of invalid orders, and purchases and mentions with odd values."""

import datetime as dt

import pytest

from streamfold.functions import records as R
from streamfold.plans.mentions import asset_mentions, words_of
from streamfold.plans.purchases import publish_purchases
from streamfold.plans.repairs import repair_orders
from streamfold.session import new_run_dir
from tests.logs import at, log, order_json

# Made-up records: value, and the repaired (amount, seconds after 1970) or None.
CASES = {
    "other case": ('{"ORDERID":"o","customerId":"c","productId":"p","amount":1,"timestamp":5}', (1.0, 5)),
    "two candidates": ('{"ORDERID":"o","orderid":"x","customerId":"c","productId":"p","amount":1,"timestamp":5}', None),
    "exact name wins": ('{"orderId":"o","orderid":"x","customerId":"c","productId":"p","amount":1,"timestamp":5}', (1.0, 5)),
    "only ASCII letters": ('{"orderId":"o","customerId":"c","productId":"p","amount":1,"timeſtamp":5}', (1.0, None)),
    "no timestamp": ('{"orderId":"o","customerId":"c","productId":"p","amount":1}', (1.0, None)),
    "null timestamp stays": ('{"orderId":"o","customerId":"c","productId":"p","amount":1,"timestamp":null}', None),
    "null under another name": ('{"orderId":"o","customerId":"c","productId":"p","amount":1,"Timestamp":null}', None),
    "numbers as strings": ('{"orderId":"o","customerId":"c","productId":"p","amount":"-1.5e1","timestamp":"7"}', (-15.0, 7)),
    "string under another name": ('{"orderId":"o","customerId":"c","productId":"p","AMOUNT":"2","timestamp":7}', (2.0, 7)),
    "no whole number": ('{"orderId":"o","customerId":"c","productId":"p","amount":"1 ","timestamp":7}', None),
    "line break": ('{"orderId":"o","customerId":"c","productId":"p","amount":"1\\n","timestamp":7}', None),
    "leading zero": ('{"orderId":"o","customerId":"c","productId":"p","amount":"01","timestamp":7}', None),
    "more fields": ('{"orderId":"o","customerId":"c","productId":"p","amount":1,"timestamp":7,"x":{"y":[1]},"a\\"b.c":2}', (1.0, 7)),
    "id is a number": ('{"orderId":1,"customerId":"c","productId":"p","amount":1,"timestamp":7}', None),
    "no object": ("[1]", None),
    "cut off": ('{"orderId":"o"', None),
    "null": (None, None),
}


def test_each_repair_rule_and_a_repeated_run(spark):
    folder = new_run_dir(spark, "test-repair")
    valid = ("k", order_json("v", "c", 0), 1, 0, 0)
    records = log(spark, "orders-topic", [valid, *(("k", value, 0, i, 1_000 + i) for i, (value, _) in enumerate(CASES.values()))])
    R.decode_orders(records).write.parquet(f"{folder}/orders")
    for run in range(2):
        rows = {r.offset: r for r in repair_orders(records.union(records), f"{folder}/orders", f"{folder}/rest-{run}").collect()}
        found = {}
        for i, (name, (_, want)) in enumerate(CASES.items()):
            r = rows[i]
            assert r.repaired == (r.order_id == "o") == (r.timestamp is not None)
            time = r.timestamp and (None if r.timestamp == at(1_000 + i) else (r.timestamp - dt.datetime(1970, 1, 1)).total_seconds())
            found[name] = (r.amount, time) if r.repaired else None
        assert found == {name: want for name, (_, want) in CASES.items()}
        table = spark.read.parquet(f"{folder}/orders")
        assert table.count() == table.select("partition", "offset").distinct().count() == 1 + sum(w is not None for _, w in CASES.values())
        assert spark.read.parquet(f"{folder}/rest-{run}").where("reason IS NULL").count() == 0


def test_purchases_with_odd_values_are_set_aside(spark):
    t, folder = dt.datetime(2024, 1, 1, 0, 0, 1, 5), new_run_dir(spark, "test-purchases")
    rows = [(7, t, 12, "purchase", 1.5, '{"k": 3}')] * 2 + [(1234567, t, 1234, "purchase", 2.0, '{"k": 4321}'), (7, t, 12, "view", 1.5, '{"k": 3}')]
    bad = [(1, None, 1, "purchase", 1.0, '{"k": 1}'), (1, t, 1, "purchase", float("nan"), '{"k": 1}'), (1, t, 1, "purchase", float("-inf"), '{"k": 1}'),
           (-1, t, 1, "purchase", 1.0, '{"k": 1}'), (1, t, None, "purchase", 1.0, '{"k": 1}'), (1, t, 1, "purchase", 1.0, '{"k": -1}'),
           (1, t, 1, "purchase", 1.0, '{"k": "1"}'), (1, t, 1, "purchase", 1.0, None), (1, t, 1, "purchase", 1.0, "[1]")]
    events = spark.createDataFrame(rows + bad, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string")
    found = sorted(tuple(r) for r in publish_purchases(events, folder).collect())
    assert found == [("ORD000007", "ORD000007", "CUST012", "PROD003", 1.5, t), ("ORD1234567", "ORD1234567", "CUST1234", "PROD4321", 2.0, t)]
    assert spark.read.parquet(f"{folder}/rejects").where("reason IS NOT NULL").count() == len(bad)


@pytest.mark.parametrize("text, words", [
    ("$BTC, Bitcoin's #Bit#coin", ["btc", "bitcoin", "s", "bitcoin"]),
    ("ＢＴＣ！ 비트코인은 ﾋﾞｯﾄｺｲﾝ", ["btc", "비트코인은", "ビットコイン"]),
    ("éthereum éth_eth2", ["éthereum", "éth", "eth2"]),
])
def test_words_in_several_scripts(text, words):
    assert words_of(text) == words


def test_mentions_count_once_and_leave_out_retweets(spark):
    posts = [(0, 1, 9, 5, False, "ETH or eth?"), (0, 1, 9, 5, False, "ETH or eth?"), (0, 2, 9, 5, True, "btc"), (0, 3, 9, 5, False, "")]
    rows = asset_mentions(spark.createDataFrame(posts, "partition int, offset long, id long, created_at long, retweet boolean, text string")).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, 9, 5, 0, "ethereum", "eth"), (0, 1, 9, 5, 2, "ethereum", "eth")]
