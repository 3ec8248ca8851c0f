"""Record contracts: reasons, decoding and encoding of payloads."""

import datetime as dt

from pyspark.sql import functions as F

from streamfold.functions import records as R
from streamfold.sources.logs import LOG_SCHEMA
from streamfold.streaming.runner import in_batch


def reasons(spark, contract, values):
    """Reasons from both the Column form and the DataFrame form of the checks."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    out = df.select("i", R.checked(F.col("value"), contract)["reason"].alias("r")).orderBy("i")
    by_column = [r.r for r in out.collect()]
    log = df.select(F.lit(None).cast("string").alias("key"), "value", F.lit("t").alias("topic"),
                    F.lit(0).alias("partition"), F.col("i").cast("long").alias("offset"),
                    F.current_timestamp().alias("timestamp"))
    rejected = {r.offset: r.reason for r in R.rejects(log, contract).collect()}
    assert [rejected.get(i) for i in range(len(values))] == by_column
    return by_column


def test_order_reasons_in_order(spark):
    good = '{"orderId":"ORD1","customerId":"C","productId":"P","amount":-3.5,"timestamp":1700000000.5}'
    values = [
        good,
        None,
        '{"orderId":"ORD1"',  # cut off
        '[1, 2]',
        '"text"',
        '{"orderId":"ORD1","CustomerId":"C","productId":"P","amount":1,"timestamp":1}',
        '{"orderId":"ORD1","customerId":null,"productId":"P","amount":1,"timestamp":1}',
        '{"orderId":"ORD1","customerId":"C","productId":"P","amount":"12.5","timestamp":1}',
        '{"orderId":"ORD1","customerId":"C","productId":"P","amount":1,"timestamp":true}',
        '{"orderId":"ORD1","customerId":"C","productId":"P","amount":1,"timestamp":1,"couponCode":"X"}',
        '{"orderId":7,"customerId":"C","productId":"P","amount":1}',
    ]
    assert reasons(spark, R.ORDER, values) == [
        None, "null_value", "malformed_json", "malformed_json", "malformed_json", "missing_field",
        "missing_field", "wrong_type", "wrong_type", "unknown_field", "missing_field",
    ]


def test_post_contract_is_lenient_about_extra_and_optional_fields(spark):
    values = [
        '{"Id":1,"Text":"a","Lang":"en"}',
        '{"Id":1,"Text":"a","Lang":"en","Place":{"x":1},"Retweet":false}',
        '{"Id":1,"text":"a","Lang":"en"}',
        '{"Id":"1","Text":"a","Lang":"en"}',
        '{"Id":1,"Text":"a","Lang":"en","Retweet":"false"}',
        '{"Id":1,"Text":"a","Lang":"en","CreatedAt":null}',
    ]
    assert reasons(spark, R.POST, values) == [None, None, "missing_field", "wrong_type", "wrong_type", None]


def test_nine_decimal_seconds_floor_to_microseconds(spark):
    v = '{"orderId":"O","customerId":"C","productId":"P","amount":0.1,"timestamp":1700000000.123456789}'
    df = spark.createDataFrame([(None, v, "orders-topic", 0, 0, dt.datetime(2024, 1, 1))],
                               "key string, value string, topic string, partition int, offset long, timestamp timestamp")
    row = R.decode_orders(df).collect()[0]
    assert row.timestamp == dt.datetime(2023, 11, 14, 22, 13, 20, 123456)
    assert row.amount == 0.1


def test_canonical_order_json_round_trips(spark):
    v = '{"orderId":"ORDé 1","customerId":" c ","productId":"P","amount":391.79475498130387,"timestamp":1748736218.844386860}'
    df = spark.createDataFrame([("k", v, "orders-topic", 0, 0, dt.datetime(2025, 6, 1))],
                               "key string, value string, topic string, partition int, offset long, timestamp timestamp")
    from streamfold.plans.orders import canonical_order

    first = R.decode_orders(df)
    enc = first.select(canonical_order(F.col("order_id"), F.col("customer_id"), F.col("product_id"), F.col("amount"),
                                       F.col("timestamp")).alias("value"))
    again = R.decode_orders(df.drop("value").crossJoin(enc).select(*df.columns))
    cols = ["order_id", "customer_id", "product_id", "amount", "timestamp"]
    assert first.select(cols).collect() == again.select(cols).collect()
    assert '"timestamp":1748736218.844386000' in enc.collect()[0].value


def test_valid_payloads_are_told_by_one_look_at_their_schema(spark):
    fine = '{"customerId":"a","tier":"GOLD","timestamp":%s}'
    values = [fine % n for n in ("1", "1.5", "1e3", "1748736019.206612835", '"1"', "null", "[]", "true")]
    # Made-up names that look like a list of fields.
    values += ['{"customerId":"a","tier: STRING, timestamp":1}', '{"customerId: STRING, tier":"a","timestamp":1}', '{"customerid":"a","tier":"b","timestamp":1}']
    values += ['{"customerId":"a","tier":"b","timestamp":1,"more":1}', "{}", "[1]", '{"customerId":"a"', None]
    rows = spark.createDataFrame([("k", v, "t", 0, i, None) for i, v in enumerate(values)], LOG_SCHEMA)
    valid = R.decode_customers(rows)
    bad = {r.offset for r in R.rejects(rows, R.CUSTOMER).collect()}
    assert {r.offset for r in valid.collect()} == set(range(len(values))) - bad == {0, 1, 2, 3}
    assert valid._jdf.queryExecution().analyzed().toString().count("schema_of_variant") == 1


def test_plain_payloads_read_like_parsed_ones(spark):
    # Made-up payloads: those in ``plain`` are cut out of the text, the others are parsed.
    plain = [
        '{"orderId":"O1","customerId":"C,}1","productId":"amount","amount":337.85675889195466,"timestamp":1748736019.206612835}',
        '{"timestamp":7,"amount":0.5,"productId":"","customerId":"\u00e9","orderId":"O2"}',
        '{"orderId":"O3","customerId":"C","productId":"P","amount":12,"timestamp":1748736019.9999999995}',
    ]
    parsed = [
        '{"orderId": "O4", "customerId": "C", "productId": "P", "amount": 1.5, "timestamp": 2}',
        '{"orderId":"O\\"5","customerId":"C","productId":"P","amount":-0.0,"timestamp":1e3}',
        '{"orderId":"O6","orderId":"O6","productId":"P","amount":1,"timestamp":1}',
        '{"orderId":"O7","customerId":"C","productId":"P","amount":01,"timestamp":1}',
        '{"orderId":"O8","customerId":"C","productId":"P","amount":"1","timestamp":1}',
        '{"orderId":"O9","customerId":"C","productId":"P","amount":1,"timestamp":1}\n',
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(plain + parsed)], "i int, value string")
    told = [bool(r[0]) for r in df.orderBy("i").select(R.is_plain(F.col("value"), R.ORDER)).collect()]
    assert told == [True] * len(plain) + [False] * len(parsed)
    log = df.select(F.lit("k").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                    F.col("i").cast("long").alias("offset"), F.current_timestamp().alias("timestamp"))
    fields = R.checked(F.col("value"), R.ORDER, R.order_columns)
    expected = df.select("i", fields.alias("c")).where("value IS NOT NULL AND c.reason IS NULL").select("i", "c.*").drop("reason").orderBy("i").collect()
    found = R.decode_orders(log).orderBy("offset").select("offset", *R.COLUMN_NAMES["order_columns"]).collect()
    assert [tuple(r) for r in found] == [tuple(r) for r in expected]
    assert [r.offset for r in found] == [0, 1, 2, 3, 4, 8]


def test_cuts_of_a_log_have_each_row_once(spark):
    df = spark.createDataFrame([(i, i * 1_500_000) for i in range(10)] + [(None, None)], "n long, t long").withColumn("t", F.timestamp_micros("t"))
    for name, cuts, is_time in (("n", [2.5, 7.0], False), ("t", [3_000_000.0, 3_000_000.5], True)):
        parts = [[r.n for r in df.where(in_batch(name, cuts, i, is_time)).collect()] for i in range(3)]
        assert parts == ([[0, 1, 2, None], [3, 4, 5, 6], [7, 8, 9]] if name == "n" else [[0, 1, None], [2], list(range(3, 10))])
    assert df.where(in_batch("n", [], 0, False)).count() == 11
