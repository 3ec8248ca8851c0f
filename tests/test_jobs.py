"""Batch jobs that write keyed JSON topics and quarantine folders."""

import json
import os

import pytest
from pyspark.sql import functions as F

from streamfold.plans import enrichment as E
from streamfold.plans import posts as P
from streamfold.session import new_run_dir
from streamfold.streaming.jobs import read_entity_sentiment


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_order_enrichment_writes_keyed_json_and_quarantine(spark, tables):
    out = E.run_order_enrichment(spark, tables, "table_left")
    topic = spark.read.parquet(f"{out}/stream-table-left")
    expected = E.orders_table_join_left(spark, tables)
    assert topic.count() == expected.count()
    rec = topic.first()
    body = json.loads(rec.value)
    assert rec.key == body["orderId"]
    assert set(body) == {"orderId", "customerId", "customerTier", "productId", "amount", "timestamp"}
    assert spark.read.parquet(f"{out}/quarantine").where(F.col("reason").isNull()).count() == 0


def test_outer_results_write_absent_side_as_null(spark, tables):
    out = E.run_order_enrichment(spark, tables, "window_outer")
    values = [json.loads(r.value) for r in spark.read.parquet(f"{out}/stream-stream-outer").collect()]
    assert any(v["customer"] is None for v in values)
    assert all("order" in v and "customer" in v for v in values)


def test_clean_table_rerun_is_identical(spark, tables):
    a = E.run_clean_enriched_orders(spark, tables, new_run_dir(spark, "clean-a"))
    b = E.run_clean_enriched_orders(spark, tables, new_run_dir(spark, "clean-b"))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == a.select("orderId").distinct().count()


def test_sentiment_records_decode_to_the_rows(spark, tables):
    out = P.run_post_entity_sentiment(spark, tables)
    back = read_entity_sentiment(spark, f"{out}/crypto-sentiment")
    rows = P.post_entity_sentiment(spark, tables)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.select(*back.columns).collect()))


def test_orders_by_customer_layout(spark, tables):
    from streamfold.plans import orders as O

    rows = O.repartition_orders_by_customer(spark, tables).collect()
    assert rows and all(0 <= r.bucket < 64 for r in rows)
    seen = {}
    for r in rows:
        assert seen.setdefault(r.customer_id, r.bucket) == r.bucket


def test_migrated_topic_laws(spark, tables):
    from streamfold.plans import logs as L

    rows = L.migrate_topic_partitions(spark, tables).collect()
    by_part, part_of_key = {}, {}
    for r in rows:
        assert 0 <= r.new_partition < 16
        if r.key is not None:
            assert part_of_key.setdefault(r.key, r.new_partition) == r.new_partition
        by_part.setdefault(r.new_partition, []).append(r)
    for group in by_part.values():
        assert sorted(r.new_offset for r in group) == list(range(len(group)))
    assert len(rows) == len({(r.old_partition, r.old_offset) for r in rows})


def test_compacting_the_compacted_log_changes_nothing(spark, tables):
    from streamfold.plans import logs as L

    once = L.compact_order_log(spark, tables)
    as_log = once.select("key", "value", F.lit("orders-topic").alias("topic"), "partition", "offset", "timestamp")
    twice = L.write_compacted(as_log, new_run_dir(spark, "compact-again"))
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_published_catalog_parses_back_to_the_rows(spark, tables):
    from streamfold.plans import catalog as K

    recs = K.publish_product_catalog(spark, tables)
    schema = "product_id string, name string, category string, unit_price double, updated_at string"
    back = recs.select("key", F.from_json("value", schema).alias("v")).select("key", "v.*")
    back = back.withColumn("updated_at", F.to_timestamp("updated_at"))
    raw = spark.read.parquet(os.path.join(tables, "product_catalog.parquet"))
    assert sorted(map(repr, back.drop("key").collect())) == sorted(map(repr, raw.select(*back.drop("key").columns).collect()))
    assert all(r.key == r.product_id for r in back.collect())
    assert all('"category":' in r.value and '"unit_price":' in r.value for r in recs.collect())


def test_intermediate_topic_round_trip_changes_nothing(spark, tables):
    from streamfold.plans import orders as O

    back = O.through_intermediate_topic(spark, tables)
    direct = O.decode_orders(spark, tables).select(
        F.col("customer_id").alias("key"), "order_id", "customer_id", "product_id", "amount", "timestamp", "record_time")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, direct.select(*back.columns).collect()))


def test_canonical_json_decodes_to_the_same_orders(spark, tables):
    from streamfold.functions import records as R
    from streamfold.plans import orders as O

    enc = O.canonical_order_json(spark, tables)
    as_log = enc.select("key", "value", F.lit("orders-topic").alias("topic"), "partition", "offset",
                        F.lit(None).cast("timestamp").alias("timestamp"))
    again = R.decode_orders(as_log).drop("record_time", "key")
    first = O.decode_orders(spark, tables).drop("record_time", "key")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.select(*again.columns).collect()))
