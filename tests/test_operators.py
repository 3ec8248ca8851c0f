"""Routing operators, dynamic JSON fields, observed metrics, ordered reduce
and changelog helpers."""

import random

import pandas as pd
from pyspark.sql import functions as F

from streamfold.functions import records as R
from streamfold.functions.scalars import format_id, next_tier, routing_key
from streamfold.operators import tables as TB
from streamfold.operators import transforms as T


def test_branches_partition_the_input_and_filters_complement(spark):
    df = spark.createDataFrame([("en",), ("EN",), ("",), (None,), ("fr",)], "lang string")
    parts = T.branch(df, [("english", F.col("lang") == "en")], "other", "branch-")
    assert parts["branch-english"].count() == 1 and parts["branch-other"].count() == 4
    kept = T.filter_records(df, F.col("lang") == "en").count()
    dropped = T.filter_not(df, F.col("lang") == "en").count()
    assert kept + dropped == df.count()


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(n,) for n in range(30)], "n long")
    keys = [r.k for r in df.select(routing_key(F.col("n")).alias("k")).collect()]
    assert (keys.count("10x"), keys.count("even"), keys.count("odd")) == (3, 12, 15)
    ids = spark.createDataFrame([(7,), (1234567,)], "n long").select(format_id(F.col("n")).alias("i")).collect()
    assert [r.i for r in ids] == ["ORD000007", "ORD1234567"]
    tiers = spark.createDataFrame([("BRONZE",), ("SILVER",), ("GOLD",), ("gold",), (" SILVER ",), (None,)], "t string")
    assert [r.n for r in tiers.select(next_tier(F.col("t")).alias("n")).collect()] == [
        "SILVER", "GOLD", "BRONZE", "BRONZE", "BRONZE", "BRONZE"]


def test_dynamic_fields(spark):
    df = spark.createDataFrame([('{"a":1,"b":"x"}',)], "value string")
    row = df.select(R.json_get(F.col("value"), "a", "int").alias("a"),
                    R.json_put(F.col("value"), "b", F.lit("y")).alias("p")).first()
    assert row.a == 1
    assert spark.range(1).select(R.json_get(F.lit(row.p), "b").alias("b")).first().b == "y"


def test_observed_row_count(spark):
    df, obs = T.observe_records(spark.range(17), "seen")
    df.count()
    assert obs.get == {"rows": 17}


def test_reduce_by_key_matches_sequential_fold(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("xy"), i, float(rnd.randint(0, 50))) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, o long, v double")

    def keep_larger(acc, row):
        return row if row["v"] > acc["v"] else acc

    got = {r.k: r.v for r in TB.reduce_by_key(df, "k", ["o"], F.floor(F.col("o") / 9), keep_larger, "v double").collect()}
    for k in "xy":
        assert got[k] == max(v for kk, _, v in rows if kk == k)


def test_table_changelog(spark):
    df = spark.createDataFrame([("a", 0, "B"), ("a", 3, "S"), ("b", 1, "G"), ("a", 7, "S")], "k string, o long, t string")
    out = TB.table_changelog(df, "k", ["o"], "t", F.floor(F.col("o") / 2), "old", "new").orderBy("o").collect()
    assert [(r.k, r.old, r.new) for r in out] == [("a", None, "B"), ("b", None, "G"), ("a", "B", "S"), ("a", "S", "S")]


def test_apply_udtf_emits_zero_or_more_rows(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "text string")

    def words(pdf: pd.DataFrame) -> pd.DataFrame:
        out = [(t, w) for t in pdf["text"] for w in t.split(" ") if w]
        return pd.DataFrame(out, columns=["text", "word"])

    got = sorted(tuple(r) for r in T.apply_udtf(df, words, "text string, word string").collect())
    assert got == [("a b", "a"), ("a b", "b"), ("c", "c")]


def test_print_records_on_a_stream_starts_a_console_query(spark, tmp_path):
    from streamfold.sources.logs import read_log

    spark.createDataFrame([("k", "v", "t", 0, 0, None)],
                          "key string, value string, topic string, partition int, offset long, timestamp timestamp"
                          ).write.parquet(str(tmp_path / "log"))
    q = T.print_records(read_log(spark, str(tmp_path / "log"), streaming=True), "debug")
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
