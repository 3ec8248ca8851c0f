"""Bucketed prefix scans against a brute-force computation."""

import random

import pytest
from pyspark.sql import functions as F

from streamfold.operators.scans import prefix_scans


@pytest.mark.parametrize("seed", [1, 2])
def test_prefix_scans_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for k in ["hot"] * 200 + ["a"] * 20 + ["b"] * 3:
        rows.append((k, len(rows), rnd.choice([None, float(rnd.randint(-5, 9))])))
    df = spark.createDataFrame(rows, "k string, o long, v double")
    out = prefix_scans(
        df, ["k"], F.floor(F.col("o") / 7), [F.col("o")],
        [(F.col("v"), "last", "last_incl", True), (F.col("v"), "last", "last_excl", False),
         (F.col("v"), "max", "max_incl", True), (F.col("v"), "sum", "sum_excl", False), (F.col("v"), "count", "n", True)],
    ).collect()
    by_id = {r.o: r for r in out}
    for k, o, _ in rows:
        before = [v for kk, oo, v in rows if kk == k and oo < o]
        upto = before + [dict((oo, v) for _, oo, v in rows)[o]]
        vals_upto = [v for v in upto if v is not None]
        vals_before = [v for v in before if v is not None]
        r = by_id[o]
        assert r.last_incl == (vals_upto[-1] if vals_upto else None)
        assert r.last_excl == (vals_before[-1] if vals_before else None)
        assert r.max_incl == (max(vals_upto) if vals_upto else None)
        assert r.sum_excl == (sum(vals_before) if vals_before else None)
        assert r.n == len(vals_upto)


def test_bucket_width_shrinks_with_volume(spark):
    import datetime as dt

    from streamfold.operators.scans import bucket_seconds_for

    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(seconds=i * 36),) for i in range(1001)]  # 10 hours
    df = spark.createDataFrame(rows, "timestamp timestamp")
    assert bucket_seconds_for(df, target_rows=1000) == 3600
    assert bucket_seconds_for(df, target_rows=100) == 3600
    assert bucket_seconds_for(df, target_rows=10) == 360
    assert bucket_seconds_for(df, target_rows=1) == 36
    stray = df.union(spark.createDataFrame([(dt.datetime(1971, 1, 1),), (None,)], "timestamp timestamp"))
    assert bucket_seconds_for(stray, target_rows=10) == 360
    assert bucket_seconds_for(df.limit(0)) == 3600
