"""Keyed tables folded from streams, and streams derived from tables.

Folds use grouped aggregates with partial aggregation, so a key that holds a
third of all rows is reduced on every worker before one small row per worker
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: list[str], columns: list[str] | None = None) -> DataFrame:
    """Stream to table: per key, the row with the greatest ``order`` (last arrival wins)."""
    cols = columns or [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in cols])
    latest = F.max_by(row, F.struct(*[F.col(c) for c in order])).alias("_row")
    return df.groupBy(key).agg(latest).select(key, *[F.col("_row")[c].alias(c) for c in cols])


def fold_keep_max(df: DataFrame, key: str, value: str, order: list[str], columns: list[str]) -> DataFrame:
    """Fold in ``order`` keeping the current row unless the next row's
    ``value`` is strictly larger: the row with the largest value, the earliest
    on ties.  Also counts the folded rows as ``rows``."""
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(-F.col(value), *[F.col(c) for c in order])
    agg = df.groupBy(key).agg(F.min_by(row, rank).alias("_row"), F.count(F.lit(1)).alias("rows"))
    return agg.select(key, *[F.col("_row")[c].alias(c) for c in columns], "rows")


def count_by_key(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def aggregate_by_key(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs)


def compact_log(log: DataFrame) -> DataFrame:
    """Per (partition, key) keep only the record with the highest offset,
    unchanged; null keys are dropped.  Compacting twice changes nothing."""
    keep = ["key", "value", "timestamp", "offset"]
    latest = F.max_by(F.struct(*[F.col(c) for c in keep]), F.col("offset")).alias("_r")
    grouped = log.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(latest)
    return grouped.select(
        "topic", "partition", "key", F.col("_r.offset").alias("offset"), F.col("_r.value").alias("value"),
        F.col("_r.timestamp").alias("timestamp"),
    )


def upsert_latest(target: DataFrame, incoming: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Merge incoming rows into a keyed table: new keys are inserted and a row
    is replaced only by one with a greater ``order``.  Idempotent."""
    both = target.unionByName(incoming.select(*target.columns))
    return latest_by_key(both, key, order, [c for c in target.columns if c != key]).select(*target.columns)


def table_changelog(df: DataFrame, key: str, order: list[str], value: str, bucket: Column,
                    old: str = "old_value", new: str = "new_value") -> DataFrame:
    """Table to stream: one row per update of a key, with the value before
    (null for the first) and after.  ``bucket`` must be monotone in ``order``
    (e.g. an offset block); it spreads a hot key's history over tasks."""
    from streamfold.operators.scans import prefix_scan

    scanned = prefix_scan(df, [key], bucket, [F.col(c) for c in order], F.col(value), "last", old, include_current=False)
    return scanned.withColumnRenamed(value, new)


def reduce_by_key(df: DataFrame, key: str, order: list[str], bucket: Column, reducer, schema: str) -> DataFrame:
    """Fold each key's rows in ``order`` with a Python ``reducer(acc, row) ->
    acc`` (rows and accumulators are dicts of the value columns in
    ``schema``); the first row seeds the fold.

    The reducer must be associative (as folds over a changelog are): each
    (key, bucket) chunk is folded on its own, sorted by ``order``, and the
    chunk results, one per bucket, are folded again in bucket order.  No
    task holds more than one chunk of a key.
    """
    import pandas as pd
    from pyspark.sql.types import StructType

    value_cols = [f.name for f in StructType.fromDDL(schema).fields]
    out_schema = f"{key} string, _b long, " + schema

    def fold(pdf: pd.DataFrame, sort_cols: list[str]) -> pd.DataFrame:
        pdf = pdf.sort_values(sort_cols, kind="stable")
        acc = None
        for row in pdf[value_cols].to_dict("records"):
            acc = row if acc is None else reducer(acc, row)
        return pd.DataFrame([{key: pdf[key].iloc[0], "_b": int(pdf["_b"].iloc[0]), **acc}])

    chunks = df.select(F.col(key), bucket.alias("_b"), *[F.col(c) for c in order if c not in value_cols], *value_cols)
    partial = chunks.groupBy(key, "_b").applyInPandas(lambda p: fold(p, order), out_schema)
    final = partial.groupBy(key).applyInPandas(lambda p: fold(p, ["_b"]), out_schema)
    return final.drop("_b")
