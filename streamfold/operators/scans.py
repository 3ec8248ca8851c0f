"""Ordered prefix scans that stay parallel when one key holds most rows.

A running value per key in arrival or time order ("the latest tier before
this order", "the stream time at this offset", "the running total after this
order") is a window over the key.  Partitioning that window by the key alone
puts a hot key into one task.  ``prefix_scan`` splits each key's sequence
into ordered buckets (an hour of record time, a block of offsets):

1. inside each (key, bucket) a window computes the running value;
2. a grouped aggregate summarises each (key, bucket);
3. a window over the summaries, one row per bucket, carries the value of all
   earlier buckets forward;
4. an equi-join on (key, bucket) combines the two.

Step 1 parallelises over buckets; step 3 sees one row per bucket, so its size
is bounded by the time span or offset range, not by the data volume.  The
bucket must be monotone in the order (a later bucket never holds an earlier
row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = ("last", "max", "sum", "count")


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    value: Column,
    agg: str,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """Add column ``out``: ``agg`` of ``value`` over the rows of the same key
    that come before this one in ``order`` (and this row when
    ``include_current``).

    ``agg`` is 'last' (the latest non-null value), 'max', 'sum' or 'count'
    (of non-null values).  Ties in ``order`` must not occur within a key.
    """
    return prefix_scans(df, keys, bucket, order, [(value, agg, out, include_current)])


def prefix_scans(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    specs: list[tuple[Column, str, str, bool]],
) -> DataFrame:
    """Several prefix scans over the same key, bucket and order in one pass;
    each spec is (value, agg, out, include_current)."""
    for _, agg, _, _ in specs:
        if agg not in _AGGS:
            raise ValueError(f"agg must be one of {_AGGS}")
    b = "_scan_bucket"
    work = df.withColumn(b, bucket)
    for i, (value, _, _, _) in enumerate(specs):
        work = work.withColumn(f"_scan_v{i}", value)
    in_cols, sum_cols, carry_cols = [], [], []
    outer = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    for i, (_, agg, _, include_current) in enumerate(specs):
        v = f"_scan_v{i}"
        inner = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
        if agg == "last":
            in_cols.append(F.last(v, ignorenulls=True).over(inner).alias(f"_scan_in{i}"))
            sum_cols.append(F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(f"_scan_s{i}"))
            carry_cols.append(F.last(f"_scan_s{i}", ignorenulls=True).over(outer).alias(f"_scan_p{i}"))
        elif agg == "max":
            in_cols.append(F.max(v).over(inner).alias(f"_scan_in{i}"))
            sum_cols.append(F.max(v).alias(f"_scan_s{i}"))
            carry_cols.append(F.max(f"_scan_s{i}").over(outer).alias(f"_scan_p{i}"))
        else:
            fn = F.sum if agg == "sum" else F.count
            in_cols.append(fn(v).over(inner).alias(f"_scan_in{i}"))
            sum_cols.append(fn(v).alias(f"_scan_s{i}"))
            carry_cols.append(F.sum(f"_scan_s{i}").over(outer).alias(f"_scan_p{i}"))
    scanned = work.select("*", *in_cols)
    # Summaries come from the windowed rows, which are already partitioned by
    # (keys, bucket): no new shuffle, and the input's shuffle is reused.
    prior = scanned.groupBy(*keys, b).agg(*sum_cols).select(*keys, b, *carry_cols)
    joined = scanned.join(prior, on=[*keys, b], how="left")
    drops = [b]
    for i, (_, agg, out, _) in enumerate(specs):
        cur, pre = F.col(f"_scan_in{i}"), F.col(f"_scan_p{i}")
        if agg == "last":
            result = F.coalesce(cur, pre)
        elif agg == "max":
            result = F.greatest(cur, pre)
        else:
            result = F.coalesce(cur, F.lit(0)) + F.coalesce(pre, F.lit(0))
            if agg == "sum":
                # A sum over no values is NULL, as in SQL.
                result = F.when(cur.isNotNull() | pre.isNotNull(), result)
        joined = joined.withColumn(out, result)
        drops += [f"_scan_v{i}", f"_scan_in{i}", f"_scan_p{i}"]
    return joined.drop(*drops)


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Bucket number of a timestamp, ``floor(epoch micros / width)``."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("bigint")


def offset_block(offset: Column, block: int) -> Column:
    return F.floor(offset / F.lit(block)).cast("bigint")


def bucket_seconds_for(log: DataFrame, time_col: str = "timestamp", target_rows: int = 2_000_000,
                       max_seconds: int = 3600, min_seconds: int = 1) -> int:
    """A time-bucket width that keeps about ``target_rows`` rows of the whole
    log in the fullest bucket, and so at most that many rows of any one key.

    Counts the rows of each ``max_seconds`` in one small job and goes by the
    fullest of them, so neither growth nor a stray timestamp far from the rest
    leaves a hot key with a large bucket.  Rows without a time do not count.
    """
    counts = log.where(F.col(time_col).isNotNull()).groupBy(time_bucket(F.col(time_col), max_seconds)).count()
    fullest = counts.agg(F.max("count")).first()[0] or 1
    return max(min_seconds, min(max_seconds, max_seconds * target_rows // fullest))
