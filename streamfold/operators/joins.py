"""Joins of keyed streams: time-window joins, as-of (stream-table) joins and
lookups in a replicated table.

Window joins bucket time by the window width and join on (key, bucket) with
one side expanded to the three neighbouring buckets, so a hot key is split
into many small joins instead of one quadratic one.  Each matching pair meets
in exactly one bucket, so nothing is counted twice.

The as-of join tags both inputs, unions them and runs a bucketed prefix scan
(``streamfold.operators.scans``): each left row takes the last right row of
its key at or before it.  There is one shuffle of the union and no pairwise
blow-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.operators.scans import prefix_scan, time_bucket


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def window_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    window_seconds: float,
    how: str = "inner",
) -> DataFrame:
    """Pairs with equal keys whose times differ by at most the window, both
    ends included, in either direction.

    ``how`` is 'inner', 'left' (plus each unmatched left row once, right
    columns null) or 'full' (plus unmatched right rows once, left columns
    null).  Column names of the two sides must not overlap.  Null keys never
    match.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError("how must be inner, left or full")
    w_us = int(round(window_seconds * 1_000_000))
    width = max(w_us, 1)
    lb = F.floor(_micros(left_time) / F.lit(width)).cast("bigint")
    rb = F.floor(_micros(right_time) / F.lit(width)).cast("bigint")
    left_b = left.withColumn("_wj_lb", lb)
    right_x = right.withColumn("_wj_rb", F.explode(F.array(rb - 1, rb, rb + 1)))
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_wj_lb") == F.col("_wj_rb"))
        & (F.abs(_micros(left_time) - _micros(right_time)) <= F.lit(w_us))
    )
    joined = left_b.join(right_x, cond, "inner" if how == "inner" else "left").drop("_wj_lb", "_wj_rb")
    if how != "full":
        return joined
    # Unmatched right rows: anti-join against the left side expanded instead,
    # so each right row is tested once and emitted at most once.
    left_x = left.withColumn("_wj_lb", F.explode(F.array(lb - 1, lb, lb + 1)))
    right_b = right.withColumn("_wj_rb", rb)
    lonely = right_b.join(left_x, cond, "left_anti").drop("_wj_rb")
    for f in left.schema.fields:
        lonely = lonely.withColumn(f.name, F.lit(None).cast(f.dataType))
    return joined.unionByName(lonely.select(*joined.columns))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    right_order: list[str],
    right_as: str,
    how: str = "left",
    bucket_seconds: int | None = 3600,
) -> DataFrame:
    """Give each left row the right row with the same key whose time is at or
    before the left row's time; among several, the greatest (time,
    ``right_order``...).  A right row at the same instant counts.

    The matched right row is carried as one struct column ``right_as`` (so a
    null field never picks up an older row's value); it is null on a miss and
    ``how='inner'`` drops such rows.  ``bucket_seconds`` bounds the work of a
    hot key per task; with None one task orders all rows of a key, which saves a
    join where no key has many.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be inner or left")
    right_struct = F.struct(*[F.col(c) for c in right.columns])
    lcols = left.columns
    l = left.select(
        F.col(left_key).alias("_aj_k"),
        F.col(left_time).alias("_aj_t"),
        F.lit(1).alias("_aj_side"),
        *[F.lit(None).cast("long").alias(f"_aj_o{i}") for i in range(len(right_order))],
        F.struct(*[F.col(c) for c in lcols]).alias("_aj_row"),
        F.lit(None).cast(right.select(right_struct.alias("s")).schema["s"].dataType).alias("_aj_m"),
    )
    r = right.select(
        F.col(right_key).alias("_aj_k"),
        F.col(right_time).alias("_aj_t"),
        F.lit(0).alias("_aj_side"),
        *[F.col(c).cast("long").alias(f"_aj_o{i}") for i, c in enumerate(right_order)],
        F.lit(None).cast(left.select(F.struct(*[F.col(c) for c in lcols]).alias("s")).schema["s"].dataType).alias("_aj_row"),
        right_struct.alias("_aj_m"),
    ).where(F.col("_aj_k").isNotNull() & F.col("_aj_t").isNotNull())
    both = l.unionByName(r)
    order = [F.col("_aj_t"), F.col("_aj_side")] + [F.col(f"_aj_o{i}") for i in range(len(right_order))]
    if bucket_seconds is None:
        so_far = Window.partitionBy("_aj_k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        scanned = both.withColumn("_aj_match", F.last("_aj_m", ignorenulls=True).over(so_far))
    else:
        scanned = prefix_scan(
            both,
            keys=["_aj_k"],
            bucket=time_bucket(F.col("_aj_t"), bucket_seconds),
            order=order,
            value=F.col("_aj_m"),
            agg="last",
            out="_aj_match",
        )
    out = scanned.where(F.col("_aj_side") == 1).select(
        *[F.col("_aj_row")[c].alias(c) for c in lcols], F.col("_aj_match").alias(right_as)
    )
    if how == "inner":
        out = out.where(F.col(right_as).isNotNull())
    return out


def lookup_join(stream: DataFrame, table: DataFrame, on: Column | list[str], how: str = "left") -> DataFrame:
    """Join each row to a lookup table (stream-to-static works too).

    The table is copied to every executor only if the planner finds its size in
    bytes, estimated or measured at run time, to be below
    ``spark.sql.autoBroadcastJoinThreshold``; a larger one is shuffled.
    """
    return stream.join(table, on, how)
