"""Scalar helpers over Columns: tiers, ids, routing keys, defaults, match kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TIER = "Unknown"


def next_tier(tier: Column) -> Column:
    """BRONZE to SILVER, SILVER to GOLD, anything else (nulls too) to BRONZE."""
    return (
        F.when(tier == F.lit("BRONZE"), F.lit("SILVER"))
        .when(tier == F.lit("SILVER"), F.lit("GOLD"))
        .otherwise(F.lit("BRONZE"))
    )


def format_id(n: Column, prefix: str = "ORD", width: int = 6) -> Column:
    """Prefix plus a zero-padded number that never truncates wider numbers."""
    return F.format_string(f"{prefix}%0{width}d", n.cast("bigint"))


def id_number(id_col: Column, prefix: str = "ORD") -> Column:
    """The integer written after the prefix of an id (NULL when there is none)."""
    digits = F.regexp_extract(id_col, "^" + prefix + "([0-9]+)$", 1)
    return F.when(digits != "", digits.cast("decimal(38,0)"))


def routing_key(n: Column) -> Column:
    """'10x' for multiples of ten (tested first), else 'even' or 'odd'."""
    return (
        F.when(F.pmod(n, F.lit(10)) == 0, F.lit("10x"))
        .when(F.pmod(n, F.lit(2)) == 0, F.lit("even"))
        .otherwise(F.lit("odd"))
    )


def with_default(col: Column, default) -> Column:
    """Null fallback, e.g. tier 'Unknown' for a miss."""
    return F.coalesce(col, default if isinstance(default, Column) else F.lit(default))


def match_kind(left_present: Column, right_present: Column) -> Column:
    """'BOTH', 'ORDER_ONLY' or 'CUSTOMER_ONLY' for a row of an outer join."""
    return (
        F.when(left_present & right_present, F.lit("BOTH"))
        .when(left_present, F.lit("ORDER_ONLY"))
        .otherwise(F.lit("CUSTOMER_ONLY"))
    )


def epoch_millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def timestamp_to_epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
