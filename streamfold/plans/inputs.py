"""Decoded, de-duplicated inputs shared by the jobs.

Each function reads one topic log from a tables folder and keeps the records
that satisfy the record contract.  Only the order log may hold a landed batch
copied twice (rows equal in topic, partition and offset), which counts once.
Copies are identical rows, so a
hash ``distinct`` over the decoded columns removes them: the shuffle runs
after projection to the decoded columns, partial aggregation drops copies
within a task first, and rows spread evenly whatever the key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamfold.functions import records as R
from streamfold.session import apply_conf
from streamfold.sources.logs import CUSTOMER_LOG, ORDER_LOG, POST_LOG, load_log, read_log, table_path

def order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_conf(spark)
    return load_log(spark, tables_dir, ORDER_LOG)


def customer_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_conf(spark)
    return load_log(spark, tables_dir, CUSTOMER_LOG)


def post_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_conf(spark)
    return load_log(spark, tables_dir, POST_LOG)


def raw_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A log as stored, for counts and time ranges (no spreading shuffle)."""
    apply_conf(spark)
    return read_log(spark, table_path(tables_dir, name))


def orders(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Valid orders: partition, offset, record_time, key, order_id,
    customer_id, product_id, amount, timestamp (+ ``keep`` raw columns)."""
    return R.decode_orders(order_log(spark, tables_dir), keep).distinct()


def updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid customer tier updates: partition, offset, record_time, key,
    customer_id, tier, timestamp."""
    return R.decode_customers(customer_log(spark, tables_dir))


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts: partition, offset, record_time, key, created_at,
    created_time, id, lang, retweet, text."""
    return R.decode_posts(post_log(spark, tables_dir))


# ---- the same inputs in SQL -------------------------------------------------
# DuckDB statements of the record contracts above, over the log tables
# registered as views under their names.  Used as independent checks of the
# DataFrame code; each is a list of CTEs to prefix with WITH.

_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_INTEGER = "('BIGINT', 'UBIGINT')"


def _ts_micros_sql(field: str) -> str:
    # Decimal epoch seconds taken from the payload text itself, so no digit is
    # lost to a double, floored to whole microseconds.
    num = f"""regexp_extract(value, '"{field}"\\s*:\\s*(-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?)', 1)"""
    return f"make_timestamp(CAST(floor(CAST({num} AS DECIMAL(38,9)) * 1000000) AS BIGINT))"


def _missing(field: str) -> str:
    return f"coalesce(json_type(j, '$.{field}'), 'NULL') = 'NULL'"


def _wrong(field: str, kinds: str) -> str:
    return f"(coalesce(json_type(j, '$.{field}'), 'NULL') <> 'NULL' AND json_type(j, '$.{field}') NOT IN {kinds})"


def _reason_sql(fields: list[tuple[str, str, bool]], strict: bool) -> str:
    missing = " OR ".join(_missing(f) for f, _, req in fields if req)
    wrong = " OR ".join(_wrong(f, k) for f, k, _ in fields)
    names = ", ".join(f"'{f}'" for f, _, _ in fields)
    out = f"""CASE WHEN value IS NULL THEN 'null_value'
        WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_json'
        WHEN {missing} THEN 'missing_field'
        WHEN {wrong} THEN 'wrong_type'"""
    if strict:
        out += f"""
        WHEN len(list_filter(json_keys(j), lambda k: k NOT IN ({names}))) > 0 THEN 'unknown_field'"""
    return out + " END"


ORDER_FIELDS_SQL = [("orderId", "('VARCHAR')", True), ("customerId", "('VARCHAR')", True), ("productId", "('VARCHAR')", True),
                    ("amount", _NUMBER, True), ("timestamp", _NUMBER, True)]
CUSTOMER_FIELDS_SQL = [("customerId", "('VARCHAR')", True), ("tier", "('VARCHAR')", True), ("timestamp", _NUMBER, True)]
POST_FIELDS_SQL = [("Id", _INTEGER, True), ("Text", "('VARCHAR')", True), ("Lang", "('VARCHAR')", True),
                   ("Retweet", "('BOOLEAN')", False), ("CreatedAt", _INTEGER, False)]

ORDER_CHECKS_SQL = f"""order_records AS (
    SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM order_log),
order_checked AS (
    SELECT *, {_reason_sql(ORDER_FIELDS_SQL, True)} AS reason
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM order_records))"""

VALID_ORDERS_SQL = ORDER_CHECKS_SQL + f""",
orders AS (
    SELECT "partition", "offset", "timestamp" AS record_time, key,
           json_extract_string(j, '$.orderId') AS order_id,
           json_extract_string(j, '$.customerId') AS customer_id,
           json_extract_string(j, '$.productId') AS product_id,
           CAST(json_extract(j, '$.amount') AS DOUBLE) AS amount,
           {_ts_micros_sql('timestamp')} AS "timestamp", value
    FROM order_checked WHERE reason IS NULL)"""

CUSTOMER_CHECKS_SQL = f"""customer_records AS (
    SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM customer_log),
customer_checked AS (
    SELECT *, {_reason_sql(CUSTOMER_FIELDS_SQL, True)} AS reason
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM customer_records))"""

VALID_UPDATES_SQL = CUSTOMER_CHECKS_SQL + f""",
updates AS (
    SELECT "partition", "offset", "timestamp" AS record_time, key,
           json_extract_string(j, '$.customerId') AS customer_id,
           json_extract_string(j, '$.tier') AS tier,
           {_ts_micros_sql('timestamp')} AS "timestamp"
    FROM customer_checked WHERE reason IS NULL)"""

POST_CHECKS_SQL = f"""post_records AS (
    SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM post_log),
post_checked AS (
    SELECT *, {_reason_sql(POST_FIELDS_SQL, False)} AS reason
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM post_records))"""

VALID_POSTS_SQL = POST_CHECKS_SQL + """,
posts AS (
    SELECT "partition", "offset", "timestamp" AS record_time, key,
           coalesce(CAST(json_extract(j, '$.CreatedAt') AS BIGINT), 0) AS created_at,
           make_timestamp(coalesce(CAST(json_extract(j, '$.CreatedAt') AS BIGINT), 0) * 1000) AS created_time,
           CAST(json_extract(j, '$.Id') AS BIGINT) AS id,
           json_extract_string(j, '$.Lang') AS lang,
           coalesce(CAST(json_extract(j, '$.Retweet') AS BOOLEAN), false) AS retweet,
           json_extract_string(j, '$.Text') AS text
    FROM post_checked WHERE reason IS NULL)"""
