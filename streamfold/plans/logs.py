"""Log maintenance and audits over the raw topic logs: replay, compaction,
partition migration, duplicate and offset-gap reports, stream time and
lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.eventtime import is_late, lateness_status, stream_time
from streamfold.operators.scans import offset_block, prefix_scan
from streamfold.operators.tables import compact_log
from streamfold.plans import inputs
from streamfold.session import new_run_dir
from streamfold.sources.logs import (
    CUSTOMER_LOG,
    LOG_COLUMNS,
    ORDER_LOG,
    POST_LOG,
    RECORD_ID,
    distinct_records,
    replay_topics as replay,
    table_path,
)

JOIN_WINDOW_SECONDS = 10
LATE_GRACE_LONG_SECONDS = 3600
MIGRATE_PARTITIONS = 16
# Rows per numbering block when offsets are renumbered.
NUMBER_BLOCK = 100_000


def _all_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs.order_log(spark, tables_dir)  # pins session settings
    return replay(spark, [table_path(tables_dir, n) for n in (ORDER_LOG, CUSTOMER_LOG, POST_LOG)])


def replay_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three logs from the start, one row per record id, unchanged."""
    return _all_logs(spark, tables_dir).select(*LOG_COLUMNS)


def write_compacted(log: DataFrame, folder: str) -> DataFrame:
    """Write the compacted log to a new folder and return it as read back."""
    compact_log(log).write.parquet(folder)
    return log.sparkSession.read.parquet(folder).select("partition", "key", "offset", "value", "timestamp")


def compact_order_log(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    log = distinct_records(inputs.order_log(spark, tables_dir))
    return write_compacted(log, folder or new_run_dir(spark, "order-log-compacted"))


def order_stream_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = distinct_records(inputs.order_log(spark, tables_dir).select(*RECORD_ID, "timestamp"))
    st = stream_time(log, ["topic", "partition"])
    return st.select("partition", "offset", F.col("timestamp").alias("record_time"), "stream_time")


def late_order_records(spark: SparkSession, tables_dir: str, size_seconds: float = JOIN_WINDOW_SECONDS,
                       grace_seconds: float = 0) -> DataFrame:
    st = order_stream_time(spark, tables_dir)
    return st.withColumn("status", lateness_status(F.col("record_time"), F.col("stream_time"), size_seconds, grace_seconds))


def late_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, records behind stream time, and records late under
    grace 0 and grace 1 hour for a 10 s window."""
    logs = _all_logs(spark, tables_dir).select(*RECORD_ID, "timestamp")
    st = stream_time(logs, ["topic", "partition"])
    t, s = F.col("timestamp"), F.col("stream_time")
    return st.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(t < s).alias("behind"),
        F.count_if(is_late(t, s, JOIN_WINDOW_SECONDS, 0)).alias("late_grace_0"),
        F.count_if(is_late(t, s, JOIN_WINDOW_SECONDS, LATE_GRACE_LONG_SECONDS)).alias("late_grace_1h"),
    )


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of records with equal topic, partition, key, value and record
    time (null matching null) at two or more offsets."""
    logs = _all_logs(spark, tables_dir)
    # Grouping treats nulls as equal, as the report requires.
    g = logs.groupBy("topic", "partition", "key", "timestamp", "value").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"), F.max("offset").alias("last_offset")
    )
    return g.where(F.col("copies") >= 2).select("topic", "partition", "first_offset", "copies", "last_offset")


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, gaps and rows landed twice."""
    paths = [table_path(tables_dir, n) for n in (ORDER_LOG, CUSTOMER_LOG, POST_LOG)]
    inputs.order_log(spark, tables_dir)
    frames = [spark.read.parquet(p).select(*RECORD_ID) for p in paths]
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    # Rows per offset first: the distinct offsets are the groups of this step.
    per_offset = rows.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("n"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("distinct_offsets"), F.sum("n").alias("rows"),
    )
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "distinct_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"),
    )


def migrate_records(log: DataFrame, partitions: int, block: int = NUMBER_BLOCK) -> DataFrame:
    """Assign each record a new partition (by key hash; null keys by record
    id) and a gap-free new offset in (old partition, old offset) order.

    Numbering is a prefix count over blocks of the old offsets, so no single
    task numbers a whole new partition.
    """
    by_key = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions))
    by_id = F.pmod(F.xxhash64(F.col("partition"), F.col("offset")), F.lit(partitions))
    tagged = log.withColumn("new_partition", F.when(F.col("key").isNotNull(), by_key).otherwise(by_id).cast("int"))
    numbered = prefix_scan(
        tagged,
        ["new_partition"],
        F.col("partition").cast("bigint") * F.lit(1 << 40) + offset_block(F.col("offset"), block),
        [F.col("partition"), F.col("offset")],
        F.lit(1),
        "count",
        "_n",
    )
    return numbered.select(
        "key", "value", "timestamp", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
        "new_partition", (F.col("_n") - 1).cast("bigint").alias("new_offset"),
    )


def migrate_topic_partitions(spark: SparkSession, tables_dir: str, partitions: int = MIGRATE_PARTITIONS,
                             folder: str | None = None) -> DataFrame:
    """Copy the order log into a new topic folder with ``partitions``
    partitions; returns the new topic as read back."""
    folder = folder or new_run_dir(spark, "order-log-migrated")
    log = distinct_records(inputs.order_log(spark, tables_dir))
    write_migrated(migrate_records(log, partitions), folder)
    back = spark.read.parquet(folder)
    return back.select("key", "value", "timestamp", "old_partition", "old_offset",
                       F.col("new_partition").cast("int").alias("new_partition"), "new_offset")


def write_migrated(migrated: DataFrame, path: str) -> None:
    """Write the new topic, one folder per new partition, in new-offset order."""
    migrated.repartitionByRange("new_partition", "new_offset").sortWithinPartitions("new_partition", "new_offset").write.partitionBy("new_partition").parquet(path)


# ---- the same results in SQL ------------------------------------------------
# DuckDB statements used as independent checks (tables registered as views).

_LOGS_SQL = """WITH logs AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM order_log UNION ALL SELECT * FROM customer_log UNION ALL SELECT * FROM post_log))"""

_STREAM_TIME_SQL = """,
timed AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
    FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM logs))"""

REPLAYED_TOPICS_SQL = _LOGS_SQL + """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM logs"""

COMPACT_ORDER_LOG_SQL = """
SELECT "partition", key, "offset", value, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
    FROM (SELECT DISTINCT * FROM order_log) WHERE key IS NOT NULL)
WHERE rn = 1"""

ORDER_STREAM_TIME_SQL = "WITH logs AS (SELECT * FROM order_log)" + _STREAM_TIME_SQL + """
SELECT "partition", "offset", "timestamp" AS record_time, stream_time FROM timed"""

LATE_ORDER_RECORDS_SQL = "WITH logs AS (SELECT * FROM order_log)" + _STREAM_TIME_SQL + """
SELECT "partition", "offset", "timestamp" AS record_time, stream_time,
       CASE WHEN epoch_us(stream_time) > epoch_us("timestamp") + 10000000 THEN 'late'
            WHEN stream_time = "timestamp" THEN 'in_order' ELSE 'out_of_order' END AS status
FROM timed"""

LATE_DATA_REPORT_SQL = _LOGS_SQL + _STREAM_TIME_SQL + """
SELECT topic, count(*) AS records, count(*) FILTER (WHERE "timestamp" < stream_time) AS behind,
       count(*) FILTER (WHERE epoch_us(stream_time) > epoch_us("timestamp") + 10000000) AS late_grace_0,
       count(*) FILTER (WHERE epoch_us(stream_time) > epoch_us("timestamp") + 3610000000) AS late_grace_1h
FROM timed GROUP BY topic"""

DUPLICATE_RECORDS_SQL = _LOGS_SQL + """
SELECT topic, "partition", min("offset") AS first_offset, count(*) AS copies, max("offset") AS last_offset
FROM logs GROUP BY topic, "partition", key, value, "timestamp" HAVING count(*) >= 2"""

OFFSET_GAP_AUDIT_SQL = """
WITH rows AS (SELECT topic, "partition", "offset" FROM order_log UNION ALL SELECT topic, "partition", "offset" FROM customer_log
              UNION ALL SELECT topic, "partition", "offset" FROM post_log)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated_rows
FROM rows GROUP BY topic, "partition" """
