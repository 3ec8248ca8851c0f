"""Topic logs: one row per record with the envelope of a message-log source.

A topic log is a folder of Parquet files with the columns of ``LOG_SCHEMA``.
(topic, partition, offset) identifies a record; arrival order exists only
within a partition, by offset.  The same functions read a log as a batch
DataFrame or as a stream, always with the fixed schema (no inference).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOG_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]

# Names of the topic logs and the lookup table inside a tables folder.
ORDER_LOG = "order_log"
CUSTOMER_LOG = "customer_log"
POST_LOG = "post_log"
PRODUCT_CATALOG = "product_catalog"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic log from the start with the fixed envelope schema."""
    if streaming:
        reader = spark.readStream.schema(LOG_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A log landed as one file with one row group is read by one task; the
    payload decoding that follows is the expensive part, so the rows are
    dealt round-robin to every core first.  Scans of many files already have
    enough splits and are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def load_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spread_scan(read_log(spark, table_path(tables_dir, name)))


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_records(df: DataFrame, record_id: list[str] | None = None) -> DataFrame:
    """Keep one row per record id: a landed batch copied twice counts once.

    Copies are identical rows, so any survivor is right.  The shuffle is on
    (partition, offset), which spreads evenly whatever the key skew; the partial
    aggregate removes copies within a file before anything moves.
    """
    return df.dropDuplicates(record_id or RECORD_ID)


def replay_topics(spark: SparkSession, paths: list[str], streaming: bool = False) -> DataFrame:
    """Union several topic logs under one envelope; copies at one offset count once."""
    frames = [read_log(spark, p, streaming) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if streaming:
        return distinct_stream_records(out)
    return distinct_records(out)


def distinct_stream_records(stream: DataFrame) -> DataFrame:
    """Keep the first arrival of each record id on a stream.

    The state holds every id, as a copy may land at any time later.
    """
    return stream.dropDuplicates(RECORD_ID)


def read_kafka(spark: SparkSession, servers: str, topics: str, streaming: bool = True,
               starting_offsets: str = "earliest") -> DataFrame:
    """Read topics from a Kafka cluster into the log envelope (key and value
    as strings).  Needs Spark's Kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )
