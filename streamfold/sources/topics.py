"""Keyed JSON topic folders: the sink side of a job.

A topic folder holds Parquet files with ``key`` and ``value`` (JSON text),
plus ``partition`` when the producer assigns one.  Writing is a plain batch
``df.write``: the job reports success only after every file is committed, so
every record is acknowledged before success.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamfold.functions.records import encode_json

TOPIC_SCHEMA = "key string, value string"


def to_records(df: DataFrame, key: Column, value_cols: list[Column], keep: list[str] | None = None) -> DataFrame:
    """Typed rows to keyed JSON records; nulls are written as JSON null.  ``keep`` columns go beside them."""
    return df.select(key.cast("string").alias("key"), encode_json(*value_cols).alias("value"), *(keep or []))


def write_topic(records: DataFrame, path: str, partition_by: str | None = None, mode: str = "errorifexists") -> None:
    writer = records.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def decode_topic(records: DataFrame, value_schema: StructType | str, keep: list[str] | None = None) -> DataFrame:
    """Keyed JSON records back to typed columns (key first, then ``keep``)."""
    parsed = F.from_json("value", value_schema, {"mode": "FAILFAST"})
    return records.select("key", *(keep or []), parsed.alias("_v")).select("key", *(keep or []), "_v.*")


def publish(df: DataFrame, key: Column, value_cols: list[Column], path: str) -> DataFrame:
    """Encode, write and return the written records as read back."""
    write_topic(to_records(df, key, value_cols), path)
    return read_topic(df.sparkSession, path)
