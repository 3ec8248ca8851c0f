"""Building small topic logs in tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from streamfold.sources.logs import LOG_SCHEMA

BASE = dt.datetime(2024, 1, 1)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def log(spark: SparkSession, topic: str, records: list[tuple]) -> DataFrame:
    """records: (key, value, partition, offset, record time seconds)."""
    rows = [(k, v, topic, p, o, at(t)) for k, v, p, o, t in records]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def order_json(order_id: str, customer: str, seconds: float, amount: float = 100.0, product: str = "PROD00001") -> str:
    epoch = (at(seconds) - dt.datetime(1970, 1, 1)).total_seconds()
    return json.dumps({"orderId": order_id, "customerId": customer, "productId": product, "amount": amount,
                       "timestamp": round(epoch, 6)})


def customer_json(customer: str, tier: str, seconds: float) -> str:
    epoch = (at(seconds) - dt.datetime(1970, 1, 1)).total_seconds()
    return json.dumps({"customerId": customer, "tier": tier, "timestamp": round(epoch, 6)})
