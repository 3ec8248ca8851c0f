"""Orders that validation had set aside, repaired where the record itself tells how."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions import records as R
from streamfold.plans import inputs
from streamfold.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
REPAIRED = ["order_id", "customer_id", "product_id", "amount", "timestamp"]


def repaired_value(value: Column, record_time: Column) -> Column:
    """An order's JSON object after all repairs; null if it is no object.

    In turn: an absent field takes over the one other field that is spelled like
    it but for the case of ASCII letters; a timestamp still absent becomes the
    record time; amounts and timestamps written as strings become numbers; fields
    that an order does not have go.  Any other value stays as it is.
    """
    fields = F.try_variant_get(F.try_parse_json(value), "$", "map<string,variant>")

    def repaired(m: Column) -> Column:
        def one(f: R.Field) -> Column:
            alike = F.filter(F.map_keys(m), lambda k: F.translate(k, UPPER, LOWER) == f.name.translate(str.maketrans(UPPER, LOWER)))
            name = F.when(F.array_contains(F.map_keys(m), f.name), F.lit(f.name)).when(F.size(alike) == 1, alike[0])
            text = F.to_json(F.map_filter(m, lambda k, _: k == name))
            found = F.try_variant_get(F.try_parse_json(text), F.concat(F.lit('$["'), name, F.lit('"]')), "variant")
            if f.kind == "number":
                as_text = F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))
                found = F.when(as_text.rlike(JSON_NUMBER), F.try_parse_json(as_text)).otherwise(found)
            if f.name == "timestamp":
                found = F.when(name.isNull(), F.try_parse_json(R.timestamp_to_epoch_seconds(record_time).cast("string"))).otherwise(found)
            return found.alias(f.name)

        return F.to_json(F.struct(*(one(f) for f in R.ORDER.fields)))

    return F.transform(F.array(fields), lambda m: F.when(m.isNotNull(), repaired(m)))[0]


def repair_orders(log: DataFrame, orders_table: str, quarantine: str) -> DataFrame:
    """Repair the invalid records of an order log; (partition, offset, repaired, ...) for each of them.

    Repaired orders are added to ``orders_table``, which holds the valid ones, unless
    it has them already; so the job can be repeated.  The others go, with the
    reason that is left, to the new folder ``quarantine``.
    """
    spark, rid = log.sparkSession, ["partition", "offset"]
    invalid = log.dropDuplicates(["topic", *rid]).join(R.rejects(log, R.ORDER).select("topic", *rid).distinct(), ["topic", *rid], "left_semi")
    tried = invalid.withColumn("value", F.coalesce(repaired_value(F.col("value"), F.col("timestamp")), "value"))
    R.rejects(tried, R.ORDER).write.parquet(quarantine)
    good = R.decode_orders(tried)
    table = spark.read.parquet(orders_table)
    good.join(table.select(*rid), rid, "left_anti").select(*table.columns).write.mode("append").parquet(orders_table)
    found = good.select(*rid, F.lit(True).alias("repaired"), *REPAIRED)
    rest = spark.read.parquet(quarantine).select(*rid, F.lit(False).alias("repaired"))
    return found.unionByName(rest, allowMissingColumns=True)


def repair_quarantined_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order record that validation sets aside, and the order that it becomes if it can be repaired."""
    folder = new_run_dir(spark, "order-repair")
    inputs.orders(spark, tables_dir).write.parquet(f"{folder}/orders")
    return repair_orders(inputs.order_log(spark, tables_dir), f"{folder}/orders", f"{folder}/quarantine")
