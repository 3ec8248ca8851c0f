"""Product catalog jobs: the current version per product (a lookup table to
replicate to every worker) and publishing catalog rows as keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.plans.orders import current_catalog
from streamfold.session import apply_conf, new_run_dir
from streamfold.sources.logs import PRODUCT_CATALOG, load_table
from streamfold.sources.topics import publish

CATALOG_COLUMNS = ["product_id", "name", "category", "unit_price", "updated_at"]


def product_catalog_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_conf(spark)
    return current_catalog(load_table(spark, tables_dir, PRODUCT_CATALOG)).select(*CATALOG_COLUMNS)


def catalog_value_columns() -> list[F.Column]:
    # updated_at as ISO-8601 UTC text with microseconds.
    iso = F.date_format(F.col("updated_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return [F.col("product_id"), F.col("name"), F.col("category"), F.col("unit_price"), iso.alias("updated_at")]


def publish_product_catalog(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every catalog row (all versions) as a keyed JSON record, nulls written
    as null; returns the records as read back from the topic folder."""
    apply_conf(spark)
    folder = folder or new_run_dir(spark, "catalog-topic")
    cat = load_table(spark, tables_dir, PRODUCT_CATALOG)
    return publish(cat, F.col("product_id"), catalog_value_columns(), folder)


# The current catalog in SQL, an independent check (DuckDB, tables as views).
CATALOG_CURRENT_SQL = """
SELECT product_id, name, category, unit_price, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn FROM product_catalog)
WHERE rn = 1"""
