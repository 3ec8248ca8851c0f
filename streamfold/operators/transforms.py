"""Stateless record operators: filter, project, map, rekey, flatten, branch,
route and merge.  All of them work on batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_records(df: DataFrame, pred: Column) -> DataFrame:
    """Keep records where ``pred`` is true (null counts as false)."""
    return df.where(F.coalesce(pred, F.lit(False)))


def filter_not(df: DataFrame, pred: Column) -> DataFrame:
    """Drop records where ``pred`` is true: the exact complement of filter_records."""
    return df.where(~F.coalesce(pred, F.lit(False)))


def project(df: DataFrame, *cols) -> DataFrame:
    return df.select(*cols)


def edit_fields(df: DataFrame, add: Mapping[str, Column] | None = None, drop: list[str] | None = None) -> DataFrame:
    out = df.withColumns(dict(add or {}))
    return out.drop(*(drop or []))


def map_values(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """One-to-one value change; the key column is left as it is."""
    return df.withColumns(dict(exprs))


def map_records(df: DataFrame, key: Column, exprs: Mapping[str, Column], key_col: str = "key") -> DataFrame:
    """Set a new key and new values together; both see the old row."""
    keep = [c for c in df.columns if c != key_col and c not in exprs]
    return df.select(key.alias(key_col), *[F.col(c) for c in keep], *[e.alias(n) for n, e in exprs.items()])


def select_key(df: DataFrame, key: Column, key_col: str = "key") -> DataFrame:
    """Rekey records; no shuffle happens until an operator needs one."""
    return df.withColumn(key_col, key)


def flat_map_values(df: DataFrame, array: Column, alias: str = "item", with_position: bool = False) -> DataFrame:
    """Zero or more rows per record, same key; an empty array gives no row."""
    if with_position:
        return df.select("*", F.posexplode(array).alias("position", alias))
    return df.select("*", F.explode(array).alias(alias))


def flat_map(df: DataFrame, pairs: Column) -> DataFrame:
    """Zero or more records per input, each with its own key: ``pairs`` is an
    array of structs with the output columns (a key among them)."""
    return df.select(F.inline(pairs))


def branch_label(cases: list[tuple[str, Column]], default: str, prefix: str = "") -> Column:
    """Name of the first case whose predicate holds; a null predicate falls through."""
    out = None
    for name, pred in cases:
        cond = F.coalesce(pred, F.lit(False))
        out = F.when(cond, F.lit(prefix + name)) if out is None else out.when(cond, F.lit(prefix + name))
    return F.lit(prefix + default) if out is None else out.otherwise(F.lit(prefix + default))


def branch(df: DataFrame, cases: list[tuple[str, Column]], default: str, prefix: str = "") -> dict[str, DataFrame]:
    """Named disjoint branches: each record goes to the first matching case."""
    labelled = df.withColumn("_branch", branch_label(cases, default, prefix))
    names = [prefix + n for n, _ in cases] + [prefix + default]
    return {n: labelled.where(F.col("_branch") == n).drop("_branch") for n in names}


def route(
    df: DataFrame,
    cases: list[tuple[str, Column]],
    default: str,
    handlers: Mapping[str, Callable[[DataFrame], DataFrame]],
    sinks: Mapping[str, Callable[[DataFrame], None]],
) -> None:
    """Give each branch its own transform and sink, reading the input once.

    The labelled input is persisted so every branch reuses one scan; each
    sink is a function that writes its DataFrame.
    """
    labelled = df.withColumn("_branch", branch_label(cases, default)).persist()
    try:
        for name in [n for n, _ in cases] + [default]:
            part = labelled.where(F.col("_branch") == name).drop("_branch")
            handler = handlers.get(name, lambda d: d)
            sinks[name](handler(part))
    finally:
        labelled.unpersist()


def merge(*dfs: DataFrame) -> DataFrame:
    """N streams into one (UNION ALL by name); duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def repartition_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Put equal keys in the same one of ``n`` partitions."""
    return df.repartition(n, F.col(key))


def apply_udf(df: DataFrame, out: str, fn: Callable, return_type: str, *cols: str) -> DataFrame:
    """Apply a vectorised pandas function to columns (Arrow batches, not rows).

    ``fn`` takes pandas Series and returns a Series; this is where a real
    translator or scorer plugs in.
    """
    from pyspark.sql.functions import pandas_udf

    udf = pandas_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def apply_udtf(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """One-to-many callback over Arrow batches: ``fn`` takes a pandas
    DataFrame and returns one with ``schema`` (zero or more rows per input
    row).  This is where a real entity scorer plugs in."""
    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def print_records(df: DataFrame, label: str, key: str = "key", value: str = "value", rows: int = 20):
    """Labelled debug output ``[label]: key, value``.

    A batch prints a bounded sample; a stream gets a console sink and the
    running query is returned.  The input stays usable by other steps.
    """
    line = F.format_string(f"[{label}]: %s, %s", F.col(key).cast("string"), F.col(value).cast("string")).alias("record")
    if df.isStreaming:
        return df.select(line).writeStream.format("console").option("truncate", "false").start()
    df.select(line).show(rows, truncate=False)
    return None


def observe_records(df: DataFrame, name: str, *metrics: Column):
    """Attach named metrics (default: row count) that are collected as the
    data flows, without a separate job.  For a batch, returns (df,
    observation) and ``observation.get`` holds the values after an action; for
    a stream, the metrics appear in the query's progress under ``name``."""
    from pyspark.sql import Observation

    metrics = metrics or (F.count(F.lit(1)).alias("rows"),)
    if df.isStreaming:
        return df.observe(name, *metrics), None
    obs = Observation(name)
    return df.observe(obs, *metrics), obs
