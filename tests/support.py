"""Helpers for comparing job output with DuckDB statements and with rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _cell(x, rel_digits: int):
    if x is None or (isinstance(x, float) and pd.isna(x)) or x is pd.NaT:
        return None
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    if isinstance(x, dt.datetime):
        x = x.replace(tzinfo=None)
        return x.isoformat()
    if isinstance(x, dt.date):
        return x.isoformat()
    if isinstance(x, float):
        return float(f"{x:.{rel_digits}g}")
    if hasattr(x, "item"):
        return _cell(x.item(), rel_digits)
    return x


def rows(df: pd.DataFrame, columns: list[str] | None = None, rel_digits: int = 10) -> list[tuple]:
    cols = columns or list(df.columns)
    out = [tuple(_cell(v, rel_digits) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def date_columns_as_dates(df: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    df = df.copy()
    for n in names:
        if n in df.columns:
            df[n] = pd.to_datetime(df[n]).dt.date
    return df


def assert_same(spark_df, expected: pd.DataFrame, date_cols: tuple[str, ...] = ()) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    expected = date_columns_as_dates(expected, [c for c in date_cols])
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if a != b:
        extra = [r for r in a if r not in set(b)][:3]
        missing = [r for r in b if r not in set(a)][:3]
        raise AssertionError(f"rows differ; unexpected {extra}, missing {missing}")
