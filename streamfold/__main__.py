"""Run one job over a tables folder and write its result as Parquet.

    python -m streamfold plans.enrichment.orders_table_join_left /data/tables /data/out
    python -m streamfold streaming.order_joins.orders_table_join_left_stream /data/tables /data/out --master local[8]

The job is any function ``(spark, tables_dir) -> DataFrame`` in the package,
named by its dotted path below ``streamfold``.
"""

from __future__ import annotations

import argparse
import importlib

from streamfold.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m streamfold", description=__doc__.split("\n\n")[0])
    ap.add_argument("job", help="dotted path below streamfold, e.g. plans.orders.order_totals_by_customer")
    ap.add_argument("tables_dir", help="folder holding order_log.parquet, customer_log.parquet, ...")
    ap.add_argument("out_dir", help="new folder for the result (Parquet)")
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--shuffle-partitions", type=int, default=200)
    args = ap.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"streamfold.{module_name}"), func_name)
    spark = build_session(args.master, args.shuffle_partitions)
    job(spark, args.tables_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
