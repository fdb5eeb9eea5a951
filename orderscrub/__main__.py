"""Run one named job from the command line.

    python -m orderscrub list
    python -m orderscrub monthly_revenue /data/orders
    python -m orderscrub clean_orders /data/orders --out /data/out/clean_orders

Without ``--out`` the first rows are printed; with it the full result is
written as Parquet.  ``/data/orders`` holds the Parquet tables
``staged_orders``, ``landed_orders`` and ``city_postcodes``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderscrub import config
from orderscrub.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderscrub", description="Run an order-cleaning job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder with the Parquet tables")
    parser.add_argument("--out", help="write the full result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    if args.job == "list":
        for name in job_names():
            print(f"{name:36s} {(getattr(jobs, name).__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; run 'list' to see them")
    if not args.data_dir:
        parser.error("data_dir is required")

    spark = SparkSession.getActiveSession() or SparkSession.builder.appName(f"orderscrub-{args.job}").getOrCreate()
    config.apply_defaults(spark)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
