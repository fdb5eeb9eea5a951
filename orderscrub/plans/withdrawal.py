"""Take a faulty load back out of everything that was made from it.

Staging rows and the missing-key report are stored by month of loading, so only
the months of the load are written anew.  The clean store is corrected first: as
long as the load's rows are in staging, a withdrawal that was stopped can be
repeated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub.operators import survivors
from orderscrub.plans import clean_store, cleaning
from orderscrub.sources import partitions

MONTH = "load_month"


def _month() -> Column:
    return F.date_format("loaded_at", "yyyyMM").cast("int").alias(MONTH)


def create_dated(staged: DataFrame, folder: str) -> None:
    """Store staged rows and their missing-key report by month of loading."""
    packed = staged.select(survivors.survivor_rank().alias(survivors.SURVIVOR), "loaded_at", _month())
    partitions.create(packed, f"{folder}/staging", MONTH, lambda rows: rows.select(*survivors.survivor_columns(), "loaded_at", MONTH))
    partitions.create(cleaning.missing_key_report(staged).select("*", _month()), f"{folder}/missing_key_report", MONTH)


def withdraw_load(spark: SparkSession, folder: str, name: str, start: _dt.datetime, end: _dt.datetime, postcodes: DataFrame) -> int:
    """Withdraw the rows loaded from ``start`` up to, but not including, ``end``; returns their number.

    They are kept in ``withdrawn/<name>``.  Without such rows nothing changes.
    """
    staged = partitions.read(spark, f"{folder}/staging", "loaded_at")
    first, last = (int(f"{t:%Y%m}") for t in (start, end))
    months = F.col(MONTH).between(first, last)
    since, until = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (start, end))
    inside = months & (F.col("loaded_at") >= since) & (F.col("loaded_at") < until)
    n = staged.where(inside).count()
    if not n:
        return 0
    kept = f"{folder}/withdrawn/{name}"
    staged.where(inside).drop(MONTH).write.mode("overwrite").parquet(kept)
    withdrawn = spark.read.parquet(kept)
    clean_store.withdraw_rows(spark, folder, name, withdrawn, staged.where(~inside), postcodes)
    for table in ("missing_key_report", "staging"):
        rows = partitions.read(spark, f"{folder}/{table}", "loaded_at")
        hit = partitions.touched(rows.where(inside), MONTH)
        partitions.replace(rows.where(F.col(MONTH).isin(hit) & ~inside), f"{folder}/{table}", MONTH, hit)
    return n
