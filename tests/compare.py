"""Helpers to compare a Spark result with the result of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("staged_orders", "landed_orders", "city_postcodes", "export_deliveries")


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str, drop: tuple[str, ...] = ()) -> tuple[bool, str]:
    """Multiset comparison; returns (equal, message with a few differences)."""
    cols = [c for c in spark_df.columns if c not in drop]
    got = normalize_rows(tuple(r) for r in spark_df.select(*cols).collect())
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    want = normalize_rows(tuple(r[i] for i in idx) for r in rel.fetchall())
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return False, f"spark-only {sum((got - want).values())}: {extra}\nduckdb-only {sum((want - got).values())}: {missing}"
