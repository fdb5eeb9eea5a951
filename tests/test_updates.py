"""Clock, whole numbers, streams into one table, and keyed updates from a drop."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.functions.text import parse_int_text
from orderscrub.operators import fuzzy
from orderscrub.plans import cleaning, jobs
from orderscrub.schemas import RAW_TEXT_COLUMNS
from orderscrub.sources import tables


def test_load_time_is_utc_on_a_driver_elsewhere(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        stamp = dt.datetime(2024, 1, 2, 12, 42, 0, 5)
        row = tables.stamp_loaded_at(spark.range(1), stamp).select(F.col("loaded_at").cast("string")).first()
        assert row[0] == "2024-01-02 12:42:00.000005"
        assert abs(config.run_clock() - dt.datetime.fromtimestamp(time.time(), dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(seconds=5)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_whole_numbers(spark):
    values = ["3", " -7 ", "+0012", "3\n", "\n3", "-", "+", "", " ", "2.5", "3 4", "--3", "9999999999", None]
    frame = spark.createDataFrame([(v,) for v in values], "s string").select(parse_int_text("s"), parse_int_text("s", blank_as_zero=True))
    got = [tuple(r) for r in frame.collect()]
    assert [a for a, _ in got] == [3, -7, 12] + [None] * 11
    assert [b for _, b in got] == [3, -7, 12, None, None, None, None, 0, 0] + [None] * 5


def test_nearest_names_over_several_arrays(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "NAMES_PER_ARRAY", 3)
    names = spark.createDataFrame([(n,) for n in ("Paris", "Porto", "Pisa", "Rome", "Riga", "Oslo", "Lyon", "Bern")], "city string")
    raw = spark.createDataFrame([(n,) for n in ("pariss", "Pxrto", "osol", "Lyon", "zzzzzzzz", None)], "city string")
    got = {r[0]: r[1] for r in fuzzy.nearest_names(raw, "city", names, "city").collect()}
    assert got == {"pariss": "Paris", "Pxrto": "Porto", "osol": "Oslo", "Lyon": "Lyon", "zzzzzzzz": None, None: None}


def test_status_updates_touch_nothing_else(spark, small_dir):
    key = lambda r: ((r.order_id or "").strip(" ").lower(), (r.customer_id or "").strip(" ").lower())
    updated = {key(r): r for r in jobs.apply_status_updates(spark, small_dir).collect()}
    before = {key(r): r for r in spark.read.parquet(config.table_path(spark, "status_base")).collect()}
    assert updated.keys() == before.keys()
    landed = tables.read_landed(spark, small_dir)
    values = landed.select(*RAW_TEXT_COLUMNS, *[e.alias(f"new_{c}") for c, e in jobs.cleaning.cleaned_values().items() if c in ("order_status", "ship_date")])
    best = {}
    for r in values.collect():
        order = tuple((r[c] is None, r[c] or "") for c in RAW_TEXT_COLUMNS)
        if all(key(r)) and (key(r) not in best or order < best[key(r)][0]):
            best[key(r)] = order, r.new_order_status, r.new_ship_date
    changed = 0
    for k, row in updated.items():
        want = before[k].asDict()
        if k in best:
            want |= {"order_status": best[k][1], "ship_date": best[k][2]}
            changed += 1
        assert row.asDict() == want
    assert changed > 0


def test_discount_codes_add_up_to_all_orders(spark, small_dir):
    rows = jobs.discount_code_usage(spark, small_dir).collect()
    assert sum(r.orders for r in rows) == jobs.clean_orders(spark, small_dir).count()
    assert len({(r.discount_code, r.month) for r in rows}) == len(rows)
    assert all(r.avg_order_value is None or abs(r.avg_order_value * r.orders - r.revenue) <= r.orders * r.revenue.__class__("0.005") for r in rows)
