"""Alerts for order lines that stay pending, against periods rebuilt from all rows, also after a restart."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.plans import insights
from orderscrub.schemas import STAGING_SCHEMA
from orderscrub.sources import tables
from orderscrub.streaming import stalled

WEEK = dt.timedelta(days=7)


def expected(staged):
    end = staged.agg(F.max("loaded_at")).first()[0]
    periods = insights.order_status_history(staged).where("order_status = 'Pending'").collect()
    return Counter((p.order_key, p.customer_key, p.product_key, p.valid_from, p.valid_from + WEEK)
                   for p in periods if (p.valid_to or end) - p.valid_from > WEEK)


def test_alerts_equal_periods_of_all_rows(spark, small_dir):
    run, staged = config.run_folder(spark, "t-stalled"), tables.read_staged(spark, small_dir)
    quarter = F.date_trunc("quarter", "loaded_at")
    quarters = sorted(r[0] for r in staged.select(quarter).distinct().collect())
    for part in (quarters[:3], quarters[3:]):  # the second part arrives after the job has stopped
        for q in part:
            staged.where(quarter == F.lit(q)).coalesce(1).write.mode("append").parquet(f"{run}/arrivals")
        stalled.start_stalled_orders(spark, f"{run}/arrivals", f"{run}/out", f"{run}/checkpoint", files_per_batch=1).awaitTermination()
    want = expected(staged)
    assert Counter(tuple(r) for r in stalled.read_alerts(spark, f"{run}/out").collect()) == want
    assert want


def test_each_period_gives_one_alert(spark):
    run, day = config.run_folder(spark, "t-stalled-few"), lambda n: dt.datetime(2024, 3, 1) + dt.timedelta(days=n)
    rows = [
        [("A", "p", "pending", 0), ("B", None, "pending", 0), ("C", "p", "pending", 0), ("D", "p", "pending", 3)],
        [("A", "p", " Pending", 6), ("C", "p", "shipped", 7), (None, "p", "shipped", 8)],  # C waits seven days exactly; A repeats its status
        [("A", "p", "shipped", 9), ("B", None, "pending", 9), ("D", "p", "shipped", 9)],
        [("A", "p", "pending", 10), ("C", "p", "pending", 11)],
        [("E", "p", "shipped", 18)],  # only time passes for A; C has waited for seven days exactly
    ]
    for batch in rows:
        made = [{"order_id": o, "customer_id": "c", "product_id": p, "order_status": s, "loaded_at": day(n)} for o, p, s, n in batch]
        spark.createDataFrame([tuple(m.get(c) for c in STAGING_SCHEMA.names) for m in made], STAGING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stalled.start_stalled_orders(spark, f"{run}/in", f"{run}/out", f"{run}/checkpoint").awaitTermination()
    got = sorted((r.order_key, r.product_key or "", r.pending_since, r.alert_at) for r in stalled.read_alerts(spark, f"{run}/out").collect())
    assert got == [("a", "p", day(0), day(7)), ("a", "p", day(10), day(17)), ("b", "", day(0), day(7))]
