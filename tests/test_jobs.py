"""Jobs whose results SQL does not state directly: brute force, laws and bounds."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderscrub.functions import cities
from orderscrub.operators.lookup import postcode_lookup
from orderscrub.plans import cleaning, jobs
from orderscrub.sources import tables


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_city_match_brute_force(spark, small_dir):
    got = {r["raw_city"]: (r["city"], r["distance"]) for r in jobs.fuzzy_city_match(spark, small_dir).collect()}
    names = sorted({r[0].strip(" ") for r in tables.read_postcodes(spark, small_dir).collect() if r[0] is not None})
    raw = {r[0] for r in tables.read_staged(spark, small_dir).select("city").distinct().collect()}
    assert set(got) == raw
    for value in raw:
        if value is None:
            assert got[value] == (None, None)
            continue
        t = value.strip(" ").lower()
        best = min((_levenshtein(t, n.lower()), n) for n in names)
        assert got[value] == ((best[1] if best[0] <= 2 else None), best[0]), value


def test_approx_queries_within_bounds(spark, medium_dir):
    exact = {r["month"]: r["active_customers"] for r in jobs.customer_order_trend(spark, medium_dir).collect()}
    for r in jobs.approx_distinct_customers_monthly(spark, medium_dir).collect():
        assert abs(r["customers_estimate"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]
    totals = sorted(r[0] for r in jobs._clean(spark, medium_dir).select("total_price").collect() if r[0] is not None)
    n = len(totals)
    for r in jobs.approx_order_value_quantiles(spark, medium_dir).collect():
        v, q = r["total_price"], r["quantile"]
        lo = sum(1 for x in totals if x < v) + 1
        hi = sum(1 for x in totals if x <= v)
        assert v in totals
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    staged = tables.read_staged(spark, medium_dir)
    counts = Counter(r[0] for r in staged.select("city").collect())
    n = sum(counts.values())
    got = {r["city"]: r["count_estimate"] for r in jobs.approx_frequent_cities(spark, medium_dir).collect()}
    for city, c in counts.items():
        if c > 0.01 * n:
            assert abs(got[city] - c) <= 0.001 * n
        if c <= 0.009 * n:
            assert city not in got


def test_lookup_rejects_conflicting_codes(spark):
    lookup = spark.createDataFrame([("Paris", "75001"), (" paris", "75001"), ("Oslo", "0150")], "city string, zip_code string")
    assert postcode_lookup(lookup, reject_any_repeat=False).count() == 2
    with pytest.raises(Exception, match="repeats"):
        postcode_lookup(lookup, reject_any_repeat=True).collect()
    conflict = spark.createDataFrame([("Paris", "75001"), ("PARIS ", "75002")], "city string, zip_code string")
    with pytest.raises(Exception, match="repeats"):
        postcode_lookup(conflict, reject_any_repeat=False).collect()


def test_clean_orders_fails_on_repeated_lookup_city(spark, data_root):
    odd = os.path.join(data_root, "odd")
    with pytest.raises(Exception, match="repeats"):
        jobs.clean_orders(spark, odd)


def test_survivor_does_not_depend_on_partitioning(spark, small_dir):
    staged = tables.read_staged(spark, small_dir)
    postcodes = tables.read_postcodes(spark, small_dir)
    a = cleaning.clean_rows(staged, postcodes)
    b = cleaning.clean_rows(staged.repartition(13).orderBy(F.rand(7)), postcodes)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_snapshot_survives_source_rewrite(spark, small_dir):
    from orderscrub import config

    backup = jobs.snapshot_clean_table(spark, small_dir)
    before = Counter(map(tuple, backup.collect()))
    spark.createDataFrame([], backup.schema).write.mode("overwrite").parquet(config.table_path(spark, "clean_orders"))
    after = spark.read.parquet(config.table_path(spark, "clean_orders_backup"))
    assert Counter(map(tuple, after.collect())) == before


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up export rows: commas, quotes, padding, non-ASCII letters and leading zeros.
    rows = [
        ("ORD-1", " CUS-1 ", "03/07/2024", None, "PRD-1", "Toys", 'Say "hi", twice', "2", "$1,234.56", "",
         None, "cc", "Zürich", "08001", "Pending"),
        ("ORD-1", " CUS-1 ", "03/07/2024", None, "PRD-1", "Toys", 'Say "hi", twice', "2", "$1,234.56", "",
         None, "cc", "Zürich", "08001", "Pending"),
        (None,) * 15,
    ]
    from orderscrub.schemas import LANDING_SCHEMA

    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    path = str(tmp_path / "export.csv")
    tables.write_export_file(df, path)
    back = tables.ingest_export_file(spark, path)
    want = Counter(tuple(None if v == "" else v for v in r) for r in rows)
    assert Counter(map(tuple, back.collect())) == want
    bad = tmp_path / "bad.csv"
    bad.write_text(",".join(LANDING_SCHEMA.names) + "\n" + '"a","b"\n')
    with pytest.raises(Exception):
        tables.ingest_export_file(spark, str(bad)).collect()


def test_describe_columns(spark, small_dir):
    got = {r["column_name"]: tuple(r) for r in jobs.describe_columns(spark, small_dir).collect()}
    staged = tables.read_staged(spark, small_dir)
    assert got["order_id"][1:3] == (1, "string") and got["loaded_at"][1:3] == (16, "timestamp_ntz")
    assert got["city"][3] == staged.where(F.col("city").isNotNull()).count()


def test_city_previews_agree_with_standardisation(spark, small_dir):
    preview = jobs.preview_city_rules(spark, small_dir).collect()
    written = {r["raw_value"]: r["city"] for r in jobs.standardize_city_as_written(spark, small_dir).collect()}
    for r in preview:
        if r["batch"] is not None and not r["original"].lower().startswith("bimringham"):
            assert written[r["original"]] == r["cleaned"]
        if r["batch"] is None:
            assert written[r["original"]] is None or r["original"].lower().startswith("bimringham")
    assert {b.name for b in cities.CITY_BATCHES} >= {r["batch"] for r in preview if r["batch"]}


def test_assign_dense_ids_query(spark, small_dir):
    out = jobs.assign_dense_ids(spark, small_dir)
    n = out.count()
    assert sorted(r[0] for r in out.select("id").collect()) == list(range(1, n + 1))
    assert out.select(F.lower("order_id"), F.lower("customer_id")).distinct().count() == n


def test_refresh_sales_dashboard_writes_every_report(spark, small_dir):
    from orderscrub import config
    from orderscrub.plans import dashboard

    kpi = jobs.refresh_sales_dashboard(spark, small_dir)
    assert Counter(map(tuple, kpi.collect())) == Counter(map(tuple, jobs.kpi_summary(spark, small_dir).collect()))
    folder = config.table_path(spark, "dashboard")
    for name in dashboard.REPORTS:
        written = spark.read.parquet(f"{folder}/{name}")
        direct = getattr(jobs, name)(spark, small_dir)
        assert Counter(map(tuple, written.select(*direct.columns).collect())) == Counter(map(tuple, direct.collect()))
