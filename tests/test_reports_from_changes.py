"""Period KPIs, reports kept up to date from changes, converted tables and damaged exports."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.plans import cleaning, periods, reports
from orderscrub.sources import  tables, versions


def bag(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect())


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return tables.read_staged(spark, small_dir), tables.read_landed(spark, small_dir), tables.read_postcodes(spark, small_dir)


def test_periods_equal_direct_counts(spark, data):
    path = config.run_folder(spark, "t-periods")
    cleaning.clean_rows(data[0], None, with_city=False).write.parquet(path)
    clean = spark.read.parquet(path)
    got = {(r.first_month, r.last_month): tuple(r)[2:] for r in periods.period_kpis(clean).collect()}
    months = sorted({a for a, _ in got})
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    assert set(months) == {r[0] for r in clean.where("order_date IS NOT NULL").select(F.trunc("order_date", "month")).distinct().collect()}
    for a, b in [(0, 0), (0, len(months) - 1), (2, 5), (3, 12), (len(months) - 1, len(months) - 1)]:
        own = clean.where((F.trunc("order_date", "month") >= months[a]) & (F.trunc("order_date", "month") <= months[b]))
        assert got[months[a], months[b]] == tuple(reports.kpi_summary(own).first())


def test_conversion_sets_aside_what_would_lose_a_value(spark):
    path = config.run_folder(spark, "t-convert")
    rows = spark.createDataFrame([(1, "5.25", "2024-01-02 00:00:00"), (2, "123456789012.00", "2024-01-02 00:00:00"), (3, None, None), (4, "1.00", "2024-01-02 07:00:00")],
                                 "id int, price string, day string")
    table = rows.select("id", F.col("price").cast("decimal(14,2)").alias("price"), F.col("day").cast("timestamp").alias("day"), F.lit("x").alias("flag"))
    versions.write_version(table, path)
    counts = versions.convert_table(spark, path, {"price": "decimal(10,2)", "day": "date"}, ["flag"], f"{path}-rejected")
    assert counts == {"rows": 4, "rejected": 2, "price": 1, "day": 1}
    latest = versions.read_latest(spark, path)
    assert latest.dtypes == [("id", "int"), ("price", "decimal(10,2)"), ("day", "date")]
    assert {r.id for r in latest.collect()} == {1, 3}
    assert bag(spark.read.parquet(f"{path}-rejected")) == bag(table.where("id IN (2, 4)"))
    latest.limit(0).write.parquet(f"{path}/v9")  # a version that was stopped before its end doesn't count
    assert versions.read_latest(spark, path).count() == 2
