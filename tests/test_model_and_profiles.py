"""The published sales model and the stored column profiles against direct looks at the rows."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.plans import audits, cleaning, insights, jobs, sales_model
from orderscrub.sources import tables


def test_sales_keys_give_back_every_row(spark, small_dir):
    sales = jobs.publish_sales_model(spark, small_dir)
    clean = spark.read.parquet(config.table_path(spark, "sales_model_rows"))
    table = lambda name: spark.read.parquet(f"{config.table_path(spark, 'sales_model')}/{name}")
    dates = table("dates").select("date_key", "date")
    joined = (sales.join(dates.toDF("order_date_key", "order_date"), "order_date_key").join(dates.toDF("ship_date_key", "ship_date"), "ship_date_key")
              .join(table("places"), "place_key").join(table("payment_methods"), "payment_key").join(table("statuses"), "status_key")
              .join(table("customers").withColumnRenamed("customer_id", "shown_customer"), "customer_key")
              .join(table("products").select("product_key", F.lower("product_id").alias("product")), "product_key"))
    columns = ["order_id", "customer_id", "order_date", "ship_date", "city", "zip_code", "payment_method", "order_status", "quantity", "total_price"]
    want = clean.select(*columns, F.lower("product_id"))
    assert Counter(map(tuple, joined.select(*columns, "product").collect())) == Counter(map(tuple, want.collect()))
    assert joined.where(F.lower("customer_id") != F.lower("shown_customer")).isEmpty()
    for name, key, values in (("places", "place_key", ["city", "zip_code"]), ("statuses", "status_key", ["order_status"])):
        assert table(name).select(key).distinct().count() == table(name).count() == clean.select(*values).distinct().count()


def test_a_repeated_product_in_the_catalog_is_refused(spark, small_dir):
    staged = tables.read_staged(spark, small_dir)
    clean, catalog = cleaning.clean_rows(staged, None, with_city=False), insights.product_catalog(staged)
    with pytest.raises(ValueError, match="repeated in products"):
        sales_model.publish(spark, clean, catalog.union(catalog), config.run_folder(spark, "t-model"))


def test_profiles_add_up_and_follow_a_changed_month(spark, small_dir):
    staged, path = tables.read_staged(spark, small_dir), config.run_folder(spark, "t-profiles") + "/months"
    month_of = F.trunc("loaded_at", "month")
    late = month_of >= F.lit("2024-06-01").cast("date")
    audits.store_profiles(staged.where(~late).unionByName(staged.where(late).limit(40)), path)
    audits.update_profiles(staged.where(late), path)
    found = {(r.load_month, r.column_name): r for r in audits.read_profiles(spark, path).collect()}
    for column in ("city", "order_id", "total_price", "discount_code"):
        months = {r[0]: r for r in staged.groupBy(month_of).agg(F.count("*"), F.count_if(F.col(column).isNull()), F.count_distinct(column)).collect()}
        months[None] = (None, *staged.agg(F.count("*"), F.count_if(F.col(column).isNull()), F.count_distinct(column)).first())
        counts = Counter((m, v) for m, v in staged.select(month_of, column).collect() if v is not None)
        counts.update({(None, v): n for v, n in Counter(r[0] for r in staged.select(column).collect() if r[0] is not None).items()})
        for month, (_, rows, nulls, distinct) in months.items():
            own = found[month, column]
            assert (own.raw_rows, own.null_rows) == (rows, nulls) and abs(own.distinct_values - distinct) <= max(1, distinct * 0.05)
            if rows == nulls:
                assert own.frequent_value is own.frequent_rows is None
                continue
            most = max(n for (m, _), n in counts.items() if m == month)
            assert most - counts[month, own.frequent_value] <= 0.01 * (rows - nulls) and abs(own.frequent_rows - counts[month, own.frequent_value]) <= 0.01 * (rows - nulls)


def test_a_column_of_nulls_has_no_frequent_value(spark, small_dir):
    path = config.run_folder(spark, "t-nulls") + "/months"
    audits.store_profiles(tables.read_staged(spark, small_dir).limit(9).withColumn("city", F.lit(None).cast("string")), path)
    row = audits.read_profiles(spark, path).where("column_name = 'city' AND load_month IS NULL").first()
    assert tuple(row)[2:] == (9, 9, 0, None, None)


def test_cube_counts_each_order_and_customer_once_and_multiplies_no_rows(spark):
    # Invented rows: one order of two customers, one customer with a NULL month, values that run into each other.
    rows = [("O1", "C1", "2024-01-05", "Toys", "New", "Card", 10), ("o1", "C2", "2024-01-06", "toys", "New", None, 5), ("O2", "c1", None, "Toys", "-", "Card", None),
            ("O3", "C3", "2024-02-01", "a", "bc", "Card", 1), ("O4", "C3", "2024-02-02", "ab", "c", "Card", -2), ("O5", "C3", "2024-02-02", None, "c", "", 7)]
    clean = spark.createDataFrame(rows, "order_id string, customer_id string, order_date string, product_category string, order_status string, payment_method string, total_price int")
    clean = clean.withColumns({"order_date": F.to_date("order_date"), "total_price": F.col("total_price").cast("decimal(10,2)")})
    cube = insights.sales_cube(clean)
    folded = [(o.lower(), c.lower(), dt.date.fromisoformat(d).replace(day=1) if d else None, p and p.lower(), s, m, t) for o, c, d, p, s, m, t in rows]
    shown, want = {"toys": "Toys"}, {}
    for bits in range(16):
        name = ",".join(c for i, c in enumerate(insights.CUBE_COLUMNS) if bits >> i & 1)
        for o, c, *values, total in folded:
            place = (name, *[v if bits >> i & 1 else None for i, v in enumerate(values)])
            orders, customers, totals = want.setdefault(place, (set(), set(), []))
            orders.add(o), customers.add(c), totals.extend([total] if total is not None else [])
    want = {(n, m, shown.get(p, p), s, w, sum(t) if t else None, len(o), len(c)) for (n, m, p, s, w), (o, c, t) in want.items()}
    got = cube.collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Expand" in line and "order_id" in line]


def test_formats_are_found_without_sorting_all_rows(spark, small_dir):
    staged, landed = tables.read_staged(spark, small_dir), tables.read_landed(spark, small_dir)
    want = {}
    for flag, rows in ((0, staged.collect()), (1, landed.collect())):
        for row in rows:
            for column in landed.columns:
                value = row[column]
                shape = None if value is None else re.sub("[A-Za-z]+", "A", re.sub("[0-9]", "9", value))
                found = want.setdefault((column, shape), [0, 0, value])
                found[flag] += 1
                found[2] = None if value is None else min(found[2], value)
    formats = audits.value_formats(staged, landed)
    got = formats.collect()
    assert {(r.column_name, r.format): [r.staged_rows, r.landed_rows, r.example] for r in got} == want and len(got) == len(want)
    steps = [line for line in formats._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate" in line]
    assert "HashAggregate" in steps[-1]  # the one that reads the rows
