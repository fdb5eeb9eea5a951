"""The clean store: merged drops and withdrawn loads equal a rebuild and write only what they touch."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.operators.ids import ids_from_numbers
from orderscrub.plans import cleaning
from orderscrub.sources import tables


def bag(df, columns=None):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return tables.read_staged(spark, small_dir), tables.read_landed(spark, small_dir), tables.read_postcodes(spark, small_dir)


def test_ids_from_stored_numbers_have_no_gaps(spark):
    path = config.run_folder(spark, "t-numbers")
    spark.range(1000).where("id % 7 < 5 AND (id < 300 OR id > 600)").repartition(9, "id").withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumnRenamed("id", "value")
    got = ids_from_numbers(stored, stored, "number")
    assert sorted(r.id for r in got.collect()) == list(range(1, stored.count() + 1))
    assert sorted(r.id for r in ids_from_numbers(stored.where("value < 0"), stored.where("value < 0"), "number").collect()) == []
