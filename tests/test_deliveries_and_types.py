"""Repeated deliveries reach staging once; proposed types lose or round what they can't hold."""

import datetime as dt
from collections import Counter

from orderscrub import config
from orderscrub.plans import insights


def test_types_lose_and_round(spark):
    values = ["2.5", "3.0", "5000000000", "-2147483648", "2147483647.5", "$1,234.56", "9" * 60, "abc", "", None, "(99999999.99)", "100000000"]
    frame = spark.createDataFrame([(v,) for v in values], "quantity string")
    got = {r.proposed_type: (r.numbers, r.lost, r.rounded, r.kept) for r in insights.retype_check(frame, ["quantity"]).collect()}
    assert got == {"int": (9, 3, 3, 3), "decimal(10,2)": (9, 5, 0, 4), "decimal(14,2)": (9, 1, 0, 8), "decimal(18,2)": (9, 1, 0, 8)}
