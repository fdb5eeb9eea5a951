"""Forecasts of invented revenue whose further course is known."""

import datetime as dt
import math
import random

from orderscrub.plans import forecast

MONDAY = dt.date(2022, 1, 3)
SCHEMA = "product_category string, order_date date, total_price decimal(10,2)"


def orders(spark, course, weeks, skip=()):
    rows = [(name, MONDAY + dt.timedelta(days=7 * w + d), round(value(w) / 7, 2)) for name, value in course.items() for w in range(weeks) if w not in skip for d in range(7)]
    text = [(name, day, str(price)) for name, day, price in rows]
    return spark.createDataFrame(text, "product_category string, order_date date, price string").selectExpr(
        "product_category", "order_date", "CAST(price AS decimal(10,2)) AS total_price")


def test_the_right_method_wins_and_comes_close(spark):
    rng = random.Random(2)
    noise = [rng.gauss(0, 30) for _ in range(200)]
    course = {"Toys": lambda w: 2000 + 1500 * math.sin(2 * math.pi * w / 52) + noise[w], "Garden": lambda w: 1000 + noise[w] * 3}
    typo = spark.createDataFrame([("toys", dt.date(2099, 1, 4), None), (None, None, None)], SCHEMA)  # a lone date in the future
    got = forecast.forecast_revenue(orders(spark, course, 130).unionByName(typo)).collect()
    assert sorted((r.product_category, r.weeks_ahead) for r in got) == [(c, n) for c in ("Garden", "Toys") for n in range(1, 9)]
    for r in got:
        w = 129 + r.weeks_ahead
        assert r.week == MONDAY + dt.timedelta(days=7 * w)
        assert r.low <= r.high
        assert abs(float(r.forecast) - course[r.product_category](w)) < (350 if r.product_category == "Garden" else 200)
        assert r.product_category != "Toys" or r.method == "seasonal"


def test_short_history_and_weeks_without_orders(spark):
    got = forecast.forecast_revenue(orders(spark, {"New": lambda w: 700}, 4, skip=(1,))).collect()
    assert [(float(r.forecast), r.method) for r in got if r.weeks_ahead == 1] == [(525.0, "recent")]
    assert len(got) == 8
    assert forecast.forecast_revenue(spark.createDataFrame([], SCHEMA)).count() == 0
