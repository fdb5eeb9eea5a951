"""Forecast the coming weeks' revenue of each product category from its past course.

Three methods compete, each a formula over past weeks:

* ``recent``: the mean of the last eight weeks;
* ``seasonal``: the same week a year ago, times the growth of the last eight weeks over a year;
* ``blend``: the mean of both.

All are first tried on the last half year, as if each of its weeks lay one to eight weeks
ahead.  A category gets the method that was off by the least on average, and a
range that held four in five of these trials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscrub.plans.reports import REVENUE

#: Weeks to forecast, weeks that show the present level, weeks of trials, and weeks of the past that are looked at.
AHEAD, LEVEL, TRIALS, HISTORY = 8, 8, 26, 156

_YEAR = 52


def weekly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue of each category (any case) and week that begins on a Monday, with its rows and last day; undated rows are left out."""
    week = F.date_trunc("week", "order_date").cast("date").alias("week")
    return clean.where(F.col("order_date").isNotNull()).groupBy(F.coalesce(F.lower("product_category"), F.lit("")).alias("category"), week).agg(
        F.min("product_category").alias("product_category"), F.coalesce(F.sum("total_price"), F.lit(0)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("rows"), F.max("order_date").alias("last_day"))


def last_whole_week(weekly: DataFrame):
    """The latest week with orders up to its Sunday and at least a tenth of the busiest week's, so that mistyped dates don't count; None without one."""
    weeks = weekly.groupBy("week").agg(F.sum("rows").alias("rows"), F.max("last_day").alias("last_day"))
    busiest = weeks.agg(F.max("rows")).scalar()
    return weeks.where((F.col("last_day") == F.date_add("week", 6)) & (10 * F.col("rows") >= busiest)).agg(F.max("week")).first()[0]


def _predictions(weekly: DataFrame, last) -> DataFrame:
    """For every week of every category, and each distance from which it could be seen, what each method says."""
    end, start = F.lit(last).cast("date"), F.date_sub(F.lit(last).cast("date"), 7 * HISTORY)
    known = weekly.where(F.col("week").between(start, end))
    weeks = known.groupBy("category").agg(F.min("product_category").alias("product_category"), F.min("week").alias("first")).withColumn(
        "week", F.explode(F.expr(f"sequence(first, date_add(date '{last}', {7 * AHEAD}), interval 7 days)")))
    filled = weeks.join(known.select("category", "week", "revenue"), ["category", "week"], "left").withColumn(
        "revenue", F.when(F.col("week") <= end, F.coalesce("revenue", F.lit(0.0))))  # a week without orders earns nothing

    own = Window.partitionBy("category").orderBy("week")  # a category has HISTORY + AHEAD weeks at most
    seen = []
    for ahead in range(1, AHEAD + 1):
        now, then = (own.rowsBetween(-ahead - LEVEL + 1 - back, -ahead - back) for back in (0, _YEAR))
        whole = F.count("revenue").over(then) == LEVEL
        recent = F.when(F.count("revenue").over(now) == F.least(F.lit(LEVEL), F.row_number().over(own) - ahead), F.avg("revenue").over(now))
        seasonal = F.when(whole, F.lag("revenue", _YEAR).over(own) * F.try_divide(F.sum("revenue").over(now), F.sum("revenue").over(then)))
        seen.append(F.struct(F.lit(ahead).alias("weeks_ahead"), recent.alias("recent"), seasonal.alias("seasonal")))
    each = filled.withColumn("seen", F.array(*seen)).select("category", "product_category", "week", "revenue", F.inline("seen"))
    methods = {"recent": F.col("recent"), "seasonal": F.col("seasonal"), "blend": (F.col("recent") + F.col("seasonal")) / 2}
    said = F.array(*[F.struct(F.lit(name).alias("method"), value.alias("forecast")) for name, value in methods.items()])
    return each.select("category", "product_category", "week", "revenue", "weeks_ahead", F.inline(said)).where("forecast IS NOT NULL")


def forecast_revenue(clean: DataFrame) -> DataFrame:
    """Revenue of each category in each of the coming weeks, with a range, the method and its mean error in the trials.

    A category without enough past for a trial has no range.  Without a whole week of orders there is no forecast.
    """
    weekly = weekly_revenue(clean)
    last = last_whole_week(weekly)
    said = _predictions(weekly, last or "1970-01-05")
    ahead = F.datediff("week", F.lit(last).cast("date")) / 7
    off = F.col("revenue") - F.col("forecast")
    trials = said.where((ahead <= 0) & (ahead > -TRIALS)).groupBy("category", "method").agg(
        F.avg(F.abs(off)).alias("mean_error"), F.percentile(off, F.array(F.lit(0.1), F.lit(0.9))).alias("range"))
    coming = said.where(ahead == F.col("weeks_ahead")).join(trials, ["category", "method"], "left")
    best = coming.groupBy("category", "product_category", "week", "weeks_ahead").agg(
        F.min_by(F.struct("method", "forecast", "mean_error", "range"), F.struct(F.col("mean_error").isNull(), "mean_error", "method")).alias("best"))
    value = F.col("best.forecast")
    return best.select("product_category", "week", "weeks_ahead", value.cast(REVENUE).alias("forecast"), (value + F.col("best.range")[0]).cast(REVENUE).alias("low"),
                       (value + F.col("best.range")[1]).cast(REVENUE).alias("high"), "best.method", F.col("best.mean_error").cast(REVENUE).alias("mean_error"))
