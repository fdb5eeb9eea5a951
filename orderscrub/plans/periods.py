"""KPI cards for every range of months, from one pass over the clean rows.

An order or customer counts once in a period, however many of its months it
appears in.  It is counted at its first appearance there: the month m counts for
all periods that include m but not the month of the appearance before.  So all
distinct counts follow from a small table of (month before, month, number), and
no period needs the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscrub.plans.reports import REVENUE

_MEASURES = ("revenue", "orders", "customers")


def _appearances(dated: DataFrame, key: str, measure: str) -> DataFrame:
    """How many keys appear in a month, by the month in which they appeared before (NULL: never)."""
    before = F.lag("month").over(Window.partitionBy(key).orderBy("month"))
    return dated.select(key, "month").distinct().select(before.alias("before"), "month").groupBy("before", "month").agg(
        F.count(F.lit(1)).alias(measure))


def period_kpis(clean: DataFrame) -> DataFrame:
    """Revenue, distinct orders, average order value and distinct customers of every period.

    A period runs from one month with dated rows to another or the same.  Rows
    without an order date don't count.
    """
    dated = clean.where(F.col("order_date").isNotNull()).select(
        F.trunc("order_date", "month").alias("month"), F.lower("order_id").alias("order_key"), F.lower("customer_id").alias("customer_key"), "total_price")
    months = dated.select("month").distinct().agg(F.sort_array(F.collect_list("month"))).scalar()  # one value for each calendar month

    def starts(after: Column | None) -> Column:
        return F.explode(F.filter(F.col("months"), lambda m: (m <= F.col("month")) & (F.lit(True) if after is None else after.isNull() | (m > after))))

    revenue = dated.groupBy("month").agg(F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    parts = [revenue.withColumn("months", months).select(starts(None).alias("first_month"), "month", "revenue"),
             *[_appearances(dated, key, measure).withColumn("months", months).select(starts(F.col("before")).alias("first_month"), "month", measure)
               for key, measure in (("order_key", "orders"), ("customer_key", "customers"))]]
    found = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    ending = found.groupBy("first_month", F.col("month").alias("last_month")).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in _MEASURES])
    upto = Window.partitionBy("first_month").orderBy("last_month")
    total = ending.select("first_month", "last_month", *[F.sum(m).over(upto).alias(m) for m in _MEASURES])
    amount = F.col("revenue").cast(REVENUE)
    return total.select("first_month", "last_month", amount.alias("total_revenue"), F.col("orders").cast("bigint").alias("total_orders"),
                        F.round(amount / F.col("orders"), 2).cast(REVENUE).alias("avg_order_value"), F.col("customers").cast("bigint").alias("total_customers"))
