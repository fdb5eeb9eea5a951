"""Sales summaries over the clean order table.

The measures behind the sales dashboard: KPI cards, monthly revenue, revenue
by category, order status and payment method breakdowns, customer activity
per month and top products, plus data checks on the clean rows.

Revenue is the sum of ``total_price`` over all clean rows, negative amounts
and every status included.  A NULL group is kept as its own row.  Grand totals
used for shares are scalar subqueries (a one-row aggregate evaluated once and
used as a value), so no step gathers the grouped rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscrub.schemas import MONEY

REVENUE = "decimal(20,2)"


def _revenue(col: str = "total_price") -> F.Column:
    return F.sum(F.col(col)).cast(REVENUE)


def _month(col: str = "order_date") -> F.Column:
    return F.trunc(F.col(col), "month").alias("month")


def kpi_summary(clean: DataFrame) -> DataFrame:
    """Total revenue, distinct orders, average order value and distinct customers."""
    agg = clean.agg(
        F.coalesce(_revenue(), F.lit(0).cast(REVENUE)).alias("total_revenue"),
        F.count_distinct(F.lower("order_id")).alias("total_orders"),
        F.count_distinct(F.lower("customer_id")).alias("total_customers"),
    )
    return agg.select(
        "total_revenue",
        "total_orders",
        F.round(F.try_divide(F.col("total_revenue"), F.col("total_orders")), 2).cast(REVENUE).alias("avg_order_value"),
        "total_customers",
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per calendar month of the order date; undated rows form a NULL month."""
    return clean.groupBy(_month()).agg(_revenue().alias("revenue"))


def revenue_by_category(clean: DataFrame) -> DataFrame:
    """Revenue and share of all revenue per product category (compared ignoring case)."""
    grouped = clean.groupBy(F.lower("product_category").alias("__cat")).agg(
        F.min("product_category").alias("product_category"), _revenue().alias("revenue")
    )
    total = grouped.agg(F.sum("revenue").cast("double")).scalar()
    share = F.when(total != 0, F.col("revenue").cast("double") / total)
    return grouped.select("product_category", "revenue", share.alias("share"))


def order_status_distribution(clean: DataFrame) -> DataFrame:
    """Clean rows and their share per exact order status; Delivered's share is the fulfilment rate."""
    grouped = clean.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = grouped.agg(F.sum("orders").cast("double")).scalar()
    return grouped.select("order_status", "orders", (F.col("orders").cast("double") / total).alias("share"))


def payment_method_analysis(clean: DataFrame) -> DataFrame:
    """Orders, share of orders and revenue per exact payment method."""
    grouped = clean.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")
    )
    total = grouped.agg(F.sum("orders").cast("double")).scalar()
    return grouped.select(
        "payment_method", "orders", (F.col("orders").cast("double") / total).alias("share"), "revenue"
    )


def revenue_by_city(clean: DataFrame) -> DataFrame:
    """Clean rows, revenue and postal code per standardised city (exact; NULL cities form one row)."""
    return clean.groupBy("city").agg(
        F.min("zip_code").alias("zip_code"), F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")
    )


def customer_order_trend(clean: DataFrame) -> DataFrame:
    """Active customers and orders per calendar month (ids compared ignoring case)."""
    return clean.groupBy(_month()).agg(
        F.count_distinct(F.lower("customer_id")).alias("active_customers"),
        F.count_distinct(F.lower("order_id")).alias("orders"),
    )


def payment_method_monthly(clean: DataFrame) -> DataFrame:
    """Clean rows and revenue per calendar month and exact payment method (NULLs as their own groups)."""
    return clean.groupBy(_month(), F.col("payment_method")).agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")
    )


def repeat_customer_rate(clean: DataFrame) -> DataFrame:
    """Per month: active customers, those with more than one distinct order, and their share.

    Two partial-then-final aggregates: orders per (month, customer), then
    customers per month; ids compare ignoring case.
    """
    per_customer = clean.groupBy(_month(), F.lower("customer_id").alias("__customer")).agg(
        F.count_distinct(F.lower("order_id")).alias("__orders")
    )
    monthly = per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("__orders") > 1, F.lit(1))).alias("repeat_customers"),
    )
    return monthly.withColumn(
        "repeat_rate", F.col("repeat_customers").cast("double") / F.col("customers").cast("double")
    )


def product_performance(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue with units sold (a bounded top-k, not a full sort)."""
    grouped = clean.groupBy("product_id").agg(
        _revenue().alias("revenue"), F.sum("quantity").cast("bigint").alias("units_sold")
    )
    return grouped.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("product_id")).limit(k)


def order_date_null_profile(clean: DataFrame) -> DataFrame:
    """Clean rows with and without a parsed order date."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_records"), F.count("order_date").alias("records_with_dates")
    ).withColumn("records_with_null_dates", F.col("total_records") - F.col("records_with_dates"))


def price_consistency_check(clean: DataFrame) -> DataFrame:
    """Clean rows whose total differs from quantity times unit price (exact decimal product)."""
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(21,2)")
    return clean.where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total_price").isNotNull()
        & (expected != F.col("total_price"))
    ).select("order_id", "customer_id", "quantity", "unit_price", "total_price", expected.alias("expected_total"))


def ship_before_order_check(clean: DataFrame) -> DataFrame:
    """Clean rows shipped before they were ordered, with how many days early."""
    return clean.where(F.col("ship_date") < F.col("order_date")).select(
        "order_id", "customer_id", "order_date", "ship_date",
        F.datediff("order_date", "ship_date").cast("int").alias("days_early"),
    )


def product_spot_check(clean: DataFrame, product_name: str) -> DataFrame:
    """Cleaned prices and quantity of one product name (ignoring case and trailing spaces)."""
    wanted = product_name.rstrip(" ").lower()
    return clean.where(F.lower(F.rtrim("product_name")) == F.lit(wanted)).select(
        "order_id", "customer_id", "product_name", "unit_price", "quantity", "total_price"
    )


def dense_id_assignment(clean: DataFrame) -> DataFrame:
    """Key and id of every clean row."""
    return clean.select("order_id", "customer_id", "id")


# Approximate summaries: sketches whose state does not grow with the rows.

def approx_distinct_customers_monthly(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of active customers per month (relative error ``rsd``)."""
    return clean.groupBy(_month()).agg(
        F.approx_count_distinct(F.lower("customer_id"), rsd).cast("double").alias("customers_estimate")
    )


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_order_value_quantiles(clean: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of clean totals; rank error about 1/``accuracy`` of n."""
    qs = list(quantiles)
    agg = clean.agg(F.percentile_approx("total_price", qs, accuracy).alias("__values"))
    return agg.select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("__i", "quantile"), "__values"
    ).select(
        F.col("quantile").cast("double").alias("quantile"),
        F.col("__values")[F.col("__i")].cast(MONEY).alias("total_price"),
    )


def discount_code_usage(clean: DataFrame) -> DataFrame:
    """Clean rows, revenue and average order value per discount code and calendar month, to measure promotions.

    Rows without a code or without a date form groups of their own.
    """
    grouped = clean.groupBy("discount_code", _month()).agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"))
    average = F.round(F.col("revenue") / F.col("orders"), 2).cast("decimal(20,2)")
    return grouped.withColumn("avg_order_value", average)
