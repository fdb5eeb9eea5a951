"""Rebuild the sales dashboard tables.

The clean rows are computed once and written to the work folder; every
report then reads that table, so the cleaning pipeline runs a single time.
No report reads the city or postal code, so those are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscrub.plans import cleaning, reports

REPORTS = {
    "kpi_summary": reports.kpi_summary,
    "monthly_revenue": reports.monthly_revenue,
    "revenue_by_category": reports.revenue_by_category,
    "order_status_distribution": reports.order_status_distribution,
    "payment_method_analysis": reports.payment_method_analysis,
}


def refresh(spark: SparkSession, staged: DataFrame, folder: str) -> DataFrame:
    """Write the clean rows and the five report tables under ``folder``; return the KPI row."""
    clean_path = f"{folder}/clean_rows"
    cleaning.clean_rows(staged, None, with_city=False).write.mode("overwrite").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    for name, build in REPORTS.items():
        build(clean).write.mode("overwrite").parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/kpi_summary")
