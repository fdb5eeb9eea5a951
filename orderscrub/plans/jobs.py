"""One ``(spark, data_dir)`` function per named query.

``data_dir`` is a folder holding the Parquet tables ``staged_orders``,
``landed_orders`` and ``city_postcodes``.  Each function reads what it needs
from there and returns a DataFrame; the ones that maintain tables write them
under the shared work folder (``spark.checkpoint.dir``) and return what they
read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.functions import cities, dates, labels, money
from orderscrub.functions.text import clean_product_field, parse_int_text
from orderscrub.operators import fuzzy, profiling, survivors
from orderscrub.plans import (
    audits, clean_store, cleaning, dashboard_updates, delivery_loads, forecast, insights, periods, prices, profiles, reports, sales_model, withdrawal,
)
from orderscrub.schemas import RAW_TEXT_COLUMNS
from orderscrub.sources import deliveries, tables


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    config.apply_defaults(spark)
    return tables.read_staged(spark, data_dir)


def _postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_postcodes(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str, preset: str = "corrected") -> DataFrame:
    """Clean rows for the reports: no id or created_at, and no city or postal code (none reads them)."""
    return cleaning.clean_rows(_staged(spark, data_dir), None, preset, with_city=False)


# City rules -----------------------------------------------------------------

def city_batch_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the city rules for raw values starting with A."""
    return profiles.city_batch_dry_run(_staged(spark, data_dir), "a")


def city_batch_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the city rules for raw values starting with B."""
    return profiles.city_batch_dry_run(_staged(spark, data_dir), "b")


def city_batch_c_to_i(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the city rules for raw values from C up to but not including J."""
    return profiles.city_batch_dry_run(_staged(spark, data_dir), "c_to_i")


def city_batch_l_to_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the city rules for raw values from L up to but not including O."""
    return profiles.city_batch_dry_run(_staged(spark, data_dir), "l_to_n")


def city_batch_o_to_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the city rules for raw values from O on."""
    return profiles.city_batch_dry_run(_staged(spark, data_dir), "o_to_z")


def standardize_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw city beside its canonical name (corrected rules)."""
    return profiles.value_map(_staged(spark, data_dir), "city", cities.standardize_city, "city")


def standardize_city_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw city beside the name the original script gives it."""
    return profiles.value_map(_staged(spark, data_dir), "city", cities.standardize_city_as_written, "city")


def preview_city_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five city rule dry runs side by side."""
    return profiles.preview_city_rules(_staged(spark, data_dir))


def unmapped_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised cities with no postal code, with row counts."""
    return profiles.unmapped_city_report(_staged(spark, data_dir), _postcodes(spark, data_dir))


def lookup_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal code of each distinct raw city from the lookup (exact city, any case)."""
    return profiles.lookup_postcodes(_staged(spark, data_dir), _postcodes(spark, data_dir))


def fuzzy_city_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest canonical city by edit distance for each distinct raw city."""
    return fuzzy.nearest_names(_staged(spark, data_dir), "city", _postcodes(spark, data_dir), "city")


# Column cleaners as value maps ---------------------------------------------

def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw order date beside its date under the corrected styles."""
    return profiles.value_map(_staged(spark, data_dir), "order_date", dates.parse_order_date, "order_date")


def parse_order_date_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw order date beside the date the original script gives it."""
    return profiles.value_map(_staged(spark, data_dir), "order_date", dates.parse_order_date_as_written, "order_date")


def parse_ship_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw ship date beside its date, read from the ship date itself."""
    return profiles.value_map(_staged(spark, data_dir), "ship_date", dates.parse_order_date, "ship_date")


def clean_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw product triple beside its trimmed, blank-as-NULL fields."""
    return profiles.product_value_map(_staged(spark, data_dir), clean_product_field)


def clean_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw quantity beside its integer (blank and non-integers NULL)."""
    return profiles.value_map(_staged(spark, data_dir), "quantity", parse_int_text, "quantity")


def clean_quantity_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw quantity beside its integer, a blank counting as zero."""
    return profiles.value_map(
        _staged(spark, data_dir), "quantity", lambda c: parse_int_text(c, blank_as_zero=True), "quantity"
    )


def clean_discount_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw discount code beside its trimmed upper-case code or NULL."""
    return profiles.value_map(_staged(spark, data_dir), "discount_code", labels.clean_discount_code, "discount_code")


def clean_discount_code_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw discount code as the original script maps it."""
    return profiles.value_map(
        _staged(spark, data_dir), "discount_code", labels.clean_discount_code_as_written, "discount_code"
    )


def clean_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw payment method beside its canonical label."""
    return profiles.value_map(_staged(spark, data_dir), "payment_method", labels.clean_payment_method, "payment_method")


def clean_payment_method_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw payment method as the original script maps it."""
    return profiles.value_map(
        _staged(spark, data_dir), "payment_method", labels.clean_payment_method_as_written, "payment_method"
    )


def clean_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw order status beside its canonical label."""
    return profiles.value_map(_staged(spark, data_dir), "order_status", labels.clean_order_status, "order_status")


def clean_order_status_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw order status as the original script maps it."""
    return profiles.value_map(
        _staged(spark, data_dir), "order_status", labels.clean_order_status_as_written, "order_status"
    )


def clean_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw unit price beside its amount under the corrected money rule."""
    return profiles.value_map(_staged(spark, data_dir), "unit_price", money.clean_unit_price, "unit_price")


def clean_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw total price beside its amount under the corrected money rule."""
    return profiles.value_map(_staged(spark, data_dir), "total_price", money.clean_total_price, "total_price")


def clean_unit_price_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw unit price beside the amount the original script computes."""
    return profiles.value_map(_staged(spark, data_dir), "unit_price", money.clean_unit_price_as_written, "unit_price")


def clean_total_price_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw total price beside the amount the original script computes."""
    return profiles.value_map(
        _staged(spark, data_dir), "total_price", money.clean_total_price_as_written, "total_price"
    )


# Money profiling ------------------------------------------------------------

def unparseable_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw unit and total prices that are no number once $ , ( ) are removed."""
    return profiles.unparseable_price_report(_staged(spark, data_dir))


def unparseable_totals_dollar_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw total prices that are no number once only $ is removed."""
    return profiles.unparseable_totals_dollar_only(_staged(spark, data_dir))


def preview_accounting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw total beside its accounting-stripped amount."""
    return profiles.preview_accounting_totals(_staged(spark, data_dir))


def preview_stripped_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw prices beside their text with currency tokens, separators and dots removed."""
    return profiles.preview_stripped_money(_staged(spark, data_dir))


def unit_price_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each exact raw unit price text occurs."""
    return profiling.value_frequency(_staged(spark, data_dir), "unit_price")


def top_total_price_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent raw total price texts."""
    return profiling.top_k_frequent(_staged(spark, data_dir), "total_price", 20)


def price_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose total differs from quantity times unit price."""
    return reports.price_consistency_check(_clean(spark, data_dir))


# Raw profiling ---------------------------------------------------------------

def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of staged rows."""
    return profiling.row_count(_staged(spark, data_dir))


def distinct_column_values(spark: SparkSession, data_dir: str, column: str = "city") -> DataFrame:
    """Distinct exact spellings of one staged column (city by default)."""
    if column not in RAW_TEXT_COLUMNS:
        raise ValueError(f"{column!r} is not a raw text column")
    return profiling.distinct_values(_staged(spark, data_dir), column)


def distinct_values_folded(spark: SparkSession, data_dir: str, column: str = "payment_method") -> DataFrame:
    """Distinct values of one staged column as a case-insensitive database sees them."""
    if column not in RAW_TEXT_COLUMNS:
        raise ValueError(f"{column!r} is not a raw text column")
    return profiling.distinct_values_folded(_staged(spark, data_dir), column)


def product_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw product id, category and name combinations."""
    return profiling.distinct_tuples(_staged(spark, data_dir), ["product_id", "product_category", "product_name"])


def sorted_quantity_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw quantity texts with their place in text order."""
    return profiles.sorted_quantity_values(_staged(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty staged rows by load time and content."""
    return profiles.preview_staged_rows(_staged(spark, data_dir), 20)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged column's position, type and non-null count."""
    return tables.describe_columns(_staged(spark, data_dir))


def negative_quantity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose quantity is minus one."""
    return profiles.negative_quantity_rows(_staged(spark, data_dir))


def product_spot_check(spark: SparkSession, data_dir: str, product_name: str | None = None) -> DataFrame:
    """Spot check one product name; by default the most frequent clean name."""
    clean = _clean(spark, data_dir)
    if product_name is not None:
        return reports.product_spot_check(clean, product_name)
    folded = F.lower(F.rtrim("product_name"))
    top = (
        clean.where(F.col("product_name").isNotNull())
        .groupBy(folded.alias("__name"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .orderBy(F.desc("__n"), F.asc("__name"))
        .limit(1)
    )
    return clean.withColumn("__name", folded).join(F.broadcast(top), "__name").select(
        "order_id", "customer_id", "product_name", "unit_price", "quantity", "total_price"
    )


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows loaded more than once with identical content."""
    return profiles.exact_duplicate_rows(_staged(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per month and how many arrived over 30 days after their order."""
    return profiles.late_arrival_report(_staged(spark, data_dir))


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, blanks, parser rejects and distinct values per staged column."""
    return profiles.data_quality_scorecard(_staged(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys with several raw rows, and how many of those differ."""
    return profiles.duplicate_key_report(_staged(spark, data_dir))


def missing_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows without an order or customer id, flagged, as a quarantine."""
    return cleaning.missing_key_report(_staged(spark, data_dir))


def distinct_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed order and customer id pairs, compared ignoring case."""
    return survivors.distinct_keys(_staged(spark, data_dir))


def reconcile_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the landing drop and the staging table side by side."""
    return profiling.labelled_counts(
        {"staged_orders": _staged(spark, data_dir), "landed_orders": tables.read_landed(spark, data_dir)}
    )


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product line of each order, cleaned like the order table (which keeps one line per order)."""
    return cleaning.clean_order_lines(_staged(spark, data_dir), _postcodes(spark, data_dir))


def survivor_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month, order keys first seen and keys whose survivor changes, to size reprocessing."""
    return profiles.survivor_change_report(_staged(spark, data_dir))


def city_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and spellings each corrected city rule decides, dead rules included."""
    return profiles.city_rule_coverage(_staged(spark, data_dir), "corrected")


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean keys whose surviving date, quantity or price text fails its parser."""
    return profiles.parse_failures(_staged(spark, data_dir))


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city spellings holding more than one percent of staged rows."""
    return profiles.approx_frequent_cities(_staged(spark, data_dir))


# Sales reports ---------------------------------------------------------------

def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard KPI cards over the clean orders."""
    return reports.kpi_summary(_clean(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month of order date."""
    return reports.monthly_revenue(_clean(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and its share per product category."""
    return reports.revenue_by_category(_clean(spark, data_dir))


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and their share per order status."""
    return reports.order_status_distribution(_clean(spark, data_dir))


def payment_method_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, share and revenue per payment method."""
    return reports.payment_method_analysis(_clean(spark, data_dir))


def customer_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and orders per month."""
    return reports.customer_order_trend(_clean(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and postal code per standardised city: the geography view of the dashboard."""
    staged, postcodes = _staged(spark, data_dir), _postcodes(spark, data_dir)
    return reports.revenue_by_city(cleaning.clean_rows(staged, postcodes))


def payment_method_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per payment method and month: the payment trend of the dashboard."""
    return reports.payment_method_monthly(_clean(spark, data_dir))


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's customers who placed more than one order that month."""
    return reports.repeat_customer_rate(_clean(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by revenue with units sold."""
    return reports.product_performance(_clean(spark, data_dir), 10)


def order_date_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with and without a parsed order date."""
    return reports.order_date_null_profile(_clean(spark, data_dir))


def ship_before_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows shipped before they were ordered."""
    return reports.ship_before_order_check(_clean(spark, data_dir))


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of active customers per month."""
    return reports.approx_distinct_customers_monthly(_clean(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of order-value quartiles and high percentiles."""
    return reports.approx_order_value_quantiles(_clean(spark, data_dir))


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and dense id 1..n of every clean row."""
    staged = _staged(spark, data_dir)
    return reports.dense_id_assignment(
        cleaning.with_ids_and_time(_clean(spark, data_dir), keys_only=cleaning.clean_keys(staged)))


# Table-maintaining jobs --------------------------------------------------------

def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table and the missing-key report in the work folder; return the table."""
    staged, postcodes = _staged(spark, data_dir), _postcodes(spark, data_dir)
    return cleaning.write_clean_orders(
        staged, postcodes, config.table_path(spark, "clean_orders"),
        config.table_path(spark, "missing_key_report"), preset="corrected",
    )


def clean_orders_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table exactly as the original script computes it; return the table."""
    staged, postcodes = _staged(spark, data_dir), _postcodes(spark, data_dir)
    return cleaning.write_clean_orders(
        staged, postcodes, config.table_path(spark, "clean_orders_as_written"), None, preset="as_written"
    )


def snapshot_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table, copy it to a backup table and return the backup."""
    clean_orders(spark, data_dir)
    return tables.snapshot_table(
        spark, config.table_path(spark, "clean_orders"), config.table_path(spark, "clean_orders_backup")
    )


def refresh_sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard tables from one materialised clean table; return the KPI row."""
    from orderscrub.plans import dashboard

    return dashboard.refresh(spark, _staged(spark, data_dir), config.table_path(spark, "dashboard"))



def merge_landing_into_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean store over staging, then merge the landed drop into it; return the clean table."""
    postcodes, landed = _postcodes(spark, data_dir), tables.read_landed(spark, data_dir)
    folder = config.run_folder(spark, "merge")
    clean_store.create(_staged(spark, data_dir), postcodes, folder)
    clean_store.merge_drop(spark, folder, "landed_orders", landed, postcodes)
    # One folder for each drop, so that the report keeps what earlier drops left.
    cleaning.missing_key_report(tables.stamp_loaded_at(landed)).write.mode("overwrite").parquet(f"{folder}/missing_key_report/drop=landed_orders")
    return clean_store.read_clean(spark, folder)


#: A load that turned out to be faulty: rows loaded from the first time up to, but not including, the second.
FAULTY_LOAD = (_dt.datetime(2024, 11, 25), _dt.datetime(2024, 12, 2))


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the faulty load of one week back out of staging, the clean table and the missing-key report; return the clean table."""
    folder, postcodes = config.run_folder(spark, "withdraw"), _postcodes(spark, data_dir)
    staged = _staged(spark, data_dir)
    clean_store.create(staged, postcodes, folder)
    withdrawal.create_dated(staged, folder)
    withdrawal.withdraw_load(spark, folder, "faulty-week", *FAULTY_LOAD, postcodes)
    return clean_store.read_clean(spark, folder)


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring order statuses and ship dates of the clean table up to date from the landed drop; return the table."""
    from orderscrub.plans import merge

    base = cleaning.write_clean_orders(_staged(spark, data_dir), _postcodes(spark, data_dir), config.table_path(spark, "status_base"))
    path = config.table_path(spark, "status_result")
    merge.update_statuses(base, tables.read_landed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def discount_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and average order value per discount code and month."""
    return reports.discount_code_usage(_clean(spark, data_dir))


def seed_new_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give orders that only the landed drop has their rows and ids in the clean table; return the table."""
    from orderscrub.plans import merge

    base = cleaning.write_clean_orders(_staged(spark, data_dir), _postcodes(spark, data_dir), config.table_path(spark, "seed_base"))
    return _written(merge.seed_new_keys(base, tables.read_landed(spark, data_dir)), "seed_result")


# Customers, products, shipping, rules and types ---------------------------------

def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a table of the work folder and read it back."""
    path = config.table_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return insights.cohort_retention(_clean(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and revenue of every customer, each scored from 1 to 5."""
    return insights.score_customers(_written(insights.customer_rfm(_clean(spark, data_dir)), "customer_rfm"))


def build_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product table: one name and category per product id."""
    return _written(insights.product_catalog(_staged(spark, data_dir)), "product_catalog")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs in common orders with their lift, for recommendations."""
    return insights.products_bought_together(_staged(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cube of revenue, orders and customers behind the dashboard's filters."""
    return _written(insights.sales_cube(_written(_clean(spark, data_dir), "sales_cube_rows")), "sales_cube")


def shipping_time_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment per month."""
    return insights.shipping_time(_clean(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each order line held a status, rebuilt from repeated exports."""
    return insights.order_status_history(_staged(spark, data_dir))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the corrected rules change against the original script's, column by column."""
    staged, postcodes = _staged(spark, data_dir), _postcodes(spark, data_dir)
    return insights.rule_change_impact(cleaning.clean_rows(staged, postcodes, "as_written"), cleaning.clean_rows(staged, postcodes))


def retype_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers that proposed types for quantity and prices would lose or round."""
    return insights.retype_check(_staged(spark, data_dir))


# Repeated deliveries of export files ----------------------------------------------

def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivery of an export file, whether it is a repeat and how many lines are new."""
    config.apply_defaults(spark)
    return deliveries.redelivery_report(deliveries.read_deliveries(spark, data_dir))


def stage_export_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files into a new staging table, every line once however often its file came."""
    config.apply_defaults(spark)
    return deliveries.stage_deliveries(deliveries.read_deliveries(spark, data_dir), config.run_folder(spark, "deliveries"))


def load_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables over staging, then load all delivered export files; return what each delivery changed."""
    folder, postcodes = config.run_folder(spark, "daily"), _postcodes(spark, data_dir)
    delivery_loads.create(_staged(spark, data_dir), postcodes, folder)
    return delivery_loads.load(spark, folder, deliveries.read_deliveries(spark, data_dir), postcodes)


# Reports kept up to date, data model, audits ---------------------------------------

def update_dashboard_after_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write store and dashboard over staging, merge the landed drop, update the reports from its changes; return what changed."""
    folder, postcodes = config.run_folder(spark, "dashboard-update"), _postcodes(spark, data_dir)
    dashboard_updates.create(clean_store.create(_staged(spark, data_dir), postcodes, f"{folder}/store"), f"{folder}/dashboard")
    clean_store.merge_drop(spark, f"{folder}/store", "landed_orders", tables.read_landed(spark, data_dir), postcodes)
    changes = clean_store.read_changes(spark, f"{folder}/store", "landed_orders")
    return dashboard_updates.update(spark, f"{folder}/dashboard", "landed_orders", changes)


def kpis_for_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI cards of every range of months, for the dashboard's date slicer."""
    return _written(periods.period_kpis(_written(_clean(spark, data_dir), "period_rows")), "period_kpis")


def publish_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales table and its six describing tables; return the sales table."""
    staged = _staged(spark, data_dir)
    clean = _written(cleaning.clean_rows(staged, _postcodes(spark, data_dir)), "sales_model_rows")
    return sales_model.publish(spark, clean, insights.product_catalog(staged), config.table_path(spark, "sales_model"))


def repair_misread_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table with repaired prices; return the rows that were repaired."""
    staged, folder = _staged(spark, data_dir), config.run_folder(spark, "prices")
    clean = clean_store.create(staged, _postcodes(spark, data_dir), folder)
    repaired = prices.repair_prices(clean, clean_store.read_survivors(spark, folder), prices.usual_prices(staged))
    repaired.write.parquet(f"{folder}/repaired")
    return prices.changed_prices(spark.read.parquet(f"{folder}/repaired"))


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of every product category in the coming eight weeks, from clean rows with repaired prices."""
    staged = _staged(spark, data_dir)
    stored = _written(survivors.raw_survivors(staged), "forecast_survivors")
    clean = cleaning.clean_rows(stored, None, with_city=False)
    return forecast.forecast_revenue(_written(prices.repair_prices(clean, stored, prices.usual_prices(staged)), "forecast_rows"))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue of staging by what becomes of them on the way to the dashboard."""
    return audits.revenue_reconciliation(_staged(spark, data_dir))


def value_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formats in every raw column of staging and the landed drop."""
    return audits.value_formats(_staged(spark, data_dir), tables.read_landed(spark, data_dir))


def profile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a profile of every raw column per month of loading; return them with those of the whole table."""
    path = f"{config.run_folder(spark, 'profiles')}/months"
    audits.store_profiles(_staged(spark, data_dir), path)
    return audits.read_profiles(spark, path)
