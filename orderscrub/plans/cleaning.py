"""The raw-to-clean pipeline.

``clean_orders`` builds the typed clean order table from the staged export in
one pass: keep one survivor per order key (a partial-then-final aggregate),
clean every column with JVM-side expressions, map cities and their postal
codes once per distinct spelling and join them back through a size-checked
broadcast, and number the rows with dense ids.

Two presets exist.  ``corrected`` (default) applies fixed rules; ``as_written``
reproduces what the original cleaning script computes, defects included.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscrub import config
from orderscrub.functions import cities, dates, labels, money
from orderscrub.functions.text import clean_product_field, parse_int_text, trim_text
from orderscrub.operators import survivors
from orderscrub.operators.ids import assign_dense_ids
from orderscrub.operators.lookup import attach_postcode, postcode_lookup
from orderscrub.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, KEY_COLUMNS, RAW_TEXT_COLUMNS

PRESETS = ("corrected", "as_written")


def cleaned_values(preset: str = "corrected") -> dict[str, F.Column]:
    """Column expressions that turn survivor text columns into clean values.

    The city is not among them: it is mapped once per distinct raw spelling by
    ``city_mapping`` and joined back.
    """
    if preset == "corrected":
        return {
            "order_date": dates.parse_order_date("order_date"),
            "ship_date": dates.parse_order_date("ship_date"),
            "product_id": clean_product_field("product_id"),
            "product_category": clean_product_field("product_category"),
            "product_name": clean_product_field("product_name"),
            "quantity": parse_int_text("quantity"),
            "unit_price": money.clean_unit_price("unit_price"),
            "total_price": money.clean_total_price("total_price"),
            "discount_code": labels.clean_discount_code("discount_code"),
            "payment_method": labels.clean_payment_method("payment_method"),
            "order_status": labels.clean_order_status("order_status"),
        }
    if preset == "as_written":
        order_date = dates.parse_order_date_as_written("order_date")
        return {
            "order_date": order_date,
            # The original script parses the ship date from the order date.
            "ship_date": order_date,
            "product_id": clean_product_field("product_id"),
            "product_category": clean_product_field("product_category"),
            "product_name": clean_product_field("product_name"),
            "quantity": parse_int_text("quantity", blank_as_zero=True),
            "unit_price": money.clean_unit_price_as_written("unit_price"),
            "total_price": money.clean_total_price_as_written("total_price"),
            "discount_code": labels.clean_discount_code_as_written("discount_code"),
            "payment_method": labels.clean_payment_method_as_written("payment_method"),
            "order_status": labels.clean_order_status_as_written("order_status"),
        }
    raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")


def missing_key_report(staged: DataFrame) -> DataFrame:
    """Raw rows whose order or customer id is missing, flagged with the first missing id.

    These rows cannot be placed in the clean table and are kept here as a
    quarantine instead.
    """
    o, c = trim_text("order_id"), trim_text("customer_id")
    order_missing = o.isNull() | (o == F.lit(""))
    customer_missing = c.isNull() | (c == F.lit(""))
    return staged.where(order_missing | customer_missing).withColumn(
        "data_quality_flag",
        F.when(order_missing, F.lit("missing order_id")).otherwise(F.lit("missing customer_id")),
    )


CITY_CLEANERS = {"corrected": cities.standardize_city, "as_written": cities.standardize_city_as_written}

# Largest number of distinct raw city spellings broadcast to the executors.
CITY_MAP_BROADCAST_LIMIT = 1_000_000


def city_mapping(staged: DataFrame, postcodes: DataFrame | None, preset: str = "corrected") -> DataFrame:
    """Clean city and postal code for every distinct raw city spelling.

    Raw spellings repeat heavily, so the 59-branch rule chain and the lookup
    run once per spelling instead of once per row.  The mapping is computed
    from the city column alone (a one-column scan with a partial distinct),
    then written to the checkpoint folder so that its size check and its use
    read the same small result.
    """
    config.work_dir(staged.sparkSession)
    distinct = staged.select(F.col("city").alias("__raw_city")).where(F.col("__raw_city").isNotNull()).distinct()
    mapped = distinct.select("__raw_city", CITY_CLEANERS[preset]("__raw_city").alias("city"))
    if postcodes is None:
        mapped = mapped.withColumn("zip_code", F.lit(None).cast("string"))
    else:
        mapped = attach_postcode(mapped, "city", postcode_lookup(postcodes, reject_any_repeat=True), "zip_code")
    return mapped.checkpoint(eager=True)


def with_clean_city(rows: DataFrame, staged: DataFrame, postcodes: DataFrame | None, preset: str) -> DataFrame:
    """Replace the raw ``city`` of ``rows`` by the clean one and set ``zip_code``.

    Distinct spellings are few next to the rows, so their mapping is broadcast.
    Should they exceed the limit, the rules run on the rows themselves, and no
    join on the raw city gathers a frequent name in one task.
    """
    mapping = city_mapping(staged, postcodes, preset)
    if mapping.count() <= CITY_MAP_BROADCAST_LIMIT:
        return rows.withColumnRenamed("city", "__raw_city").drop("zip_code").join(F.broadcast(mapping), "__raw_city", "left")
    cleaned = rows.withColumn("city", CITY_CLEANERS[preset]("city"))
    if postcodes is None:
        return cleaned.withColumn("zip_code", F.lit(None).cast("string"))
    return attach_postcode(cleaned, "city", postcode_lookup(postcodes, reject_any_repeat=True), "zip_code")


def clean_rows(staged: DataFrame, postcodes: DataFrame | None, preset: str = "corrected",
               with_city: bool = True) -> DataFrame:
    """Clean rows without id and created_at, keyed by ``order_id_key, customer_id_key``.

    Rows with a missing id are left out under ``corrected`` (see
    ``missing_key_report``); under ``as_written`` they form keys of their own.
    Without ``postcodes`` the ``zip_code`` column is NULL and no lookup is
    read.  With ``with_city`` off, ``city`` and ``zip_code`` are NULL and the
    city mapping is skipped; the sales reports use that form, as none of them
    reads either column.
    """
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}")
    raw = staged.select(*RAW_TEXT_COLUMNS)
    if preset == "corrected":
        kept = survivors.keep_survivors(raw)
    else:
        kept = survivors.keep_survivors_as_written(raw)
    return clean_survivors(kept, staged, postcodes, preset, with_city)


def clean_survivors(kept: DataFrame, staged: DataFrame, postcodes: DataFrame | None, preset: str = "corrected",
                    with_city: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Clean rows of survivors that are chosen already; ``staged`` has their cities.

    ``kept`` has the folded keys and the text columns; its columns ``extra`` are passed on.
    """
    cleaned = kept.withColumns({k: trim_text(k) for k in KEY_COLUMNS}).withColumns(cleaned_values(preset))
    if with_city:
        cleaned = with_clean_city(cleaned, staged, postcodes, preset)
    else:
        cleaned = cleaned.withColumns({"city": F.lit(None).cast("string"), "zip_code": F.lit(None).cast("string")})
    return cleaned.select(*survivors.FOLDED_KEYS, *[c for c in CLEAN_COLUMNS if c not in ("id", "created_at")], *extra)


def clean_order_lines(staged: DataFrame, postcodes: DataFrame | None) -> DataFrame:
    """Every product line of every order, cleaned with the corrected rules.

    The clean order table keeps one survivor per order and customer, so extra
    product lines of an order are not in it.  This keeps one survivor per
    order, customer and product id (trimmed, ignoring case; a blank or NULL
    product id is one line of its order) and cleans it exactly like the order
    table, city and postal code included.
    """
    raw = staged.select(*RAW_TEXT_COLUMNS)
    kept = survivors.keep_survivors(raw, extra_keys=["product_id"])
    cleaned = kept.withColumns(cleaned_values("corrected"))
    joined = with_clean_city(cleaned, staged, postcodes, "corrected")
    return joined.select(*[c for c in CLEAN_COLUMNS if c not in ("id", "created_at")])


def clean_keys(staged: DataFrame, preset: str = "corrected") -> DataFrame:
    """The folded keys of the clean table, from a scan of the two id columns only."""
    ids = staged.select("order_id", "customer_id")
    if preset == "corrected":
        ids = ids.where(survivors.has_key())
    return ids.select(*survivors.key_columns()).distinct()


def with_ids_and_time(rows: DataFrame, created_at: _dt.datetime | None = None, start: int = 1,
                      keys_only: DataFrame | None = None) -> DataFrame:
    """Number clean rows 1..n by key and stamp the run time; returns the clean schema."""
    stamp = created_at or config.run_clock()
    numbered = assign_dense_ids(rows, survivors.FOLDED_KEYS, "id", start=start, keys_only=keys_only)
    return numbered.withColumn("created_at", F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz")).select(*CLEAN_COLUMNS)


def clean_orders(staged: DataFrame, postcodes: DataFrame, preset: str = "corrected",
                 created_at: _dt.datetime | None = None) -> DataFrame:
    """The clean order table, one row per order and customer, as a lazy DataFrame."""
    return with_ids_and_time(clean_rows(staged, postcodes, preset), created_at,
                             keys_only=clean_keys(staged, preset))


def write_clean_orders(staged: DataFrame, postcodes: DataFrame, clean_path: str,
                       report_path: str | None = None, preset: str = "corrected") -> DataFrame:
    """Rebuild the clean table at ``clean_path`` (replacing it) and the missing-key report.

    The run is deterministic apart from ``created_at``, so a rerun after a
    stop part-way writes the same table again.  Returns the table read back.
    """
    spark = staged.sparkSession
    clean_orders(staged, postcodes, preset).write.mode("overwrite").parquet(clean_path)
    if report_path is not None:
        missing_key_report(staged).write.mode("overwrite").parquet(report_path)
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)

