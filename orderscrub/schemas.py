"""Declared schemas of the raw, clean and lookup tables.

Raw data lands as text and gets its types during cleaning, so the raw schemas
are all strings and are always passed explicitly: type inference would turn
postal codes such as ``08001`` into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 text columns of an order export, in table order.
RAW_TEXT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "ship_date",
    "product_id",
    "product_category",
    "product_name",
    "quantity",
    "unit_price",
    "total_price",
    "discount_code",
    "payment_method",
    "city",
    "zip_code",
    "order_status",
]

KEY_COLUMNS = ["order_id", "customer_id"]

LANDING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS])

STAGING_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
)

MONEY = T.DecimalType(10, 2)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("ship_date", T.DateType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("unit_price", MONEY, True),
        T.StructField("total_price", MONEY, True),
        T.StructField("discount_code", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("zip_code", T.StringType(), True),
        T.StructField("order_status", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

POSTCODE_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType(), True), T.StructField("zip_code", T.StringType(), True)]
)
