"""The dashboard's data model: one sales table and the tables that describe its keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub.operators.ids import assign_dense_ids

_FACTS = ["order_id", "customer_id", "quantity", "unit_price", "total_price", "discount_code"]


@dataclass(frozen=True)
class Dimension:
    """A describing table: its key column, the clean columns it describes, and whether case matters in them."""

    table: str
    key: str
    columns: tuple[str, ...]
    folded: bool = False

    def values(self) -> dict[str, Column]:
        return {f"__{c}": F.lower(c) if self.folded else F.col(c) for c in self.columns}


DIMENSIONS = (
    Dimension("customers", "customer_key", ("customer_id",), folded=True),
    Dimension("products", "product_key", ("product_id",), folded=True),
    Dimension("places", "place_key", ("city", "zip_code")),
    Dimension("payment_methods", "payment_key", ("payment_method",)),
    Dimension("statuses", "status_key", ("order_status",)),
)


def date_key(day: str) -> Column:
    """A date as the number yyyyMMdd; 0 without one."""
    return F.coalesce(F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(0)).cast("bigint")


def _matched(name: str) -> list[Column]:
    """Keys that are equal exactly if the values are, NULL included."""
    return [F.col(name).isNull().alias(f"{name}_none"), F.coalesce(name, F.lit("")).alias(f"{name}_text")]


def describe(clean: DataFrame, dimension: Dimension) -> DataFrame:
    """Every combination of values once, with a key from 1; NULL is a value like others."""
    shown = clean.groupBy(*[v.alias(n) for n, v in dimension.values().items()]).agg(*[F.min(c).alias(c) for c in dimension.columns])
    matched = shown.select(*dimension.columns, *[m for n in dimension.values() for m in _matched(n)])
    order = [c for c in matched.columns if c not in dimension.columns]
    return assign_dense_ids(matched, order, dimension.key)


def publish(spark: SparkSession, clean: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Write the sales table and its six describing tables under ``folder``; returns the sales table.

    ``catalog`` has name and category of each product.  Raises ``ValueError`` if
    a sales key is missing or repeated in its describing table.
    """
    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    days = clean.select(F.explode(F.array("order_date", "ship_date")).alias("date")).distinct()
    dates = days.select(date_key("date").alias("date_key"), "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                        F.month("date").alias("month"), F.weekday("date").alias("weekday"))
    tables = {"dates": (written(dates, "dates"), "date_key", ["order_date_key", "ship_date_key"])}
    sales = clean.withColumns({"order_date_key": date_key("order_date"), "ship_date_key": date_key("ship_date")})
    for dimension in DIMENSIONS:
        found = describe(clean, dimension)
        matched = [c for c in found.columns if c.startswith("__")]
        stored = written(found, f"keys/{dimension.table}")
        table = stored.drop(*matched)
        if dimension.table == "products":
            names = catalog.select(F.lower("product_id").alias("__id"), "product_name", "product_category")
            table = table.join(names, F.lower("product_id") == F.col("__id"), "left").drop("__id")
        tables[dimension.table] = written(table, dimension.table), dimension.key, [dimension.key]
        sales = sales.withColumns(dimension.values())
        sales = sales.select("*", *[m for n in dimension.values() for m in _matched(n)]).join(stored.select(dimension.key, *matched), matched, "left").drop(
            *matched, *dimension.values())
    keys = [k for _, _, own in tables.values() for k in own]
    sales = written(sales.select(*_FACTS[:2], *keys, *_FACTS[2:]), "sales")
    for name, (table, key, own) in tables.items():
        if not table.groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"a key is repeated in {name}")
        used = sales.select(F.explode(F.array(*own)).alias(key)).distinct()
        if not used.join(table, key, "left_anti").isEmpty() or not used.where(F.col(key).isNull()).isEmpty():
            raise ValueError(f"a key of the sales table is missing in {name}")
    return sales
