"""Small lookup tables joined onto large ones.

A lookup is broadcast only after its row count has been checked against a
bound; a larger one falls back to a shuffle join so that executors never
receive an unbounded hash table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscrub.functions.text import fold_key

# Largest lookup, in rows, that is shipped to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


class LookupError_(ValueError):
    """A lookup table breaks its key promise."""


def join_small(
    big: DataFrame, small: DataFrame, on: Column | list[str] | str, how: str = "left",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join with ``small`` broadcast when it has at most ``max_rows`` rows, else shuffle."""
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def postcode_lookup(lookup: DataFrame, reject_any_repeat: bool = True) -> DataFrame:
    """Validate and key the city postcode table.

    Returns ``(city_key, zip_code)``, one row per ``city_key`` (the trimmed,
    lower-cased city); rows without a city are dropped.  Evaluating the result
    fails when a city occurs twice (``reject_any_repeat``) or, otherwise, when
    it occurs with two different codes; identical repeats are then merged.
    The check is part of the plan, so it runs inside whatever job first reads
    the lookup instead of costing a job of its own.
    """
    keyed = lookup.where(F.col("city").isNotNull()).select(
        fold_key("city").alias("city_key"), F.col("zip_code")
    )
    grouped = keyed.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_distinct(F.col("zip_code")).alias("__codes"),
        F.count(F.col("zip_code")).alias("__nonnull"),
        F.min("zip_code").alias("zip_code"),
    )
    if reject_any_repeat:
        bad = F.col("__rows") > 1
    else:
        bad = (F.col("__codes") > 1) | ((F.col("__nonnull") > 0) & (F.col("__nonnull") < F.col("__rows")))
    message = F.concat(F.lit("city postcode lookup repeats the city "), F.col("city_key"))
    checked = grouped.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select("city_key", "zip_code")


def attach_postcode(df: DataFrame, city_col: str, lookup: DataFrame, out_col: str = "zip_code") -> DataFrame:
    """Set ``out_col`` to the code of the lookup city equal to ``city_col`` (trimmed, any case)."""
    keyed = lookup.select(F.col("city_key").alias("__city_key"), F.col("zip_code").alias("__zip"))
    joined = join_small(df.withColumn("__city_key", fold_key(city_col)), keyed, ["__city_key"], "left")
    return joined.withColumn(out_col, F.col("__zip")).drop("__city_key", "__zip")
