"""Nearest canonical name by edit distance.

An alternative to hand-written spelling rules: every distinct raw value is
compared with every canonical name using Spark's built-in ``levenshtein``.
The canonical names are passed to the tasks as array values of bounded size and
each distinct raw value folds over them, so the work grows with the number of
distinct spellings times the number of names and no pairs of rows are materialised.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Canonical names that travel as one array value.
NAMES_PER_ARRAY = 5_000


def nearest_names(raw: DataFrame, raw_col: str, names: DataFrame, name_col: str, max_distance: int = 2) -> DataFrame:
    """``raw_<raw_col>``, nearest name and its distance for each distinct raw value.

    The raw value is trimmed and lower-cased; names are trimmed, NULLs dropped,
    and compared in lower case.  The name is reported only within
    ``max_distance`` edits; ties go to the name first by code point.  A NULL raw
    value gives NULL in both columns.
    """
    canon = names.where(F.col(name_col).isNotNull()).select(F.trim(F.col(name_col)).alias("__name")).distinct()
    arrays = max(1, math.ceil(canon.count() / NAMES_PER_ARRAY))
    out_raw = f"raw_{raw_col}"
    # Names are dealt into arrays of bounded size (scalar subqueries), and each
    # distinct raw value folds over one after the other; no pairs of rows are produced.
    part = lambda i: canon.where(F.pmod(F.xxhash64("__name"), F.lit(arrays)) == i).agg(F.sort_array(F.collect_list("__name"))).scalar()
    distinct = raw.select(F.col(raw_col).alias(out_raw)).distinct()
    t = F.lower(F.trim(F.col(out_raw)))
    start = F.struct(F.lit(2**31 - 1).alias("d"), F.lit(None).cast("string").alias("n"))
    present = distinct.where(F.col(out_raw).isNotNull()).withColumn("__best", start)
    for i in range(arrays):
        best = F.aggregate(
            F.col("__names"), F.col("__best"),
            lambda acc, name: F.least(acc, F.struct(F.levenshtein(t, F.lower(name)).alias("d"), name.alias("n"))),
        )
        present = present.withColumn("__names", part(i)).withColumn("__best", best)
    matched = present.select(
        out_raw,
        F.when(F.col("__best.d") <= max_distance, F.col("__best.n")).alias(name_col),
        F.when(F.col("__best.n").isNotNull(), F.col("__best.d")).cast("int").alias("distance"),
    )
    nulls = distinct.where(F.col(out_raw).isNull()).select(
        out_raw, F.lit(None).cast("string").alias(name_col), F.lit(None).cast("int").alias("distance")
    )
    return matched.unionByName(nulls)
