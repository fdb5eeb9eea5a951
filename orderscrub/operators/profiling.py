"""Profiling operators: counts, distinct values, frequencies and reject lists.

Each is one aggregate (partial on the map side, final after one shuffle) or a
filter, so they scale with the table and return small results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscrub import config


def row_count(df: DataFrame, alias: str = "total_rows") -> DataFrame:
    """One row with the number of rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def distinct_values(df: DataFrame, col: str, alias: str = "value") -> DataFrame:
    """Every distinct value of a column, compared exactly; NULL is one row."""
    return df.select(F.col(col).alias(alias)).distinct()


def distinct_values_folded(df: DataFrame, col: str) -> DataFrame:
    """Distinct values as a case-insensitive, trailing-space-blind database sees them.

    Values equal after removing trailing spaces and lower-casing form one row;
    ``value`` is the group's smallest raw spelling and ``spellings`` the number
    of distinct raw spellings (1 for the NULL group).
    """
    c = F.col(col)
    return (
        df.groupBy(F.lower(F.rtrim(c)).alias("__folded"))
        .agg(F.min(c).alias("value"), F.count_distinct(c).alias("spellings"))
        .select("value", F.when(F.col("value").isNull(), F.lit(1)).otherwise(F.col("spellings")).cast("bigint").alias("spellings"))
    )


def distinct_tuples(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of several columns (NULLs equal each other)."""
    return df.select(*cols).distinct()


def value_frequency(df: DataFrame, col: str, alias: str = "frequency") -> DataFrame:
    """How often each exact value occurs; all NULLs form one row."""
    return df.groupBy(F.col(col)).agg(F.count(F.lit(1)).alias(alias))


def top_k_frequent(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values; ties go to the smaller text, NULL first.

    Plans as a partial count, one shuffle and a bounded top-k
    (``TakeOrderedAndProject``) rather than a full sort.
    """
    freq = value_frequency(df, col)
    return freq.orderBy(F.desc("frequency"), F.asc_nulls_first(col)).limit(k)


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[Column] | None = None) -> DataFrame:
    """A fixed sample of ``n`` rows: the first ones under a total order."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def global_positions(df: DataFrame, order_by: Sequence[Column], alias: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a total sort order without pulling them into one task.

    Rows are range-partitioned on the sort keys, numbered inside each range,
    and shifted by the sizes of the lower ranges (a table with one row per
    range, broadcast, so bounded by the range count).  ``order_by`` must be a total order over the rows.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    config.work_dir(df.sparkSession)
    # Range bounds come from a sample; materialising the ranged rows in the
    # shared checkpoint folder makes both uses below see the same ranges.
    ranged = df.repartitionByRange(n, *order_by).withColumn("__range", F.spark_partition_id()).checkpoint(eager=True)
    numbered = ranged.withColumn("__rank", F.row_number().over(Window.partitionBy("__range").orderBy(*order_by)))
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__range",
        F.coalesce(F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "__range")
        .withColumn(alias, (F.col("__offset") + F.col("__rank")).cast("int"))
        .drop("__range", "__rank", "__offset")
    )


def labelled_counts(tables: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "total_rows") -> DataFrame:
    """Stack ``(name, row count)`` for several tables."""
    parts = [df.agg(F.lit(name).alias(name_col), F.count(F.lit(1)).alias(count_col)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stacked_rejects(df: DataFrame, cols: Sequence[str], is_bad, name_col: str = "column_name",
                    value_col: str = "problematic_value") -> DataFrame:
    """One row per (row, column) whose value ``is_bad``; repeats kept.

    Uses ``unpivot`` so the table is scanned once for all columns.
    """
    long = df.select(*cols).unpivot([], list(cols), name_col, value_col)
    return long.where(is_bad(F.col(value_col)))
