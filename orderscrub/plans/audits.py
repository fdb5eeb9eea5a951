"""Audits of the raw rows: where revenue goes, which formats occur, and how columns change from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscrub.functions import money
from orderscrub.functions.text import fold_key
from orderscrub.operators import survivors
from orderscrub.plans.reports import REVENUE
from orderscrub.schemas import RAW_TEXT_COLUMNS
from orderscrub.sources import partitions

_MEASURES = {"raw_rows": "bigint", "revenue": REVENUE, "unread_totals": "bigint"}


def revenue_reconciliation(staged: DataFrame) -> DataFrame:
    """Rows, revenue and unread totals for each fate that a staged row can have on its way to the clean table.

    A row without an id has a ``missing key``; all but one of equal rows are a
    ``repeat``; the survivor of its order is ``kept``.  Of the other rows, the
    first of each further product is a ``lost line`` and the rest are an ``other
    version``.  Each step is an aggregate that keeps the smallest row beside the
    sums, so no order's rows are ever sorted or joined.
    """
    amount, one = money.clean_total_price("total_price"), F.lit(1)
    total = lambda value, n=one: (F.coalesce(F.sum(value * n), F.lit(0)).cast("decimal(38,2)"), F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)))
    named = lambda name, rows, value, n=one: [c.alias(f"{name}_{m}") for m, c in zip(_MEASURES, (rows, *total(value, n)))]
    added = lambda *names: [F.sum(f"{name}_{m}").alias(f"{name}_{m}") for name in names for m in _MEASURES]

    product = F.nullif(fold_key("product_id"), F.lit("")).alias("product")
    lines = staged.where(survivors.has_key()).groupBy(survivors.survivor_rank().alias("rank")).agg(F.count(one).alias("n"))
    lines = lines.select("rank", "n", *survivors.survivor_columns(["order_id", "customer_id", "product_id", "total_price"], "rank"))
    lines = lines.select(*survivors.key_columns(), product, "rank", amount.alias("amount"), "n")
    value, n = F.col("amount"), F.col("n")
    versions = lines.groupBy(*survivors.FOLDED_KEYS, "product").agg(
        F.min(F.struct("rank", "amount")).alias("first"), *named("all", F.sum(n), value, n), *named("lines", F.count(one), value))
    orders = versions.groupBy(*survivors.FOLDED_KEYS).agg(F.min("first").alias("kept"), *added("all", "lines"), *named("firsts", F.count(one), F.col("first.amount")))
    keyed = orders.agg(*added("all", "lines", "firsts"), *named("kept", F.count(one), F.col("kept.amount")))
    parts = {"repeat": ("all", "lines"), "kept": ("kept",), "other version": ("lines", "firsts"), "lost line": ("firsts", "kept")}

    def difference(measure, of, without=None):
        found = F.coalesce(F.col(f"{of}_{measure}"), F.lit(0))
        return (found - F.coalesce(F.col(f"{without}_{measure}"), F.lit(0)) if without else found).cast(_MEASURES[measure]).alias(measure)

    fates = [F.struct(F.lit(fate).alias("fate"), *[difference(m, *names) for m in _MEASURES]) for fate, names in parts.items()]
    missing = staged.where(~survivors.has_key()).select(amount.alias("amount")).agg(*named("missing", F.count(one), value))
    lost = missing.select(F.lit("missing key").alias("fate"), *[difference(m, "missing") for m in _MEASURES])
    return lost.unionByName(keyed.select(F.inline(F.array(*fates))))


def value_formats(staged: DataFrame, landed: DataFrame) -> DataFrame:
    """The formats in each text column of both tables, with their rows and an example.

    A format is the text with every digit as 9 and every run of ASCII letters as
    A.  One without staged rows is new in the drop.  Equal values are counted
    first, which takes no sorting; only different ones are compared for the example.
    """
    both = staged.select(*RAW_TEXT_COLUMNS, F.lit(1).alias("staged")).unionByName(landed.select(*RAW_TEXT_COLUMNS, F.lit(0).alias("staged")))
    values = both.unpivot(["staged"], RAW_TEXT_COLUMNS, "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.sum("staged").alias("staged_rows"), F.sum(1 - F.col("staged")).alias("landed_rows"))
    shape = F.regexp_replace(F.translate("value", "012345678", "999999999"), "[A-Za-z]+", "A")
    return counted.groupBy("column_name", shape.alias("format")).agg(
        F.sum("staged_rows").alias("staged_rows"), F.sum("landed_rows").alias("landed_rows"), F.min("value").alias("example"))


#: Logarithm of the number of registers in a distinct-count sketch: a standard error of 0.6 percent.
_REGISTERS = 15

#: Values tracked by a summary of frequent ones, which is off by a quarter of a percent of the rows at most.
_TRACKED = 1000

MONTH = "month"


def column_sketches(staged: DataFrame) -> DataFrame:
    """A mergeable profile of every text column for each month of loading, from one pass over the rows."""
    month = F.date_format("loaded_at", "yyyyMM").cast("int").alias(MONTH)
    profiles = [F.struct(
        F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col(c).isNull()).alias("null_rows"),
        F.hll_sketch_agg(c, _REGISTERS).alias("distinct"),
        F.expr(f"approx_top_k_accumulate({c}, {_TRACKED}) FILTER (WHERE {c} IS NOT NULL)").alias("frequent")) for c in RAW_TEXT_COLUMNS]
    return staged.groupBy(month).agg(F.array(*profiles).alias("p")).select(MONTH, F.inline("p"))


def store_profiles(staged: DataFrame, path: str) -> None:
    """Start a table of monthly profiles."""
    partitions.create(column_sketches(staged), path, MONTH)


def update_profiles(rows: DataFrame, path: str) -> None:
    """Profile some months anew; ``rows`` are all rows of these months, and no others are read."""
    spark = rows.sparkSession
    found = column_sketches(rows)
    partitions.replace(found, path, MONTH, partitions.touched(found.select(MONTH), MONTH))


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The stored profile of every month and column, and one of each column over all months (NULL month)."""
    stored = partitions.read(spark, path, "column_name")
    whole = stored.groupBy("column_name").agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("null_rows").alias("null_rows"), F.hll_union_agg("distinct").alias("distinct"),
        F.expr(f"approx_top_k_combine(frequent, {_TRACKED})").alias("frequent"))
    first = F.expr("approx_top_k_estimate(frequent, 1)")[0]
    some = F.col("null_rows") < F.col("raw_rows")
    return stored.unionByName(whole, allowMissingColumns=True).select(
        F.to_date(F.col(MONTH).cast("string"), "yyyyMM").alias("load_month"), "column_name", "raw_rows", "null_rows",
        F.hll_sketch_estimate("distinct").alias("distinct_values"), F.when(some, first["item"]).alias("frequent_value"), F.when(some, first["count"]).alias("frequent_rows"))
