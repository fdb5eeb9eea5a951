"""Inspection queries over raw staged rows.

These are the checks a data team runs before and after a load: value
spellings, reject lists, rule dry runs and data-quality counts.  Value maps
(raw text beside its cleaned value) evaluate the cleaner on distinct raw
values only, after a partial-aggregate distinct.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscrub.functions import cities, dates, money
from orderscrub.functions.text import parse_int_text
from orderscrub.operators import profiling, survivors
from orderscrub.operators.lookup import join_small, postcode_lookup
from orderscrub.schemas import RAW_TEXT_COLUMNS

# Column cleaners under the corrected rules, by raw column; used to decide
# which values a parser rejects.
CORRECTED_PARSERS: dict[str, Callable[[Column], Column]] = {
    "order_date": dates.parse_order_date,
    "ship_date": dates.parse_order_date,
    "quantity": parse_int_text,
    "unit_price": money.clean_unit_price,
    "total_price": money.clean_total_price,
}


def value_map(staged: DataFrame, raw_col: str, cleaner: Callable[[Column], Column], out_col: str,
              raw_alias: str = "raw_value") -> DataFrame:
    """One row per distinct raw value (NULL included) beside its cleaned value."""
    distinct = staged.select(F.col(raw_col).alias(raw_alias)).distinct()
    return distinct.select(raw_alias, cleaner(F.col(raw_alias)).alias(out_col))


def product_value_map(staged: DataFrame, cleaner: Callable[[Column], Column]) -> DataFrame:
    """Distinct raw product triples beside their cleaned fields."""
    raw = ["product_id", "product_category", "product_name"]
    distinct = staged.select(*[F.col(c).alias(f"raw_{c}") for c in raw]).distinct()
    return distinct.select(*[f"raw_{c}" for c in raw], *[cleaner(F.col(f"raw_{c}")).alias(c) for c in raw])


def city_batch_dry_run(staged: DataFrame, batch_name: str, preset: str = "as_written") -> DataFrame:
    """Distinct raw cities inside one batch's guard (no trimming) beside the batch's label."""
    batch = {b.name: b for b in cities.batches_for(preset)}[batch_name]
    distinct = staged.select(F.col("city").alias("original")).distinct()
    return distinct.where(cities.in_batch(F.lower("original"), batch)).select(
        "original", cities.apply_batch("original", batch, preset).alias("cleaned")
    )


def preview_city_rules(staged: DataFrame, preset: str = "as_written") -> DataFrame:
    """All five dry runs at once: batch name, raw city and its label within the batch.

    Cities that no batch covers are listed with a NULL batch so that gaps in
    the rules are visible too.
    """
    distinct = staged.select(F.col("city").alias("original")).distinct()
    folded = F.lower("original")
    batch_name = None
    cleaned = None
    for batch in cities.batches_for(preset):
        g = cities.in_batch(folded, batch)
        batch_name = F.when(g, F.lit(batch.name)) if batch_name is None else batch_name.when(g, F.lit(batch.name))
        label = cities.apply_batch("original", batch, preset)
        cleaned = F.when(g, label) if cleaned is None else cleaned.when(g, label)
    return distinct.select(batch_name.alias("batch"), "original", cleaned.alias("cleaned"))


def unmapped_city_report(staged: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Standardised city values with no postal code in the lookup, with row counts.

    Counts every staged row, so the biggest gaps in the rules come first.
    """
    lookup = postcode_lookup(postcodes, reject_any_repeat=False).select(F.col("city_key").alias("__key"))
    spellings = staged.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    counted = spellings.groupBy(cities.standardize_city("city").alias("city")).agg(F.sum("rows").alias("rows"))
    keyed = counted.withColumn("__key", F.lower(F.trim("city")))
    return join_small(keyed, lookup, ["__key"], "left_anti").drop("__key")


def lookup_postcodes(staged: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Distinct raw cities (NULL included) with the lookup's code for the same trimmed city, any case."""
    lookup = postcode_lookup(postcodes, reject_any_repeat=False).select(
        F.col("city_key").alias("__key"), "zip_code"
    )
    distinct = staged.select("city").distinct().withColumn("__key", F.lower(F.trim("city")))
    return join_small(distinct, lookup, ["__key"], "left").select("city", "zip_code")


def unparseable_price_report(staged: DataFrame) -> DataFrame:
    """Every non-NULL unit or total price that is no number once ``$ , ( )`` are removed."""
    def bad(v: Column) -> Column:
        return v.isNotNull() & ~money.is_plain_number(F.translate(v, "$,()", ""))

    return profiling.stacked_rejects(staged, ["unit_price", "total_price"], bad)


def unparseable_totals_dollar_only(staged: DataFrame) -> DataFrame:
    """Raw totals that are no number once only ``$`` is removed (shows other symbols)."""
    t = F.col("total_price")
    return staged.where(t.isNotNull() & ~money.is_plain_number(F.translate(t, "$", ""))).select("total_price")


def preview_accounting_totals(staged: DataFrame) -> DataFrame:
    """Each raw total beside its value after the accounting strip (``USD`` kept, so rejected)."""
    return staged.select("total_price", money.accounting_amount("total_price").alias("c_total_price"))


def preview_stripped_money(staged: DataFrame) -> DataFrame:
    """Both raw prices beside their text with currency tokens, separators and dots removed."""
    return staged.select(
        "unit_price", money.stripped_money_text("unit_price").alias("clean_unit"),
        "total_price", money.stripped_money_text("total_price").alias("clean_total"),
    )


def sorted_quantity_values(staged: DataFrame) -> DataFrame:
    """Distinct raw quantity texts with their place in text order (NULL first)."""
    distinct = staged.select("quantity").distinct()
    return profiling.global_positions(distinct, [F.asc_nulls_first("quantity")])


def preview_staged_rows(staged: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` staged rows by load time, then by every text column (NULL first)."""
    order = [F.asc_nulls_first("loaded_at")] + [F.asc_nulls_first(c) for c in RAW_TEXT_COLUMNS]
    return profiling.preview_rows(staged, n, order)


def negative_quantity_rows(staged: DataFrame, value: int = -1) -> DataFrame:
    """Raw rows whose trimmed quantity is a whole number equal to ``value``."""
    return staged.where(parse_int_text("quantity") == F.lit(value))


def exact_duplicate_rows(staged: DataFrame) -> DataFrame:
    """Rows loaded more than once with identical content, with their number of copies."""
    cols = staged.columns
    return staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def late_arrival_report(staged: DataFrame, days: int = 30) -> DataFrame:
    """Per load month: rows, rows loaded more than ``days`` after their order date, unparsed dates."""
    parsed = dates.parse_order_date("order_date")
    loaded = F.to_date("loaded_at")
    return staged.groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(parsed.isNotNull() & (F.datediff(loaded, parsed) > days), F.lit(1))).alias("late_rows"),
        F.count(F.when(parsed.isNull(), F.lit(1))).alias("unparsed_rows"),
    )


def data_quality_scorecard(staged: DataFrame) -> DataFrame:
    """One row per raw text column: NULLs, blanks, values the corrected parser rejects, distinct values.

    The counts come from one aggregate over the table.  The exact distinct
    counts come from narrow ``(column, value)`` pairs, de-duplicated with a
    partial aggregate before the shuffle, rather than from fifteen distinct
    aggregates, which would copy every wide row once per column.
    """
    aggs = []
    for i, c in enumerate(RAW_TEXT_COLUMNS):
        col = F.col(c)
        blank = col.isNotNull() & (F.trim(col) == F.lit(""))
        aggs.append(F.count(F.when(col.isNull(), F.lit(1))).alias(f"n{i}"))
        aggs.append(F.count(F.when(blank, F.lit(1))).alias(f"b{i}"))
        parser = CORRECTED_PARSERS.get(c)
        if parser is not None:
            rejected = col.isNotNull() & ~blank & parser(col).isNull()
            aggs.append(F.count(F.when(rejected, F.lit(1))).alias(f"u{i}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"u{i}"))
    wide = staged.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            F.col(f"b{i}").cast("bigint").alias("blank_count"),
            F.col(f"u{i}").cast("bigint").alias("unparseable_count"),
        )
        for i, c in enumerate(RAW_TEXT_COLUMNS)
    ])
    counts = wide.select(F.explode(rows).alias("r")).select("r.*")
    pairs = staged.select(*RAW_TEXT_COLUMNS).unpivot([], RAW_TEXT_COLUMNS, "column_name", "value")
    distinct = (
        pairs.where(F.col("value").isNotNull()).distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return counts.join(F.broadcast(distinct), "column_name", "left").select(
        "column_name", "null_count", "blank_count", "unparseable_count",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def duplicate_key_report(staged: DataFrame) -> DataFrame:
    """Order keys with several raw rows: how many rows, how many distinct rows and products."""
    rows = staged.where(survivors.has_key()).select(
        F.lower(F.trim("order_id")).alias("order_key"),
        F.lower(F.trim("customer_id")).alias("customer_key"),
        *RAW_TEXT_COLUMNS,
        F.nullif(F.lower(F.trim("product_id")), F.lit("")).alias("__product"),
    )
    different = rows.groupBy("order_key", "customer_key", "__product", *RAW_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        different.groupBy("order_key", "customer_key")
        .agg(
            F.sum("__copies").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("__product").alias("products"),
        )
        .where(F.col("raw_rows") > 1)
    )


def approx_frequent_cities(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Raw city spellings that each hold more than ``share`` of all rows, with their counts.

    The counts come from one partial-then-final aggregate (one small row per
    spelling and map task), so they are exact, which is within any stated error.
    """
    counted = staged.groupBy("city").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = counted.agg(F.sum("count_estimate")).scalar()
    return counted.where(F.col("count_estimate") > total * F.lit(share)).select("city", "count_estimate")


def city_rule_coverage(staged: DataFrame, preset: str = "corrected") -> DataFrame:
    """Raw rows and distinct spellings decided by each city rule, dead rules included.

    Rules are counted per distinct raw spelling first (a partial aggregate on
    the city column), so the rule chain runs once per spelling.  Every rule of
    the preset appears, with zero rows if nothing reaches it; ``branch`` 0 of a
    batch counts values the batch covers but no branch matches.
    """
    spark = staged.sparkSession
    counted = staged.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    decided = counted.select(cities.deciding_rule("city", preset).alias("__rule"), "rows").where(
        F.col("__rule").isNotNull()
    )
    per_rule = decided.groupBy("__rule").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("spellings")
    )
    batches = cities.batches_for(preset)
    rules = cities.rule_ids(batches) + [(b.name, 0, None) for b in batches]
    catalogue = spark.createDataFrame(rules, "batch string, branch int, label string").withColumn(
        "__rule", F.concat_ws(":", "batch", F.col("branch").cast("string"))
    )
    return catalogue.join(F.broadcast(per_rule), "__rule", "left").select(
        "batch", "branch", "label",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("spellings", F.lit(0)).cast("bigint").alias("spellings"),
    )


def parse_failures(staged: DataFrame) -> DataFrame:
    """Clean-table survivors whose non-blank date, quantity or price text fails its parser.

    One row per clean key and failing column, with the raw text, so partly
    unusable rows can be reviewed beside the missing-key quarantine.
    """
    kept = survivors.keep_survivors(staged.select(*RAW_TEXT_COLUMNS))
    parsed_cols = list(CORRECTED_PARSERS)
    long = kept.select("order_id", "customer_id", *parsed_cols).unpivot(
        ["order_id", "customer_id"], parsed_cols, "column_name", "raw_value"
    )
    failed = None
    for name, parser in CORRECTED_PARSERS.items():
        cond = (F.col("column_name") == F.lit(name)) & parser(F.col("raw_value")).isNull()
        failed = cond if failed is None else failed | cond
    present = F.col("raw_value").isNotNull() & (F.trim("raw_value") != F.lit(""))
    return long.where(present & failed)


def survivor_change_report(staged: DataFrame) -> DataFrame:
    """Per load month: order keys first seen, and existing keys whose survivor changes.

    The survivor after a month is the smallest row (survivor order) loaded up
    to the end of that month.  Rows are first reduced to the smallest row per
    key and load month (a partial-then-final aggregate, safe for hot keys);
    a window per key then runs over its load months only, which are few.
    """
    month = F.trunc(F.to_date("loaded_at"), "month").alias("load_month")
    per_month = survivors.smallest_rows(staged.where(survivors.has_key()), [*survivors.key_columns(), month])
    by_key = Window.partitionBy(*survivors.FOLDED_KEYS).orderBy("load_month")
    running = per_month.withColumn(
        "__survivor", F.min(survivors.SURVIVOR).over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("__before", F.lag("__survivor").over(by_key))
    return running.groupBy("load_month").agg(
        F.count(F.when(F.col("__before").isNull(), F.lit(1))).alias("new_keys"),
        F.count(F.when(F.col("__before").isNotNull() & (F.col("__survivor") != F.col("__before")), F.lit(1)))
        .alias("changed_keys"),
    )
