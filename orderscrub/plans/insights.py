"""Questions a sales team asks beyond the dashboard: customers, products, shipping, and what rules and types change.

Functions over ``clean`` take clean order rows; those over ``staged`` take the
raw export rows, repeats included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscrub.functions import labels, money
from orderscrub.functions.text import clean_product_field, fold_key
from orderscrub.operators import survivors
from orderscrub.operators.profiling import global_positions
from orderscrub.schemas import CLEAN_COLUMNS

REVENUE = "decimal(20,2)"


# Customers ---------------------------------------------------------------------

def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them order in each later month."""
    month = F.trunc("order_date", "month").alias("month")
    active = clean.where(F.col("order_date").isNotNull()).select(F.lower("customer_id").alias("customer"), month).distinct()
    first = F.min("month").over(Window.partitionBy("customer"))
    since = F.months_between("month", "cohort_month").cast("int")
    counted = active.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers").cast("double") / F.col("cohort_size")).alias("retention"))


def _score(customers: DataFrame, measure: str, higher_is_better: bool) -> F.Column:
    """1 to 5 by the share of customers that aren't better, rounded up to fifths; NULL without a value.

    A value scores over k when it is at least as good as the one after k fifths of all
    customers, sorted from worst to best, so four values decide all scores.
    """
    known = customers.where(F.col(measure).isNotNull()).select("customer_key", measure)
    order = F.asc(measure) if higher_is_better else F.desc(measure)
    ranked = global_positions(known, [order, F.asc("customer_key")])
    n = ranked.count()
    limits = ranked.where(F.col("position").isin([k * n // 5 + 1 for k in range(1, 5)])).select("position", measure).collect()
    value_at = dict(map(tuple, limits))
    score = F.lit(1)
    for k in range(1, 5 if n else 1):
        limit = F.lit(value_at[k * n // 5 + 1])
        reached = F.col(measure) >= limit if higher_is_better else F.col(measure) <= limit
        score = score + reached.cast("int")
    return F.when(F.col(measure).isNotNull(), score).cast("int")


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Per customer the days since the latest order, distinct orders and revenue, for ``score_customers``."""
    last = clean.agg(F.max("order_date")).scalar()
    return clean.groupBy(F.lower("customer_id").alias("customer_key")).agg(
        F.datediff(last, F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct(F.lower("order_id")).alias("orders"),
        F.sum("total_price").cast(REVENUE).alias("revenue"))


def score_customers(customers: DataFrame) -> DataFrame:
    """Add scores from 1 to 5 for recency, frequency and revenue; the input should be a stored table, as it is read often."""
    return customers.withColumns({
        "recency_score": _score(customers, "recency_days", higher_is_better=False),
        "frequency_score": _score(customers, "orders", higher_is_better=True),
        "monetary_score": _score(customers, "revenue", higher_is_better=True),
    })


# Products ----------------------------------------------------------------------

def product_catalog(staged: DataFrame) -> DataFrame:
    """One name and category per product: the most frequent spelling, of equally frequent ones the smallest."""
    fields = staged.select(*[clean_product_field(c).alias(c) for c in ("product_id", "product_name", "product_category")])
    counted = fields.where("product_id IS NOT NULL").groupBy("product_id", "product_name", "product_category").agg(F.count(F.lit(1)).alias("rows"))
    spellings = counted.select(
        F.lower("product_id").alias("key"), "product_id", "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"product_{c}").alias("value")) for c in ("name", "category")])).alias("one"))
    per_value = spellings.groupBy("key", "one.field", "one.value").agg(F.sum("rows").alias("rows"), F.min("product_id").alias("product_id"))

    def of(field: str, value: F.Column) -> F.Column:
        return F.when((F.col("field") == field) & F.col("value").isNotNull(), value)

    best = F.struct((-F.col("rows")).alias("order"), F.col("value").alias("value"))
    return per_value.groupBy("key").agg(
        F.min("product_id").alias("product_id"),
        F.min(of("name", best))["value"].alias("product_name"),
        F.min(of("category", best))["value"].alias("product_category"),
        F.count(of("name", F.lit(1))).alias("name_count"),
        F.count(of("category", F.lit(1))).alias("category_count"),
        F.sum(F.when(F.col("field") == "name", F.col("rows"))).alias("raw_rows"),
    ).drop("key")


def products_bought_together(staged: DataFrame) -> DataFrame:
    """Pairs of products that orders hold together, and how much more often than by chance (lift)."""
    product = fold_key("product_id")
    held = staged.where(survivors.has_key() & (product != "")).select(*survivors.key_columns(), product.alias("product")).distinct()
    orders = held.select(*survivors.FOLDED_KEYS).distinct().agg(F.count(F.lit(1)).cast("double")).scalar()
    per_product = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    first, second = (held.withColumnRenamed("product", name) for name in ("product_a", "product_b"))
    pairs = first.join(second, survivors.FOLDED_KEYS).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.withColumnsRenamed({"product": f"product_{side}", "orders": f"orders_{side}"}), f"product_{side}")
    lift = F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# Sales and shipping ---------------------------------------------------------------

CUBE_COLUMNS = ["month", "product_category", "order_status", "payment_method"]


def _written_out(column: str) -> F.Column:
    """A value with its length, so that several in a row can't be confused with others; NULL is a dash."""
    return F.coalesce(F.concat(F.length(F.col(column).cast("string")), F.lit(":"), F.col(column).cast("string")), F.lit("-"))


def _distinct_in_cube(rows: DataFrame, key: str, name: str) -> DataFrame:
    """How many different values of ``key`` each row of the cube has; ``place`` is its breakdown and values, written out.

    The cells in which a key occurs are gathered first, and keys with the same cells counted
    together.  So rows are shuffled once, and not once for each of the 16 breakdowns.
    """
    cell = F.struct(*[_written_out(c).alias(c) for c in CUBE_COLUMNS])
    held = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set(cell)).alias("cells"))
    alike = held.groupBy("cells").agg(F.count(F.lit(1)).alias("n"))
    breakdowns = [[c for i, c in enumerate(CUBE_COLUMNS) if bits >> i & 1] for bits in range(1 << len(CUBE_COLUMNS))]

    def places(found: F.Column) -> F.Column:
        return F.array(*[F.concat(F.lit(",".join(kept)), *[found[c] if c in kept else F.lit("-") for c in CUBE_COLUMNS]) for kept in breakdowns])

    place = F.explode(F.array_distinct(F.flatten(F.transform("cells", places))))
    return alike.select(place.alias("place"), "n").groupBy("place").agg(F.sum("n").alias(name))


def sales_cube(clean: DataFrame) -> DataFrame:
    """Revenue, orders and customers for every combination of month, category, status and payment method.

    ``breakdown`` names the columns a row is broken down by; the others are NULL.
    """
    rows = clean.select(
        F.trunc("order_date", "month").alias("month"), F.lower("product_category").alias("product_category"), "order_status",
        "payment_method", "total_price", F.lower("order_id").alias("order_id"), F.lower("customer_id").alias("customer_id"))
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS])
    cells = rows.groupBy(*CUBE_COLUMNS).agg(F.sum("total_price").alias("revenue"))
    cube = cells.cube(*CUBE_COLUMNS).agg(names.alias("breakdown"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    cube = cube.withColumn("place", F.concat("breakdown", *[_written_out(c) for c in CUBE_COLUMNS]))
    for key, name in (("order_id", "orders"), ("customer_id", "customers")):
        cube = cube.join(_distinct_in_cube(rows, key, name), "place", "left").fillna(0, [name])
    shown = clean.where("product_category IS NOT NULL").groupBy(F.lower("product_category").alias("folded")).agg(
        F.min("product_category").alias("shown"))
    named = cube.join(shown, F.col("product_category") == F.col("folded"), "left").withColumn("product_category", F.col("shown"))
    return named.select("breakdown", *CUBE_COLUMNS, "revenue", "orders", "customers")


def shipping_time(clean: DataFrame) -> DataFrame:
    """Per month of order date: orders, shipped orders, and the mean, median and 90th percentile of days to shipment."""
    days = F.when(F.col("ship_date") >= F.col("order_date"), F.datediff("ship_date", "order_date"))
    counted = clean.where("order_date IS NOT NULL").groupBy(F.trunc("order_date", "month").alias("month"), days.alias("days")).agg(
        F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("days").isNotNull(), F.col("n"))
    month = Window.partitionBy("month")
    summed = counted.withColumns({"shipped": F.coalesce(F.sum(known).over(month), F.lit(0)),
                                  "so_far": F.sum(known).over(month.orderBy(F.asc_nulls_last("days")))})

    def reached(percent: int) -> F.Column:
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("shipped"), F.col("days")))

    return summed.groupBy("month").agg(
        F.sum("n").alias("orders"), F.max("shipped").alias("shipped_orders"),
        (F.sum(F.col("days") * F.col("n")).cast("double") / F.sum(known)).alias("avg_days"),
        reached(50).alias("median_days"), reached(90).alias("p90_days"))


LINE_KEYS = ["order_key", "customer_key", "product_key"]


def line_statuses(staged: DataFrame) -> DataFrame:
    """The status of each order line at each time it was loaded; where rows of one load differ, the smallest, NULL last."""
    keys = [fold_key("order_id").alias("order_key"), fold_key("customer_id").alias("customer_key"),
            F.nullif(fold_key("product_id"), F.lit("")).alias("product_key")]
    raw = staged.where(survivors.has_key()).groupBy(*keys, "loaded_at", "order_status").agg(F.lit(1))
    status = labels.clean_order_status("order_status")
    return raw.select(*LINE_KEYS, "loaded_at", status.alias("status")).groupBy(*LINE_KEYS, "loaded_at").agg(
        F.min("status").alias("order_status"))  # min skips NULL unless there is nothing else


def status_periods(loads: DataFrame, *carried: str) -> DataFrame:
    """Periods of unchanged status of each line, with the columns ``carried`` of the load that begins them."""
    in_time = Window.partitionBy(*LINE_KEYS).orderBy("loaded_at")
    before = F.lag(F.struct("order_status")).over(in_time)
    changed = loads.withColumn("before", before).where("before IS NULL OR NOT (before.order_status <=> order_status)")
    return changed.select(*LINE_KEYS, "order_status", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_time).alias("valid_to"), *carried)


def order_status_history(staged: DataFrame) -> DataFrame:
    """Periods of unchanged status of each order line, from the statuses that successive loads showed."""
    return status_periods(line_statuses(staged))


# Changes of rules and types -----------------------------------------------------------

def rule_change_impact(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per column, how many clean rows of two rule sets agree, differ, were filled or were emptied.

    Both inputs carry the folded keys; keys that only one of them has aren't counted.
    """
    columns = [c for c in CLEAN_COLUMNS if c not in ("id", "order_id", "customer_id", "created_at")]
    before = old.select(*survivors.FOLDED_KEYS, *[F.col(c).alias(f"old_{c}") for c in columns])
    kinds = []
    for c in columns:
        a, b = F.col(f"old_{c}"), F.col(c)
        kind = F.when(a.eqNullSafe(b), "same").when(a.isNull(), "filled").when(b.isNull(), "emptied").otherwise("changed")
        kinds.append(F.struct(F.lit(c).alias("column_name"), kind.alias("kind")))
    compared = new.join(before, survivors.FOLDED_KEYS).select(F.inline(F.array(*kinds)))
    return compared.groupBy("column_name").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_rows") for kind in ("same", "changed", "filled", "emptied")])


RETYPE_COLUMNS = ("quantity", "unit_price", "total_price")
NUMBER_TYPES = ("int", "decimal(10,2)", "decimal(14,2)", "decimal(18,2)")


def retype_check(staged: DataFrame, columns: Sequence[str] = RETYPE_COLUMNS, types: Sequence[str] = NUMBER_TYPES) -> DataFrame:
    """How many numbers of each column a proposed type would lose, round or keep.

    Texts are read by the rule of ``parse_money`` without its limit; a number
    outside a type's range after rounding is lost.  Texts without a number don't count.
    """
    texts = staged.select(*columns).unpivot([], list(columns), "column_name", "text")
    numbers = texts.where(money.has_number("text")).select("column_name", money.wide_number("text").alias("number"))
    results = []
    for name in types:
        parsed = T._parse_datatype_string(name)
        fitted = F.round("number", getattr(parsed, "scale", 0)).try_cast(name)
        kept = F.count_if(fitted.cast("decimal(38,2)") == F.col("number"))
        results.append(F.struct(F.lit(name).alias("proposed_type"), F.count(F.lit(1)).alias("numbers"),
                                F.count_if(fitted.isNull()).alias("lost"), (F.count(fitted) - kept).alias("rounded"), kept.alias("kept")))
    return numbers.groupBy("column_name").agg(F.array(*results).alias("types")).select("column_name", F.inline("types"))
