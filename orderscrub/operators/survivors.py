"""One surviving raw row per key.

Several raw rows can share an order key: repeats of the same export, later
loads with a newer status, extra product lines.  The clean table keeps one row
per key, and the choice must not depend on row order or partitioning, so the
survivor is the row that is smallest when its text columns are compared in
table order, by code point, with NULLs last.

The choice is a ``min`` over rows packed as text, an algebraic aggregate: Spark computes
a partial minimum on each map task before the shuffle, so a key that holds a
third of all rows still sends one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscrub.functions.text import fold_key, trim_text
from orderscrub.schemas import KEY_COLUMNS, RAW_TEXT_COLUMNS

SURVIVOR = "__survivor"


# Between columns stands a character that no packed value contains, as it is written as two others inside values.
_END, _MARK, _NEXT = "char(0)", "char(1)", "char(2)"


def survivor_rank(columns: Sequence[str] = RAW_TEXT_COLUMNS) -> Column:
    """A row's columns as one text whose ordering is the survivor order: columns in order, NULLs last.

    One text takes about half the memory of a struct of columns where rows are
    sorted or shuffled.  ``survivor_columns`` unpacks it.
    """
    packed = []
    for c in columns:
        value = f"replace(replace(`{c}`, {_MARK}, {_MARK} || {_NEXT}), {_END}, {_MARK} || {_MARK})"
        packed += [f"if(`{c}` IS NULL, '1', '0' || {value})", _END]
    return F.expr(f"concat({', '.join(packed)})")


def survivor_columns(columns: Sequence[str] = RAW_TEXT_COLUMNS, source: str = SURVIVOR,
                     packed: Sequence[str] = RAW_TEXT_COLUMNS) -> list[Column]:
    """Some of the columns that ``survivor_rank`` packed, as plain columns."""
    out = []
    for c in columns:
        field = f"substring_index(substring_index(`{source}`, {_END}, {list(packed).index(c) + 1}), {_END}, -1)"
        value = f"replace(replace(substring({field}, 2), {_MARK} || {_MARK}, {_END}), {_MARK} || {_NEXT}, {_MARK})"
        out.append(F.expr(f"if({field} = '1', NULL, {value}) AS `{c}`"))
    return out


def smallest_rows(raw: DataFrame, keys: Sequence[Column], columns: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """The packed survivor of each key; rows are packed first, so that only keys and packed rows are sorted."""
    ranked = raw.select(*keys, survivor_rank(columns).alias(SURVIVOR))
    return ranked.groupBy(*ranked.columns[:-1]).agg(F.min(SURVIVOR).alias(SURVIVOR))


def has_key(order_col: str = "order_id", customer_col: str = "customer_id") -> Column:
    """True when both ids are present (not NULL, not blank once trimmed)."""
    o, c = trim_text(order_col), trim_text(customer_col)
    return o.isNotNull() & (o != F.lit("")) & c.isNotNull() & (c != F.lit(""))


def key_columns() -> list[Column]:
    """The folded clean key: trimmed, lower-cased order and customer ids."""
    return [fold_key(k).alias(f"{k}_key") for k in KEY_COLUMNS]


FOLDED_KEYS = [f"{k}_key" for k in KEY_COLUMNS]


def keep_survivors(raw: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS,
                   extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per folded key among rows with both ids present (corrected rules).

    Returns the folded key columns plus the survivor's raw text columns, with
    the two ids trimmed.  ``extra_keys`` refine the grain (for example
    ``product_id`` for one row per order line); each is folded the same way,
    with blank and NULL values grouped together.
    """
    extra = [F.nullif(fold_key(k), F.lit("")).alias(f"{k}_key") for k in extra_keys]
    grouped = smallest_rows(raw.where(has_key()), [*key_columns(), *extra], columns)
    out = grouped.select(*FOLDED_KEYS, *[f"{k}_key" for k in extra_keys], *survivor_columns(columns, packed=columns))
    return out.withColumns({k: trim_text(k) for k in KEY_COLUMNS})


def raw_survivors(raw: DataFrame) -> DataFrame:
    """The surviving raw row of each key, text columns unchanged, to be stored and compared with later rows.

    The survivor is a minimum, so the survivor of stored survivors and new rows
    is the one that all rows together would give.
    """
    grouped = smallest_rows(raw.where(has_key()), key_columns())
    return grouped.select(*FOLDED_KEYS, *survivor_columns())


def raw_key_matches() -> Column:
    """Whether a raw row can be joined back to its trimmed key by an exact equality.

    A database comparing under a case-insensitive collation ignores trailing
    spaces but not leading ones, and NULL never equals anything.
    """
    o, c = F.rtrim("order_id"), F.rtrim("customer_id")
    return o.isNotNull() & ~o.startswith(" ") & c.isNotNull() & ~c.startswith(" ")


def keep_survivors_as_written(raw: DataFrame, columns: Sequence[str] = RAW_TEXT_COLUMNS) -> DataFrame:
    """One row per distinct trimmed key pair over all rows, as the original script keeps them.

    Blank ids stay ``''`` and NULL ids form one group.  The key shown is the
    group's smallest trimmed spelling of each id.  The survivor is chosen only
    among rows whose raw keys match the trimmed key; a group without such a
    row keeps NULL in every other column.
    """
    ranked = raw.select(*key_columns(), *[trim_text(k).alias(k) for k in KEY_COLUMNS],
                        F.when(raw_key_matches(), survivor_rank(columns)).alias(SURVIVOR))
    grouped = ranked.groupBy(*FOLDED_KEYS).agg(*[F.min(c).alias(c) for c in (*KEY_COLUMNS, SURVIVOR)])
    others = [c for c in columns if c not in KEY_COLUMNS]
    return grouped.select(*FOLDED_KEYS, "order_id", "customer_id", *survivor_columns(others, packed=columns))


def distinct_keys(raw: DataFrame) -> DataFrame:
    """Distinct trimmed (order_id, customer_id) pairs, compared ignoring case.

    Each row shows the group's smallest spelling of each id by code point.
    """
    return raw.groupBy(*key_columns()).agg(
        F.min(trim_text("order_id")).alias("order_id"),
        F.min(trim_text("customer_id")).alias("customer_id"),
    ).select("order_id", "customer_id")
