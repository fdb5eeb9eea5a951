"""Money text to signed DECIMAL(10,2) amounts.

Exports write prices as ``19.99``, ``$1,234.56``, ``USD 45.00``, ``1.234,56``,
``12,50``, ``($20.50)`` and more.  Two rule sets are provided:

* ``corrected`` (the default): one rule for every price column.  The last
  ``.`` or ``,`` is the decimal mark when one or two digits end the text after
  it; every other mark groups thousands.  Any ``(`` or ``-`` makes the amount
  negative.
* ``as_written``: what the original cleaning script computes, defects
  included.  Unit and total prices use different dot rules, a decimal mark
  may be deleted, and only a leading ``(`` negates.

Amounts of 100,000,000 or more do not fit DECIMAL(10,2) and give NULL.
Characters are always removed before the word ``USD`` (any case), and dots,
where they go, last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderscrub.functions import registry
from orderscrub.functions.registry import sql_string
from orderscrub.functions.text import ColumnOrName, _col

ACCOUNTING_CHARS = "$,()"


def _plain(x: str) -> str:
    # A plain number, as a strict numeric cast accepts it: optional spaces, an
    # optional sign, digits with at most one dot (at least one digit), optional
    # spaces.  Checked with character sets instead of a regular expression.
    t = f"trim({x})"
    unsigned = f"CASE WHEN startswith({t}, '+') OR startswith({t}, '-') THEN substr({t}, 2) ELSE {t} END"
    shape = (
        f"translate({unsigned}, '0123456789', '') IN ('', '.') "
        f"AND translate({unsigned}, '.', '') <> '' AND NOT contains({unsigned}, ' ')"
    )
    return f"CASE WHEN {shape} THEN try_cast({t} AS DECIMAL(10,2)) END"


def _drop_usd(x: str) -> str:
    return f"regexp_replace({x}, '(?i)usd', '')"


def _signed_by_paren(raw: str, amount: str) -> str:
    return f"CASE WHEN startswith({raw}, '(') THEN -({amount}) ELSE {amount} END"


PLAIN_AMOUNT = registry.define("scrub_plain_amount", "s STRING", "DECIMAL(10,2)", _plain("s"))

ACCOUNTING_AMOUNT = registry.define(
    "scrub_accounting_amount", "s STRING", "DECIMAL(10,2)",
    _signed_by_paren("s", _plain(f"translate(s, {sql_string(ACCOUNTING_CHARS)}, '')")),
)

STRIPPED_MONEY_TEXT = registry.define(
    "scrub_stripped_money_text", "s STRING", "STRING",
    "replace(" + _drop_usd(f"translate(s, {sql_string(ACCOUNTING_CHARS)}, '')") + ", '.', '')",
)


def _as_written_body(dot_rule: str) -> str:
    stripped = _drop_usd(f"translate(s, {sql_string(ACCOUNTING_CHARS)}, '')")
    chosen = f"CASE WHEN s LIKE {sql_string(dot_rule)} THEN replace({stripped}, '.', '') ELSE {stripped} END"
    return _signed_by_paren("s", _plain(chosen))


UNIT_PRICE_AS_WRITTEN = registry.define(
    "scrub_unit_price_as_written", "s STRING", "DECIMAL(10,2)", _as_written_body("%.%,%")
)
TOTAL_PRICE_AS_WRITTEN = registry.define(
    "scrub_total_price_as_written", "s STRING", "DECIMAL(10,2)", _as_written_body("%.%.%")
)


def _is_number() -> str:
    body = "replace(lower(translate(s, ' $()-', '')), 'usd', '')"
    return f"coalesce(translate({body}, '0123456789.,', '') = '' AND translate({body}, '.,', '') <> '', false)"


def _corrected_body(digits: int = 10) -> str:
    # Letters other than USD make the text invalid whatever their case, so the
    # body can be folded to lower case before USD is removed.
    body = "replace(lower(translate(s, ' $()-', '')), 'usd', '')"
    dots = f"translate({body}, ',', '.')"
    tail = f"substring_index({dots}, '.', -1)"
    valid = f"translate({body}, '0123456789.,', '') = '' AND translate({body}, '.,', '') <> ''"
    number = (
        f"CASE WHEN contains({dots}, '.') AND length({tail}) BETWEEN 1 AND 2 "
        f"THEN concat('0', replace(left({dots}, length({dots}) - length({tail}) - 1), '.', ''), '.', {tail}) "
        f"ELSE concat('0', replace({dots}, '.', '')) END"
    )
    amount = f"CASE WHEN {valid} THEN try_cast({number} AS DECIMAL({digits},2)) END"
    return f"CASE WHEN contains(s, '(') OR contains(s, '-') THEN -({amount}) ELSE {amount} END"


PARSE_MONEY = registry.define("scrub_parse_money", "s STRING", "DECIMAL(10,2)", _corrected_body())
PARSE_WIDE_NUMBER = registry.define("scrub_parse_wide_number", "s STRING", "DECIMAL(38,2)", _corrected_body(38))
HAS_NUMBER = registry.define("scrub_has_number", "s STRING", "BOOLEAN", _is_number())


def plain_number(c: ColumnOrName) -> Column:
    """Cast text that is a plain number to DECIMAL(10,2), rounding half away from zero.

    Anything else, including overflow, gives NULL instead of failing the job.
    """
    return registry.call(PLAIN_AMOUNT, c)


def is_plain_number(c: ColumnOrName) -> Column:
    """True when the text casts to DECIMAL(10,2) as a plain number."""
    return plain_number(c).isNotNull()


def strict_amount(c: ColumnOrName) -> Column:
    """As ``plain_number`` but raises on bad text, like a strict database cast."""
    col = _col(c)
    parsed = plain_number(col)
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("cannot convert to DECIMAL(10,2): "), col)),
    ).otherwise(parsed)


def apply_sign(amount: ColumnOrName, text: ColumnOrName) -> Column:
    """Negate an amount when its raw text starts with ``(`` (accounting brackets).

    A conditional negation keeps the amount's decimal type; multiplying by -1
    would widen it.
    """
    a, t = _col(amount), _col(text)
    return F.when(t.startswith("("), -a).otherwise(a)


def accounting_amount(c: ColumnOrName) -> Column:
    """Strip ``$ , ( )``, cast as a plain number, and negate a leading ``(``."""
    return registry.call(ACCOUNTING_AMOUNT, c)


def stripped_money_text(c: ColumnOrName) -> Column:
    """The text with every ``$ , ( )``, then ``USD`` (any case), then ``.`` removed."""
    return registry.call(STRIPPED_MONEY_TEXT, c)


def clean_unit_price_as_written(c: ColumnOrName) -> Column:
    """Unit price as the original script computes it.

    ``$ , ( )`` and ``USD`` are removed; if a dot comes anywhere before a comma,
    every dot goes too, so ``1.234,56`` becomes 123456.00.  Only a leading
    ``(`` negates.
    """
    return registry.call(UNIT_PRICE_AS_WRITTEN, c)


def clean_total_price_as_written(c: ColumnOrName) -> Column:
    """Total price as the original script computes it: two or more dots drop all dots."""
    return registry.call(TOTAL_PRICE_AS_WRITTEN, c)


def parse_money(c: ColumnOrName) -> Column:
    """Any export style of price text to a signed DECIMAL(10,2) (corrected rule).

    The amount is negative if the text holds ``(`` or ``-``.  Spaces, ``$``,
    ``( ) -`` and ``USD`` are removed; what is left must be digits and the marks
    ``.`` and ``,``.  The last mark is the decimal point if exactly one or two
    digits follow it at the end; all other marks separate thousands.
    """
    return registry.call(PARSE_MONEY, c)


def has_number(c: ColumnOrName) -> Column:
    """Whether ``parse_money``'s rule finds a number in the text, however long."""
    return registry.call(HAS_NUMBER, c)


def wide_number(c: ColumnOrName) -> Column:
    """The number that ``parse_money``'s rule finds, as DECIMAL(38,2); NULL where even that is too small."""
    return registry.call(PARSE_WIDE_NUMBER, c)


def clean_unit_price(c: ColumnOrName) -> Column:
    """Unit price under the corrected rule."""
    return parse_money(c)


def clean_total_price(c: ColumnOrName) -> Column:
    """Total price under the corrected rule; it is never recomputed from quantity."""
    return parse_money(c)
