"""Text primitives: trimming, blanks, case folding, integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderscrub.functions import registry

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnOrName) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs and no-break spaces stay)."""
    return F.trim(_col(c))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_product_field(c: ColumnOrName) -> Column:
    """Product id, category or name: trimmed, blank becomes NULL, case kept."""
    return blank_to_null(c)


def fold_key(c: ColumnOrName) -> Column:
    """Comparison form of an identifier: trimmed and lower-cased.

    Keys are compared the way a case-insensitive database compares them, while
    the stored text keeps its own case.
    """
    return F.lower(F.trim(_col(c)))


# An optional sign and decimal digits only, checked with character sets: a pattern ending in $ would let a
# last line break pass.
_UNSIGNED = "CASE WHEN startswith(trim(s), '+') OR startswith(trim(s), '-') THEN substr(trim(s), 2) ELSE trim(s) END"
_INTEGER = f"WHEN {_UNSIGNED} <> '' AND translate({_UNSIGNED}, '0123456789', '') = '' THEN try_cast(trim(s) AS INT)"

INT_TEXT = registry.define("scrub_int_text", "s STRING", "INT", f"CASE {_INTEGER} END")
INT_TEXT_BLANK_ZERO = registry.define(
    "scrub_int_text_blank_zero", "s STRING", "INT", f"CASE WHEN trim(s) = '' THEN 0 {_INTEGER} END",
)


def parse_int_text(c: ColumnOrName, blank_as_zero: bool = False) -> Column:
    """Whole-number text to a 32-bit integer; anything else is NULL.

    Spaces around the number are ignored.  Decimals such as ``2.5`` or ``3.0``
    and words are rejected, and so are values outside the 32-bit range.
    With ``blank_as_zero`` an empty text gives 0, as an implicit text-to-int
    conversion does in some databases.
    """
    return registry.call(INT_TEXT_BLANK_ZERO if blank_as_zero else INT_TEXT, c)
