"""Discount codes, payment methods and order statuses.

Labels are matched on a folded form of the text (lower case, spaces trimmed)
against small alias tables, held as map literals so the lookup stays a single
JVM-side expression.  Unknown values pass through unchanged.

Two presets exist.  ``corrected`` trims both ends before matching.
``as_written`` follows the original script, which compared under a
case-insensitive collation that ignores only trailing spaces, so a leading
space defeats the match.
"""

from __future__ import annotations

from pyspark.sql import Column

from orderscrub.functions import registry
from orderscrub.functions.registry import sql_string
from orderscrub.functions.text import ColumnOrName

# Canonical payment methods and the folded spellings that name them.
PAYMENT_ALIASES = {
    "Apple Pay": ["apple pay", "applepay"],
    "Bank Transfer": ["bank transfer", "banktransfer"],
    "Cash on Delivery": ["cash on delivery", "cashondelivery", "cod"],
    "Credit Card": ["credit card", "creditcard", "cc"],
    "Debit Card": ["debit card", "debitcard"],
    "Google Pay": ["google pay", "googlepay"],
    "Mobile Money": ["mobile money", "mobilemoney", "momo"],
    "PayPal": ["paypal", "pay pal"],
}

# Canonical order statuses and the folded spellings that name them.
STATUS_ALIASES = {
    "Delivered": ["delivered", "delivred"],
    "In Transit": ["in transit"],
    "Cancelled": ["cancelled"],
    "Shipped": ["shipped"],
    "Returned": ["returned"],
    "Pending": ["pending"],
}

# Placeholder words that mean "no discount code", compared in upper case.
DISCOUNT_PLACEHOLDERS = ["NA", "NONE", "NULL"]


def _alias_body(aliases: dict[str, list[str]], trim_both: bool) -> str:
    pairs = ", ".join(
        f"{sql_string(spelling)}, {sql_string(label)}" for label, spellings in aliases.items() for spelling in spellings
    )
    folded = "lower(trim(s))" if trim_both else "lower(rtrim(s))"
    return f"coalesce(try_element_at(map({pairs}), {folded}), s)"


PAYMENT = registry.define("scrub_payment_method", "s STRING", "STRING", _alias_body(PAYMENT_ALIASES, True))
PAYMENT_AS_WRITTEN = registry.define(
    "scrub_payment_method_as_written", "s STRING", "STRING", _alias_body(PAYMENT_ALIASES, False)
)
STATUS = registry.define("scrub_order_status", "s STRING", "STRING", _alias_body(STATUS_ALIASES, True))
STATUS_AS_WRITTEN = registry.define(
    "scrub_order_status_as_written", "s STRING", "STRING", _alias_body(STATUS_ALIASES, False)
)

_PLACEHOLDERS = ", ".join(sql_string(p) for p in DISCOUNT_PLACEHOLDERS)
DISCOUNT = registry.define(
    "scrub_discount_code", "s STRING", "STRING",
    f"CASE WHEN trim(s) <> '' AND upper(trim(s)) NOT IN ({_PLACEHOLDERS}) THEN upper(trim(s)) END",
)
DISCOUNT_AS_WRITTEN = registry.define(
    "scrub_discount_code_as_written", "s STRING", "STRING",
    f"CASE WHEN trim(s) <> '' AND rtrim(upper(s)) NOT IN ({_PLACEHOLDERS}) THEN upper(s) END",
)


def clean_payment_method(c: ColumnOrName) -> Column:
    """Payment method under the corrected rules."""
    return registry.call(PAYMENT, c)


def clean_payment_method_as_written(c: ColumnOrName) -> Column:
    """Payment method as the original script maps it (leading spaces defeat the match)."""
    return registry.call(PAYMENT_AS_WRITTEN, c)


def clean_order_status(c: ColumnOrName) -> Column:
    """Order status under the corrected rules."""
    return registry.call(STATUS, c)


def clean_order_status_as_written(c: ColumnOrName) -> Column:
    """Order status as the original script maps it (leading spaces defeat the match)."""
    return registry.call(STATUS_AS_WRITTEN, c)


def clean_discount_code(c: ColumnOrName) -> Column:
    """Trimmed upper-case code; blanks and placeholder words become NULL."""
    return registry.call(DISCOUNT, c)


def clean_discount_code_as_written(c: ColumnOrName) -> Column:
    """Discount code as the original script computes it: upper case, spaces kept.

    Blank text and placeholder words (ignoring trailing spaces) become NULL; a
    leading space keeps a placeholder alive, so `` null`` gives `` NULL``.
    """
    return registry.call(DISCOUNT_AS_WRITTEN, c)
