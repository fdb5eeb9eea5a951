"""Order and ship date parsing.

Raw dates come in several styles.  Each accepted style is recognised by a
regular expression over the whole trimmed text; its parts are rebuilt into an
ISO ``yyyy-MM-dd`` string and parsed strictly, so impossible days such as
``02/30/2024`` give NULL instead of rolling over.  Two-digit years, time
suffixes and words are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column

from orderscrub.functions import registry
from orderscrub.functions.registry import sql_string
from orderscrub.functions.text import ColumnOrName

# Month/day/year with a 1- or 2-digit month and day and a 4-digit year.
US_STYLE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# ISO year-month-day.
ISO_STYLE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
# English three-letter month, a space, a 1- or 2-digit day, a comma, a space, a 4-digit year.
MONTH_NAME_STYLE = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"

# English month abbreviations in calendar order (the month-name style accepts these).
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

STYLES = ("us", "iso", "month_name")
STYLES_AS_WRITTEN = ("us", "iso")

# The shape each style must have, and the strict pattern that reads it.
_LAYOUT = {
    "us": (US_STYLE, "M/d/yyyy"),
    "iso": (ISO_STYLE, "yyyy-MM-dd"),
    "month_name": (MONTH_NAME_STYLE, "MMM d, yyyy"),
}


def _date_sql(text: str, styles: tuple[str, ...]) -> str:
    # The shape check fixes digit counts and the whole-text match; the strict
    # parser then rejects impossible days.  Month names are read in any case.
    # There is no year 0 in the calendar, though the parser has one.
    branches = [f"WHEN contains({text}, '0000') THEN CAST(NULL AS DATE)"] + [
        f"WHEN {text} RLIKE {sql_string(_LAYOUT[style][0])} THEN try_to_date({text}, {sql_string(_LAYOUT[style][1])})"
        for style in styles
    ]
    return "CASE " + " ".join(branches) + " END"


PARSE_DATE = registry.define("scrub_parse_date", "s STRING", "DATE", _date_sql("trim(s)", STYLES))
PARSE_DATE_AS_WRITTEN = registry.define(
    "scrub_parse_date_as_written", "s STRING", "DATE", _date_sql("trim(s)", STYLES_AS_WRITTEN)
)


def parse_order_date(c: ColumnOrName) -> Column:
    """Order (or ship) date under the corrected rules: US, ISO and month-name styles.

    US style is read month first, so ``07/03/2024`` is July 3rd.
    """
    return registry.call(PARSE_DATE, c)


def parse_order_date_as_written(c: ColumnOrName) -> Column:
    """Order date as the original script computes it: the month-name retry never fires."""
    return registry.call(PARSE_DATE_AS_WRITTEN, c)
