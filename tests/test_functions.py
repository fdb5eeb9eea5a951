"""Column cleaners on small hand-made rows, under both presets.

The inputs are made up for these tests; they cover each export style the
cleaners must read and the odd values around them (blanks, NULLs, padding).
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderscrub.functions import cities, dates, labels, money
from orderscrub.functions.text import blank_to_null, clean_product_field, parse_int_text


def _map(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return {r["v"]: r["out"] for r in df.select("v", fn("v").alias("out")).collect()}


def test_dates(spark):
    values = ["03/07/2024", "3/7/2024", "2024-03-07", "Mar 07, 2024", "mar 7, 2024", " 03/07/2024 ",
              "25/03/2024", "02/30/2024", "13/13/2023", "unknown", "", None, "03/07/24",
              "03/07/2024 00:00:00", "Sept 07, 2024", "2024-3-7"]
    got = _map(spark, values, dates.parse_order_date)
    d = dt.date(2024, 3, 7)
    assert got["03/07/2024"] == got["3/7/2024"] == got["2024-03-07"] == d
    assert got["Mar 07, 2024"] == got["mar 7, 2024"] == got[" 03/07/2024 "] == d
    for bad in ["25/03/2024", "02/30/2024", "13/13/2023", "unknown", "", None, "03/07/24",
                "03/07/2024 00:00:00", "Sept 07, 2024", "2024-3-7"]:
        assert got[bad] is None, bad
    written = _map(spark, values, dates.parse_order_date_as_written)
    assert written["Mar 07, 2024"] is None
    assert written["03/07/2024"] == written["2024-03-07"] == d


MONEY_CASES = [
    # text, unit as written, total as written, corrected
    ("19.99", "19.99", "19.99", "19.99"),
    ("$1,234.56", "1234.56", "1234.56", "1234.56"),
    ("USD 45.00", "45.00", "45.00", "45.00"),
    ("45.00 usd", "45.00", "45.00", "45.00"),
    ("($20.50)", "-20.50", "-20.50", "-20.50"),
    ("-20.50", "-20.50", "-20.50", "-20.50"),
    ("$(20.50)", "20.50", "20.50", "-20.50"),
    ("1.234,56", "123456.00", "1.23", "1234.56"),
    ("1.234.56", None, "123456.00", "1234.56"),
    ("1.234.567", None, "1234567.00", "1234567.00"),
    ("12,50", "1250.00", "1250.00", "12.50"),
    ("1.000", "1.00", "1.00", "1000.00"),
    ("19.990", "19.99", "19.99", "19990.00"),
    ("123456789.00", None, None, None),
    ("n/a", None, None, None),
    ("TBD", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


@pytest.mark.parametrize("fn,col", [(money.clean_unit_price_as_written, 1), (money.clean_total_price_as_written, 2),
                                    (money.clean_unit_price, 3), (money.clean_total_price, 3)])
def test_money(spark, fn, col):
    got = _map(spark, [c[0] for c in MONEY_CASES], fn)
    for case in MONEY_CASES:
        want = None if case[col] is None else Decimal(case[col])
        assert got[case[0]] == want, case


def test_quantity(spark):
    values = ["3", " 3 ", "-1", "-01", "+2", "", "  ", None, "two", "2.5", "3.0", "99999999999"]
    got = _map(spark, values, parse_int_text)
    assert (got["3"], got[" 3 "], got["-1"], got["-01"], got["+2"]) == (3, 3, -1, -1, 2)
    for bad in ["", "  ", None, "two", "2.5", "3.0", "99999999999"]:
        assert got[bad] is None
    zero = _map(spark, values, lambda c: parse_int_text(c, blank_as_zero=True))
    assert zero[""] == zero["  "] == 0 and zero[None] is None and zero["two"] is None


def test_labels(spark):
    discount = ["save10", " vip", "None", "na ", " null", "  ", "n/a", None]
    got = _map(spark, discount, labels.clean_discount_code)
    assert [got[v] for v in discount] == ["SAVE10", "VIP", None, None, None, None, "N/A", None]
    got = _map(spark, discount, labels.clean_discount_code_as_written)
    assert [got[v] for v in discount] == ["SAVE10", " VIP", None, None, " NULL", None, "N/A", None]

    pay = ["applepay", "BANK TRANSFER", "COD", "cc", "CreditCard ", "debitcard", "Google pay", "momo",
           "Pay Pal", "paypal", " paypal", "Crypto", "", None]
    want = ["Apple Pay", "Bank Transfer", "Cash on Delivery", "Credit Card", "Credit Card", "Debit Card",
            "Google Pay", "Mobile Money", "PayPal", "PayPal", "PayPal", "Crypto", "", None]
    got = _map(spark, pay, labels.clean_payment_method)
    assert [got[v] for v in pay] == want
    got = _map(spark, pay, labels.clean_payment_method_as_written)
    assert got[" paypal"] == " paypal" and got["CreditCard "] == "Credit Card"

    status = ["delivered", "DELIVRED", "in transit", "CANCELLED", "canceled", "Shipped ", "returned",
              "Pending", " pending", "On Hold", "", None]
    want = ["Delivered", "Delivered", "In Transit", "Cancelled", "canceled", "Shipped", "Returned",
            "Pending", "Pending", "On Hold", "", None]
    got = _map(spark, status, labels.clean_order_status)
    assert [got[v] for v in status] == want
    got = _map(spark, status, labels.clean_order_status_as_written)
    assert got[" pending"] == " pending" and got["Shipped "] == "Shipped"


CITY_CASES = [
    # raw, as written, corrected
    ("Antwerp", "Antwerp", "Antwerp"),
    ("AMSTERDAM", "Amsterdam", "Amsterdam"),
    ("aBrcelona", "Barcelona", "Barcelona"),
    ("aPris", "Paris", "Paris"),
    ("Athens", "Athens", "Athens"),
    ("Barcelona (ES)", "Barcelona", "Barcelona"),
    ("Brelin", "Berlin", "Berlin"),
    ("Bimringham", "Birmingham", "Birmingham"),
    ("Copnehagen", "Copenhagen", "Copenhagen"),
    ("Gotehnburg", "Gothenburg", "Gothenburg"),
    ("eBrlin", "Berlin", "Berlin"),
    ("hamburg, DE", "Hamburg", "Hamburg"),
    ("Krakow", None, "Krakow"),
    ("London-UK", "London", "London"),
    ("nAtwerp", "Antwerp", "Antwerp"),
    ("oLndon", "London", "London"),
    ("yLon", "Lyon", "Lyon"),
    ("Toulon", "Toulon", "Toulon"),
    ("Ravenna", "Ravenna", "Ravenna"),
    ("Zurich", "Zurich", "Zurich"),
    ("Rome", "Rome", "Rome"),
    (" Paris", None, "Paris"),
    ("Avalon", "Avalon", "Avalon"),
    ("Paris (FR)", "Paris", "Paris"),
    # Made-up spellings with Cyrillic look-alike letters (U+043E, U+0435, U+0441).
    ("Lisbоn", "Lisbоn", "Lisbon"),
    ("Rоme", "Rоme", "Rome"),
    ("Сopenhagen", "Сopenhagen", "Copenhagen"),
    (None, None, None),
]


def test_cities(spark):
    raw = [c[0] for c in CITY_CASES]
    written = _map(spark, raw, cities.standardize_city_as_written)
    corrected = _map(spark, raw, cities.standardize_city)
    for value, w, c in CITY_CASES:
        assert written[value] == w, value
        assert corrected[value] == c, value


def test_city_labels_are_the_lookup_cities():
    assert len(cities.canonical_cities()) == 33


def test_lookalike_letters_only_in_as_written_rules():
    def letters(batches):
        return {ch for b in batches for br in b.branches for p in br.prefixes + br.parts for ch in p if ord(ch) > 127}

    assert letters(cities.CITY_BATCHES_AS_WRITTEN) == {"е", "о"}
    assert letters(cities.CITY_BATCHES) == set()


def test_text_helpers(spark):
    df = spark.createDataFrame([("  a b ",), ("\tx ",), ("   ",), (None,)], "v string")
    out = [tuple(r) for r in df.select(blank_to_null("v"), clean_product_field("v")).collect()]
    assert out == [("a b", "a b"), ("\tx", "\tx"), (None, None), (None, None)]


def test_strict_amount_raises(spark):
    df = spark.createDataFrame([("1.5",), ("abc",)], "v string")
    with pytest.raises(Exception):
        df.select(money.strict_amount("v")).collect()
    assert df.where(F.col("v") == "1.5").select(money.strict_amount("v")).first()[0] == Decimal("1.50")
