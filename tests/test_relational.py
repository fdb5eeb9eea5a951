"""Relational building blocks against brute-force Python on small made-up tables."""

from decimal import Decimal

import pytest

from orderscrub.functions import money


@pytest.fixture(scope="module")
def orders(spark):
    # Made-up target rows: one without a source row, one whose source repeats, a NULL key.
    return spark.createDataFrame(
        [(1, "ORD-1", None), (2, "ORD-2", "old"), (3, "ORD-3", "keep"), (4, None, "nokey")],
        "id int, order_id string, status string",
    )


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(
        [("ORD-1", "b"), ("ORD-1", "a"), ("ORD-2", None), ("ORD-9", "x"), (None, "y")],
        "order_id string, status string",
    )


def test_apply_sign_keeps_decimal_type(spark):
    df = spark.createDataFrame([(Decimal("20.50"), "($20.50)"), (Decimal("1.00"), "$1")], "a decimal(10,2), t string")
    out = df.select(money.apply_sign("a", "t").alias("v"))
    assert out.schema["v"].dataType.simpleString() == "decimal(10,2)"
    assert [r[0] for r in out.collect()] == [Decimal("-20.50"), Decimal("1.00")]
