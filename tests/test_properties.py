"""Property tests: amounts written in any export style parse back, ids are dense."""

import itertools
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from orderscrub.functions import money
from orderscrub.operators.ids import assign_dense_ids


def _styles(cents: int) -> list[str]:
    sign = "-" if cents < 0 else ""
    whole, frac = divmod(abs(cents), 100)
    grouped = f"{whole:,}"
    dotted = grouped.replace(",", ".")
    return [
        f"{sign}{whole}.{frac:02d}",
        f"{sign}${grouped}.{frac:02d}",
        f"{sign}USD {whole}.{frac:02d}",
        f"{sign}{whole}.{frac:02d} usd",
        f"{sign}{dotted},{frac:02d}",
        f"{sign}{whole},{frac:02d}",
        f"({'$' if cents % 2 else ''}{grouped}.{frac:02d})" if cents < 0 else f"{grouped}.{frac:02d}",
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-9_999_999_999, max_value=9_999_999_999), min_size=1, max_size=20))
def test_formatted_amounts_parse_back(spark, amounts):
    rows = [(a, text) for a in amounts for text in _styles(a)]
    df = spark.createDataFrame(rows, "cents long, text string")
    for r in df.select("cents", "text", money.parse_money("text").alias("v")).collect():
        assert r["v"] == Decimal(r["cents"]).scaleb(-2), (r["text"], r["v"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet="ab ", max_size=4), unique=True, max_size=60), st.integers(1, 9))
def test_dense_ids_are_one_to_n(spark, keys, buckets):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    out = assign_dense_ids(df, ["k"], "id", buckets=buckets).collect()
    assert sorted(r["id"] for r in out) == list(range(1, len(keys) + 1))
    again = {r["k"]: r["id"] for r in assign_dense_ids(df.repartition(3), ["k"], "id", buckets=buckets).collect()}
    assert {r["k"]: r["id"] for r in out} == again


_KEY_TEXT = st.sampled_from(["ORD-1", "ord-1", " ORD-1", "ORD-1 ", "ORD-2", "", "  ", None])
_CUST_TEXT = st.sampled_from(["C-1", "c-1 ", " C-1", "C-2", "", None])
_VALUE_TEXT = st.sampled_from(["a", "B", "b", " a", "", None, "é", "a "])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(_KEY_TEXT, _CUST_TEXT, _VALUE_TEXT, _VALUE_TEXT), max_size=25))
def test_survivor_matches_brute_force(spark, rows):
    """Made-up raw rows with padded, blank and NULL keys: the survivor is the smallest row, NULLs last."""
    from orderscrub.operators import survivors

    cols = ["order_id", "customer_id", "order_date", "city"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {
        (r["order_id_key"], r["customer_id_key"]): (r["order_id"], r["customer_id"], r["order_date"], r["city"])
        for r in survivors.keep_survivors(df, cols).collect()
    }

    def has(v):
        return v is not None and v.strip(" ") != ""

    def rank(row):
        return tuple((v is None, v or "") for v in row)

    want = {}
    for row in rows:
        if not (has(row[0]) and has(row[1])):
            continue
        key = (row[0].strip(" ").lower(), row[1].strip(" ").lower())
        if key not in want or rank(row) < rank(want[key]):
            want[key] = row
    want = {k: (v[0].strip(" "), v[1].strip(" "), v[2], v[3]) for k, v in want.items()}
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["us", "iso", "mon", "pad"])), max_size=30))
def test_dates_match_calendar(spark, parts):
    """Made-up date texts in each style, valid and impossible days alike, against Python's calendar."""
    import datetime as dt

    from orderscrub.functions import dates

    months = ["Jan", "feb", "MAR", "Apr", "May", "jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    texts = {}
    for y, m, d, style in parts:
        if style == "us":
            text = f"{m}/{d}/{y:04d}"
        elif style == "iso":
            text = f"{y:04d}-{m:02d}-{d:02d}"
        elif style == "mon":
            text = f"{months[(m - 1) % 12]} {d}, {y:04d}" if 1 <= m <= 12 else f"Xyz {d}, {y:04d}"
        else:
            text = f"  {m:02d}/{d:02d}/{y:04d} "
        try:
            expected = dt.date(y, m, d)
        except ValueError:
            expected = None
        if style == "mon" and not 1 <= m <= 12:
            expected = None
        if style == "us" and (m > 99 or d > 99):
            expected = None
        texts[text] = expected
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", dates.parse_order_date("t").alias("d")).collect()}
    assert got == texts


# Made-up texts with control characters, which a packed row uses between its columns.
_PACKED_TEXT = [None, "", "\0", "\1", "\2", "\0\1", "\1\0", "\1\2", "a", "a\0", "a\1", "ab", "0", "1", "\U0010ffff", " \u00e9"]


def test_a_row_is_packed_as_one_text_that_sorts_like_its_columns(spark):
    from orderscrub.operators import survivors

    rows = list(itertools.product(_PACKED_TEXT, repeat=2))
    packed = spark.createDataFrame(rows, "a string, b string").select(survivors.survivor_rank(["a", "b"]).alias("row"))
    assert dict(packed.dtypes) == {"row": "string"}
    got = packed.orderBy("row").select(*survivors.survivor_columns(["a", "b"], "row", ["a", "b"])).collect()
    assert [tuple(r) for r in got] == sorted(rows, key=lambda row: [(v is None, (v or "").encode()) for v in row])


def test_rows_are_packed_before_they_are_sorted(spark):
    """Below the first aggregate stand the keys and one packed row, not all columns."""
    from orderscrub.operators import survivors
    from orderscrub.schemas import LANDING_SCHEMA

    kept = survivors.raw_survivors(spark.createDataFrame([], LANDING_SCHEMA))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Aggregate"):].splitlines()[1]
    assert below.count(" AS ") == 3 and f"AS {survivors.SURVIVOR}" in below
