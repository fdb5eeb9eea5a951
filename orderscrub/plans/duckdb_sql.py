"""Expected-result SQL for the queries, in DuckDB's dialect.

Each constant states, as plain SQL over views named after the tables
(``staged_orders``, ``landed_orders``, ``city_postcodes``), what one query
returns.  The test suite runs them in DuckDB and compares the results with
the Spark jobs, so the Spark plans are checked against an independent engine.

The expressions are written from the rules, not from the Spark code: trims
name the space character explicitly, regular expressions are anchored with
``regexp_full_match``, and dates go through ``strptime`` after a shape check,
because DuckDB's defaults differ from Spark's on those points.
"""

from __future__ import annotations

from orderscrub.functions import cities as _cities
from orderscrub.functions.dates import MONTH_ABBREVIATIONS
from orderscrub.functions.labels import DISCOUNT_PLACEHOLDERS, PAYMENT_ALIASES, STATUS_ALIASES


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def trim(x: str) -> str:
    return f"trim({x}, ' ')"


def plain_number(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') "
        f"THEN try_cast(replace({x}, ' ', '') AS DECIMAL(10,2)) END"
    )


def parse_date(x: str, month_names: bool = True) -> str:
    t = trim(x)
    parts = [
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE)",
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)",
    ]
    if month_names:
        names = ", ".join(_q(m) for m in MONTH_ABBREVIATIONS)
        parts.append(
            f"WHEN regexp_full_match({t}, '[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}') "
            f"AND lower(substr({t}, 1, 3)) IN ({names}) THEN CAST(try_strptime({t}, '%b %d, %Y') AS DATE)"
        )
    return "CASE " + " ".join(parts) + " END"


def parse_int(x: str, blank_zero: bool = False) -> str:
    t = trim(x)
    blank = f"WHEN {t} = '' THEN 0 " if blank_zero else ""
    return f"CASE {blank}WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END"


def product_field(x: str) -> str:
    return f"nullif({trim(x)}, '')"


def money_corrected(x: str) -> str:
    body = f"regexp_replace(translate({x}, ' $()-', ''), 'usd', '', 'gi')"
    tail = "'^(.*)[.,]([0-9]{1,2})$'"
    number = (
        f"CASE WHEN regexp_matches({body}, {tail}) THEN '0' || translate(regexp_extract({body}, {tail}, 1), '.,', '') "
        f"|| '.' || regexp_extract({body}, {tail}, 2) ELSE '0' || translate({body}, '.,', '') END"
    )
    amount = f"CASE WHEN regexp_full_match({body}, '[0-9.,]*[0-9][0-9.,]*') THEN try_cast({number} AS DECIMAL(10,2)) END"
    return f"CASE WHEN contains({x}, '(') OR contains({x}, '-') THEN -({amount}) ELSE {amount} END"


def money_as_written(x: str, dot_rule: str) -> str:
    stripped = f"regexp_replace(translate({x}, '$,()', ''), 'usd', '', 'gi')"
    chosen = f"CASE WHEN {x} LIKE {_q(dot_rule)} THEN replace({stripped}, '.', '') ELSE {stripped} END"
    amount = plain_number(chosen)
    return f"CASE WHEN starts_with({x}, '(') THEN -({amount}) ELSE {amount} END"


def aliases(x: str, table: dict[str, list[str]], trim_both: bool) -> str:
    folded = f"lower({trim(x)})" if trim_both else f"lower(rtrim({x}, ' '))"
    whens = " ".join(
        f"WHEN {folded} IN ({', '.join(_q(s) for s in spellings)}) THEN {_q(label)}" for label, spellings in table.items()
    )
    return f"CASE {whens} ELSE {x} END"


def discount(x: str) -> str:
    t = trim(x)
    words = ", ".join(_q(w) for w in DISCOUNT_PLACEHOLDERS)
    return f"CASE WHEN {t} <> '' AND upper({t}) NOT IN ({words}) THEN upper({t}) END"


def discount_as_written(x: str) -> str:
    words = ", ".join(_q(w) for w in DISCOUNT_PLACEHOLDERS)
    return f"CASE WHEN {trim(x)} <> '' AND rtrim(upper({x}), ' ') NOT IN ({words}) THEN upper({x}) END"


def _branch(folded: str, br) -> str:
    if br.name:
        word = f"regexp_extract({folded}, '^[a-z]+')"
        letters = f"array_to_string(list_sort(string_split({word}, '')), '')"
        edits = f"levenshtein({word}, {_q(br.name)})"
        return f"({edits} <= 1 OR ({edits} = 2 AND {letters} = {_q(''.join(sorted(br.name)))}))"
    tests = [f"starts_with({folded}, {_q(p)})" for p in br.prefixes]
    tests += [f"contains({folded}, {_q(p)})" for p in br.parts]
    return "(" + " OR ".join(tests) + ")"


def _guard(folded: str, batch) -> str:
    g = f"{folded} >= {_q(batch.low)}"
    if batch.high is not None:
        g += f" AND {folded} < {_q(batch.high)}"
    return f"({g})"


def city_batch(x: str, batch) -> str:
    folded = f"lower({x})"
    whens = " ".join(f"WHEN {_branch(folded, br)} THEN {_q(br.label)}" for br in batch.branches)
    return f"CASE {whens} ELSE {x} END"


def _latin(folded: str) -> str:
    return f"translate({folded}, {_q(_cities.LOOKALIKE_FROM)}, {_q(_cities.LOOKALIKE_TO)})"


def city(x: str, corrected: bool) -> str:
    batches = _cities.CITY_BATCHES if corrected else _cities.CITY_BATCHES_AS_WRITTEN
    value = trim(x) if corrected else x
    folded = _latin(f"lower({value})") if corrected else f"lower({value})"
    whens = [f"WHEN {_branch(folded, p)} THEN {_q(p.label)}" for p in _cities.CITY_PATCHES]
    for b in batches:
        whens += [f"WHEN {_guard(folded, b)} AND {_branch(folded, br)} THEN {_q(br.label)}" for br in b.branches]
    covered = " OR ".join(_guard(folded, b) for b in batches)
    whens.append(f"WHEN {covered} THEN {value}")
    tail = f" ELSE {value}" if corrected else ""
    return "CASE " + " ".join(whens) + tail + " END"


RAW = [
    "order_id", "customer_id", "order_date", "ship_date", "product_id", "product_category", "product_name",
    "quantity", "unit_price", "total_price", "discount_code", "payment_method", "city", "zip_code", "order_status",
]
_SURVIVOR_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in RAW)


def _value_map(raw_col: str, expr, out: str) -> str:
    return f"SELECT raw_value, {expr('raw_value')} AS {out} FROM (SELECT DISTINCT {raw_col} AS raw_value FROM staged_orders) d"


# Value maps: each distinct raw text beside its cleaned value.
PARSE_ORDER_DATE_SQL = _value_map("order_date", lambda v: parse_date(v), "order_date")
PARSE_ORDER_DATE_AS_WRITTEN_SQL = _value_map("order_date", lambda v: parse_date(v, month_names=False), "order_date")
PARSE_SHIP_DATE_SQL = _value_map("ship_date", lambda v: parse_date(v), "ship_date")
CLEAN_QUANTITY_SQL = _value_map("quantity", lambda v: parse_int(v), "quantity")
CLEAN_QUANTITY_AS_WRITTEN_SQL = _value_map("quantity", lambda v: parse_int(v, blank_zero=True), "quantity")
CLEAN_DISCOUNT_CODE_SQL = _value_map("discount_code", lambda v: discount(v), "discount_code")
CLEAN_DISCOUNT_CODE_AS_WRITTEN_SQL = _value_map("discount_code", lambda v: discount_as_written(v), "discount_code")
CLEAN_PAYMENT_METHOD_SQL = _value_map("payment_method", lambda v: aliases(v, PAYMENT_ALIASES, True), "payment_method")
CLEAN_PAYMENT_METHOD_AS_WRITTEN_SQL = _value_map("payment_method", lambda v: aliases(v, PAYMENT_ALIASES, False), "payment_method")
CLEAN_ORDER_STATUS_SQL = _value_map("order_status", lambda v: aliases(v, STATUS_ALIASES, True), "order_status")
CLEAN_ORDER_STATUS_AS_WRITTEN_SQL = _value_map("order_status", lambda v: aliases(v, STATUS_ALIASES, False), "order_status")
CLEAN_UNIT_PRICE_SQL = _value_map("unit_price", lambda v: money_corrected(v), "unit_price")
CLEAN_TOTAL_PRICE_SQL = _value_map("total_price", lambda v: money_corrected(v), "total_price")
CLEAN_UNIT_PRICE_AS_WRITTEN_SQL = _value_map("unit_price", lambda v: money_as_written(v, "%.%,%"), "unit_price")
CLEAN_TOTAL_PRICE_AS_WRITTEN_SQL = _value_map("total_price", lambda v: money_as_written(v, "%.%.%"), "total_price")
STANDARDIZE_CITY_SQL = _value_map("city", lambda v: city(v, True), "city")
STANDARDIZE_CITY_AS_WRITTEN_SQL = _value_map("city", lambda v: city(v, False), "city")

CLEAN_PRODUCT_FIELDS_SQL = (
    "SELECT raw_product_id, raw_product_category, raw_product_name, "
    + ", ".join(f"{product_field('raw_' + c)} AS {c}" for c in ("product_id", "product_category", "product_name"))
    + " FROM (SELECT DISTINCT product_id AS raw_product_id, product_category AS raw_product_category, "
    "product_name AS raw_product_name FROM staged_orders) d"
)


def _city_batch_sql(name: str) -> str:
    batch = {b.name: b for b in _cities.CITY_BATCHES_AS_WRITTEN}[name]
    return (
        f"SELECT original, {city_batch('original', batch)} AS cleaned "
        f"FROM (SELECT DISTINCT city AS original FROM staged_orders) d WHERE {_guard('lower(original)', batch)}"
    )


CITY_BATCH_A_SQL = _city_batch_sql("a")
CITY_BATCH_B_SQL = _city_batch_sql("b")
CITY_BATCH_C_TO_I_SQL = _city_batch_sql("c_to_i")
CITY_BATCH_L_TO_N_SQL = _city_batch_sql("l_to_n")
CITY_BATCH_O_TO_Z_SQL = _city_batch_sql("o_to_z")

LOOKUP_POSTCODES_SQL = """
SELECT d.city, l.zip_code
FROM (SELECT DISTINCT city FROM staged_orders) d
LEFT JOIN (SELECT DISTINCT lower(trim(city, ' ')) AS k, zip_code FROM city_postcodes WHERE city IS NOT NULL) l
  ON lower(trim(d.city, ' ')) = l.k
"""

FUZZY_CITY_MATCH_SQL = """
WITH names AS (SELECT DISTINCT trim(city, ' ') AS name FROM city_postcodes WHERE city IS NOT NULL),
raw AS (SELECT DISTINCT city AS raw_city FROM staged_orders),
scored AS (
  SELECT raw_city, name, levenshtein(lower(trim(raw_city, ' ')), lower(name)) AS d,
         row_number() OVER (PARTITION BY raw_city ORDER BY levenshtein(lower(trim(raw_city, ' ')), lower(name)), name) AS rn
  FROM raw, names WHERE raw_city IS NOT NULL)
SELECT raw_city, CASE WHEN d <= 2 THEN name END AS city, CAST(d AS INTEGER) AS distance FROM scored WHERE rn = 1
UNION ALL
SELECT raw_city, NULL, NULL FROM raw WHERE raw_city IS NULL
"""

# Raw profiling.
ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM staged_orders"
DISTINCT_COLUMN_VALUES_SQL = "SELECT DISTINCT city AS value FROM staged_orders"
DISTINCT_VALUES_FOLDED_SQL = """
SELECT min(payment_method) AS value,
       CASE WHEN min(payment_method) IS NULL THEN 1 ELSE count(DISTINCT payment_method) END AS spellings
FROM staged_orders GROUP BY lower(rtrim(payment_method, ' '))
"""
PRODUCT_TUPLES_SQL = "SELECT DISTINCT product_id, product_category, product_name FROM staged_orders"
SORTED_QUANTITY_VALUES_SQL = """
SELECT quantity, CAST(row_number() OVER (ORDER BY quantity ASC NULLS FIRST) AS INTEGER) AS position
FROM (SELECT DISTINCT quantity FROM staged_orders) d
"""
PREVIEW_ROWS_SQL = (
    "SELECT * FROM staged_orders ORDER BY loaded_at ASC NULLS FIRST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in RAW)
    + " LIMIT 20"
)
NEGATIVE_QUANTITY_ROWS_SQL = (
    f"SELECT * FROM staged_orders WHERE regexp_full_match({trim('quantity')}, '[+-]?[0-9]+') "
    f"AND try_cast({trim('quantity')} AS BIGINT) = -1"
)
EXACT_DUPLICATE_ROWS_SQL = (
    "SELECT *, count(*) AS copies FROM staged_orders GROUP BY ALL HAVING count(*) > 1"
)
UNIT_PRICE_FREQUENCY_SQL = "SELECT unit_price, count(*) AS frequency FROM staged_orders GROUP BY unit_price"
TOP_TOTAL_PRICE_VALUES_SQL = """
SELECT total_price, count(*) AS frequency FROM staged_orders GROUP BY total_price
ORDER BY frequency DESC, total_price ASC NULLS FIRST LIMIT 20
"""
UNPARSEABLE_PRICE_REPORT_SQL = f"""
SELECT 'unit_price' AS column_name, unit_price AS problematic_value FROM staged_orders
WHERE unit_price IS NOT NULL AND {plain_number("translate(unit_price, '$,()', '')")} IS NULL
UNION ALL
SELECT 'total_price', total_price FROM staged_orders
WHERE total_price IS NOT NULL AND {plain_number("translate(total_price, '$,()', '')")} IS NULL
"""
UNPARSEABLE_TOTALS_DOLLAR_ONLY_SQL = f"""
SELECT total_price FROM staged_orders
WHERE total_price IS NOT NULL AND {plain_number("replace(total_price, '$', '')")} IS NULL
"""
_ACCOUNTING = plain_number("translate(total_price, '$,()', '')")
PREVIEW_ACCOUNTING_TOTALS_SQL = (
    f"SELECT total_price, CASE WHEN starts_with(total_price, '(') THEN -({_ACCOUNTING}) ELSE {_ACCOUNTING} END "
    "AS c_total_price FROM staged_orders"
)


def _stripped(x: str) -> str:
    return f"replace(regexp_replace(translate({x}, '$,()', ''), 'usd', '', 'gi'), '.', '')"


PREVIEW_STRIPPED_MONEY_SQL = (
    f"SELECT unit_price, {_stripped('unit_price')} AS clean_unit, total_price, {_stripped('total_price')} AS clean_total "
    "FROM staged_orders"
)
LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, count(*) AS rows,
       count(*) FILTER (WHERE p IS NOT NULL AND CAST(loaded_at AS DATE) - p > 30) AS late_rows,
       count(*) FILTER (WHERE p IS NULL) AS unparsed_rows
FROM (SELECT loaded_at, {parse_date('order_date')} AS p FROM staged_orders) s
GROUP BY 1
"""
_PARSERS = {
    "order_date": parse_date,
    "ship_date": parse_date,
    "quantity": parse_int,
    "unit_price": money_corrected,
    "total_price": money_corrected,
}


def _scorecard_part(c: str) -> str:
    blank = f"({c} IS NOT NULL AND {trim(c)} = '')"
    if c in _PARSERS:
        parsed = _PARSERS[c](c)
        unparse = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {blank} AND ({parsed}) IS NULL)"
    else:
        unparse = "CAST(NULL AS BIGINT)"
    return (
        f"SELECT {_q(c)} AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {blank}) AS blank_count, {unparse} AS unparseable_count, "
        f"count(DISTINCT {c}) AS distinct_values FROM staged_orders"
    )


DATA_QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(_scorecard_part(c) for c in RAW)
DUPLICATE_KEY_REPORT_SQL = f"""
WITH k AS (
  SELECT lower({trim('order_id')}) AS order_key, lower({trim('customer_id')}) AS customer_key, *
  FROM staged_orders
  WHERE {trim('order_id')} <> '' AND {trim('customer_id')} <> '')
SELECT order_key, customer_key, count(*) AS raw_rows,
       count(DISTINCT ({", ".join(RAW)})) AS distinct_rows,
       count(DISTINCT nullif(lower({trim('product_id')}), '')) AS products
FROM k GROUP BY order_key, customer_key HAVING count(*) > 1
"""
MISSING_KEY_REPORT_SQL = f"""
SELECT *, CASE WHEN order_id IS NULL OR {trim('order_id')} = '' THEN 'missing order_id'
               ELSE 'missing customer_id' END AS data_quality_flag
FROM staged_orders
WHERE order_id IS NULL OR {trim('order_id')} = '' OR customer_id IS NULL OR {trim('customer_id')} = ''
"""
DISTINCT_ORDER_KEYS_SQL = f"""
SELECT min({trim('order_id')}) AS order_id, min({trim('customer_id')}) AS customer_id
FROM staged_orders GROUP BY lower({trim('order_id')}), lower({trim('customer_id')})
"""
RECONCILE_LOAD_COUNTS_SQL = """
SELECT 'staged_orders' AS table_name, count(*) AS total_rows FROM staged_orders
UNION ALL SELECT 'landed_orders', count(*) FROM landed_orders
"""
APPROX_FREQUENT_CITIES_SQL = """
SELECT city, count(*) AS count_estimate FROM staged_orders GROUP BY city
HAVING count(*) > 0.01 * (SELECT count(*) FROM staged_orders)
"""

# The clean table (corrected rules) without id and created_at.
CLEAN_ROWS_SQL = f"""
WITH keyed AS (
  SELECT lower({trim('order_id')}) AS ok, lower({trim('customer_id')}) AS ck, *
  FROM staged_orders
  WHERE {trim('order_id')} <> '' AND {trim('customer_id')} <> ''),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ok, ck ORDER BY {_SURVIVOR_ORDER}) AS rn FROM keyed),
lookup AS (
  SELECT lower(trim(city, ' ')) AS k, min(zip_code) AS zip_code FROM city_postcodes WHERE city IS NOT NULL GROUP BY 1),
cleaned AS (
  SELECT {trim('order_id')} AS order_id, {trim('customer_id')} AS customer_id,
    {parse_date('order_date')} AS order_date, {parse_date('ship_date')} AS ship_date,
    {product_field('product_id')} AS product_id, {product_field('product_category')} AS product_category,
    {product_field('product_name')} AS product_name, {parse_int('quantity')} AS quantity,
    {money_corrected('unit_price')} AS unit_price, {money_corrected('total_price')} AS total_price,
    {discount('discount_code')} AS discount_code, {aliases('payment_method', PAYMENT_ALIASES, True)} AS payment_method,
    {city('city', True)} AS city, {aliases('order_status', STATUS_ALIASES, True)} AS order_status
  FROM ranked WHERE rn = 1)
SELECT c.order_id, c.customer_id, c.order_date, c.ship_date, c.product_id, c.product_category, c.product_name,
       c.quantity, c.unit_price, c.total_price, c.discount_code, c.payment_method, c.city, l.zip_code, c.order_status
FROM cleaned c LEFT JOIN lookup l ON lower(trim(c.city, ' ')) = l.k
"""

# Every product line of each order, cleaned like the order table.
CLEAN_ORDER_LINES_SQL = f"""
WITH keyed AS (
  SELECT lower({trim('order_id')}) AS ok, lower({trim('customer_id')}) AS ck,
         nullif(lower({trim('product_id')}), '') AS pk, *
  FROM staged_orders
  WHERE {trim('order_id')} <> '' AND {trim('customer_id')} <> ''),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ok, ck, pk ORDER BY {_SURVIVOR_ORDER}) AS rn FROM keyed),
lookup AS (
  SELECT lower(trim(city, ' ')) AS k, min(zip_code) AS zip_code FROM city_postcodes WHERE city IS NOT NULL GROUP BY 1),
cleaned AS (
  SELECT {trim('order_id')} AS order_id, {trim('customer_id')} AS customer_id,
    {parse_date('order_date')} AS order_date, {parse_date('ship_date')} AS ship_date,
    {product_field('product_id')} AS product_id, {product_field('product_category')} AS product_category,
    {product_field('product_name')} AS product_name, {parse_int('quantity')} AS quantity,
    {money_corrected('unit_price')} AS unit_price, {money_corrected('total_price')} AS total_price,
    {discount('discount_code')} AS discount_code, {aliases('payment_method', PAYMENT_ALIASES, True)} AS payment_method,
    {city('city', True)} AS city, {aliases('order_status', STATUS_ALIASES, True)} AS order_status
  FROM ranked WHERE rn = 1)
SELECT c.order_id, c.customer_id, c.order_date, c.ship_date, c.product_id, c.product_category, c.product_name,
       c.quantity, c.unit_price, c.total_price, c.discount_code, c.payment_method, c.city, l.zip_code, c.order_status
FROM cleaned c LEFT JOIN lookup l ON lower(trim(c.city, ' ')) = l.k
"""

# The clean table as the original script computes it, without id and created_at.
CLEAN_ROWS_AS_WRITTEN_SQL = f"""
WITH keyed AS (
  SELECT lower({trim('order_id')}) AS ok, lower({trim('customer_id')}) AS ck,
         (order_id IS NOT NULL AND NOT starts_with(rtrim(order_id, ' '), ' ')
          AND customer_id IS NOT NULL AND NOT starts_with(rtrim(customer_id, ' '), ' ')) AS matches, *
  FROM staged_orders),
groups AS (
  SELECT ok, ck, min({trim('order_id')}) AS order_id, min({trim('customer_id')}) AS customer_id
  FROM keyed GROUP BY ok, ck),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ok, ck ORDER BY {_SURVIVOR_ORDER}) AS rn FROM keyed WHERE matches),
lookup AS (
  SELECT lower(trim(city, ' ')) AS k, min(zip_code) AS zip_code FROM city_postcodes WHERE city IS NOT NULL GROUP BY 1),
cleaned AS (
  SELECT g.order_id, g.customer_id,
    {parse_date('r.order_date', False)} AS order_date, {parse_date('r.order_date', False)} AS ship_date,
    {product_field('r.product_id')} AS product_id, {product_field('r.product_category')} AS product_category,
    {product_field('r.product_name')} AS product_name, {parse_int('r.quantity', True)} AS quantity,
    {money_as_written('r.unit_price', '%.%,%')} AS unit_price,
    {money_as_written('r.total_price', '%.%.%')} AS total_price,
    {discount_as_written('r.discount_code')} AS discount_code,
    {aliases('r.payment_method', PAYMENT_ALIASES, False)} AS payment_method,
    {city('r.city', False)} AS city, {aliases('r.order_status', STATUS_ALIASES, False)} AS order_status
  FROM groups g LEFT JOIN ranked r ON g.ok IS NOT DISTINCT FROM r.ok AND g.ck IS NOT DISTINCT FROM r.ck AND r.rn = 1)
SELECT c.order_id, c.customer_id, c.order_date, c.ship_date, c.product_id, c.product_category, c.product_name,
       c.quantity, c.unit_price, c.total_price, c.discount_code, c.payment_method, c.city, l.zip_code, c.order_status
FROM cleaned c LEFT JOIN lookup l ON lower(trim(c.city, ' ')) = l.k
"""


def _over_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_ROWS_SQL})\n{body.lstrip()}"


KPI_SUMMARY_SQL = _over_clean("""
SELECT CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS total_revenue, orders AS total_orders,
       CAST(CASE WHEN orders > 0 THEN
         CAST(sign(cents) * ((abs(cents) * 2 + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.01 END
         AS DECIMAL(20,2)) AS avg_order_value,
       customers AS total_customers
FROM (SELECT CAST(coalesce(sum(total_price), 0) * 100 AS HUGEINT) AS cents,
             count(DISTINCT lower(order_id)) AS orders, count(DISTINCT lower(customer_id)) AS customers
      FROM clean) t
""")
MONTHLY_REVENUE_SQL = _over_clean(
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue "
    "FROM clean GROUP BY 1"
)
REVENUE_BY_CATEGORY_SQL = _over_clean("""
SELECT min(product_category) AS product_category, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue,
       CASE WHEN (SELECT sum(total_price) FROM clean) <> 0
            THEN CAST(sum(total_price) AS DOUBLE) / CAST((SELECT sum(total_price) FROM clean) AS DOUBLE) END AS share
FROM clean GROUP BY lower(product_category)
""")
ORDER_STATUS_DISTRIBUTION_SQL = _over_clean("""
SELECT order_status, count(*) AS orders, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY order_status
""")
PAYMENT_METHOD_ANALYSIS_SQL = _over_clean("""
SELECT payment_method, count(*) AS orders, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM clean) AS share,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM clean GROUP BY payment_method
""")
CUSTOMER_ORDER_TREND_SQL = _over_clean("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT lower(customer_id)) AS active_customers,
       count(DISTINCT lower(order_id)) AS orders
FROM clean GROUP BY 1
""")
PRODUCT_PERFORMANCE_SQL = _over_clean("""
SELECT product_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM clean GROUP BY product_id ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10
""")
REVENUE_BY_CITY_SQL = _over_clean("""
SELECT city, min(zip_code) AS zip_code, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM clean GROUP BY city
""")
PAYMENT_METHOD_MONTHLY_SQL = _over_clean("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, payment_method, count(*) AS orders,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM clean GROUP BY 1, 2
""")
REPEAT_CUSTOMER_RATE_SQL = _over_clean("""
SELECT month, count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n > 1) AS DOUBLE) / count(*) AS repeat_rate
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, lower(customer_id) AS c,
             count(DISTINCT lower(order_id)) AS n FROM clean GROUP BY 1, 2) t
GROUP BY month
""")
ORDER_DATE_NULL_PROFILE_SQL = _over_clean("""
SELECT count(*) AS total_records, count(order_date) AS records_with_dates,
       count(*) - count(order_date) AS records_with_null_dates FROM clean
""")
PRICE_CONSISTENCY_CHECK_SQL = _over_clean("""
SELECT order_id, customer_id, quantity, unit_price, total_price,
       CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(21,2)) AS expected_total
FROM clean
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_price IS NOT NULL
  AND CAST(quantity AS DECIMAL(10,0)) * unit_price <> total_price
""")
SHIP_BEFORE_ORDER_CHECK_SQL = _over_clean("""
SELECT order_id, customer_id, order_date, ship_date, CAST(order_date - ship_date AS INTEGER) AS days_early
FROM clean WHERE ship_date < order_date
""")
PRODUCT_SPOT_CHECK_SQL = _over_clean("""
SELECT c.order_id, c.customer_id, c.product_name, c.unit_price, c.quantity, c.total_price
FROM clean c
JOIN (SELECT lower(rtrim(product_name, ' ')) AS name FROM clean WHERE product_name IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, name ASC LIMIT 1) t
  ON lower(rtrim(c.product_name, ' ')) = t.name
""")



def _deciding_rule(x: str) -> str:
    value = trim(x)
    folded = _latin(f"lower({value})")
    whens = [f"WHEN {_branch(folded, p)} THEN 'patch:{i + 1}'" for i, p in enumerate(_cities.CITY_PATCHES)]
    for b in _cities.CITY_BATCHES:
        whens += [f"WHEN {_guard(folded, b)} AND {_branch(folded, br)} THEN '{b.name}:{i + 1}'"
                  for i, br in enumerate(b.branches)]
        whens.append(f"WHEN {_guard(folded, b)} THEN '{b.name}:0'")
    return "CASE " + " ".join(whens) + " END"


_RULES = [("patch", i + 1, p.label) for i, p in enumerate(_cities.CITY_PATCHES)] + [
    (b.name, i, (b.branches[i - 1].label if i else None))
    for b in _cities.CITY_BATCHES for i in range(len(b.branches) + 1)
]
_RULE_ROWS = ", ".join(f"({_q(b)}, {i}, {_q(lbl) if lbl else 'NULL'})" for b, i, lbl in _RULES)
CITY_RULE_COVERAGE_SQL = f"""
WITH rules(batch, branch, label) AS (VALUES {_RULE_ROWS}),
decided AS (
  SELECT {_deciding_rule('city')} AS rule, count(*) AS n FROM staged_orders GROUP BY city)
SELECT r.batch, CAST(r.branch AS INTEGER) AS branch, r.label,
       CAST(coalesce(sum(d.n), 0) AS BIGINT) AS rows, CAST(count(d.rule) AS BIGINT) AS spellings
FROM rules r LEFT JOIN decided d ON d.rule = r.batch || ':' || CAST(r.branch AS VARCHAR)
GROUP BY r.batch, r.branch, r.label
"""

PARSE_FAILURE_REPORT_SQL = f"""
WITH keyed AS (
  SELECT lower({trim('order_id')}) AS ok, lower({trim('customer_id')}) AS ck, *
  FROM staged_orders WHERE {trim('order_id')} <> '' AND {trim('customer_id')} <> ''),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ok, ck ORDER BY {_SURVIVOR_ORDER}) AS rn FROM keyed) r WHERE rn = 1)
SELECT {trim('order_id')} AS order_id, {trim('customer_id')} AS customer_id, 'order_date' AS column_name,
       order_date AS raw_value FROM kept WHERE {trim('order_date')} <> '' AND ({parse_date('order_date')}) IS NULL
UNION ALL
SELECT {trim('order_id')}, {trim('customer_id')}, 'ship_date', ship_date FROM kept
  WHERE {trim('ship_date')} <> '' AND ({parse_date('ship_date')}) IS NULL
UNION ALL
SELECT {trim('order_id')}, {trim('customer_id')}, 'quantity', quantity FROM kept
  WHERE {trim('quantity')} <> '' AND ({parse_int('quantity')}) IS NULL
UNION ALL
SELECT {trim('order_id')}, {trim('customer_id')}, 'unit_price', unit_price FROM kept
  WHERE {trim('unit_price')} <> '' AND ({money_corrected('unit_price')}) IS NULL
UNION ALL
SELECT {trim('order_id')}, {trim('customer_id')}, 'total_price', total_price FROM kept
  WHERE {trim('total_price')} <> '' AND ({money_corrected('total_price')}) IS NULL
"""

def _preview_city_rules() -> str:
    folded = "lower(original)"
    batches = _cities.CITY_BATCHES_AS_WRITTEN
    name = "CASE " + " ".join(f"WHEN {_guard(folded, b)} THEN {_q(b.name)}" for b in batches) + " END"
    cleaned = "CASE " + " ".join(f"WHEN {_guard(folded, b)} THEN {city_batch('original', b)}" for b in batches) + " END"
    return f"SELECT {name} AS batch, original, {cleaned} AS cleaned FROM (SELECT DISTINCT city AS original FROM staged_orders) d"


PREVIEW_CITY_RULES_SQL = _preview_city_rules()

UNMAPPED_CITY_REPORT_SQL = f"""
SELECT city, count(*) AS rows
FROM (SELECT {city('city', True)} AS city FROM staged_orders) s
WHERE NOT EXISTS (SELECT 1 FROM city_postcodes l
                  WHERE l.city IS NOT NULL AND lower(trim(l.city, ' ')) = lower(trim(s.city, ' ')))
GROUP BY city
"""

# Identical rows share a rank, so a repeat of the survivor loaded later is no change.
SURVIVOR_CHANGE_REPORT_SQL = f"""
WITH keyed AS (
  SELECT lower({trim('order_id')}) AS ok, lower({trim('customer_id')}) AS ck,
         CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
         dense_rank() OVER (PARTITION BY lower({trim('order_id')}), lower({trim('customer_id')})
                            ORDER BY {_SURVIVOR_ORDER}) AS r
  FROM staged_orders WHERE {trim('order_id')} <> '' AND {trim('customer_id')} <> ''),
per_month AS (SELECT ok, ck, load_month, min(r) AS best FROM keyed GROUP BY ok, ck, load_month),
running AS (
  SELECT load_month,
         min(best) OVER (PARTITION BY ok, ck ORDER BY load_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         min(best) OVER (PARTITION BY ok, ck ORDER BY load_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM per_month)
SELECT load_month, count(*) FILTER (WHERE before IS NULL) AS new_keys,
       count(*) FILTER (WHERE before IS NOT NULL AND s <> before) AS changed_keys
FROM running GROUP BY load_month
"""

# Every query with an expected-result statement, by query name.
CUSTOMER_COHORT_RETENTION_SQL = _over_clean("""
, active AS (SELECT DISTINCT lower(customer_id) AS c, CAST(date_trunc('month', order_date) AS DATE) AS m FROM clean WHERE order_date IS NOT NULL),
cohorts AS (SELECT c, min(m) AS cohort_month FROM active GROUP BY c),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active_customers, CAST(count(*) AS DOUBLE) / cohort_size AS retention
FROM active JOIN cohorts USING (c) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
""")
CUSTOMER_RFM_SCORES_SQL = _over_clean("""
, measures AS (
  SELECT lower(customer_id) AS customer_key,
         CAST((SELECT max(order_date) FROM clean) - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT lower(order_id)) AS orders, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
  FROM clean GROUP BY 1),
ranks AS (
  SELECT *, count(recency_days) OVER (ORDER BY recency_days DESC) AS r, count(recency_days) OVER () AS nr,
         count(orders) OVER (ORDER BY orders) AS f, count(*) OVER () AS nf,
         count(revenue) OVER (ORDER BY revenue) AS m, count(revenue) OVER () AS nm
  FROM measures)
SELECT customer_key, recency_days, orders, revenue,
       CAST(CASE WHEN recency_days IS NOT NULL THEN (5 * r + nr - 1) // nr END AS INTEGER) AS recency_score,
       CAST((5 * f + nf - 1) // nf AS INTEGER) AS frequency_score,
       CAST(CASE WHEN revenue IS NOT NULL THEN (5 * m + nm - 1) // nm END AS INTEGER) AS monetary_score
FROM ranks
""")
SALES_CUBE_SQL = _over_clean("""
, rows AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         min(product_category) OVER (PARTITION BY lower(product_category)) AS product_category,
         order_status, payment_method, total_price, lower(order_id) AS o, lower(customer_id) AS c FROM clean)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
                 CASE WHEN grouping(order_status) = 0 THEN 'order_status' END,
                 CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END) AS breakdown,
       month, product_category, order_status, payment_method, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT o) AS orders, count(DISTINCT c) AS customers
FROM rows GROUP BY CUBE (month, product_category, order_status, payment_method)
""")
SHIPPING_TIME_ANALYSIS_SQL = _over_clean("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders, count(days) AS shipped_orders,
       avg(days) AS avg_days, CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days, CAST(quantile_disc(days, 0.9) AS INTEGER) AS p90_days
FROM (SELECT order_date, CASE WHEN ship_date >= order_date THEN ship_date - order_date END AS days FROM clean WHERE order_date IS NOT NULL) t
GROUP BY 1
""")
BUILD_PRODUCT_CATALOG_SQL = f"""
WITH fields AS (
  SELECT {product_field('product_id')} AS p, {product_field('product_name')} AS n, {product_field('product_category')} AS c FROM staged_orders),
products AS (
  SELECT lower(p) AS k, min(p) AS product_id, count(DISTINCT n) AS name_count, count(DISTINCT c) AS category_count, count(*) AS raw_rows
  FROM fields WHERE p IS NOT NULL GROUP BY 1),
names AS (
  SELECT lower(p) AS k, n, row_number() OVER (PARTITION BY lower(p) ORDER BY count(*) DESC, n) AS place
  FROM fields WHERE n IS NOT NULL GROUP BY 1, 2),
categories AS (
  SELECT lower(p) AS k, c, row_number() OVER (PARTITION BY lower(p) ORDER BY count(*) DESC, c) AS place
  FROM fields WHERE c IS NOT NULL GROUP BY 1, 2)
SELECT product_id, n AS product_name, c AS product_category, name_count, category_count, raw_rows
FROM products LEFT JOIN names ON names.k = products.k AND names.place = 1
LEFT JOIN categories ON categories.k = products.k AND categories.place = 1
"""
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT lower({trim('order_id')}) AS o, lower({trim('customer_id')}) AS c, lower({trim('product_id')}) AS p FROM staged_orders
  WHERE {trim('order_id')} <> '' AND {trim('customer_id')} <> '' AND {trim('product_id')} <> ''),
counts AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.o = b.o AND a.c = b.c AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT o, c FROM held) t) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN counts x ON x.p = product_a JOIN counts y ON y.p = product_b
"""
ORDER_STATUS_HISTORY_SQL = f"""
WITH loads AS (
  SELECT lower({trim('order_id')}) AS order_key, lower({trim('customer_id')}) AS customer_key,
         nullif(lower({trim('product_id')}), '') AS product_key, loaded_at, min({aliases('order_status', STATUS_ALIASES, True)}) AS order_status
  FROM staged_orders WHERE {trim('order_id')} <> '' AND {trim('customer_id')} <> '' GROUP BY 1, 2, 3, 4),
steps AS (
  SELECT *, lag(order_status) OVER w AS before, row_number() OVER w AS n FROM loads
  WINDOW w AS (PARTITION BY order_key, customer_key, product_key ORDER BY loaded_at))
SELECT order_key, customer_key, product_key, order_status, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY order_key, customer_key, product_key ORDER BY loaded_at) AS valid_to
FROM steps WHERE n = 1 OR before IS DISTINCT FROM order_status
"""
REDELIVERY_REPORT_SQL = f"""
WITH copies AS (
  SELECT export_file, delivered_at, {', '.join(RAW)}, count(*) AS n FROM export_deliveries GROUP BY ALL),
news AS (
  SELECT export_file, delivered_at, n, greatest(n - coalesce(max(n) OVER (
    PARTITION BY export_file, {', '.join(RAW)} ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS fresh
  FROM copies)
SELECT export_file, delivered_at, row_number() OVER (PARTITION BY export_file ORDER BY delivered_at) AS delivery_no,
       CAST(sum(n) AS BIGINT) AS delivered_rows, CAST(sum(fresh) AS BIGINT) AS new_rows
FROM news GROUP BY export_file, delivered_at
"""
RULE_CHANGE_IMPACT_SQL = f"""
WITH old AS ({CLEAN_ROWS_AS_WRITTEN_SQL}), new AS ({CLEAN_ROWS_SQL}),
both_rows AS (SELECT old, new FROM old JOIN new ON lower(old.order_id) = lower(new.order_id) AND lower(old.customer_id) = lower(new.customer_id))
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (old.{c} IS NOT DISTINCT FROM new.{c}) AS same_rows, "
    f"count(*) FILTER (old.{c} <> new.{c}) AS changed_rows, count(*) FILTER (old.{c} IS NULL AND new.{c} IS NOT NULL) AS filled_rows, "
    f"count(*) FILTER (old.{c} IS NOT NULL AND new.{c} IS NULL) AS emptied_rows FROM both_rows" for c in RAW if c not in ("order_id", "customer_id"))

KPIS_FOR_ANY_PERIOD_SQL = _over_clean("""
, dated AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM clean WHERE order_date IS NOT NULL),
months AS (SELECT DISTINCT month FROM dated),
totals AS (
  SELECT a.month AS first_month, b.month AS last_month, CAST(coalesce(sum(total_price), 0) * 100 AS HUGEINT) AS cents,
         count(DISTINCT lower(order_id)) AS orders, count(DISTINCT lower(customer_id)) AS customers
  FROM months a JOIN months b ON a.month <= b.month JOIN dated d ON d.month BETWEEN a.month AND b.month GROUP BY 1, 2)
SELECT first_month, last_month, CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS total_revenue, orders AS total_orders,
       CAST(CAST(sign(cents) * ((abs(cents) * 2 + orders) // (2 * orders)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_value,
       customers AS total_customers
FROM totals
""")

# Every staged row's fate on its way to the clean table, from window functions over all rows.
REVENUE_RECONCILIATION_SQL = f"""
WITH amounts AS (
  SELECT *, {money_corrected('total_price')} AS amount, lower({trim('order_id')}) AS ok, lower({trim('customer_id')}) AS ck,
         coalesce(lower({trim('product_id')}), '') AS pk, row_number() OVER (PARTITION BY {', '.join(RAW)}) AS copy
  FROM staged_orders),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY ok, ck ORDER BY {_SURVIVOR_ORDER}) AS in_order,
         row_number() OVER (PARTITION BY ok, ck, pk ORDER BY {_SURVIVOR_ORDER}) AS in_product
  FROM amounts WHERE ok <> '' AND ck <> '' AND copy = 1),
fates AS (
  SELECT CASE WHEN in_order = 1 THEN 'kept' WHEN in_product > 1 THEN 'other version' ELSE 'lost line' END AS fate, amount FROM keyed
  UNION ALL SELECT 'repeat', amount FROM amounts WHERE ok <> '' AND ck <> '' AND copy > 1
  UNION ALL SELECT 'missing key', amount FROM amounts WHERE NOT coalesce(ok <> '' AND ck <> '', false))
SELECT f.fate, count(x.fate) AS raw_rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue,
       count(x.fate) - count(amount) AS unread_totals
FROM (VALUES ('missing key'), ('repeat'), ('kept'), ('other version'), ('lost line')) f(fate) LEFT JOIN fates x ON x.fate = f.fate
GROUP BY f.fate
"""

VALUE_FORMAT_REPORT_SQL = "SELECT column_name, format, CAST(sum(staged) AS BIGINT) AS staged_rows, CAST(sum(1 - staged) AS BIGINT) AS landed_rows, min(value) AS example FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, {flag} AS staged, regexp_replace(regexp_replace({c}, '[0-9]', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS format FROM {table}"
    for c in RAW for table, flag in (("staged_orders", 1), ("landed_orders", 0))) + ") v GROUP BY 1, 2"


def _misread(raw: str, price: str, expected: str) -> str:
    body = f"regexp_replace(translate({raw}, ' $()-', ''), 'usd', '', 'gi')"
    other = f"(CAST(round(CAST('0' || replace({body}, ',', '.') AS DECIMAL(20,3)), 2) AS DECIMAL(10,2)) * sign({price}))"
    ratio = lambda x: f"greatest(abs({x}), {expected}) / least(abs({x}), {expected})"
    return (f"CASE WHEN regexp_full_match({body}, '[0-9]*[.,][0-9]{{3}}') THEN CASE WHEN {price} <> 0 AND {other} <> 0 AND {expected} IS NOT NULL "
            f"AND {ratio(other)} < {ratio(price)} THEN {other} ELSE {price} END ELSE {price} END")


REPAIR_MISREAD_PRICES_SQL = f"""
WITH sizes AS (
  SELECT lower({trim('product_id')}) AS pk, abs({money_corrected('unit_price')}) AS size FROM staged_orders
  WHERE {trim('product_id')} <> '' AND NOT coalesce(regexp_full_match(regexp_replace(translate(unit_price, ' $()-', ''), 'usd', '', 'gi'), '[0-9]*[.,][0-9]{{3}}'), false)),
usual AS (
  SELECT pk, CAST(quantile_disc(size, 0.5) AS DOUBLE) AS usual FROM sizes WHERE size > 0 GROUP BY pk),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lower({trim('order_id')}), lower({trim('customer_id')}) ORDER BY {_SURVIVOR_ORDER}) AS rn
  FROM staged_orders WHERE {trim('order_id')} <> '' AND {trim('customer_id')} <> ''),
clean AS (
  SELECT {trim('order_id')} AS order_id, {trim('customer_id')} AS customer_id, unit_price AS raw_unit, total_price AS raw_total,
         {money_corrected('unit_price')} AS old_unit_price, {money_corrected('total_price')} AS old_total_price,
         usual, usual * coalesce(nullif(abs({parse_int('quantity')}), 0), 1) AS usual_total
  FROM ranked LEFT JOIN usual ON pk = lower({trim('product_id')}) WHERE rn = 1),
repaired AS (
  SELECT order_id, customer_id, old_unit_price, CAST({_misread('raw_unit', 'old_unit_price', 'usual')} AS DECIMAL(10,2)) AS unit_price,
         old_total_price, CAST({_misread('raw_total', 'old_total_price', 'usual_total')} AS DECIMAL(10,2)) AS total_price FROM clean)
SELECT * FROM repaired WHERE unit_price IS DISTINCT FROM old_unit_price OR total_price IS DISTINCT FROM old_total_price
"""

QUERIES: dict[str, str] = {
    "kpis_for_any_period": KPIS_FOR_ANY_PERIOD_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "value_format_report": VALUE_FORMAT_REPORT_SQL,
    "repair_misread_prices": REPAIR_MISREAD_PRICES_SQL,
    "city_batch_a": CITY_BATCH_A_SQL,
    "city_batch_b": CITY_BATCH_B_SQL,
    "city_batch_c_to_i": CITY_BATCH_C_TO_I_SQL,
    "city_batch_l_to_n": CITY_BATCH_L_TO_N_SQL,
    "city_batch_o_to_z": CITY_BATCH_O_TO_Z_SQL,
    "standardize_city": STANDARDIZE_CITY_SQL,
    "standardize_city_as_written": STANDARDIZE_CITY_AS_WRITTEN_SQL,
    "lookup_postcodes": LOOKUP_POSTCODES_SQL,
    "fuzzy_city_match": FUZZY_CITY_MATCH_SQL,
    "parse_order_date": PARSE_ORDER_DATE_SQL,
    "parse_order_date_as_written": PARSE_ORDER_DATE_AS_WRITTEN_SQL,
    "parse_ship_date": PARSE_SHIP_DATE_SQL,
    "clean_product_fields": CLEAN_PRODUCT_FIELDS_SQL,
    "clean_quantity": CLEAN_QUANTITY_SQL,
    "clean_quantity_as_written": CLEAN_QUANTITY_AS_WRITTEN_SQL,
    "clean_discount_code": CLEAN_DISCOUNT_CODE_SQL,
    "clean_discount_code_as_written": CLEAN_DISCOUNT_CODE_AS_WRITTEN_SQL,
    "clean_payment_method": CLEAN_PAYMENT_METHOD_SQL,
    "clean_payment_method_as_written": CLEAN_PAYMENT_METHOD_AS_WRITTEN_SQL,
    "clean_order_status": CLEAN_ORDER_STATUS_SQL,
    "clean_order_status_as_written": CLEAN_ORDER_STATUS_AS_WRITTEN_SQL,
    "clean_unit_price": CLEAN_UNIT_PRICE_SQL,
    "clean_total_price": CLEAN_TOTAL_PRICE_SQL,
    "clean_unit_price_as_written": CLEAN_UNIT_PRICE_AS_WRITTEN_SQL,
    "clean_total_price_as_written": CLEAN_TOTAL_PRICE_AS_WRITTEN_SQL,
    "unparseable_price_report": UNPARSEABLE_PRICE_REPORT_SQL,
    "unparseable_totals_dollar_only": UNPARSEABLE_TOTALS_DOLLAR_ONLY_SQL,
    "preview_accounting_totals": PREVIEW_ACCOUNTING_TOTALS_SQL,
    "preview_stripped_money": PREVIEW_STRIPPED_MONEY_SQL,
    "unit_price_frequency": UNIT_PRICE_FREQUENCY_SQL,
    "top_total_price_values": TOP_TOTAL_PRICE_VALUES_SQL,
    "price_consistency_check": PRICE_CONSISTENCY_CHECK_SQL,
    "row_count": ROW_COUNT_SQL,
    "distinct_column_values": DISTINCT_COLUMN_VALUES_SQL,
    "distinct_values_folded": DISTINCT_VALUES_FOLDED_SQL,
    "product_tuples": PRODUCT_TUPLES_SQL,
    "sorted_quantity_values": SORTED_QUANTITY_VALUES_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "negative_quantity_rows": NEGATIVE_QUANTITY_ROWS_SQL,
    "product_spot_check": PRODUCT_SPOT_CHECK_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "data_quality_scorecard": DATA_QUALITY_SCORECARD_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "order_status_distribution": ORDER_STATUS_DISTRIBUTION_SQL,
    "payment_method_analysis": PAYMENT_METHOD_ANALYSIS_SQL,
    "customer_order_trend": CUSTOMER_ORDER_TREND_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "order_date_null_profile": ORDER_DATE_NULL_PROFILE_SQL,
    "ship_before_order_check": SHIP_BEFORE_ORDER_CHECK_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "missing_key_report": MISSING_KEY_REPORT_SQL,
    "distinct_order_keys": DISTINCT_ORDER_KEYS_SQL,
    "reconcile_load_counts": RECONCILE_LOAD_COUNTS_SQL,
    "approx_frequent_cities": APPROX_FREQUENT_CITIES_SQL,
    "city_rule_coverage": CITY_RULE_COVERAGE_SQL,
    "payment_method_monthly": PAYMENT_METHOD_MONTHLY_SQL,
    "revenue_by_city": REVENUE_BY_CITY_SQL,
    "survivor_change_report": SURVIVOR_CHANGE_REPORT_SQL,
    "clean_order_lines": CLEAN_ORDER_LINES_SQL,
    "repeat_customer_rate": REPEAT_CUSTOMER_RATE_SQL,
    "preview_city_rules": PREVIEW_CITY_RULES_SQL,
    "unmapped_city_report": UNMAPPED_CITY_REPORT_SQL,
    "parse_failure_report": PARSE_FAILURE_REPORT_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "shipping_time_analysis": SHIPPING_TIME_ANALYSIS_SQL,
    "build_product_catalog": BUILD_PRODUCT_CATALOG_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "order_status_history": ORDER_STATUS_HISTORY_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "rule_change_impact": RULE_CHANGE_IMPACT_SQL,
}
