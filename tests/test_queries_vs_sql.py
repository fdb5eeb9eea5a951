"""Every query with an expected-result statement equals DuckDB's answer over the same tables."""

import os

import pytest

from compare import compare, duckdb_connection
from orderscrub.plans import duckdb_sql, jobs

NAMES = sorted(n for n in duckdb_sql.QUERIES if n != "fuzzy_city_match")


@pytest.fixture(scope="module")
def con(medium_dir):
    return duckdb_connection(medium_dir)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, con, medium_dir, name):
    ok, msg = compare(getattr(jobs, name)(spark, medium_dir), con, duckdb_sql.QUERIES[name])
    assert ok, msg


@pytest.mark.parametrize("name,sql", [("clean_orders", duckdb_sql.CLEAN_ROWS_SQL),
                                      ("clean_orders_as_written", duckdb_sql.CLEAN_ROWS_AS_WRITTEN_SQL)])
def test_clean_tables_match_sql(spark, con, medium_dir, name, sql):
    df = getattr(jobs, name)(spark, medium_dir)
    ok, msg = compare(df, con, sql, drop=("id", "created_at"))
    assert ok, msg
    n = df.count()
    ids = sorted(r[0] for r in df.select("id").collect())
    assert ids == list(range(1, n + 1))


@pytest.mark.parametrize("name", ["kpi_summary", "monthly_revenue", "missing_key_report", "data_quality_scorecard"])
def test_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    ok, msg = compare(getattr(jobs, name)(spark, odd), duckdb_connection(odd), duckdb_sql.QUERIES[name])
    assert ok, msg


_SPARK_TO_DUCKDB = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "date": "DATE",
                    "timestamp_ntz": "TIMESTAMP"}


def test_sql_states_the_same_columns_and_types(spark, small_dir):
    con = duckdb_connection(small_dir)
    for name in NAMES:
        df = getattr(jobs, name)(spark, small_dir)
        spark_cols = [(f.name, _SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString().upper()))
                      for f in df.schema.fields]
        rel = con.sql(duckdb_sql.QUERIES[name])
        assert spark_cols == list(zip(rel.columns, [str(t) for t in rel.types])), name
