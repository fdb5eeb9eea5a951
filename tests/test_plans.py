"""Physical plans: no Python in the hot path, pruned scans, bounded broadcasts, partial aggregation."""

from orderscrub.plans import cleaning, jobs
from orderscrub.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_pipeline_has_no_python_and_broadcasts_the_lookup(spark, small_dir):
    staged = tables.read_staged(spark, small_dir)
    df = cleaning.clean_orders(staged, tables.read_postcodes(spark, small_dir))
    plan = _plan(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_survivor_choice_aggregates_before_the_shuffle(spark, small_dir):
    df = cleaning.clean_rows(tables.read_staged(spark, small_dir), None)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_single_column_queries_read_one_column(spark, small_dir):
    for df in (jobs.unit_price_frequency(spark, small_dir), jobs.parse_order_date(spark, small_dir)):
        text = df._jdf.queryExecution().executedPlan().toString()
        schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
        assert schema_lines and all(line.count(":string") == 1 for line in schema_lines), schema_lines


def test_reports_do_not_read_the_lookup(spark, small_dir):
    text = _plan(jobs.monthly_revenue(spark, small_dir))
    assert "city_postcodes" not in text
    assert "ReadSchema" in text


def test_top_k_is_not_a_full_sort(spark, small_dir):
    text = _plan(jobs.top_total_price_values(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_no_pairwise_joins_in_share_reports_and_fuzzy_matching(spark, small_dir):
    for df in (jobs.revenue_by_category(spark, small_dir), jobs.payment_method_analysis(spark, small_dir),
               jobs.fuzzy_city_match(spark, small_dir), jobs.approx_frequent_cities(spark, small_dir)):
        df.collect()
        text = _plan(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
