"""Tests that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import insights
from tallyhouse.jobs.sql import get_sql_definition
from tallyhouse.operators import sketches
from tests.support import query_inputs, sample_dir


@pytest.fixture(params=["sample", "odd", "empty"])
def input_dir(request, odd_dir, empty_dir):
    return {"sample": sample_dir("0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def assert_close(estimated_rows, exact_rows, exact_columns):
    """Assert the first `exact_columns` columns match and the other counts are within 5% or 2."""
    estimates = {row[:exact_columns]: row[exact_columns:] for row in estimated_rows}
    assert len(estimated_rows) == len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:exact_columns]] == pytest.approx(
            row[exact_columns:], rel=0.05, abs=2
        )


def test_customers_per_period(spark, input_dir):
    query = """
        SELECT level, CASE WHEN level <> 'all' THEN date_trunc(level, order_date)::DATE END,
            count(order_id), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS level FROM raw_orders)
        WHERE order_date IS NOT NULL
        GROUP BY ALL"""
    estimated_rows = insights.approx_period_customers(spark, input_dir).collect()
    assert_close(estimated_rows, query_inputs(input_dir, query)[1], exact_columns=3)


def test_rolling_visitors(spark, input_dir):
    query = f"""
        WITH seen AS (
            SELECT happened::DATE AS day, customer_id, count(*) AS events
            FROM ({get_sql_definition("timed_customer_events")}) GROUP BY ALL
        )
        SELECT last_day, sum(events) FILTER (day = last_day),
            count(DISTINCT customer_id) FILTER (day = last_day),
            count(DISTINCT customer_id) FILTER (day > last_day - 7),
            count(DISTINCT customer_id)
        FROM (SELECT DISTINCT day AS last_day FROM seen)
        JOIN seen ON day BETWEEN last_day - 29 AND last_day
        GROUP BY ALL"""
    estimated_rows = insights.approx_rolling_visitors(spark, input_dir).collect()
    assert_close(estimated_rows, query_inputs(input_dir, query)[1], exact_columns=2)


def test_stored_sketches_support_arbitrary_window_sizes(spark, odd_dir, output_dir):
    insights.approx_rolling_visitors(spark, odd_dir, output_dir)
    rolling_df = sketches.rolling_visitors(
        spark.table("analytics.visitor_sketches"), [500]
    )
    query = f"SELECT count(DISTINCT customer_id) FROM ({get_sql_definition('timed_customer_events')})"
    assert (
        rolling_df.agg(F.max("visitors_500d")).collect()
        == query_inputs(odd_dir, query)[1]
    )


def test_spend_percentiles(spark, input_dir):
    query = f"""
        SELECT tier, list_sort(list(total_spent))
        FROM (
            SELECT unnest([clv_tier, 'all']) AS tier, total_spent
            FROM ({get_sql_definition("customer_lifetime_value")})
        )
        WHERE total_spent IS NOT NULL
        GROUP BY ALL"""
    spends_by_tier = dict(query_inputs(input_dir, query)[1])
    rows = sorted(insights.approx_spend_percentiles(spark, input_dir).collect())
    assert [row[:2] for row in rows] == sorted(
        product(spends_by_tier, sketches.PERCENTILES)
    )
    for tier, percentile, count, spend in rows:
        spends = spends_by_tier[tier]
        assert count == len(spends) and spend in spends
        assert bisect_left(spends, spend) <= (percentile / 100 + 0.005) * count + 1
        assert bisect_right(spends, spend) >= (percentile / 100 - 0.005) * count - 1


def assert_top_pages(rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.page: row.page_views for row in rows}
    assert len(estimates) == len(rows) and all(row.total_views == total for row in rows)
    assert {
        page for page, views in exact_counts.items() if views >= 0.002 * total
    } <= estimates.keys()
    for page, estimate in estimates.items():
        assert exact_counts[page] >= 0.001 * total
        assert abs(estimate - exact_counts[page]) <= 0.0005 * total


def test_top_pages(spark, input_dir):
    query = """
        SELECT regexp_extract(page_url, '^[^?#]*'), count(*) FROM web_events
        WHERE event_type = 'page_view' AND page_url IS NOT NULL GROUP BY ALL"""
    estimated_rows = insights.approx_top_pages(spark, input_dir).collect()
    assert_top_pages(estimated_rows, dict(query_inputs(input_dir, query)[1]))


@pytest.mark.parametrize("tasks", [4, 300])
def test_top_pages_when_cardinality_far_exceeds_sketch_capacity(spark, tasks):
    page_expr = "'/' || bigint(exp(pmod(hash(id), 1000000) / 5e4)) AS page_url"
    views_df = spark.range(600_000, numPartitions=tasks).selectExpr(
        "'page_view' AS event_type", page_expr
    )
    exact_counts = dict(views_df.groupBy("page_url").count().collect())
    assert len(exact_counts) > 10 * sketches.TRACKED_PAGES
    assert_top_pages(sketches.top_pages(views_df).collect(), exact_counts)
