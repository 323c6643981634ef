"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from tallyhouse.jobs import insights, views
from tallyhouse.operators import daily_orders, staging
from tallyhouse.operators.narrowing import BatchTimeFilter, touched_by
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.warehouse import Warehouse
from tests.support import get_physical_plan, run_job, sample_dir, create_session

# Expected shuffle count for each single-query job when broadcast joins are disabled.
EXPECTED_SHUFFLE_COUNTS = {
    "stg_orders": 0,
    "stg_web_events": 0,
    "rejected_csv_lines": 0,
    "refresh_policy": 0,
    "int_customer_order_details": 4,
    "int_customer_scoring": 5,
    "orders_csv_changes": 2,
    "customer_profile": 5,
    "web_visits": 2,
    "conversion_funnel": 4,
    "rolling_order_summary": 4,
    "update_ticks": 3,
    "row_count_anomalies": 1,
    "overlapping_builds": 1,
    "approx_top_pages": 2,
}


@pytest.fixture(scope="module")
def session(spark):
    return create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_scan_details(df, field):
    return re.findall(rf"^{field}: (.*)$", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(("job", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_plan_has_expected_shuffles_and_no_unscalable_operators(session, job, shuffles):
    plan = get_physical_plan(run_job(session, job, sample_dir("0.01")))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition|Broadcast", plan)


def test_scoring_reads_only_customer_id_from_demographics(session, odd_dir):
    scoring_df = views.int_customer_scoring(session, odd_dir)
    assert "struct<customer_id:bigint>" in get_scan_details(scoring_df, "ReadSchema")


def test_skew_joins_allow_predicate_pushdown_and_column_pruning(session, odd_dir):
    details_df = views.int_customer_order_details(session, odd_dir)
    one_day_df = details_df.filter("order_date = '2025-03-01'").select(
        "order_id", "country"
    )
    assert (
        "EqualTo(order_date,2025-03-01)"
        in get_scan_details(one_day_df, "PushedFilters")[2]
    )
    assert [
        schema.count(":") for schema in get_scan_details(one_day_df, "ReadSchema")
    ] == [1, 2, 3]
    for view_df in (details_df, views.int_customer_scoring(session, odd_dir)):
        pushed_filters = get_scan_details(
            view_df.filter("customer_id = 5"), "PushedFilters"
        )
        assert ["EqualTo(customer_id,5)" in filters for filters in pushed_filters] == [
            True
        ] * 3


def test_daily_summary_filter_is_pushed_down(session, odd_dir):
    orders_df = staging.with_size_category(read_input(session, odd_dir, "raw_orders"))
    recent_df = daily_orders.order_summary(orders_df).filter(
        "order_date >= '2025-03-01'"
    )
    assert (
        "GreaterThanOrEqual(order_date,2025-03-01)"
        in get_scan_details(recent_df, "PushedFilters")[0]
    )


def test_top_pages_prunes_columns_and_pushes_down_event_type(session, odd_dir):
    pages_df = insights.approx_top_pages(session, odd_dir)
    assert get_scan_details(pages_df, "ReadSchema") == [
        "struct<event_type:string,page_url:string>"
    ]
    assert (
        "EqualTo(event_type,page_view)"
        in get_scan_details(pages_df, "PushedFilters")[0]
    )


def test_event_timestamp_is_parsed_once(session, odd_dir):
    assert get_physical_plan(insights.web_visits(session, odd_dir)).count("RLIKE") == 1


def test_batch_key_range_is_pushed_down_to_customer_scan(session, odd_dir):
    batch_df = session.range(5, 1000, 900).toDF("customer_id")
    affected_df = touched_by(batch_df, "customer_id")(
        read_input(session, odd_dir, "raw_customers")
    )
    assert (
        "LessThanOrEqual(customer_id,5)"
        in get_scan_details(affected_df, "PushedFilters")[0]
    )


def test_batch_time_range_is_pushed_down_to_stored_table_scan(session):
    batch_df = session.sql("SELECT TIMESTAMP_NTZ '2025-01-01 10:00:00' AS at")
    stored_df = Warehouse(session).store("trials.times", batch_df)
    filtered_df = stored_df.filter(
        BatchTimeFilter(batch_df, "at").near("at", within_minutes=30)
    )
    assert (
        "GreaterThanOrEqual(at,2025-01-01T09:30)"
        in get_scan_details(filtered_df, "PushedFilters")[0]
    )
