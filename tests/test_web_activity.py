"""Boundary cases for sessionization and the conversion funnel."""

import random
import re
from datetime import date

import pytest

from tallyhouse.jobs import insights
from tallyhouse.operators import staging, web_activity
from tallyhouse.sources.literals import literal_table
from tallyhouse.sources.schemas import declared_schema
from tests.support import (
    assert_matches_reference_sql,
    assert_rows,
    write_input_files,
    get_physical_plan,
)

EVENT_TYPES = {
    "view": "page_view",
    "cart": "add_to_cart",
    "buy": "purchase",
    "search": "search",
}


def parse_events(spark, event_spec):
    """Parse text such as ``view 10:00:00, buy 10:05:00`` into one customer's events on one day."""
    events = [entry.split() for entry in event_spec.split(", ")]
    rows = [
        (1, 1, EVENT_TYPES[alias], "/", f"2025-01-01 {time}") for alias, time in events
    ]
    return staging.timed_customer_events(
        literal_table(spark, rows, declared_schema("web_events"))
    )


def test_visit_ends_only_when_inactivity_exceeds_thirty_minutes(spark):
    event_spec = "view 10:00:00, search 10:30:00, search 10:30:00, buy 11:00:00.000001"
    visits_df = web_activity.sessionize(parse_events(spark, event_spec))
    assert_rows(
        visits_df.select("visit_number", "event_count", "purchases"),
        [(1, 3, 0), (2, 1, 1)],
    )


@pytest.mark.parametrize(
    ("story", "funnel"),
    [
        ("buy 10:00:00, cart 10:00:00, view 10:00:00", (1, 1, 1, 1)),
        ("cart 10:00:00, view 10:01:00, buy 10:02:00", (1, 1, 0, 0)),
        ("cart 10:00:00, view 10:01:00, buy 10:03:00, cart 10:04:00", (1, 1, 1, 0)),
        (
            "cart 10:00:00, view 10:01:00, cart 10:02:00, buy 10:03:00, cart 10:04:00",
            (1, 1, 1, 1),
        ),
        (
            "view 10:29:00, cart 10:31:00, buy 10:32:00, view 10:33:00, cart 10:34:00",
            (1, 1, 1, 1),
        ),
        ("view 10:00:00, cart 10:31:00, buy 10:32:00", (2, 1, 0, 0)),
        (
            "cart 10:00:00.1, view 10:00:00.2, cart 10:00:00.3, buy 10:00:00.4",
            (1, 1, 1, 1),
        ),
        (
            "cart 10:00:00.1, view 10:00:00.2, buy 10:00:00.3, cart 10:00:00.4",
            (1, 1, 1, 0),
        ),
        (
            "view 10:00:00, cart 10:00:01.1, buy 10:00:01.2, view 10:00:01.3",
            (1, 1, 1, 1),
        ),
        ("view 10:00:00, cart 10:01:00, view 11:00:00, buy 11:01:00", (2, 2, 1, 0)),
        ("view 10:20:00, cart 10:21:00, search 10:45:00, buy 11:10:00", (1, 1, 1, 1)),
        ("view 10:20:00, cart 10:21:00, buy 10:40:00, cart 10:41:00", (1, 1, 1, 1)),
        ("cart 10:20:00, view 10:21:00, buy 10:40:00, cart 10:41:00", (1, 1, 1, 0)),
    ],
)
def test_funnel_steps_count_only_in_order_and_within_one_visit(spark, story, funnel):
    funnel_df = web_activity.conversion_funnel(parse_events(spark, story))
    assert_rows(funnel_df.select("visits", "viewed", "carted", "purchased"), [funnel])


def test_funnel_handles_malformed_and_duplicate_rows(spark, tmp_path):
    # Synthetic data, including malformed values. All rows share one event ID and appear twice.
    events = [
        (1, "page_view", "2025-01-01 23:00:00"),
        (1, None, "2025-01-01 23:30:00"),
        (1, "", "2025-01-02 00:00:00"),
        (1, "add_to_cart", "2025-01-02 00:30:00"),
        (1, "PURCHASE", "2025-01-02 00:31:00"),
        (1, "purchase", "2025-01-02 00:31:61"),
        (1, "purchase", None),
        (None, "purchase", "2025-01-02 00:32:00"),
        (2, "add_to_cart", "2025-01-02 00:32:00"),
        (2, "purchase", "2025-01-02 00:33:00"),
    ]
    rows = [
        (1, customer_id, event_type, None, ts) for customer_id, event_type, ts in events
    ] * 2
    funnel_df = insights.conversion_funnel(
        spark, write_input_files(tmp_path, web_events=rows)
    )
    assert_rows(
        funnel_df,
        [(date(2025, 1, 1), 1, 1, 1, 0, 0.0), (date(2025, 1, 2), 1, 0, 0, 0, None)],
    )


def test_funnel_is_empty_for_empty_input(spark, empty_dir):
    assert_rows(insights.conversion_funnel(spark, empty_dir), [])


def test_funnel_matches_reference_sql_for_same_second_and_cross_bucket_steps(
    large_spark, tmp_path
):
    choice = random.Random(0).choice
    times = [
        "10:00:00",
        "10:29:58",
        "10:29:59",
        "10:30:00",
        "10:31:00",
        "11:00:00",
        "11:30:00",
    ]
    timestamps = [
        f"2025-01-01 {time}{frac}" for time in times for frac in ("", ".3", ".999999")
    ]
    event_types = list(EVENT_TYPES.values())
    rows = [
        (i, choice(range(3000)), choice(event_types), "/", choice(timestamps))
        for i in range(30_000)
    ]
    input_dir = write_input_files(tmp_path, web_events=rows)
    funnel_df = insights.conversion_funnel(large_spark, input_dir)
    assert_matches_reference_sql(funnel_df, "conversion_funnel", input_dir)


def test_funnel_preaggregates_browsing_events_before_shuffle(spark, tmp_path):
    event_types = ["page_view", "search"] * 899 + ["add_to_cart", "purchase"]
    rows = [
        (
            second,
            1,
            event_type,
            "/",
            f"2025-01-01 10:{second // 60:02}:{second % 60:02}",
        )
        for second, event_type in enumerate(event_types)
    ]
    funnel_df = insights.conversion_funnel(
        spark, write_input_files(tmp_path, web_events=rows)
    )
    assert_rows(funnel_df, [(date(2025, 1, 1), 1, 1, 1, 1, 1.0)])
    plan = get_physical_plan(funnel_df)
    shuffle_row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)\)", plan)
    assert max(map(float, shuffle_row_counts)) <= 3
    assert "In(event_type, [add_to_cart,purchase])" in plan
