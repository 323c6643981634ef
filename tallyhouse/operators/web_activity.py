"""Web event aggregation per customer and per session.

A session ends after more than 30 minutes of inactivity. A customer's events in a fixed 30-minute
slot therefore belong to one session, and are pre-aggregated into a *partial session* before any
sorting. This limits the sessionization window to 48 rows per customer per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    minute,
    second,
    try_divide,
    when,
)

from tallyhouse.functions.times import (
    minute_number,
    minute_interval,
    floor_to_tick_minute,
)
from tallyhouse.operators.joins import union_all

# Event types that have a dedicated count column.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
COUNTERS = {"page_views": PAGE_VIEW, "add_to_carts": ADD_TO_CART, "purchases": PURCHASE}

SESSION_GAP_MINUTES = 30


def customer_activity(events: DataFrame) -> DataFrame:
    """Aggregate event counts per customer ID, including null. Supports streaming DataFrames."""
    return _with_conversion(events.groupBy("customer_id").agg(*_activity_aggregates()))


def build_partial_sessions(timed_events: DataFrame) -> DataFrame:
    """Return the first and last timestamps and event counts per customer and 30-minute slot."""
    return (
        timed_events.groupBy("customer_id", _time_slot())
        .agg(*_activity_aggregates())
        .drop("slot")
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions into numbered sessions. Inputs may overlap or already be complete."""
    sessions = (
        _with_session_number(partial_sessions)
        .groupBy("customer_id", "visit_number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in ["event_count", *COUNTERS]),
        )
    )
    return _with_conversion(sessions)


def sessionize(timed_events: DataFrame) -> DataFrame:
    """Return one row per session, numbered from 1 for each customer."""
    return merge_partial_sessions(build_partial_sessions(timed_events))


def conversion_funnel(timed_events: DataFrame) -> DataFrame:
    """Count the sessions per day that reach each funnel step: page view, cart and purchase.

    A session converts if its first view is no later than the last cart addition before one of its
    purchases. That addition is either in the purchase's slot or the latest one from earlier slots.
    An addition from an earlier session precedes the first view, so it does not count.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    previous_addition = F.max("last_addition").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_addition = coalesce("addition_before_purchase", previous_addition)
    carted_at = when(col("last_purchase").isNotNull(), latest_addition)
    steps = {
        "viewed": F.min("first_view").isNotNull(),
        "carted": F.min("first_view") <= F.max("last_addition"),
        "purchased": F.min("first_view") <= F.max("carted_at"),
    }
    return (
        _with_session_number(
            _build_partial_funnels(timed_events).withColumn("carted_at", carted_at)
        )
        .groupBy("customer_id", "visit_number")
        .agg(
            F.min("session_start").cast("date").alias("visit_date"),
            *(reached.alias(step) for step, reached in steps.items()),
        )
        .groupBy("visit_date")
        .agg(
            count("*").alias("visits"), *(count_if(step).alias(step) for step in steps)
        )
        .withColumn("conversion_rate", try_divide("purchased", "viewed"))
    )


def _build_partial_funnels(timed_events: DataFrame) -> DataFrame:
    """Compute funnel timestamps per customer and slot.

    Cart additions and purchases are aggregated per second, then per slot. This bounds the state of
    both stages regardless of skew: a second has at most a million distinct timestamps and passes at
    most two additions to its slot. Few events share a second, so plain min/max timestamps skip the
    first stage and are partially aggregated per slot before any shuffle.
    """
    event_time = col("event_timestamp")
    event_type = col("event_type")
    checkout_events = timed_events.filter(
        event_type.isin(ADD_TO_CART, PURCHASE)
    ).select(
        "customer_id",
        _time_slot(),
        (minute(event_time) * 60 + second(event_time)).alias("second"),
        when(event_type == ADD_TO_CART, event_time).alias("last_addition"),
        when(event_type == PURCHASE, event_time).alias("last_purchase"),
    )
    by_second = _merge_partial_funnels(
        checkout_events, ["slot", "second"], ["last_addition"]
    )
    viewed_at = when(event_type == PAGE_VIEW, event_time).alias("viewed_at")
    return _merge_partial_funnels(
        union_all(
            [
                timed_events.select("customer_id", _time_slot(), event_time, viewed_at),
                by_second,
            ]
        ),
        ["slot"],
        ["last_addition", "addition_before_purchase"],
        F.min(event_time).alias("session_start"),
        F.max(event_time).alias("session_end"),
        F.min("viewed_at").alias("first_view"),
    )


def _merge_partial_funnels(
    partial_funnels: DataFrame,
    period_keys: list[str],
    addition_columns: list[str],
    *extra_aggs: Column
) -> DataFrame:
    """Merge partial funnels into one row per customer and ``period_keys``.

    ``addition_columns`` names the columns that hold add-to-cart timestamps.
    """
    merged = partial_funnels.groupBy("customer_id", *period_keys).agg(
        *extra_aggs,
        F.max("last_purchase").alias("last_purchase"),
        concat(*map(collect_set, addition_columns)).alias("additions"),
    )
    prior_additions = F.filter(
        "additions", lambda added_at: added_at <= col("last_purchase")
    )
    return merged.withColumns(
        {
            "last_addition": array_max("additions"),
            "addition_before_purchase": array_max(prior_additions),
        }
    ).drop("additions")


def _activity_aggregates() -> list[Column]:
    return [
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        count("*").alias("event_count"),
        *(
            count_if(col("event_type") == event_type).alias(name)
            for name, event_type in COUNTERS.items()
        ),
    ]


def _with_conversion(activity: DataFrame) -> DataFrame:
    return activity.withColumn("converted", col("purchases") > 0)


def _time_slot() -> Column:
    return floor_to_tick_minute(
        minute_number(col("event_timestamp")), SESSION_GAP_MINUTES
    ).alias("slot")


def _with_session_number(partial_sessions: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("session_start") - previous_end <= minute_interval(
        SESSION_GAP_MINUTES
    )
    flagged = partial_sessions.withColumn(
        "opens_visit", when(is_same_session, 0).otherwise(1)
    )
    return flagged.withColumn(
        "visit_number", F.sum("opens_visit").over(customer_window)
    )
