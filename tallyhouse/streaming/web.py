"""Web event streams. Each function starts a query that keeps ``table`` up to date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import read_time
from tallyhouse.operators import staging, web_activity
from tallyhouse.operators.joins import (
    null_safe_join,
    repartition_by_row_count,
    filter_by_keys,
)
from tallyhouse.operators.narrowing import BatchTimeFilter, touched_by
from tallyhouse.operators.shopping import CHECKOUT_MINUTES, abandoned_cart_additions
from tallyhouse.operators.web_activity import ADD_TO_CART, PURCHASE, SESSION_GAP_MINUTES
from tallyhouse.sources.versions import Batch
from tallyhouse.sources.warehouse import Table
from tallyhouse.streaming.feed import StreamSource


def keep_customer_activity(feed: StreamSource, table: Table) -> StreamingQuery:
    """Maintain the web activity rollup, keeping one row of counters per customer in state."""
    events = staging.stage_web_events(feed.read("web_events"))
    return feed.upsert_into(
        table, web_activity.customer_activity(events), ["customer_id"]
    )


def keep_distinct_events(feed: StreamSource, table: Table) -> StreamingQuery:
    """Append deduplicated events and quarantine those without a valid timestamp.

    A duplicate has the same event time as its original no matter how late it arrives, so each
    batch is compared only with the stored events in its own time ranges.
    """
    quarantine = feed.warehouse.table("quarantine.untimed_web_events")
    event_time = col("event_timestamp")

    def append_new_events(valid_events: DataFrame, **commit_metadata) -> None:
        # Duplicates are rare, so deduplicating in the scan task would buffer its entire input.
        new_events = repartition_by_row_count(
            valid_events, valid_events.count(), *valid_events.columns
        ).distinct()
        if table.exists():
            in_time_range = BatchTimeFilter(valid_events, "event_timestamp").near(
                "event_timestamp"
            )
            duplicates = filter_by_keys(
                table.read_periods(table.periods_of(valid_events)).filter(
                    in_time_range
                ),
                new_events,
            )
            new_events = null_safe_join(
                new_events, duplicates, new_events.columns, "anti"
            )
        table.append(new_events, **commit_metadata)

    apply_events = feed.on_time_first(table, "event_timestamp", append_new_events)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        quarantine.append(events.filter(read_time(event_time).isNull()), batch=batch)
        apply_events(staging.timed_events(events), batch)

    return feed.apply_to(table, feed.read("web_events"), process_batch)


def keep_visits(feed: StreamSource, table: Table) -> StreamingQuery:
    """Sessionize web events into visits, both open and closed.

    Each batch's partial sessions are merged with, and replace, the same customers' nearby stored
    sessions. Arbitrarily late events can therefore extend or merge sessions without rereading
    earlier events.
    """
    interval_columns = ("session_start", "session_end")

    def upsert_sessions(events: DataFrame, **commit_metadata) -> None:
        partial_sessions = web_activity.build_partial_sessions(events)
        existing_sessions = None
        if table.exists():
            in_time_range = BatchTimeFilter(events, "event_timestamp").near(
                *interval_columns, SESSION_GAP_MINUTES
            )
            existing_sessions = table.read(
                narrow=touched_by(events, "customer_id")
            ).filter(in_time_range)
            partial_sessions = partial_sessions.unionByName(
                existing_sessions.drop("converted")
            )
        sessions = web_activity.merge_partial_sessions(partial_sessions).drop(
            "visit_number"
        )
        table.upsert(
            sessions,
            ["customer_id", "session_start"],
            existing_sessions,
            **commit_metadata
        )

    events = staging.timed_customer_events(feed.read("web_events"))
    apply_events = feed.on_time_first(table, "event_timestamp", upsert_sessions)
    return feed.apply_to(table, events.drop("event_id", "page_url"), apply_events)


def keep_abandoned_carts(feed: StreamSource, table: Table) -> StreamingQuery:
    """Maintain the cart additions with no purchase seen so far in the following hour.

    Purchases are stored in a helper table. Each batch's additions, and the nearby abandoned ones it
    may resolve, are checked against the same customers' purchases around that time.
    """
    purchases_table = feed.warehouse.table(
        "live_state.purchases", clustered_by=["purchased_at"]
    )

    def filter_by_type(
        events: DataFrame, event_type: str, time_column: str
    ) -> DataFrame:
        filtered_df = events.filter(col("event_type") == event_type).drop("event_type")
        return filtered_df.withColumnRenamed("event_timestamp", time_column)

    def upsert_abandoned_carts(events: DataFrame, **commit_metadata) -> None:
        additions = filter_by_type(events, ADD_TO_CART, "added_at")
        existing_additions = None
        purchases = purchases_table.read()
        if table.exists():
            time_filter = BatchTimeFilter(events, "event_timestamp")
            customer_filter = touched_by(events, "customer_id")
            in_checkout_window = partial(
                time_filter.near, within_minutes=CHECKOUT_MINUTES
            )
            purchases = customer_filter(
                purchases.filter(in_checkout_window("purchased_at"))
            )
            existing_additions = table.read(narrow=customer_filter).filter(
                in_checkout_window("added_at")
            )
            additions = additions.unionByName(existing_additions)
        abandoned_df = abandoned_cart_additions(additions, purchases)
        table.upsert(
            abandoned_df,
            ["customer_id", "added_at"],
            existing_additions,
            **commit_metadata
        )

    apply_events = feed.on_time_first(table, "event_timestamp", upsert_abandoned_carts)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        new_purchases = filter_by_type(events, PURCHASE, "purchased_at").select(
            "customer_id", "purchased_at"
        )
        purchases_table.append(new_purchases.distinct(), batch=batch)
        apply_events(events, batch)

    events = staging.timed_customer_events(
        feed.read("web_events"), ADD_TO_CART, PURCHASE
    )
    return feed.apply_to(table, events, process_batch)
