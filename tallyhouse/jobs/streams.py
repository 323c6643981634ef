"""Streaming jobs that update tables in the ``live`` namespace as files arrive.

Each job ingests the files added since its last run and returns its table. With ``follow``, it runs
continuously instead, polling for new files every two minutes.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import utc_today
from tallyhouse.operators.staging import with_days_since_signup, with_days_since_order
from tallyhouse.sources.files import Folder
from tallyhouse.sources.warehouse import Periods, Table, Warehouse
from tallyhouse.streaming import datasets, orders, web
from tallyhouse.streaming.feed import StreamSource


def stream_orders_enriched(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    follow: bool = False,
) -> DataFrame:
    """Enrich incoming orders, computing days since order at read time."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    live_df = _run_stream(source, orders.keep_enriched_orders, "orders_enriched")
    return with_days_since_order(live_df, as_of or utc_today())


def stream_customers_enriched(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    follow: bool = False,
) -> DataFrame:
    """Enrich incoming customers, computing days since signup at read time."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    live_df = _run_stream(source, orders.keep_enriched_customers, "customers_enriched")
    return with_days_since_signup(live_df, as_of or utc_today())


def stream_customer_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update per-customer order totals and segments from the customer and order streams."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    live_df = _run_stream(source, orders.keep_customer_orders, "customer_orders")
    return with_days_since_signup(live_df, as_of or utc_today())


def stream_order_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update the daily order summary with exact distinct customer counts, including late orders."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    live_df = _run_stream(
        source,
        orders.keep_order_summary,
        "order_summary",
        periods=("order_date", "year"),
    )
    return live_df.drop("priced_orders")


def stream_customer_lifetime_value(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update CLV scores and tiers from the order stream and static customers and demographics."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    return _run_stream(source, orders.keep_lifetime_values, "customer_lifetime_value")


def stream_web_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update the per-customer web activity aggregates."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    return _run_stream(source, web.keep_customer_activity, "web_activity")


def stream_distinct_web_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Parse and deduplicate web events, since the tracker can deliver an event twice."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    name = "distinct_web_events"
    time_col = "event_timestamp"
    return _run_stream(
        source, web.keep_distinct_events, name, time_col, periods=(time_col, "month")
    )


def stream_web_visits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Sessionize web events with a 30-minute inactivity gap, updating sessions for late events."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    return _run_stream(source, web.keep_visits, "web_visits", "session_start")


def stream_abandoned_carts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track add-to-cart events with no purchase by the same customer within the next hour."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    return _run_stream(source, web.keep_abandoned_carts, "abandoned_carts", "added_at")


def stream_dataset_freshness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track each dataset's latest update from the update log stream."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    return _run_stream(source, datasets.keep_latest_updates, "dataset_freshness")


def stream_refresh_triggers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Emit a trigger when all of a model's materialized upstreams update in one lookback window."""
    source = _create_feed(spark, input_dir, output_dir, follow)
    return _run_stream(source, datasets.keep_refresh_triggers, "refresh_triggers")


def _create_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None, follow: bool
) -> StreamSource:
    return StreamSource(Folder(spark, input_dir), Warehouse(spark, output_dir), follow)


def _run_stream(
    source: StreamSource,
    keep: Callable[[StreamSource, Table], StreamingQuery],
    name: str,
    *clustered_by: str,
    periods: Periods | None = None,
) -> DataFrame:
    table = source.warehouse.table(f"live.{name}", clustered_by, periods)
    source.wait_for(keep(source, table))
    return table.read()
