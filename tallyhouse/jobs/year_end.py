"""Time-dependent jobs pinned to fixed dates and timestamps for the 2025 year-end close.

The same inputs produce the same results regardless of the run date, as audits and tests require.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import (
    freshness,
    history,
    insights,
    learning,
    marts,
    releases,
    scheduled,
    streams,
)

# Reporting period: first and last month ends, start of the last quarter, and the day after it ends.
FIRST_MONTH_END = date(2024, 1, 31)
LAST_MONTH_END = date(2025, 12, 31)
BACKTEST_CUTOFF = date(2025, 10, 1)
CLOSING_DAY = date(2026, 1, 1)

# Audit window for the refresh records.
AUDIT_START = datetime(2025, 12, 30)
AUDIT_END = datetime(2025, 12, 31, 6, 9, 30)


def stg_customers_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return enriched customers with days since signup as of the closing day."""
    return marts.stg_customers_enriched(spark, input_dir, as_of=CLOSING_DAY)


def stg_orders_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return enriched orders with days since order as of the closing day."""
    return marts.stg_orders_enriched(spark, input_dir, as_of=CLOSING_DAY)


def customer_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return order totals per customer with days since signup as of the closing day."""
    return marts.customer_orders(spark, input_dir, as_of=CLOSING_DAY)


def hourly_tables_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the hourly rebuild of all table models as of the closing day."""
    return scheduled.hourly_tables_job(spark, input_dir, as_of=CLOSING_DAY)


def full_build_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build all data products as of the closing day."""
    return scheduled.full_build_job(spark, input_dir, as_of=CLOSING_DAY)


def refresh_changed_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh stale tables after a new customer export, as of the closing day."""
    return scheduled.refresh_changed_job(spark, input_dir, as_of=CLOSING_DAY)


def code_release_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deploy the model changes as of the closing day."""
    return releases.code_release_job(spark, input_dir, as_of=CLOSING_DAY)


def customer_history_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customer history after the loads for the last day of the year and the closing day."""
    return history.customer_history_job(spark, input_dir, as_of=CLOSING_DAY)


def stream_orders_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream enriched orders, using the closing day as the read date."""
    return streams.stream_orders_enriched(spark, input_dir, as_of=CLOSING_DAY)


def stream_customers_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream enriched customers, using the closing day as the read date."""
    return streams.stream_customers_enriched(spark, input_dir, as_of=CLOSING_DAY)


def stream_customer_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream per-customer totals and segments, using the closing day as the read date."""
    return streams.stream_customer_orders(spark, input_dir, as_of=CLOSING_DAY)


def missing_datasets(spark: SparkSession, input_dir: str) -> DataFrame:
    """List datasets not yet built as of ``AUDIT_END``."""
    return freshness.missing_datasets(spark, input_dir, now=AUDIT_END)


def views_due(spark: SparkSession, input_dir: str) -> DataFrame:
    """List views that need to be recreated as of ``AUDIT_END``."""
    return freshness.views_due(spark, input_dir, now=AUDIT_END)


def upstream_newer(spark: SparkSession, input_dir: str) -> DataFrame:
    """List datasets older than a direct upstream as of ``AUDIT_END``."""
    return freshness.upstream_newer(spark, input_dir, now=AUDIT_END)


def stale_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """List materialized datasets older than a materialized upstream as of ``AUDIT_END``."""
    return freshness.stale_tables(spark, input_dir, now=AUDIT_END)


def idle_tables_ready(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which materialized models are ready to build as of ``AUDIT_END``."""
    return freshness.idle_tables_ready(spark, input_dir, now=AUDIT_END)


def refresh_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which models' refresh policies request a rebuild as of ``AUDIT_END``."""
    return freshness.refresh_requests(spark, input_dir, now=AUDIT_END)


def schedule_tick_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each job for missed or overlapping schedule ticks in the audit window."""
    return freshness.schedule_tick_audit(spark, input_dir, AUDIT_START, now=AUDIT_END)


def clv_tier_migration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return CLV tier transitions at each month end in the reporting period."""
    return insights.clv_tier_migration(
        spark, input_dir, FIRST_MONTH_END, LAST_MONTH_END
    )


def customer_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster customers using the orders placed before the closing day."""
    return learning.customer_clusters(spark, input_dir, as_of=CLOSING_DAY)


def repeat_purchase_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict repeat purchase probability and backtest on the last quarter."""
    return learning.repeat_purchase_model(spark, input_dir, BACKTEST_CUTOFF)


def future_spend_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict customer spend and backtest on the last quarter."""
    return learning.future_spend_model(spark, input_dir, BACKTEST_CUTOFF)


def product_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend ten products per customer and backtest on the last quarter."""
    return learning.product_recommendations(spark, input_dir, BACKTEST_CUTOFF)
