"""Customer, order and web event analyses that supplement the materialized marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import (
    cohorts,
    daily_orders,
    profiles,
    shopping,
    sketches,
    web_activity,
)
from tallyhouse.operators.lifetime_value import lifetime_value
from tallyhouse.operators.staging import timed_customer_events
from tallyhouse.plans.products import ORDER_VIEWS
from tallyhouse.plans.project import Project


def customer_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine orders, demographics, web activity and lifetime value in one row per customer id."""
    views = Project(spark, input_dir, output_dir).read_all(
        *ORDER_VIEWS, "stg_web_events"
    )
    return profiles.customer_profiles(*views)


def clv_by_demographics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate lifetime value by country and age group, with subtotals and a grand total."""
    views = Project(spark, input_dir, output_dir).read_all(*ORDER_VIEWS)
    return profiles.value_by_demographics(*views)


def customer_identity_groups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group customer ids by shared email address, so a person's value is not split across ids."""
    views = Project(spark, input_dir, output_dir).read_all(
        "stg_customers", "stg_orders"
    )
    return profiles.identity_groups(*views)


def clv_tier_migration(
    spark: SparkSession,
    input_dir: str,
    first_month: date,
    last_month: date,
    output_dir: str | None = None,
) -> DataFrame:
    """Count customer tier transitions at each month end from ``first_month`` to ``last_month``."""
    views = Project(spark, input_dir, output_dir).read_all(*ORDER_VIEWS)
    return cohorts.tier_migration(*views, first_month, last_month)


def signup_cohort_retention(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute ordering customers and spend per signup-month cohort for each subsequent month."""
    views = Project(spark, input_dir, output_dir).read_all(
        "stg_customers", "stg_orders"
    )
    return cohorts.cohort_retention(*views)


def rolling_order_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute trailing 7- and 28-day revenue and exact distinct customers for each order date."""
    orders_df = Project(spark, input_dir, output_dir).read("stg_orders")
    return daily_orders.rolling_order_summary(orders_df)


def web_visits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's web events into visits using a 30-minute inactivity timeout."""
    events_df = Project(spark, input_dir, output_dir).read("web_events")
    return web_activity.sessionize(timed_customer_events(events_df))


def conversion_funnel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count daily visits that progress from page view to cart to purchase, in that order."""
    events_df = Project(spark, input_dir, output_dir).read("web_events")
    return web_activity.conversion_funnel(timed_customer_events(events_df))


def product_interest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count views, cart adds and visitors per product, ranked by cart adds within each category."""
    tables = Project(spark, input_dir, output_dir).read_all(
        "web_events", "stg_products"
    )
    return shopping.product_interest(*tables)


def order_last_touch(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute each order to the last page its customer viewed in the week leading up to it."""
    orders_df, events_df = Project(spark, input_dir, output_dir).read_all(
        "stg_orders", "web_events"
    )
    return shopping.last_touch_attribution(
        orders_df, timed_customer_events(events_df, web_activity.PAGE_VIEW)
    )


def approx_period_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct ordering customers per day, week, month and overall."""
    return sketches.period_customers(
        Project(spark, input_dir, output_dir).read("stg_orders")
    )


def approx_rolling_visitors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily visitor sketches and use them to estimate 1-, 7- and 30-day distinct visitors."""
    project = Project(spark, input_dir, output_dir)
    daily_sketches_df = sketches.daily_visitor_sketches(
        timed_customer_events(project.read("web_events"))
    )
    return sketches.rolling_visitors(
        project.warehouse.store("analytics.visitor_sketches", daily_sketches_df)
    )


def approx_spend_percentiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate spend percentiles per tier and overall, for comparison with the score thresholds."""
    scored_df = Project(spark, input_dir, output_dir).read("int_customer_scoring")
    return sketches.spend_percentiles(lifetime_value(scored_df))


def approx_top_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find pages with a large share of all page views (heavy hitters), with estimated counts."""
    return sketches.top_pages(Project(spark, input_dir, output_dir).read("web_events"))
