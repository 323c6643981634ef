"""Jobs that each run a full refresh of one materialized table and return the new rows."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.plans.project import Project

log = logging.getLogger(__name__)

TIER_REPORT = "customer_scoring_report"
PREVIEW_ROWS = 20


def stg_customers_enriched(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Enrich customers with days since signup and email domain."""
    return Project(spark, input_dir, output_dir, as_of).rebuild(
        "stg_customers_enriched"
    )


def stg_orders_enriched(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Enrich orders with age in days and size category."""
    return Project(spark, input_dir, output_dir, as_of).rebuild("stg_orders_enriched")


def customer_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Compute order totals for every customer, including those with no orders."""
    return Project(spark, input_dir, output_dir, as_of).rebuild("customer_orders")


def customer_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a value segment and a purchase frequency label to every customer."""
    return Project(spark, input_dir, output_dir).rebuild("customer_segments")


def order_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize customers, revenue and counts by status and size per order date, newest first."""
    summary_df = Project(spark, input_dir, output_dir).rebuild("order_summary")
    return summary_df.orderBy(desc("order_date"))


def customer_lifetime_value(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute history, component scores, lifetime value score and tier per ordering customer."""
    return Project(spark, input_dir, output_dir).rebuild("customer_lifetime_value")


def customer_scoring_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report customer count, mean scores and revenue per tier, highest revenue first."""
    project = Project(spark, input_dir, output_dir)
    project.build([TIER_REPORT])
    return log_tier_report(project)


def enriched_web_sessions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store web activity per customer and expose it as the view ``stg_customer_web_activity``."""
    project = Project(spark, input_dir, output_dir)
    project.build(["enriched_web_sessions", "stg_customer_web_activity"])
    return project.read("enriched_web_sessions")


def stg_customer_web_activity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the web activity table and return its staging view."""
    return Project(spark, input_dir, output_dir).rebuild("stg_customer_web_activity")


def log_tier_report(project: Project) -> DataFrame:
    """Log the stored report's tier count and a preview; return it sorted by descending revenue."""
    report_df = project.read(TIER_REPORT).orderBy(desc("total_revenue"))
    preview = [row.asDict() for row in report_df.take(PREVIEW_ROWS)]
    log.info(
        "The tier report has %d tiers: %s",
        project.version(TIER_REPORT).row_count,
        preview,
    )
    return report_df
