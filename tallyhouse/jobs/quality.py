"""Data quality checks for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality
from tallyhouse.plans.products import ORDER_VIEWS, SOURCES
from tallyhouse.plans.project import Project


def source_quality_checks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return failed and total row counts for 16 key, referential integrity and value checks."""
    project = Project(spark, input_dir, output_dir)
    return quality.run_source_checks({table: project.read(table) for table in SOURCES})


def failed_casts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine source values that fail to cast in staging, to prevent silent data loss."""
    project = Project(spark, input_dir, output_dir)
    sources = project.read_all("raw_orders", "customer_demographics", "web_events")
    return project.warehouse.store(
        "quarantine.failed_casts", quality.failed_casts(*sources)
    )


def mart_reconciliation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile monthly revenue between the daily summary and the customer marts."""
    return quality.reconcile_revenue(
        *Project(spark, input_dir, output_dir).read_all(*ORDER_VIEWS)
    )
