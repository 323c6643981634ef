"""Jobs that apply a new order export incrementally instead of doing a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.changes import diff_orders
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.plans import incremental
from tallyhouse.plans.incremental import ORDERS, OrderMart
from tallyhouse.plans.project import Project
from tallyhouse.sources.csv_export import accepted_rows, read_export


def orders_csv_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Diff the export against the stored orders and return inserted, updated and deleted IDs."""
    project = Project(spark, input_dir, output_dir)
    exported_orders = accepted_rows(read_export(project.inputs, ORDERS), ORDERS)
    return diff_orders(project.read(ORDERS), exported_orders)


def upsert_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export into the orders table by order ID and return the full table."""
    project = Project(spark, input_dir, output_dir)
    incremental.merge_export(project)
    return project.read(ORDERS)


def order_summary_incremental(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the export and recompute only the changed summary dates, flagged as ``refreshed``."""
    return _merge_into(Project(spark, input_dir, output_dir), incremental.DAILY_SUMMARY)


def clv_incremental(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the export and rescore only customers with changed orders, flagged as ``refreshed``."""
    return _merge_into(
        Project(spark, input_dir, output_dir), incremental.LIFETIME_VALUES
    )


def _merge_into(project: Project, mart: OrderMart) -> DataFrame:
    incremental.ensure_baseline(project, mart)
    incremental.merge_export(project)
    refreshed_keys = incremental.catch_up(project, mart).withColumn(
        "refreshed", lit(True)
    )
    mart_df = null_safe_join(
        project.read(mart.name), refreshed_keys, [mart.key], "left"
    )
    return mart_df.fillna({"refreshed": False})
