"""Preserve the customer record versions that each daily reload would otherwise overwrite."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.customer_history import apply_snapshot
from tallyhouse.operators.staging import stage_customers
from tallyhouse.plans.project import Project
from tallyhouse.sources import csv_export

HISTORY_TABLE = "analytics.customer_history"

_CUSTOMERS_SOURCE = "raw_customers"


def customer_history_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Apply the customer export as the snapshot for ``as_of`` and return the full history.

    An empty history is first seeded with the stored customers, dated the previous day. A load
    older than the latest one is rejected.
    """
    project = Project(spark, input_dir, output_dir, as_of)
    history_table = project.warehouse.table(HISTORY_TABLE)
    if not history_table.exists():
        _apply_load(
            project, project.read(_CUSTOMERS_SOURCE), project.as_of - timedelta(days=1)
        )
    export = csv_export.read_export(project.inputs, _CUSTOMERS_SOURCE)
    quarantine_table = project.warehouse.table(f"quarantine.{_CUSTOMERS_SOURCE}_lines")
    csv_export.set_aside(export, _CUSTOMERS_SOURCE, quarantine_table)
    _apply_load(
        project, csv_export.accepted_rows(export, _CUSTOMERS_SOURCE), project.as_of
    )
    return history_table.read()


def _apply_load(project: Project, raw_customers: DataFrame, day: date) -> None:
    history_table = project.warehouse.table(HISTORY_TABLE)
    latest_version = history_table.log.latest()
    if latest_version and latest_version.inputs["load_date"] > day.isoformat():
        raise ValueError(
            f"The history already holds the load of {latest_version.inputs['load_date']}"
        )
    null_key_df = raw_customers.filter(col("customer_id").isNull()).withColumn(
        "load_date", lit(day)
    )
    quarantine_table = project.warehouse.table(
        "quarantine.keyless_customers", periods=("load_date", "day")
    )
    quarantine_table.overwrite_periods(null_key_df, {day.isoformat()})
    history_df = apply_snapshot(
        latest_version and history_table.read(latest_version),
        stage_customers(raw_customers),
        day,
    )
    history_table.replace(
        history_df, after=latest_version, inputs={"load_date": day.isoformat()}
    )
