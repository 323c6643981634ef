"""Monitor dataset freshness and health across teams using catalog, lineage, update and run data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import utc_now
from tallyhouse.operators import freshness, lineage, policies, schedules, update_history
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.warehouse import Warehouse


def refresh_policy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each model's materialization, refresh policy, tick and lookback."""
    return policies.refresh_policies(read_input(spark, input_dir, "dataset_catalog"))


def update_ticks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count updates and datasets per tick for each refresh cadence."""
    return update_history.load_per_tick(read_input(spark, input_dir, "dataset_updates"))


def code_version_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find updates whose code version differs from the previous update's, and flag rollbacks."""
    return update_history.code_version_changes(
        read_input(spark, input_dir, "dataset_updates")
    )


def row_count_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find updates with a sharp row count drop or spike relative to the dataset's recent builds."""
    return update_history.row_count_anomalies(
        read_input(spark, input_dir, "dataset_updates")
    )


def overlapping_builds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find builds that started while another build of the same dataset was running."""
    return update_history.overlapping_builds(
        read_input(spark, input_dir, "dataset_runs")
    )


def build_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which datasets have repeated failures, slow builds or unfinished builds."""
    return update_history.build_health(read_input(spark, input_dir, "dataset_runs"))


def refresh_efficiency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report redundant rebuild counts and refresh lag for each materialized dataset."""
    catalog_df, edges_df, updates_df = read_inputs(
        spark, input_dir, "dataset_catalog", "dataset_edges", "dataset_updates"
    )
    return update_history.refresh_efficiency(
        lineage.stored_upstreams(catalog_df, edges_df), updates_df
    )


def missing_datasets(
    spark: SparkSession, input_dir: str, now: datetime | None = None
) -> DataFrame:
    """Find datasets that are defined but have never been built."""
    catalog_df, updates_df = read_inputs(
        spark, input_dir, "dataset_catalog", "dataset_updates"
    )
    return freshness.missing_datasets(catalog_df, updates_df, now or utc_now())


def views_due(
    spark: SparkSession, input_dir: str, now: datetime | None = None
) -> DataFrame:
    """Find views to recreate: those never built or whose code changed since the last build."""
    catalog_df, updates_df = read_inputs(
        spark, input_dir, "dataset_catalog", "dataset_updates"
    )
    return freshness.views_due(catalog_df, updates_df, now or utc_now())


def upstream_newer(
    spark: SparkSession, input_dir: str, now: datetime | None = None
) -> DataFrame:
    """Find datasets that are older than at least one direct upstream."""
    edges_df, updates_df = read_inputs(
        spark, input_dir, "dataset_edges", "dataset_updates"
    )
    upstreams_df = lineage.direct_upstreams(edges_df)
    return freshness.older_than_upstreams(upstreams_df, updates_df, now or utc_now())


def stale_tables(
    spark: SparkSession, input_dir: str, now: datetime | None = None
) -> DataFrame:
    """Find materialized datasets older than a materialized upstream, resolved through views."""
    catalog_df, edges_df, updates_df = read_inputs(
        spark, input_dir, "dataset_catalog", "dataset_edges", "dataset_updates"
    )
    upstreams_df = lineage.stored_upstreams(catalog_df, edges_df)
    return freshness.older_than_upstreams(upstreams_df, updates_df, now or utc_now())


def upstreams_ready_by_tick(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether all direct upstreams were updated, per dataset and ten-minute window."""
    edges_df, updates_df = read_inputs(
        spark, input_dir, "dataset_edges", "dataset_updates"
    )
    return freshness.readiness_by_tick(lineage.direct_upstreams(edges_df), updates_df)


def idle_tables_ready(
    spark: SparkSession, input_dir: str, now: datetime | None = None
) -> DataFrame:
    """Report which materialized models can start: fresh non-view upstreams and no running build."""
    catalog_df, edges_df, updates_df, runs_df = read_inputs(
        spark,
        input_dir,
        "dataset_catalog",
        "dataset_edges",
        "dataset_updates",
        "dataset_runs",
    )
    upstreams_df = lineage.direct_upstreams(edges_df)
    return freshness.idle_tables_ready(
        catalog_df, upstreams_df, updates_df, runs_df, now or utc_now()
    )


def refresh_requests(
    spark: SparkSession, input_dir: str, now: datetime | None = None
) -> DataFrame:
    """Report which models are due under their refresh policy, resolving upstreams through views."""
    catalog_df, edges_df, updates_df = read_inputs(
        spark, input_dir, "dataset_catalog", "dataset_edges", "dataset_updates"
    )
    upstreams_df = lineage.stored_upstreams(catalog_df, edges_df)
    return freshness.refresh_requests(
        catalog_df, upstreams_df, updates_df, now or utc_now()
    )


def schedule_tick_audit(
    spark: SparkSession,
    input_dir: str,
    since: datetime,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Report the runs started per job and tick up to now, and whether an earlier run was active.

    Jobs without a fixed-interval schedule are written to ``quarantine.unsupported_schedules``.
    """
    jobs_df, runs_df = read_inputs(spark, input_dir, "job_schedules", "dataset_runs")
    unsupported_df = schedules.unsupported_schedules(jobs_df)
    Warehouse(spark, output_dir).store(
        "quarantine.unsupported_schedules", unsupported_df
    )
    return schedules.audit_ticks(jobs_df, runs_df, since, now or utc_now())
