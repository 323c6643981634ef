"""Jobs that analyze the dataset lineage graph across teams."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import lineage, schedules
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.warehouse import Warehouse


def upstream_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each dataset's direct and transitive upstreams with their distance."""
    return lineage.all_upstreams(read_input(spark, input_dir, "dataset_edges"))


def stored_upstreams(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each materialized dataset's materialized upstreams through any number of views."""
    catalog_df, edges_df = read_inputs(
        spark, input_dir, "dataset_catalog", "dataset_edges"
    )
    return lineage.stored_upstreams(catalog_df, edges_df)


def build_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign topological levels for parallel builds, and flag datasets blocked by a cycle."""
    catalog_df, edges_df = read_inputs(
        spark, input_dir, "dataset_catalog", "dataset_edges"
    )
    return lineage.build_levels(catalog_df, edges_df)


def lineage_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of datasets with circular dependencies."""
    return lineage.cycles(read_input(spark, input_dir, "dataset_edges"))


def failure_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """List datasets downstream of a currently failing build, with the nearest failing upstream."""
    runs_df, edges_df = read_inputs(spark, input_dir, "dataset_runs", "dataset_edges")
    return lineage.failure_impact(runs_df, edges_df)


def job_selection(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each scheduled job's selection to the datasets it matches.

    Jobs whose selection cannot be parsed are written to ``quarantine.malformed_selections``.
    """
    jobs_df, catalog_df, edges_df = read_inputs(
        spark, input_dir, "job_schedules", "dataset_catalog", "dataset_edges"
    )
    malformed_df = schedules.malformed_selections(jobs_df)
    Warehouse(spark, output_dir).store("quarantine.malformed_selections", malformed_df)
    return schedules.selected_datasets(jobs_df, catalog_df, edges_df)
