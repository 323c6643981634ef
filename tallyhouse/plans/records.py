"""Describe this project's products as input tables for the freshness and lineage operators.

This lets one implementation of the policy and selection rules serve any catalog. Here, the product
name is used as the dataset id.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators import freshness, schedules
from tallyhouse.plans import products
from tallyhouse.plans.products import PRODUCTS
from tallyhouse.sources.literals import literal_table
from tallyhouse.sources.versions import Version

_PROJECT_ID = 1


def catalog(spark: SparkSession, names: Collection[str] = PRODUCTS.keys()) -> DataFrame:
    """Return the named products as rows of a dataset catalog."""
    datasets = literal_table(
        spark,
        [
            (
                name,
                p.resource_type,
                p.kind,
                [p.folder, name],
                p.tags,
                products.code_version(p),
            )
            for name, p in PRODUCTS.items()
            if name in names
        ],
        "dataset_id string, resource_type string, materialized string, "
        "fqn array<string>, tags array<string>, code_version string",
    )
    keys = {"project_id": lit(_PROJECT_ID), "dataset_key": col("dataset_id")}
    return datasets.withColumns(keys)


def resolve_selection(spark: SparkSession, selection: str) -> list[str]:
    """Return the products matching a selection; raise ``ValueError`` if it is malformed."""
    schema = "job_id bigint, project_id bigint, selection string"
    job = literal_table(spark, [(1, _PROJECT_ID, selection)], schema)
    if not schedules.malformed_selections(job).isEmpty():
        raise ValueError(f"Malformed selection: {selection}")
    edges = [
        (upstream, name) for name in PRODUCTS for upstream in PRODUCTS[name].upstreams
    ]
    lineage = literal_table(spark, edges, "src_id string, dst_id string")
    return _collect_names(schedules.selected_datasets(job, catalog(spark), lineage))


def get_due_products(
    spark: SparkSession,
    names: Collection[str],
    updates: Mapping[str, Version],
    now: datetime,
) -> list[str]:
    """Return the named products whose refresh policy fires, given each product's last update."""
    upstreams = literal_table(
        spark,
        [
            (name, upstream)
            for name in names
            for upstream in products.stored_upstreams(name)
        ],
        "dataset_id string, upstream_id string",
    )
    update_log = literal_table(
        spark,
        [
            (
                name,
                entry.number,
                datetime.fromisoformat(entry.updated_at),
                entry.code_version,
            )
            for name, entry in updates.items()
        ],
        "dataset_id string, update_id bigint, updated_at timestamp_ntz, code_version string",
    )
    requests = freshness.refresh_requests(
        catalog(spark, names), upstreams, update_log, now
    )
    return _collect_names(requests.filter("requested"))


def _collect_names(datasets: DataFrame) -> list[str]:
    return sorted(row.dataset_id for row in datasets.collect())
