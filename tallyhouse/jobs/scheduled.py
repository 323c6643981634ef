"""Scheduled jobs that rebuild multiple data products. Each is safe to rerun if interrupted."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.functions import money
from tallyhouse.functions.times import to_naive_utc, utc_now
from tallyhouse.jobs.marts import TIER_REPORT, log_tier_report
from tallyhouse.operators.joins import union_all
from tallyhouse.plans import products, records
from tallyhouse.plans.policy_refresh import refresh_stored_sources, run_tick
from tallyhouse.plans.products import PRODUCTS
from tallyhouse.plans.project import Project
from tallyhouse.sources.literals import literal_table
from tallyhouse.sources.scratch import cached

# Intended schedule for each job, as a cron expression in UTC.
SCHEDULES = {
    "policy_driven_refresh_job": "* * * * *",
    "hourly_tables_job": "0 * * * *",
    "clv_full_lineage_job": "0 6 * * *",
    "customers_to_clv_job": "0 6 * * *",
    "customers_to_report_job": "0 6 * * *",
    "demographics_to_clv_job": "0 6 * * *",
    "sources_to_clv_and_report_job": "0 6 * * *",
}

CLV_MART = "customer_lifetime_value"

_ROW_COUNTS_SCHEMA = "product string, kind string, row_count bigint"
_REVENUE_COLUMNS = {
    "stg_orders_enriched": "order_amount",
    "customer_orders": "total_revenue",
    "customer_segments": "total_revenue",
    "order_summary": "daily_revenue",
    CLV_MART: "total_spent",
}


def hourly_tables_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild all models materialized as tables and return each one's row count and revenue."""
    project = Project(spark, input_dir, output_dir, as_of)
    tables = products.select(resource_type="model", kind="table")
    project.build(tables)
    return union_all(
        project.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(_REVENUE_COLUMNS.get(name, lit(None)))
            .cast(money.TOTAL_TYPE)
            .alias("revenue"),
        )
        for name in tables
    )


def clv_full_lineage_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the CLV mart and all its upstream dependencies, starting from the CSV exports."""
    project = Project(spark, input_dir, output_dir)
    project.build(products.with_upstreams([CLV_MART]))
    return project.read(CLV_MART)


def customers_to_clv_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload customers, then rebuild the CLV mart using the stored orders and demographics."""
    project = Project(spark, input_dir, output_dir)
    project.build(["raw_customers", CLV_MART])
    return project.read(CLV_MART)


def customers_to_report_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload customers, then rebuild the tier report without rebuilding the CLV mart."""
    project = Project(spark, input_dir, output_dir)
    project.build(["raw_customers", TIER_REPORT])
    return log_tier_report(project)


def demographics_to_clv_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish demographics, then rebuild the CLV mart using the stored customers and orders."""
    project = Project(spark, input_dir, output_dir)
    project.build(["customer_demographics", CLV_MART])
    return project.read(CLV_MART)


def sources_to_clv_and_report_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh customers and demographics, then rebuild the CLV mart and report from cached scores.

    Returns the report joined to the mart's row count and revenue per tier. The two must match.
    """
    project = Project(spark, input_dir, output_dir)
    project.build(["raw_customers", "customer_demographics"])
    with cached(project.read("int_customer_scoring")):
        project.build([CLV_MART, TIER_REPORT])
    tiers = project.read(CLV_MART).groupBy("clv_tier")
    tiers = tiers.agg(
        count("*").alias("mart_rows"), F.sum("total_spent").alias("mart_revenue")
    )
    return log_tier_report(project).join(tiers, "clv_tier", "left")


def selection_job(
    spark: SparkSession,
    input_dir: str,
    selection: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the selected data products in dependency order and return their row counts.

    Use this to schedule a new job without writing code. Supported selectors are ``key:"NAME"``,
    ``+key:"NAME"`` (includes all upstreams), ``tag:TAG`` and ``tag:materialization=KIND``. Combine
    selectors with ``or``, then add exclusions with ``-``.
    """
    versions = Project(spark, input_dir, output_dir, as_of).build(
        records.resolve_selection(spark, selection)
    )
    return literal_table(
        spark,
        [
            (name, PRODUCTS[name].kind, version.row_count)
            for name, version in versions.items()
        ],
        _ROW_COUNTS_SCHEMA,
    )


def full_build_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Build all data products from the raw inputs and return each one's kind and row count.

    Products already built from the same code and inputs are skipped, so the build is resumable.
    """
    project = Project(spark, input_dir, output_dir, as_of)
    project.build(PRODUCTS, only_stale=True)
    # Staging views map 1:1 to their source tables, so reuse the row counts from the build log.
    base_tables = {name: name for name in products.select(kind="table")}
    base_tables |= {
        v: PRODUCTS[v].reads[0] for v in products.select(kind="view", folder="staging")
    }
    logged_counts = literal_table(
        spark,
        [
            (name, PRODUCTS[name].kind, project.row_count(table))
            for name, table in base_tables.items()
        ],
        _ROW_COUNTS_SCHEMA,
    )
    view_counts = [
        project.read(name)
        .agg(lit(name), lit("view"), count("*"))
        .toDF(*logged_counts.columns)
        for name in products.VIEWS
        if name not in base_tables
    ]
    return union_all([logged_counts, *view_counts])


def refresh_changed_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Ingest the customer export and any changed sources, then rebuild only stale tables.

    Missing tables are first built from the stored inputs. Returns, for each table, whether the
    refresh rebuilt it and its row counts before and after.
    """
    project = Project(spark, input_dir, output_dir, as_of)
    tables = products.DERIVED_TABLES
    project.build(name for name in tables if project.version(name) is None)
    counts_before = {name: project.row_count(name) for name in tables}
    refresh_stored_sources(project, utc_now())
    rebuilt = project.build(["raw_customers", *tables], only_stale=True)
    return literal_table(
        spark,
        [
            (name, name in rebuilt, counts_before[name], project.row_count(name))
            for name in tables
        ],
        "product string, rebuilt boolean, rows_before bigint, rows_after bigint",
    )


def policy_driven_refresh_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    max_wait_minutes: int | None = None,
) -> DataFrame:
    """Detect new source files and rebuild each data product whose refresh policy is triggered.

    Returns each product's update reason for this tick (``arrival``, ``policy``, ``stale`` or null),
    its stored row count, and whether it or an upstream table is still stale (``waiting``).

    Policies wait for all upstreams, so an idle source blocks downstream refreshes. If
    ``max_wait_minutes`` is set, a stale table that reaches that age is rebuilt anyway.
    """
    now = to_naive_utc(now or utc_now())
    project = Project(spark, input_dir, output_dir, now.date())
    max_wait = None if max_wait_minutes is None else timedelta(minutes=max_wait_minutes)
    reasons = run_tick(project, now, max_wait)
    stale_tables = set(filter(project.is_stale, products.DERIVED_TABLES))
    waiting = {
        name for name in PRODUCTS if stale_tables & products.with_upstreams([name])
    }
    return literal_table(
        spark,
        [
            (
                name,
                product.kind,
                reasons.get(name),
                project.row_count(name),
                name in waiting,
            )
            for name, product in PRODUCTS.items()
        ],
        "product string, kind string, updated_because string, row_count bigint, waiting boolean",
    )
