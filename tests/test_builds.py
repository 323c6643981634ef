"""Tests for scheduled job selections, incremental rebuilds and failure recovery."""

import logging
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from tallyhouse.jobs import loads, scheduled
from tallyhouse.jobs.year_end import CLOSING_DAY
from tallyhouse.plans import products
from tallyhouse.plans.products import PRODUCTS
from tallyhouse.plans.project import BuildFailed, Project
from tallyhouse.sources.schemas import COLUMNS, SchemaMismatch
from tests import odd_rows
from tests.odd_rows import export_lines
from tests.support import (
    assert_matches_reference_sql,
    assert_rows,
    run_checks_concurrently,
    write_input_files,
    write_file_missing_column,
    get_current_versions,
)

MART = "customer_lifetime_value"
REPORT = "customer_scoring_report"
CUSTOMER_LOAD_TABLES = {"raw_customers", "raw_customers_lines"}
TABLES_BY_JOB = {
    "hourly_tables_job": {
        *("stg_customers_enriched", "stg_orders_enriched", "order_summary"),
        *("customer_orders", "customer_segments", MART),
    },
    "clv_full_lineage_job": {
        *(
            *CUSTOMER_LOAD_TABLES,
            "raw_orders",
            "raw_orders_lines",
            "customer_demographics",
        ),
        *("stg_customers", "stg_orders", "stg_customer_demographics"),
        *(
            "int_customer_order_details",
            "int_order_patterns",
            "int_customer_scoring",
            MART,
        ),
    },
    "customers_to_clv_job": {*CUSTOMER_LOAD_TABLES, MART},
    "customers_to_report_job": {*CUSTOMER_LOAD_TABLES, REPORT},
    "demographics_to_clv_job": {"customer_demographics", MART},
    "sources_to_clv_and_report_job": {
        *CUSTOMER_LOAD_TABLES,
        "customer_demographics",
        MART,
        REPORT,
    },
}


@pytest.fixture(scope="module")
def logged_by(request, spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("warehouses")

    def run(job):
        getattr(scheduled, job)(spark, odd_dir, str(base_dir / job))
        return {
            name.partition(".")[2]
            for name in get_current_versions(spark, str(base_dir / job))
        }

    return run_checks_concurrently(request, run)


@pytest.mark.parametrize("job", TABLES_BY_JOB)
def test_job_builds_only_selected_tables(logged_by, job):
    assert logged_by[job].result() == TABLES_BY_JOB[job]


def test_selection_job_builds_custom_selection(spark, odd_dir, output_dir):
    selection = '+key:"customer_orders" or tag:refresh_2min - key:"raw_orders"'
    result_df = scheduled.selection_job(spark, odd_dir, selection, output_dir)
    tables = [
        "raw_customers",
        "stg_customers_enriched",
        "stg_orders_enriched",
        "customer_orders",
    ]
    expected_tables = [
        (name, "table", spark.table(f"analytics.{name}").count()) for name in tables
    ]
    assert_rows(result_df, [*expected_tables, ("stg_orders", "view", None)])

    with pytest.raises(ValueError, match="Malformed"):
        scheduled.selection_job(spark, odd_dir, "key:customer_orders", output_dir)


def test_failed_build_skips_downstream_and_resumes(
    monkeypatch, spark, odd_dir, output_dir
):
    def failing_transform(*tables):
        raise ArithmeticError

    with monkeypatch.context() as patch, pytest.raises(BuildFailed) as exc_info:
        product = replace(PRODUCTS["customer_orders"], transform=failing_transform)
        patch.setitem(PRODUCTS, product.name, product)
        scheduled.full_build_job(spark, odd_dir, output_dir, CLOSING_DAY)
    assert list(exc_info.value.failed) == ["customer_orders"]
    assert exc_info.value.skipped == {"customer_segments"}
    committed_versions = get_current_versions(spark, output_dir)

    resumed_df = scheduled.full_build_job(spark, odd_dir, output_dir, CLOSING_DAY)

    assert_matches_reference_sql(resumed_df, "full_build_job", odd_dir)
    new_versions = {"analytics.customer_orders": 1, "analytics.customer_segments": 1}
    assert get_current_versions(spark, output_dir) == committed_versions | new_versions
    materialized_tables = {
        path.parent.name for path in Path(output_dir).glob("*/*/data")
    }
    assert materialized_tables.isdisjoint(products.VIEWS)

    next_day_project = Project(spark, odd_dir, output_dir, CLOSING_DAY + timedelta(1))
    stale_products = set(filter(next_day_project.is_stale, PRODUCTS))
    assert stale_products == {"stg_customers_enriched", "stg_orders_enriched"}


def test_refresh_detects_changed_source(spark, tmp_path, output_dir):
    job_args = (
        spark,
        write_input_files(tmp_path, **dict.fromkeys(COLUMNS, [])),
        output_dir,
        CLOSING_DAY,
    )
    scheduled.full_build_job(*job_args)
    write_input_files(tmp_path, web_events=[(1, 1, "search", "/", None)])
    rebuilt_df = scheduled.refresh_changed_job(*job_args).filter("rebuilt")
    assert_rows(rebuilt_df, [("enriched_web_sessions", True, 0, 1)])


@pytest.mark.parametrize("job", [loads.load_external_sources, scheduled.full_build_job])
def test_source_with_file_missing_column_is_not_published(
    spark, tmp_path, output_dir, job
):
    input_dir = write_input_files(tmp_path, **dict.fromkeys(COLUMNS, []))
    invalid_file = write_file_missing_column(tmp_path, "web_events", "customer_id")
    with pytest.raises(BuildFailed) as exc_info:
        job(spark, input_dir, output_dir)
    assert invalid_file in str(exc_info.value.failed["web_events"])
    assert "external.web_events" not in get_current_versions(spark, output_dir)


def test_views_reflect_reloaded_source_without_rebuild(spark, tmp_path, output_dir):
    csv_lines = export_lines(
        raw_customers=["1,Old,,,"], raw_orders=["5,1,,60,completed"]
    )
    input_dir = write_input_files(
        tmp_path, csv_lines=csv_lines, customer_demographics=[]
    )
    scheduled.clv_full_lineage_job(spark, input_dir, output_dir)

    (tmp_path / "raw_customers.csv").write_text("header\n1,New,,,\n")
    mart_df = scheduled.customers_to_clv_job(spark, input_dir, output_dir)

    assert (
        mart_df.first().first_name
        == spark.table("int_order_patterns").first().first_name
        == "New"
    )
    versions = get_current_versions(spark, output_dir)
    assert (
        versions["analytics.int_order_patterns"]
        == versions["analytics.raw_orders"]
        == 1
    )


def test_duplicate_demographics_row_doubles_order_metrics(spark, tmp_path, output_dir):
    order = (5, 1, date(2025, 1, 1), 80.0, "completed")
    write_input_files(
        tmp_path, raw_customers=[(1, None, None, None, None)], raw_orders=[order]
    )
    for expected in [(1, 80, "silver"), (2, 160, "gold")]:
        input_dir = write_input_files(
            tmp_path, customer_demographics=[(1, None, None, None, None, None)]
        )
        mart_df = scheduled.demographics_to_clv_job(spark, input_dir, output_dir)
        assert_rows(
            mart_df.select("order_count", "total_spent", "clv_tier"), [expected]
        )


def test_external_source_load_is_lossless_and_idempotent(spark, odd_dir, output_dir):
    for _ in range(2):
        loads.load_external_sources(spark, odd_dir, output_dir)
    for source in ("product_catalog", "web_events", "customer_demographics"):
        assert_rows(spark.table(f"external.{source}"), odd_rows.tables()[source])


def test_source_with_schema_mismatch_is_not_published(spark, tmp_path, output_dir):
    input_dir = write_input_files(tmp_path, web_events=[], customer_demographics=[])
    spark.range(1).write.parquet(f"{input_dir}/product_catalog.parquet")
    with pytest.raises(BuildFailed) as exc_info:
        loads.load_external_sources(spark, input_dir, output_dir)
    assert isinstance(exc_info.value.failed["product_catalog"], SchemaMismatch)
    assert "external.product_catalog" not in get_current_versions(spark, output_dir)


def test_tier_report_is_logged_and_sorted_by_revenue(caplog, spark, odd_dir):
    with caplog.at_level(logging.INFO, "tallyhouse"):
        report_df = scheduled.customers_to_report_job(spark, odd_dir)
    assert "4 tiers" in caplog.text and "platinum" in caplog.text
    revenues = [tier.total_revenue for tier in report_df.collect()]
    assert revenues == sorted(revenues, reverse=True)


def test_lineage_resolves_views_to_upstream_tables():
    sources = {"raw_customers", "raw_orders", "customer_demographics"}
    assert (
        products.stored_upstreams(MART) == products.stored_upstreams(REPORT) == sources
    )
    assert products.stored_upstreams("customer_orders") == {
        "stg_customers_enriched",
        "raw_orders",
    }
