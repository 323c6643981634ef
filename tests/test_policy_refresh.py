"""Tests for policy-driven refresh. Each tick starts with no in-memory state, as after a restart."""

from dataclasses import replace
from datetime import datetime

import pytest

from tallyhouse.jobs import loads, merges, upkeep
from tallyhouse.jobs.scheduled import policy_driven_refresh_job
from tallyhouse.plans import products
from tallyhouse.plans.project import Project
from tests.support import assert_matches_reference_sql, write_input_files

CUSTOMER = (1, None, None, None, None)
ORDER = (1, 1, None, 10.0, "completed")
EVENT = (1, 1, "purchase", "/", None)


@pytest.fixture
def tick(spark, tmp_path, output_dir):
    """Write input rows, run a tick at the given time, and return its report keyed by product."""

    def run_tick(time, max_wait=None, **input_tables):
        now = datetime.fromisoformat(f"2025-06-01 {time}")
        input_dir = write_input_files(tmp_path, **input_tables)
        report_df = policy_driven_refresh_job(
            spark, input_dir, output_dir, now, max_wait
        )
        return {row.product: row for row in report_df.collect()}

    return run_tick


def get_update_reasons(report):
    return {
        name: row.updated_because for name, row in report.items() if row.updated_because
    }


def test_models_have_expected_refresh_policies(spark):
    policies = dict(
        upkeep.list_products(spark).select("product", "policy").dropna().collect()
    )
    assert policies == {
        "customer_lifetime_value": "clv",
        **dict.fromkeys(
            ["stg_customers_enriched", "stg_orders_enriched"], "two_minute"
        ),
        **dict.fromkeys(
            ["customer_orders", "customer_segments", "order_summary"], "mart"
        ),
        **dict.fromkeys(products.VIEWS, "view"),
    }


def test_first_tick_builds_all_products_and_matches_reference_sql(
    spark, odd_dir, output_dir
):
    report_df = policy_driven_refresh_job(
        spark, odd_dir, output_dir, datetime(2026, 1, 1, 6)
    )
    assert report_df.filter("updated_because IS NULL OR waiting").isEmpty()
    for name in products.DERIVED_TABLES:
        assert_matches_reference_sql(
            spark.table(products.PRODUCTS[name].full_name), name, odd_dir
        )


def test_tables_refresh_according_to_policy(spark, tick):
    first_report = tick(
        "06:00", raw_customers=[CUSTOMER], raw_orders=[ORDER], customer_demographics=[]
    )
    assert first_report["customer_segments"].updated_because == "policy"
    assert first_report["enriched_web_sessions"].waiting, "its source has not arrived"
    assert get_update_reasons(tick("06:01")) == {}

    # The customer update is inside the marts' 10-minute window but outside CLV's 5-minute window.
    later_report = tick("06:06", raw_orders=[ORDER])
    assert get_update_reasons(later_report) == {
        "raw_orders": "arrival",
        "stg_orders_enriched": "policy",
        "order_summary": "policy",
        "customer_orders": "policy",
        "customer_segments": "policy",
        "customer_scoring_report": "stale",
    }
    assert later_report["customer_lifetime_value"].waiting
    assert spark.table("stg_orders").count() == 2

    off_schedule_report = tick("06:07", raw_orders=[ORDER])
    assert (
        off_schedule_report["stg_orders_enriched"].waiting
        and off_schedule_report["order_summary"].waiting
    )

    assert get_update_reasons(tick("07:06")) == {}
    assert get_update_reasons(tick("07:06", max_wait=60)) == {
        "customer_lifetime_value": "stale",
        "stg_orders_enriched": "stale",
        "order_summary": "policy",
    }
    assert spark.table("analytics.customer_lifetime_value").first().order_count == 3


def test_view_is_recreated_on_code_change_but_not_on_new_data(monkeypatch, tick):
    assert (
        get_update_reasons(tick("06:00", product_catalog=[]))["stg_products"]
        == "policy"
    )
    assert get_update_reasons(tick("06:01", product_catalog=[])) == {
        "product_catalog": "arrival"
    }

    def drop_price(catalog):
        return catalog.drop("price")

    view = replace(products.PRODUCTS["stg_products"], transform=drop_price)
    monkeypatch.setitem(products.PRODUCTS, view.name, view)
    assert get_update_reasons(tick("06:02")) == {"stg_products": "policy"}


def test_published_source_is_reloaded_without_duplicating_rows(
    spark, tick, tmp_path, output_dir
):
    input_dir = write_input_files(
        tmp_path, web_events=[EVENT], product_catalog=[], customer_demographics=[]
    )
    loads.load_external_sources(spark, input_dir, output_dir)
    assert "web_events" not in get_update_reasons(tick("06:00"))

    assert tick("06:01", web_events=[EVENT])["web_events"].row_count == 2
    assert spark.table("stg_customer_web_activity").first().purchases == 2


def test_orders_arriving_after_upsert_are_ingested(spark, tick, tmp_path, output_dir):
    export_path = tmp_path / "raw_orders.csv"
    export_path.write_text("header\n1,1,,20,completed\n")
    merges.upsert_orders(
        spark, write_input_files(tmp_path, raw_orders=[ORDER]), output_dir
    )
    assert "raw_orders" not in get_update_reasons(tick("06:00"))

    assert (
        get_update_reasons(tick("06:01", raw_orders=[(2, *ORDER[1:])]))["raw_orders"]
        == "arrival"
    )
    export_path.write_text("header\n3,1,,300,completed\n")
    assert get_update_reasons(tick("06:02"))["raw_orders"] == "arrival"
    stored_df = spark.table("analytics.raw_orders").select("order_id", "amount")
    assert sorted(stored_df.collect()) == [(1, 20.0), (2, 10.0), (3, 300.0)]


def test_tick_skips_product_with_build_in_progress(spark, tick, tmp_path, output_dir):
    with Project(spark, str(tmp_path), output_dir).lease(
        "enriched_web_sessions"
    ).held():
        skipped = tick("06:00", web_events=[EVENT])["enriched_web_sessions"]
    assert skipped.waiting and skipped.updated_because is None
    assert "enriched_web_sessions" in get_update_reasons(tick("06:01"))
