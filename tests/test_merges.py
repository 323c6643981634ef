"""Tests for upserting order exports and refreshing marts incrementally."""

from datetime import date

import pytest

from tallyhouse.jobs import loads, marts, merges
from tallyhouse.plans.project import Project
from tallyhouse.sources.warehouse import Table
from tests.support import assert_rows, write_input_files, get_current_versions

DAY_1, DAY_2, DAY_3, DAY_4 = (date(2025, 1, day) for day in (1, 2, 3, 4))


@pytest.fixture
def shop(spark, tmp_path, output_dir):
    """Write inputs with three customers and five order rows, and return the job arguments."""
    write_input_files(
        tmp_path,
        raw_customers=[
            (customer_id, None, None, None, None) for customer_id in (1, 2, 3)
        ],
        customer_demographics=[],
        raw_orders=[
            (10, 1, DAY_1, 100.0, "pending"),
            (10, 1, DAY_1, 100.0, "pending"),
            (20, 2, DAY_2, 200.0, "pending"),
            (30, 2, DAY_3, 300.0, "pending"),
            (None, 2, None, 1.0, None),
        ],
    )
    return spark, str(tmp_path), output_dir


@pytest.fixture
def export(tmp_path):
    return lambda *lines: (tmp_path / "raw_orders.csv").write_text(
        "\n".join(["header", *lines])
    )


def test_upsert_reports_counts_and_is_idempotent(spark, shop, export, output_dir):
    export("10,1,,1,first", "10,1,,2,last", "40,3,,4,", ",3,,5,keyless", "unreadable")
    merged_df = merges.upsert_orders(*shop).select("order_id", "amount")
    assert_rows(
        merged_df, [(10, 2.0), (20, 200.0), (30, 300.0), (40, 4.0), (None, 1.0)]
    )
    version = Project(*shop).version("raw_orders")
    assert version.figures == {"inserted": 1, "replaced": 2, "kept": 3, "set_aside": 2}
    assert Project(*shop).row_count("raw_orders") == 5

    assert_rows(
        merges.upsert_orders(*shop).select("order_id", "amount"), merged_df.collect()
    )
    assert (
        get_current_versions(spark, output_dir)["analytics.raw_orders"]
        == version.number
    )


def test_order_date_change_refreshes_both_dates_and_drops_empty_date(shop, export):
    export("10,1,2025-01-02,100,pending", "30,2,2025-01-03,300,pending")
    columns = ("order_date", "total_orders", "refreshed")
    summary_df = merges.order_summary_incremental(*shop)
    assert_rows(
        summary_df.select(*columns),
        [(DAY_2, 2, True), (DAY_3, 1, False), (None, 0, False)],
    )

    rerun_df = merges.order_summary_incremental(*shop)
    assert_rows(rerun_df.drop("refreshed"), summary_df.drop("refreshed").collect())
    assert rerun_df.filter("refreshed").isEmpty()


def test_incremental_mart_applies_missed_upserts(shop, export):
    export()
    merges.clv_incremental(*shop)
    export("10,3,2025-01-01,100,pending")
    merges.upsert_orders(*shop)
    export("50,3,2025-01-04,7.5,completed")

    mart_df = merges.clv_incremental(*shop)

    metrics_df = mart_df.select(
        "customer_id", "order_count", "last_order_date", "refreshed"
    )
    assert_rows(metrics_df, [(2, 2, DAY_3, False), (3, 2, DAY_4, True)])
    assert_rows(
        mart_df.drop("refreshed"), marts.customer_lifetime_value(*shop).collect()
    )


def test_customer_changes_trigger_full_rebuild(shop, export, tmp_path):
    export()
    merges.clv_incremental(*shop)
    write_input_files(tmp_path, raw_customers=[(1, None, None, None, None)])
    mart_df = merges.clv_incremental(*shop)
    assert_rows(mart_df.select("customer_id", "order_count"), [(1, 4), (2, 2)])


def test_incremental_summary_reuses_partitions_from_full_build(shop, export):
    export()
    merges.upsert_orders(*shop)
    marts.order_summary(*shop)
    (null_partition,) = (
        part
        for part in Project(*shop).version("order_summary").parts
        if "=none" in part
    )
    export("60,1,2025-01-04,5,shipped")

    summary_df = merges.order_summary_incremental(*shop)

    assert_rows(summary_df.filter("refreshed").select("order_date"), [(DAY_4,)])
    assert null_partition in Project(*shop).version("order_summary").parts


def test_reloading_orders_triggers_full_rebuild(shop, export):
    export()
    merges.order_summary_incremental(*shop)
    export("70,1,2025-01-04,5,shipped")
    loads.load_orders_csv(*shop)
    assert_rows(
        merges.order_summary_incremental(*shop).select("order_date"), [(DAY_4,)]
    )


@pytest.mark.parametrize(
    ("job", "name", "amount"),
    [
        (merges.upsert_orders, "analytics.raw_orders", "amount"),
        (merges.order_summary_incremental, "analytics.order_summary", "daily_revenue"),
        (merges.clv_incremental, "analytics.customer_lifetime_value", "total_spent"),
    ],
)
def test_rerun_publishes_version_committed_by_interrupted_run(
    monkeypatch, spark, shop, export, job, name, amount
):
    export()
    job(*shop)
    export("10,1,2025-01-01,99,pending")
    original_publish = Table.publish

    def failing_publish(table, version=None):
        if table.name == name:
            raise OSError("stopped")
        original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "publish", failing_publish)
        job(*shop)
    assert spark.table(name).filter(f"{amount} = 99").count() == 0
    job(*shop)
    assert spark.table(name).filter(f"{amount} = 99").count() == 1
