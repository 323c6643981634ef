"""Tests that streaming output is independent of arrival order, batch size, crashes and restarts."""

import os
import re
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tallyhouse.cli import discover_jobs
from tallyhouse.functions.times import utc_today
from tallyhouse.jobs import streams
from tallyhouse.jobs.year_end import CLOSING_DAY
from tallyhouse.operators import joins
from tallyhouse.operators.narrowing import BatchTimeFilter
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming import orders, web
from tallyhouse.streaming.feed import StreamSource
from tests import odd_rows
from tests.support import (
    assert_matches_reference_sql,
    assert_rows,
    run_checks_concurrently,
    write_input_files,
    write_file_missing_column,
    get_physical_plan,
)

STREAMED_TABLES = {
    "stream_orders_enriched": ["raw_orders"],
    "stream_customers_enriched": ["raw_customers"],
    "stream_customer_orders": ["raw_orders", "raw_customers"],
    "stream_order_summary": ["raw_orders"],
    "stream_customer_lifetime_value": ["raw_orders"],
    "stream_web_activity": ["web_events"],
    "stream_distinct_web_events": ["web_events"],
    "stream_web_visits": ["web_events"],
    "stream_abandoned_carts": ["web_events"],
    "stream_dataset_freshness": ["dataset_updates"],
    "stream_refresh_triggers": ["dataset_updates"],
}
DATE_DEPENDENT_STREAMS = {
    "stream_orders_enriched",
    "stream_customers_enriched",
    "stream_customer_orders",
}


@pytest.fixture(scope="module")
def interrupted_streams(request, spark, tmp_path_factory):
    """Run each stream on three randomly ordered batches, failing it before and after a commit."""
    pending_failures = {}
    original_create_text = Folder.create_text

    def create_text_or_fail(folder, name, text):
        failure_point = (
            pending_failures.pop(folder.location, None)
            if name.startswith("live/")
            else None
        )
        if failure_point != "before the commit":
            original_create_text(folder, name, text)
        if failure_point:
            raise OSError(f"stopped {failure_point}")

    def check_recovery(job):
        input_dir = job_dirs[job] / "inputs"
        output_dir = str(job_dirs[job] / "warehouse")
        job_kwargs = {"as_of": CLOSING_DAY} if job in DATE_DEPENDENT_STREAMS else {}
        static_inputs = odd_rows.tables()
        streaming_inputs = {
            table: static_inputs.pop(table) for table in STREAMED_TABLES[job]
        }
        write_input_files(input_dir, **static_inputs)
        for rows in streaming_inputs.values():
            Random(job).shuffle(rows)
        for index, failure_point in enumerate(
            [None, "before the commit", "after the commit"]
        ):
            write_input_files(
                input_dir,
                **{table: rows[index::3] for table, rows in streaming_inputs.items()},
            )
            if failure_point:
                pending_failures[Folder(spark, output_dir).location] = failure_point
                with pytest.raises(StreamingQueryException, match=failure_point):
                    getattr(streams, job)(
                        spark, str(input_dir), output_dir, **job_kwargs
                    )
            table = getattr(streams, job)(
                spark, str(input_dir), output_dir, **job_kwargs
            )
            assert_matches_reference_sql(table, job, str(input_dir))

    job_dirs = {job: tmp_path_factory.mktemp(job) for job in STREAMED_TABLES}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_fail)
        return run_checks_concurrently(request, check_recovery)


def test_every_stream_is_covered():
    assert set(STREAMED_TABLES) == {
        job for job in discover_jobs() if job.startswith("stream_")
    }


def make_event(event_type, time, customer=1):
    return (1, customer, event_type, "/", f"2025-01-01 {time}")


def test_late_event_merges_two_visits_in_running_stream(spark, tmp_path, output_dir):
    source = StreamSource(
        Folder(spark, tmp_path), Warehouse(spark, output_dir), interval="0 seconds"
    )
    table = source.warehouse.table("live.web_visits")
    query = web.keep_visits(source, table)
    try:
        write_input_files(
            tmp_path,
            web_events=[
                make_event("search", "10:00:00"),
                make_event("purchase", "11:00:00"),
            ],
        )
        query.processAllAvailable()
        assert_rows(
            table.read().select("event_count", "converted"), [(1, False), (1, True)]
        )

        write_input_files(tmp_path, web_events=[make_event("page_view", "10:30:00")])
        query.processAllAvailable()
        assert_rows(
            spark.table(table.name).select("event_count", "converted"), [(3, True)]
        )
    finally:
        query.stop()


def test_late_arriving_purchase_retracts_abandoned_cart(spark, tmp_path, output_dir):
    cart_events = [
        make_event("add_to_cart", "10:59:00", customer) for customer in (1, 1, 2)
    ]
    input_dir = write_input_files(tmp_path, web_events=cart_events)
    assert streams.stream_abandoned_carts(spark, input_dir, output_dir).count() == 3

    in_window = make_event("purchase", "11:59:00", 1)
    after_window = make_event("purchase", "11:59:00.000001", 2)
    write_input_files(tmp_path, web_events=[in_window, after_window])
    abandoned_df = streams.stream_abandoned_carts(spark, input_dir, output_dir)
    assert_rows(abandoned_df.select("customer_id"), [(2,)])


def test_events_without_valid_timestamps_are_quarantined_unchanged(
    spark, tmp_path, output_dir
):
    invalid_events = [make_event("search", "25:00:00"), (2, None, None, None, None)]
    input_dir = write_input_files(
        tmp_path, web_events=[make_event("search", "10:00:00"), *invalid_events]
    )
    assert streams.stream_distinct_web_events(spark, input_dir, output_dir).count() == 1
    assert_rows(spark.table("quarantine.untimed_web_events"), invalid_events)


def test_large_batch_is_deduplicated_in_small_partitions(
    spark, tmp_path, output_dir, monkeypatch
):
    original_append = Table.append
    plans = []
    partition_sizes = []

    def spy_append(table, df, **metadata):
        if table.name == "live.distinct_web_events":
            plans.append(get_physical_plan(df))
            partition_sizes.extend(
                size for _, size in df.groupBy(spark_partition_id()).count().collect()
            )
        return original_append(table, df, **metadata)

    monkeypatch.setattr(Table, "append", spy_append)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    events = [
        (event_id, None, "search", "/", "2025-03-01 10:00:00")
        for event_id in range(3000)
    ]
    duplicates = [
        (*original[:-1], "2025-03-01T10:00:00.0") for original in events[:300]
    ]
    input_dir = write_input_files(tmp_path, web_events=events + duplicates)
    deduplicated_df = streams.stream_distinct_web_events(spark, input_dir, output_dir)
    assert_matches_reference_sql(
        deduplicated_df, "stream_distinct_web_events", input_dir
    )
    assert sum(partition_sizes) == len(events) and max(partition_sizes) <= 150
    # Plan nodes are numbered from the scan up, so Exchange first means scan tasks do not aggregate.
    assert (
        re.search(r"^\(\d+\) (Exchange|\w+Aggregate)", plans[0], re.MULTILINE)[1]
        == "Exchange"
    )


def test_all_files_are_processed_regardless_of_age_and_batch_size(
    spark, tmp_path, output_dir
):
    source = StreamSource(
        Folder(spark, tmp_path), Warehouse(spark, output_dir), False, files_per_batch=1
    )
    table = source.warehouse.table("live.orders_enriched")
    write_input_files(tmp_path, raw_orders=[(1, 1, None, 1.0, "pending")])
    orders.keep_enriched_orders(source, table).awaitTermination()

    for order_id in (2, 3):
        write_input_files(tmp_path, raw_orders=[(order_id, 1, None, 1.0, "pending")])
    for file in Path(tmp_path, "raw_orders.parquet").iterdir():
        os.utime(file, (0, 0))
    orders.keep_enriched_orders(source, table).awaitTermination()
    assert_rows(table.read().select("order_id"), [(1,), (2,), (3,)])
    assert table.log.latest().batch.number == 2


def test_order_age_is_computed_at_read_time(large_spark, tmp_path, output_dir):
    order_date = date(2025, 1, 1)
    input_dir = write_input_files(
        tmp_path, raw_orders=[(1, 1, order_date, 1.0, "pending")]
    )
    for as_of, age in ((date(2025, 1, 2), 1), (date(2025, 2, 1), 31)):
        enriched_df = streams.stream_orders_enriched(
            large_spark, input_dir, output_dir, as_of
        )
        assert enriched_df.first().days_since_order == age

    date_before_read = utc_today()
    age = large_spark.table("live.orders_enriched").first().days_since_order
    assert (
        (date_before_read - order_date).days <= age <= (utc_today() - order_date).days
    )


def test_partitioned_input_is_supported(spark, odd_dir, tmp_path):
    writer = read_input(spark, odd_dir, "raw_orders").write.partitionBy("customer_id")
    writer.parquet(str(tmp_path / "raw_orders.parquet"))
    enriched_df = streams.stream_orders_enriched(
        spark, str(tmp_path), as_of=CLOSING_DAY
    )
    assert_matches_reference_sql(enriched_df, "stream_orders_enriched", odd_dir)


def test_lifetime_value_stream_handles_empty_customer_table(
    large_spark, tmp_path, output_dir
):
    write_input_files(tmp_path, raw_customers=[], customer_demographics=[])
    for order_id in (1, 2, 3):
        input_dir = write_input_files(
            tmp_path, raw_orders=[(order_id, 1, None, 1.0, "pending")]
        )
        assert streams.stream_customer_lifetime_value(
            large_spark, input_dir, output_dir
        ).isEmpty()


def test_outlier_timestamp_does_not_widen_batch_time_filter(spark):
    month_expr = (
        "TIMESTAMP_NTZ '2000-01-01 00:00:00' + make_ym_interval(0, int(id)) AS at"
    )
    history_df = spark.range(300).selectExpr("id", month_expr)
    batch_df = history_df.filter("id = 0 OR id >= 260")
    assert_rows(
        history_df.filter(BatchTimeFilter(batch_df, "at").near("at")),
        batch_df.collect(),
    )


def make_order(order_id, customer=1, day=date(2025, 1, 1)):
    return (order_id, customer, day, 1.0, "pending")


@pytest.mark.parametrize("job", ["stream_distinct_web_events", "stream_order_summary"])
def test_rows_scanned_by_on_time_batch_do_not_grow_with_history(
    monkeypatch, spark, tmp_path, job
):
    def count_scanned_rows(years):
        days = [
            date(2025 - years_ago, 1, day)
            for years_ago in range(years)
            for day in range(1, 20)
        ]
        base_dir = tmp_path / str(years)
        scan_counts = []
        original_scan = Table._scan

        def spy_scan(table, version, parts):
            scan_counts.append(original_scan(table, version, parts).count())
            return original_scan(table, version, parts)

        for batch_days in (days, days[:1]):
            events = [(1, 1, "search", "/", f"{day} 10:00:00") for day in batch_days]
            write_input_files(
                base_dir,
                web_events=events,
                raw_orders=[make_order(1, day=day) for day in batch_days],
            )
            scan_counts.clear()
            with monkeypatch.context() as patch:
                patch.setattr(Table, "_scan", spy_scan)
                getattr(streams, job)(spark, str(base_dir), str(base_dir / "warehouse"))
        *batch_scan_counts, result_count = scan_counts
        assert result_count == len(days)
        return sum(batch_scan_counts)

    assert 0 < count_scanned_rows(1) == count_scanned_rows(10)


def test_distinct_customer_count_is_exact_when_clock_moves_backward(
    spark, tmp_path, output_dir
):
    streams.stream_order_summary(
        spark, write_input_files(tmp_path, raw_orders=[make_order(1)]), output_dir
    )
    offsets_dir = Path(output_dir, "_streams/live.order_summary/offsets")
    (offsets_dir / ".0.crc").unlink()
    future_dated_entry = re.sub(
        r'(?<="batchTimestampMs":)\d', "4", (offsets_dir / "0").read_text()
    )
    (offsets_dir / "0").write_text(future_dated_entry)
    input_dir = write_input_files(
        tmp_path, raw_orders=[make_order(2), make_order(3, customer=2)]
    )
    summary_df = streams.stream_order_summary(spark, input_dir, output_dir)
    assert_rows(summary_df.select("unique_customers", "total_orders"), [(2, 3)])


def test_table_rejects_stream_with_new_checkpoint(spark, tmp_path, output_dir):
    streams.stream_orders_enriched(
        spark, write_input_files(tmp_path, raw_orders=[make_order(1)]), output_dir
    )
    Path(output_dir, "_streams").rename(tmp_path / "old checkpoints")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streams.stream_orders_enriched(
            spark, write_input_files(tmp_path, raw_orders=[make_order(2)]), output_dir
        )


def test_running_stream_rejects_file_with_missing_column(spark, tmp_path, output_dir):
    source = StreamSource(
        Folder(spark, tmp_path), Warehouse(spark, output_dir), interval="0 seconds"
    )
    table = source.warehouse.table("live.web_visits")
    write_input_files(tmp_path, web_events=[make_event("search", "10:00:00")])
    query = web.keep_visits(source, table)
    try:
        query.processAllAvailable()
        file = write_file_missing_column(tmp_path, "web_events", "event_timestamp")
        with pytest.raises(
            StreamingQueryException, match=f"{file} lacks a declared column"
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert table.log.latest().number == 1
