"""Tests for report ordering and the quarantine tables that jobs write alongside their results."""

from tallyhouse.jobs import freshness, lineage, marts, quality
from tallyhouse.jobs.year_end import AUDIT_END, AUDIT_START
from tests.support import assert_matches_reference_sql, assert_rows, write_input_files


def test_daily_summary_is_sorted_by_date_descending(spark, odd_dir):
    *dates, null_date = [
        row.order_date for row in marts.order_summary(spark, odd_dir).collect()
    ]
    assert len(dates) > 5 and dates == sorted(dates, reverse=True) and null_date is None


def test_unsupported_schedules_and_malformed_selections_are_quarantined(
    spark, tmp_path, output_dir
):
    jobs = [
        (1, 1, "sound", "0 6 * * *", 'key:"a"'),
        (2, 1, "on weekdays", "0 6 * * 1-5", 'key:"a"'),
        (3, 1, "unclosed", "0 6 * * *", 'key:"a'),
    ]
    empty_tables = dict.fromkeys(
        ["dataset_catalog", "dataset_edges", "dataset_runs"], []
    )
    input_dir = write_input_files(tmp_path, job_schedules=jobs, **empty_tables)
    lineage.job_selection(spark, input_dir, output_dir)
    freshness.schedule_tick_audit(spark, input_dir, AUDIT_START, output_dir, AUDIT_END)
    assert_rows(
        spark.table("quarantine.unsupported_schedules").select("job_id"), [(2,)]
    )
    assert_rows(spark.table("quarantine.malformed_selections").select("job_id"), [(3,)])


def test_failed_casts_are_quarantined(spark, odd_dir, output_dir):
    assert not quality.failed_casts(spark, odd_dir, output_dir).isEmpty()
    assert_matches_reference_sql(
        spark.table("quarantine.failed_casts"), "failed_casts", odd_dir
    )
