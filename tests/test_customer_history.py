"""Tests for the SCD Type 2 customer history across multiple daily loads."""

from datetime import date

import pytest

from tallyhouse.jobs.history import HISTORY_TABLE, customer_history_job
from tests.support import assert_rows, write_input_files


def test_scd2_versions_open_close_and_reopen(spark, tmp_path, output_dir):
    initial_rows = [
        (customer_id, "Old", None, None, None) for customer_id in (1, 1, 2, 3, None)
    ]
    input_dir = write_input_files(tmp_path, raw_customers=initial_rows)

    def load_snapshot(day, *lines):
        (tmp_path / "raw_customers.csv").write_text("\n".join(["header", *lines]))
        customer_history_job(spark, input_dir, output_dir, date(2025, 1, day))
        validity_exprs = ["day(valid_from)", "day(valid_to)"]
        return spark.table(HISTORY_TABLE).selectExpr(
            "customer_id", "first_name", *validity_exprs, "end_reason"
        )

    load_snapshot(2, "9,Withdrawn,,,")
    history_df = load_snapshot(
        2, "1,Old,,,", "2,New,,,", "2,New,,,", "3,unreadable", ",Keyless,,,"
    )
    first_versions = [
        (1, "Old", 1, None, None),
        (2, "Old", 1, 2, "changed"),
        (3, "Old", 1, 2, "removed"),
    ]
    assert_rows(history_df, [*first_versions, (2, "New", 2, None, None)])
    assert_rows(
        spark.table("quarantine.raw_customers_lines").select("line"), [["3,unreadable"]]
    )

    later_versions = [(2, "New", 2, 5, "changed"), (2, "Old", 5, None, None)]
    assert_rows(
        load_snapshot(5, "1,Old,,,", "2,Old,,,"), [*first_versions, *later_versions]
    )
    null_key_df = spark.table("quarantine.keyless_customers").selectExpr(
        "first_name", "day(load_date)"
    )
    assert_rows(null_key_df, [("Old", 1), ("Keyless", 2)])
    with pytest.raises(ValueError, match="already holds the load of 2025-01-05"):
        load_snapshot(4)
