"""Tests for reading CSV exports. All names and malformed lines are synthetic."""

from datetime import date
from random import Random

from tallyhouse.jobs import loads
from tallyhouse.sources import csv_export
from tallyhouse.sources.files import Folder
from tallyhouse.sources.warehouse import Warehouse
from tests.odd_rows import csv_line, export_lines
from tests.support import assert_rows, write_input_files, query_inputs, create_session


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    rng = Random(3)

    def random_text():
        return "".join(rng.choices('a ,"\\é😀\t\u2028', k=rng.randrange(6))) or None

    rows = [
        (
            rng.randint(-(2**63), 2**63 - 1),
            random_text(),
            random_text(),
            random_text(),
            None,
        )
        for _ in range(400)
    ]
    rows += [(None, '",' * 50_000, "x" * 100_000, None, date(2024, 2, 29))] * 2
    input_dir = write_input_files(
        tmp_path, csv_lines=export_lines(raw_customers=list(map(csv_line, rows)))
    )
    assert_rows(loads.load_customers_csv(spark, input_dir), rows)


def test_rejected_lines_are_quarantined_with_location_and_reason(
    spark, tmp_path, output_dir
):
    reason_by_line = {
        "1,2,2025-01-01,-5.125,Completed ": None,
        "": None,
        '1,2,2025-01-01,5,"open': "broken quoting",
        '1,2,2025-01-01,5,mid"dle': "broken quoting",
        "1,2,2025-01-01,5": "wrong number of fields",
        " 1,2,2025-01-01,5,": "unreadable order_id",
        "1,9223372036854775808,2025-01-01,5,": "unreadable customer_id",
        "1,2,2025-02-30,5,": "unreadable order_date",
        "1,2,2025-01-01,1e3,": "unreadable amount",
    }
    input_dir = write_input_files(
        tmp_path, csv_lines=export_lines(raw_orders=list(reason_by_line))
    )
    expected_rejected = [
        ("raw_orders.csv", line_no, line, reason)
        for line_no, (line, reason) in enumerate(reason_by_line.items(), start=2)
        if reason
    ]

    loaded_df = loads.load_orders_csv(spark, input_dir, output_dir)

    assert_rows(loaded_df, [(1, 2, date(2025, 1, 1), -5.125, "Completed ")])
    assert_rows(spark.table("quarantine.raw_orders_lines"), expected_rejected)
    version = Warehouse(spark, output_dir).table("analytics.raw_orders").log.latest()
    assert (version.row_count, version.figures) == (1, {"rejected": 7})


def test_accepted_and_rejected_counts_reconcile_with_input(spark, odd_dir):
    query = "SELECT count(*) FROM csv_lines WHERE line_no > 1 AND line <> ''"
    _, [(record_count,)] = query_inputs(odd_dir, query)
    jobs = (loads.load_customers_csv, loads.load_orders_csv, loads.rejected_csv_lines)
    assert sum(job(spark, odd_dir).count() for job in jobs) == record_count


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    export_dir = tmp_path / "raw_orders.csv"
    export_dir.mkdir()
    for part in (0, 1):
        lines = ["header", *(f"{line_no},{part},,," for line_no in range(2, 301))]
        (export_dir / f"part-{part}.csv").write_bytes("\r\n".join(lines).encode())
    small_split_session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": "500"}
    )

    export_df = csv_export.read_export(
        Folder(small_split_session, tmp_path), "raw_orders"
    )

    expected = [
        (300 * part + n, n, n, part, None) for part in (0, 1) for n in range(2, 301)
    ]
    assert_rows(
        export_df.select("line_id", "line_no", "order_id", "customer_id", "status"),
        expected,
    )
