"""Tests for the command-line interface."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse.cli import discover_jobs, build_parser, main
from tallyhouse.jobs.scheduled import SCHEDULES
from tests.support import assert_matches_reference_sql


def test_options_are_parsed_to_job_parameter_types():
    stream_args = build_parser().parse_args(
        [
            "stream_orders_enriched",
            "--input-dir",
            "in",
            "--as-of",
            "2026-01-01",
            "--follow",
        ]
    )
    assert (stream_args.as_of, stream_args.follow, stream_args.output_dir) == (
        date(2026, 1, 1),
        True,
        None,
    )
    due_args = build_parser().parse_args(
        ["views_due", "--input-dir=in", "--now=2025-01-01T07:00+01:00"]
    )
    assert due_args.now == datetime(2025, 1, 1, 6)


def test_parameter_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["future_spend_model", "--input-dir", "in"])
    assert "required: --cutoff" in capsys.readouterr().err


def test_every_job_is_listed_and_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    help_text = build_parser().format_help()
    for job in discover_jobs():
        assert f"`{job}`" in readme and job in help_text
    assert SCHEDULES.keys() <= discover_jobs().keys()


def test_build_save_and_query(spark, capsys, odd_dir, output_dir, tmp_path):
    dir_args = ["--input-dir", odd_dir, "--output-dir", output_dir]
    save_path = str(tmp_path / "saved")
    main(["order_summary", *dir_args, "--save", save_path, "--show", "0"])
    assert_matches_reference_sql(
        spark.read.parquet(save_path), "order_summary", odd_dir
    )

    main(
        [
            "sql",
            *dir_args,
            "--query",
            "SELECT max(order_date) FROM analytics.order_summary",
        ]
    )
    assert "2052-02-29" in capsys.readouterr().out
    main(["build_log", "--output-dir", output_dir])
    assert "analytics.stg_orders_enriched" in capsys.readouterr().out
