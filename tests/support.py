"""Helpers for writing input tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import discover_jobs
from tallyhouse.jobs import year_end
from tallyhouse.jobs.sql import get_job_sql
from tallyhouse.sources.schemas import COLUMNS
from tallyhouse.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    "decimal(10,2)": pyarrow.decimal128(10, 2),
    "array<string>": pyarrow.list_(pyarrow.string()),
}

# Lower the AQE thresholds so that skew join handling triggers on small test inputs.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf{scale}"


def sample_rows(table: str, scale: str = "0.001") -> list[tuple]:
    """Read the rows of a sample table in their stored order."""
    arrow_table = pyarrow.parquet.read_table(f"{sample_dir(scale)}/{table}.parquet")
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def write_input_files(folder: Path, **tables: Sequence[tuple]) -> str:
    """Append a Parquet file to each named input table in ``folder``, and return the folder."""
    for table, rows in tables.items():
        schema = pyarrow.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in COLUMNS[table].items()}
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        _write_file_atomically(
            table_dir,
            pyarrow.Table.from_pylist(records, schema),
            f"part-{uuid4().hex}.parquet",
        )
    return str(folder)


def write_file_missing_column(folder: Path, table: str, column: str) -> str:
    """Write one all-null row without ``column`` to a file that sorts last; return its name."""
    null_columns = {
        name: pyarrow.nulls(1, _ARROW_TYPES[dtype])
        for name, dtype in COLUMNS[table].items()
    }
    arrow_table = pyarrow.table(null_columns).drop_columns(column)
    return _write_file_atomically(
        folder / f"{table}.parquet", arrow_table, "part-narrow.parquet"
    )


def run_job(spark: SparkSession, job: str, input_dir: str) -> DataFrame:
    """Run a job by name, as of the year-end close if it depends on the current time."""
    return getattr(year_end, job, discover_jobs()[job])(spark, input_dir)


def query_inputs(input_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in COLUMNS:
            path = Path(input_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match, including duplicates and ignoring order.

    Doubles are compared to 12 significant digits.
    """
    actual_counts = _count_row_occurrences(actual.collect())
    expected_counts = _count_row_occurrences(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert actual_counts == expected_counts, (
        f"{len(extra)} surplus, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_reference_sql(actual: DataFrame, job: str, input_dir: str) -> None:
    """Assert that the columns and rows match the output of the job's reference SQL."""
    columns, rows = query_inputs(input_dir, get_job_sql(job))
    assert actual.columns == columns, f"{actual.columns} are not {columns}"
    assert_rows(actual, rows)


def create_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a session in the same application with isolated temp views and the given settings."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``check`` with the ``job`` parameter of each selected test that uses the fixture.

    Jobs on small inputs spend most of their time waiting, so running them concurrently is
    much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    jobs = {test.callspec.params["job"] for test in tests}
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(check, job) for job in sorted(jobs)}


def get_current_versions(spark: SparkSession, output_dir: str) -> dict[str, int]:
    """Return the current version of each dataset in the warehouse build log, keyed by full name."""
    return dict(
        Warehouse(spark, output_dir).build_log().groupBy("name").max("number").collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _write_file_atomically(
    table_dir: Path, arrow_table: pyarrow.Table, filename: str
) -> str:
    """Write to a temporary file and rename it, so a running stream never reads a partial file."""
    pyarrow.parquet.write_table(arrow_table, table_dir / f"_{filename}")
    return (table_dir / f"_{filename}").rename(table_dir / filename).name


def _count_row_occurrences(rows: Iterable[Sequence]) -> Counter:
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
