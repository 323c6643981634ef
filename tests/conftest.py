import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.sources.schemas import COLUMNS
from tests import odd_rows
from tests.support import SKEW_JOIN_SETTINGS, write_input_files, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tallyhouse tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "50",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a non-UTC session that plans small inputs as if they had billions of rows."""
    return create_session(
        spark,
        {
            **SKEW_JOIN_SETTINGS,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2KB",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return an input directory containing the edge-case rows."""
    return write_input_files(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return an input directory in which every table is empty."""
    return write_input_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(COLUMNS, [])
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")
