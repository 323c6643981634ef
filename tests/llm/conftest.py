import pytest

from tests.support import create_session


@pytest.fixture(scope="session")
def session(spark):
    """Return a session with small Arrow batches and automatic broadcast joins disabled."""
    return create_session(
        spark,
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        },
    )
