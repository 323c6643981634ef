"""Materialization and caching of intermediate results that tolerate executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyhouse.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each materialized DataFrame to the Folder that owns its temporary directory.
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch subdirectory that is deleted on application exit."""
    return Folder(spark, shared_folder(spark)).create_temporary(f"tallyhouse-{purpose}")


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **figures: Column
) -> dict[str, Any]:
    """Write to a new directory; return ``row_count`` and the given metrics from the same pass."""
    observation = Observation()
    figures = {"row_count": count("*"), **figures}
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in figures.items())
    )
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get


def materialize_measured(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the metrics from :func:`write_with_metrics`."""
    folder, path = _create_scratch_path(rows.sparkSession)
    metrics = write_with_metrics(rows, path, **figures)
    return _read_materialized(rows, folder, path), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared scratch files kept until application exit.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, so
    estimation errors do not compound across loop iterations.
    """
    folder, path = _create_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return _read_materialized(rows, folder, path)


def discard(rows: DataFrame) -> None:
    """Delete the files of a :func:`materialize` result early. No-op for other DataFrames."""
    if folder := _materialized_folders.pop(rows, None):
        folder.remove_temporaries()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_scratch_path(spark: SparkSession) -> tuple[Folder, str]:
    folder = Folder(spark, shared_folder(spark))
    return folder, folder.create_temporary("tallyhouse-step") + "/rows"


def _read_materialized(rows: DataFrame, folder: Folder, path: str) -> DataFrame:
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = folder
    return materialized_df
