"""Read corpus tables and materialize intermediate results in the shared scratch directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.operators.joins import shuffle_partitions
from tallyhouse.sources.scratch import materialize, scratch_folder

# Shuffle files are no longer needed once a step's output has been written.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with zstd compression and clean up its shuffle files."""
    with _temporary_write_conf(df.sparkSession):
        return materialize(df)


def store_bucketed(
    df: DataFrame, key: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``df`` bucketed by ``key``; return it with the observed ``metrics`` and ``row_count``.

    Later joins on ``key`` do not need to shuffle the bucketed side. Each task writes one file per
    bucket it has rows for, so each input partition should span only a few keys or buckets.
    """
    spark = df.sparkSession
    observation = Observation()
    metrics = {"row_count": count("*"), **metrics}
    observed = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    name = f"buckets_{uuid4().hex}"
    path = scratch_folder(spark, "buckets") + "/rows"
    with _temporary_write_conf(spark):
        writer = observed.write.bucketBy(
            min(shuffle_partitions(spark), max_buckets), key
        )
        writer.saveAsTable(name, "parquet", path=path)
    # Bucketed reads require a catalog table. The table is external, so dropping it keeps its files.
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed, observation.get


def select_text_columns(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid column name collisions."""
    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )


@contextmanager
def _temporary_write_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {setting: spark.conf.get(setting) for setting in _WRITE_CONF}
    try:
        for setting, value in _WRITE_CONF.items():
            spark.conf.set(setting, value)
        yield
    finally:
        for setting, value in original_conf.items():
            spark.conf.set(setting, value)
