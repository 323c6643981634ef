"""Jobs for data product inspection and warehouse maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.operators.policies import with_policies
from tallyhouse.plans import records
from tallyhouse.plans.project import Project
from tallyhouse.sources.literals import literal_table
from tallyhouse.sources.warehouse import Warehouse


def list_products(spark: SparkSession) -> DataFrame:
    """List every data product with its kind, tags, code version and refresh policy."""
    catalog_df = with_policies(records.catalog(spark)).withColumnRenamed(
        "dataset_id", "product"
    )
    return catalog_df.drop("project_id", "dataset_key", "fqn", "materialization")


def sql(spark: SparkSession, input_dir: str, output_dir: str, query: str) -> DataFrame:
    """Register all built tables and views in the session, then run a SQL query."""
    Project(spark, input_dir, output_dir).attach()
    return spark.sql(query)


def build_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """List all table and view versions with timestamp, code version and row count, newest first."""
    return Warehouse(spark, output_dir).build_log().orderBy(desc("updated_at"))


def compact_tables(
    spark: SparkSession, output_dir: str, min_writes: int = 16
) -> DataFrame:
    """Compact and list the tables fragmented across at least ``min_writes`` merge or batch writes.

    Run this between a table's streaming runs. If they overlap, the later commit is rejected.
    """
    write_counts = {
        table: table.writes() for table in Warehouse(spark, output_dir).tables()
    }
    compacted = [
        (table.name, write_count, table.compact().row_count)
        for table, write_count in write_counts.items()
        if write_count >= min_writes
    ]
    return literal_table(
        spark, compacted, "table_name string, writes bigint, row_count bigint"
    )


def superseded_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """List data folders that no current version references, for cleanup by a retention policy."""
    folders = [(folder,) for folder in Warehouse(spark, output_dir).superseded()]
    return literal_table(spark, folders, "folder string")
