"""Jobs that ingest source data into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.deliveries import audit_deliveries
from tallyhouse.operators.joins import union_all
from tallyhouse.plans import products
from tallyhouse.plans.project import Project
from tallyhouse.sources import csv_export
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.literals import literal_table
from tallyhouse.sources.schemas import DELIVERY_TABLES


def load_customers_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer table with the CSV export, and quarantine malformed lines."""
    return Project(spark, input_dir, output_dir).rebuild("raw_customers")


def load_orders_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the order table with the CSV export, and quarantine malformed lines."""
    return Project(spark, input_dir, output_dir).rebuild("raw_orders")


def load_external_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish products, web events and demographics unchanged, and return their row counts."""
    versions = Project(spark, input_dir, output_dir).build(
        products.select(resource_type="source")
    )
    row_counts = sorted((name, version.row_count) for name, version in versions.items())
    return literal_table(spark, row_counts, "table_name string, row_count bigint")


def rejected_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the CSV exports before loading; return each rejected line with its reason."""
    input_folder = Folder(spark, input_dir)
    return union_all(
        csv_export.rejected_lines(
            csv_export.read_export(input_folder, target), target
        ).select(lit(target).alias("target"), "*")
        for target in products.select(resource_type="csv_file")
    )


def delivery_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each delivery with its arrival notices, and count redelivered and early rows."""
    deliveries_by_source = {
        source: read_input(spark, input_dir, table_name)
        for source, table_name in DELIVERY_TABLES.items()
    }
    return audit_deliveries(
        read_input(spark, input_dir, "source_arrivals"), deliveries_by_source
    )
