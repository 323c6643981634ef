"""Readers for input tables, each stored as a ``<table>.parquet`` file or directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import (
    COLUMNS,
    check_schema,
    declared_schema,
    has_missing_column,
    sentinel_schema,
)

# Schema validation runs Spark jobs, and a build reads each input many times, so cache each path's
# signature as of its last successful validation.
_validation_cache: dict[str, tuple] = {}


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read the declared columns of an input table, after validating that every file has them."""
    folder = Folder(spark, input_dir)
    name = f"{table}.parquet"
    path = folder.path(name)
    df = spark.read.schema(declared_schema(table)).parquet(path)
    signature = folder.stamp(name), len(df._jdf.inputFiles())
    if _validation_cache.get(path) != signature:
        if signature[1] > 1:
            _validate_file_schemas(spark, path, table)
        check_schema(table, spark.read.parquet(path).schema, path)
        _validation_cache[path] = signature
    return df.selectExpr(*COLUMNS[table])


def read_inputs(spark: SparkSession, input_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_input(spark, input_dir, table) for table in tables]


def fingerprint(folder: Folder, name: str) -> str:
    """Return a metadata-only fingerprint that changes if a file is added, removed or rewritten."""
    path = folder.path(name)
    if not folder.is_folder(name):
        return f"{path}: {folder.stamp(name) or 'absent'}"
    files_df = folder.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime")
    file_count, digest = files_df.agg(count("*"), bit_xor(file_hash)).first()
    return f"{path}: {file_count} files with digest {digest}"


def _validate_file_schemas(spark: SparkSession, path: str, table: str) -> None:
    """Check files for missing columns on the executors. Valid files need only a footer read."""
    flagged_df = (
        spark.read.schema(sentinel_schema(table))
        .parquet(path)
        .filter(has_missing_column(table))
    )
    for (file_path,) in (
        flagged_df.select("_metadata.file_path").distinct().toLocalIterator()
    ):
        file_df = spark.read.option("basePath", path).parquet(unquote(file_path))
        check_schema(table, file_df.schema, file_path)
