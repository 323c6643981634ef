"""Register already written data in the Spark catalog, without touching any files."""

from threading import Lock

from pyspark.sql import SparkSession

from tallyhouse.sources.files import Folder

_lock = Lock()


def is_private(spark: SparkSession) -> bool:
    """Return whether the session's catalog is in-memory, and so invisible to other applications."""
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


def register_view(warehouse: Folder, name: str, query: str) -> None:
    """Register a query as the view ``namespace.table``, creating the namespace if it is missing.

    The entry is a view from its first version and is altered in place, so it always resolves.
    """
    spark = warehouse.spark
    namespace = name.partition(".")[0]
    with _lock:
        if not spark.catalog.databaseExists(namespace):
            location = warehouse.path(namespace)
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location!r}"
            )
        if not spark.catalog.tableExists(name):
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        elif spark.catalog.getTable(name).tableType == "VIEW":
            spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            raise ValueError(f"{name} is someone else's table, and is left as it is")
