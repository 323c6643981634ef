"""Create a Spark session tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied unless already set by the cluster or the caller.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Builds and loops run many queries, whose shuffle files would otherwise accumulate.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Use RocksDB because per-customer streaming state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_SETTINGS = {
    # Loops and builds exceed the default codegen cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column costs several calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the given additional ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map=_STARTUP_SETTINGS | dict(settings or {})
    )
    spark = builder.getOrCreate()
    for setting in DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(setting, DEFAULTS[setting])
    return spark
