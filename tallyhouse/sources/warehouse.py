"""Versioned output tables on plain Parquet with atomic commits.

Spark's overwrite mode deletes the old data before the new data exists. Here each write goes to a
new directory and becomes visible only once it is committed to the build log, so a failed run leaves
the table intact and active readers keep their files. The catalog entry is then updated to the new
version. Nothing is deleted; ``Warehouse.superseded`` lists what a retention policy may remove.

A table with ``periods`` is partitioned by date, and an upsert rewrites the affected partitions
(copy-on-write). Other tables store each upsert as a delta directory that is merged on read, until
a separate job calls ``compact``.
"""

import logging
from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl, trunc, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.narrowing import RowFilter, whole
from tallyhouse.sources import catalog
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import scratch_folder, write_with_metrics
from tallyhouse.sources.versions import Version, VersionLog, table_folder

log = logging.getLogger(__name__)

# Partition spec: a date or timestamp column and a granularity ("day", "month" or "year").
Periods = tuple[str, str]

_PERIOD = "_period"

_LOG_COLUMNS = (
    "name string, number bigint, updated_at timestamp_ntz, code_version string, "
    "row_count bigint, figures map<string,bigint>, inputs map<string,string>"
)


class MissingTable(LookupError):
    """The table has never been written."""


class Warehouse:
    """A directory of tables named ``namespace.table``.

    Without a ``root`` it is a temporary warehouse in the shared scratch directory, which is deleted
    on application exit and never registered in a catalog that other applications can see.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or scratch_folder(spark, "trial"))
        self.is_trial = not root
        self.uses_catalog = bool(root) or catalog.is_private(spark)

    def table(
        self,
        name: str,
        clustered_by: Sequence[str] = (),
        periods: Periods | None = None,
    ) -> "Table":
        """Return a handle to a table, which need not exist yet.

        Its files are sorted by ``clustered_by`` to enable data skipping.
        """
        return Table(self, name, clustered_by, periods)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read back the new version."""
        table = self.table(name)
        return table.read(table.replace(df))

    def build_log(self) -> DataFrame:
        """Return one row per table or view version, with timestamp, code version and row count."""
        return self.spark.read.schema(_LOG_COLUMNS).json(self.folder.path("*/*/log"))

    def tables(self) -> list["Table"]:
        """List the tables that have a committed version."""
        table_dirs = [
            name.removesuffix("/data") for name in self.folder.matching("*/*/data")
        ]
        logs = [
            VersionLog(self.folder, table_dir.replace("/", "."))
            for table_dir in table_dirs
        ]
        versions = filter(None, (version_log.latest() for version_log in logs))
        return [self.table(latest.name, **latest.layout) for latest in versions]

    def superseded(self) -> list[str]:
        """List data directories no current version references, including in-progress writes."""
        parts = (part for table in self.tables() for part in table.log.latest().parts)
        in_use = {part.partition(f"/{_PERIOD}=")[0] for part in parts}
        data_dirs = self.folder.matching("*/*/data/*")
        return [
            self.folder.path(data_dir)
            for data_dir in data_dirs
            if data_dir not in in_use
        ]


class Table:
    """A versioned Parquet table with optimistic concurrency control.

    A write is based on version ``after``, by default the latest when it starts, and raises
    ``FileExistsError`` if another writer commits the next version first. ``metadata`` sets extra
    :class:`Version` fields. An append or upsert with an already committed ``batch`` is a no-op,
    which makes replays idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        clustered_by: Sequence[str],
        periods: Periods | None,
    ):
        self.name = name
        self.log = VersionLog(warehouse.folder, name)
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = warehouse.folder
        self._clustered_by = list(clustered_by)
        self._periods = periods and list(periods)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.log.latest() is not None

    def read(
        self, version: Version | None = None, narrow: RowFilter = whole
    ) -> DataFrame:
        """Read the given version of the table, by default the current one.

        ``narrow`` filters on the upsert key columns. It is applied before deltas are merged, so
        that looking up a few keys does not shuffle the whole table.
        """
        version = version or self._current()
        if not version.key:
            return narrow(self._scan(version, version.parts))
        base_df = self._scan(version, [version.base])
        deltas_df = self._scan(version, version.deltas)
        return self._spark.sql(
            _merge_on_read_sql(version), base=narrow(base_df), deltas=narrow(deltas_df)
        )

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to, identified by start date."""
        return {period for (period,) in df.select(self._period()).distinct().collect()}

    def read_periods(
        self, periods: Collection[str], version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions without listing or opening files in any others."""
        version = version or self._current()
        return self._scan(
            version, [part for part in version.parts if _period_of(part) in periods]
        )

    def replace(
        self, df: DataFrame, after: Version | None = None, **metadata
    ) -> Version:
        """Overwrite the entire table with ``df``."""
        after = after or self.log.latest()
        parts, row_count = self._write(df)
        return self._commit(
            after, df, parts=parts, **metadata | {"row_count": row_count}
        )

    def append(self, df: DataFrame, **metadata) -> Version:
        """Append ``df`` without rewriting existing data."""
        return self.upsert(df, [], **metadata)

    def upsert(
        self,
        df: DataFrame,
        key: list[str],
        cleared: DataFrame | None = None,
        after: Version | None = None,
        **metadata,
    ) -> Version:
        """Upsert ``df``, replacing all existing rows with the same key. Matching is null-safe.

        Existing rows for the keys in ``cleared`` are also deleted, whether or not ``df`` replaces
        them. For a partitioned table, the key must include the partition column, and ``cleared``,
        if given, must include every key in ``df``.
        """
        after = after or self.log.latest()
        if after is None:
            return self.replace(df, **metadata)
        if after.has_batch(metadata.get("batch")):
            return after
        _check_write_compatible(after, df, [] if self._periods else key)
        if key and self._periods:
            keys_df = (cleared or df).select(*key)
            periods = self.periods_of(keys_df)
            unchanged_df = null_safe_join(
                self.read_periods(periods, after), keys_df, key, "anti"
            )
            return self.overwrite_periods(
                df.unionByName(unchanged_df), periods, after, **metadata
            )
        parts, row_count = self._write(
            _build_upsert_delta(df, key, cleared, after.number + 1) if key else df
        )
        total_rows = (
            None if key or after.row_count is None else after.row_count + row_count
        )
        metadata |= {"key": key, "row_count": total_rows}
        return self._commit(after, df, parts=after.parts + parts, **metadata)

    def overwrite_periods(
        self,
        df: DataFrame,
        periods: Collection[str],
        after: Version | None = None,
        **metadata,
    ) -> Version:
        """Overwrite the given partitions with ``df``, leaving all other partitions untouched."""
        after = after or self.log.latest()
        retained_parts = [
            part
            for part in (after.parts if after else [])
            if _period_of(part) not in periods
        ]
        return self._commit(
            after, df, parts=retained_parts + self._write(df)[0], **metadata
        )

    def compact(self) -> Version:
        """Rewrite the table in a single write, preserving its build metadata."""
        latest = self._current()
        df = self.read(latest)
        if self._clustered_by:
            df = df.repartitionByRange(*self._clustered_by, xxhash64(*df.columns))
        else:
            df = df.hint("rebalance")
        preserved_fields = (
            "updated_at",
            "code_version",
            "inputs",
            "figures",
            "computed",
        )
        return self.replace(
            df, latest, **{field: getattr(latest, field) for field in preserved_fields}
        )

    def writes(self) -> int:
        """Return the number of writes whose files make up the current version."""
        return len(
            {part.partition(f"/{_PERIOD}=")[0] for part in self._current().parts}
        )

    def publish(self, version: Version | None = None) -> None:
        """Register the given or current version as a catalog view, creating a missing namespace."""
        if not self._warehouse.uses_catalog:
            return
        version = version or self._current()

        def build_source_sql(*parts: str) -> str:
            return f"parquet.`{self._folder.path('{' + ','.join(parts) + '}')}`"

        source_sql = (
            build_source_sql(*version.parts)
            if version.parts
            else _empty_table_sql(version)
        )
        if version.key:
            sources = {
                "base": build_source_sql(version.base),
                "deltas": build_source_sql(*version.deltas),
            }
            source_sql = f"({_merge_on_read_sql(version).format(**sources)})"
        computed_sql = "".join(
            f", {sql} AS {name}" for name, sql in version.computed.items()
        )
        catalog.register_view(
            self._folder, self.name, f"SELECT *{computed_sql} FROM {source_sql}"
        )

    def _current(self) -> Version:
        version = self.log.latest()
        if version is None:
            raise MissingTable(
                f"{self.name} has not been built in {self._folder.location}"
            )
        return version

    def _period(self) -> Column:
        column, unit = self._periods
        day = col(column).cast("date")
        return nvl(
            (day if unit == "day" else trunc(day, unit)).cast("string"), lit("none")
        )

    def _scan(self, version: Version, parts: Collection[str]) -> DataFrame:
        if not parts:
            return self._spark.sql(_empty_table_sql(version))
        schema = StructType.fromJson(version.schema)
        if version.key and version.base not in parts:
            schema.add("_cleared", "boolean").add("_version", "long")
        return self._spark.read.schema(schema).parquet(*map(self._folder.path, parts))

    def _write(self, df: DataFrame) -> tuple[list[str], int]:
        """Write to a new directory; return its path (or partition paths) and the row count."""
        data_dir = f"{table_folder(self.name)}/data/{uuid4().hex}"
        partition_cols = []
        if self._periods:
            df = df.withColumn(_PERIOD, self._period())
            partition_cols = [_PERIOD]
            df = df.hint("rebalance", _PERIOD)
        if self._clustered_by:
            df = df.sortWithinPartitions(*partition_cols, *self._clustered_by)
        row_count = write_with_metrics(df, self._folder.path(data_dir), partition_cols)[
            "row_count"
        ]
        return (
            self._folder.matching(f"{data_dir}/{_PERIOD}=*")
            if partition_cols
            else [data_dir]
        ), row_count

    def _commit(self, after: Version | None, df: DataFrame, **metadata) -> Version:
        metadata.setdefault("batch", after and after.batch)
        layout = {"clustered_by": self._clustered_by, "periods": self._periods}
        version = self.log.add(
            after, schema=df.schema.jsonValue(), layout=layout, **metadata
        )
        self.publish(version)
        metrics = {"row_count": version.row_count, **version.figures}
        log.info("Stored version %d of %s: %s", version.number, self.name, metrics)
        return version


def _period_of(part: str) -> str:
    return part.rpartition("=")[2]


def _empty_table_sql(version: Version) -> str:
    schema = StructType.fromJson(version.schema)
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return f"(SELECT {', '.join(nulls)} WHERE false)"


def _check_write_compatible(version: Version, df: DataFrame, key: list[str]) -> None:
    table_schema = StructType.fromJson(version.schema).simpleString()
    if df.schema.simpleString() != table_schema:
        raise ValueError(
            f"{version.name} holds {table_schema}, not {df.schema.simpleString()}"
        )
    if version.deltas and version.key != key:
        raise ValueError(
            f"{version.name} is being changed by key {version.key}, not {key}"
        )


def _build_upsert_delta(
    df: DataFrame, key: list[str], cleared: DataFrame | None, version_number: int
) -> DataFrame:
    """Return the upserted rows and tombstones for ``cleared``, tagged with the version number."""
    delta_df = df.withColumn("_cleared", lit(False))
    if cleared is not None:
        tombstones_df = cleared.select(*key, lit(True).alias("_cleared"))
        delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
    return delta_df.withColumn("_version", lit(version_number).cast("long"))


def _key_match_sql(key: list[str]) -> str:
    return " AND ".join(f"own.`{name}` <=> other.`{name}`" for name in key)


def _latest_deltas_sql(key: list[str]) -> str:
    """Build SQL that selects the rows of ``{deltas}`` from the latest version of each key."""
    key_sql = ", ".join(f"`{name}`" for name in key)
    return f"""
        SELECT own.* FROM {{deltas}} own
        SEMI JOIN (SELECT {key_sql}, max(_version) AS _version FROM {{deltas}} GROUP BY ALL) other
        ON {_key_match_sql([*key, "_version"])}"""


def _merge_on_read_sql(version: Version) -> str:
    """Build a query merging ``{deltas}`` into ``{base}``, as SQL so catalog views can reuse it."""
    changes_sql = (
        f"({_latest_deltas_sql(version.key)})"
        if len(version.deltas) > 1
        else "{deltas}"
    )
    return f"""
        SELECT own.* FROM {{base}} own ANTI JOIN {{deltas}} other ON {_key_match_sql(version.key)}
        UNION ALL
        SELECT * EXCEPT (_cleared, _version) FROM {changes_sql} WHERE NOT _cleared"""
