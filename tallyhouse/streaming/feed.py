"""Streaming file ingestion with exactly-once micro-batch writes to warehouse tables."""

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, raise_error, struct, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import prevent_filter_pushdown
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.schemas import COLUMNS, has_missing_column, sentinel_schema
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.versions import Batch
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.stragglers import LateRowHandler, LateRowBuffer

BatchHandler = Callable[[DataFrame, Batch], object]

_EMPTY_SOURCE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class StreamSource:
    """A file source that streams tables from the input directory into a warehouse.

    With ``follow``, a stream polls for new files every ``interval`` until it is stopped.
    Otherwise it processes the available files and terminates. In follow mode, a stream may buffer
    late rows for at most ``batches_per_catch_up`` micro-batches.
    """

    inputs: Folder
    warehouse: Warehouse
    follow: bool = True
    interval: str = "2 minutes"
    files_per_batch: int = 1000
    batches_per_catch_up: int = 30
    _stragglers: list[LateRowBuffer] = field(default_factory=list, init=False)

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream that fails if a file is missing a declared column."""
        try:
            self.read_fixed(table)
        except AnalysisException as error:
            if error.getCondition() not in _EMPTY_SOURCE_ERRORS:
                raise
        reader = self.inputs.spark.readStream.schema(sentinel_schema(table))
        # By default, Spark ignores a file that is a week older than the newest one it has seen.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        # Use a glob so that the path can be a file or a directory, and need not exist yet.
        path = self.inputs.path(f"{{{table}.parquet}}")
        df = reader.load(path, "parquet", basePath=self.inputs.location)
        schema_error = raise_error(
            concat("_metadata.file_path", lit(" lacks a declared column"))
        )
        validated_row = when(has_missing_column(table), schema_error).otherwise(
            struct(*COLUMNS[table])
        )
        return df.select(prevent_filter_pushdown(validated_row).alias("row")).select(
            "row.*"
        )

    def read_fixed(self, table: str) -> DataFrame:
        """Read the current contents of an input table as a static DataFrame."""
        return read_input(self.inputs.spark, self.inputs.location, table)

    def append_to(
        self, table: Table, stream_df: DataFrame, **metadata
    ) -> StreamingQuery:
        """Append every row of a stateless stream to ``table``."""
        return self._start(
            table,
            stream_df,
            lambda df, batch: table.append(df, batch=batch, **metadata),
        )

    def upsert_into(
        self, table: Table, stream_df: DataFrame, key: list[str]
    ) -> StreamingQuery:
        """Upsert the groups updated by each micro-batch of a stream aggregated by ``key``."""
        return self._start(
            table, stream_df, lambda df, batch: table.upsert(df, key, batch=batch)
        )

    def apply_to(
        self, table: Table, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch)`` with the new or updated rows of each micro-batch.

        ``handler`` must finish by writing ``table`` with that ``batch``. The first batch is not
        cached, as it may contain the full history and has no existing data to be compared with.
        Later batches are cached for that comparison.
        """

        def process_with_cache(batch_df: DataFrame, batch: Batch) -> None:
            if table.exists():
                with cached(batch_df):
                    _compute(batch_df)
                    handler(batch_df, batch)
            else:
                handler(batch_df, batch)

        return self._start(table, stream_df, process_with_cache)

    def on_time_first(
        self, table: Table, time_col: str, handler: LateRowHandler
    ) -> BatchHandler:
        """Wrap ``handler(df, **metadata)`` as an :meth:`apply_to` handler that buffers late rows.

        Rows still buffered from a previous run are applied immediately.
        """
        buffer_table = self.warehouse.table(
            f"live_state.late_{table.name.partition('.')[2]}"
        )
        late_buffer = LateRowBuffer(table, buffer_table, handler)
        late_buffer.catch_up()
        self._stragglers.append(late_buffer)

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            if self.follow and batch.number % self.batches_per_catch_up:
                late_buffer.apply_on_time(batch_df, time_col, batch)
            else:
                late_buffer.apply_all(batch_df, batch)

        return process_batch

    def wait_for(self, query: StreamingQuery) -> None:
        """Wait for the query to terminate, then flush any buffered late rows."""
        query.awaitTermination()
        for late_buffer in self._stragglers:
            late_buffer.catch_up()

    def _start(
        self, table: Table, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        checkpoint = f"_streams/{table.name}"

        def process_exactly_once(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(
                self.warehouse.folder.read_text(f"{checkpoint}/metadata")
            )["id"]
            version = table.log.latest()
            batch = Batch(stream_id, batch_id)
            if version and version.has_batch(batch):
                # Replay of a batch that was committed to the table just before the query stopped.
                _compute(batch_df)
                table.publish(version)
            else:
                handler(batch_df, batch)

        trigger = (
            {"processingTime": self.interval} if self.follow else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self.warehouse.folder.path(checkpoint))
            .trigger(**trigger)
            .foreachBatch(process_exactly_once)
            .start()
        )


def _compute(batch_df: DataFrame) -> None:
    """Force evaluation of the entire micro-batch, which Spark needs to commit streaming state."""
    batch_df.write.format("noop").mode("append").save()
