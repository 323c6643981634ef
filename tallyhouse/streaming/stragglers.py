"""Buffering for the few rows whose event time is far from the rest of their micro-batch.

Late rows can span weeks, so applying them forces a batch to scan weeks of the target table.
Buffering lets the late rows of many batches share a single scan. No rows are dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import MINUTES_PER_HOUR, minute_number
from tallyhouse.sources.versions import Batch
from tallyhouse.sources.warehouse import Table

LATENESS_THRESHOLD_MINUTES = MINUTES_PER_HOUR

# Applies rows to a table. Its last step must write that table with the given commit metadata.
LateRowHandler = Callable[..., object]


class LateRowBuffer:
    """Buffers a stream's late rows in ``buffer_table`` until ``handler`` applies them.

    Each row is tagged with its batch number, and each version of ``table`` records the last fully
    applied batch, so an interruption at any point neither loses nor duplicates rows.
    """

    def __init__(self, table: Table, buffer_table: Table, handler: LateRowHandler):
        self._table = table
        self._held = buffer_table
        self._apply = handler

    def apply_on_time(self, df: DataFrame, time_column: str, batch: Batch) -> None:
        """Apply the rows near the batch's median event time and buffer the rest."""
        minute = minute_number(col(time_column))
        # Use the exact median so that a replayed batch is split the same way.
        (median,) = df.agg(F.median(minute)).first()
        is_on_time = F.abs(minute - lit(median)) <= LATENESS_THRESHOLD_MINUTES
        write_buffer = self._held.append if self._waiting() else self._held.replace
        write_buffer(
            df.filter(~is_on_time).withColumn("held_in", lit(batch.number)), batch=batch
        )
        self._apply(df.filter(is_on_time), batch=batch, figures=self._progress())

    def apply_all(self, df: DataFrame, batch: Batch) -> None:
        """Apply the entire batch along with the rows buffered by earlier batches."""
        if pending_df := self._waiting():
            df = df.unionByName(
                pending_df.filter(col("held_in") < batch.number).drop("held_in")
            )
        self._apply(df, batch=batch, figures={"complete_through": batch.number})

    def catch_up(self) -> None:
        """Flush the buffered rows to the table. Call only while the stream is stopped."""
        if pending_df := self._waiting():
            last_batch_number = self._table.log.latest().batch.number
            df = pending_df.filter(col("held_in") <= last_batch_number).drop("held_in")
            self._apply(df, figures={"complete_through": last_batch_number})

    def _progress(self) -> dict[str, int]:
        return {
            "complete_through": self._table.log.latest().figures.get(
                "complete_through", -1
            )
        }

    def _waiting(self) -> DataFrame | None:
        version = self._held.log.latest()
        if version is None or version.batch.number <= (
            last_applied := self._progress()["complete_through"]
        ):
            return None
        return self._held.read(version).filter(col("held_in") > last_applied)
