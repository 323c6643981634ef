"""Partition a corpus into blocks so that word-level annotations can be joined back to them.

Each row has a base address, ``place``, and its n-th word has the ``address`` ``place + n``. The
block id is derived from the address, so a single integer routes an annotation to its block. Text is
written once, without a shuffle; only annotations are shuffled.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    to_list_array,
    to_string_array,
    to_struct_array,
    lengths_to_offsets,
    spans_to_mask,
    find_run_offsets,
    segment_sums,
)
from tallyhouse.llm.stores import store_bucketed, select_text_columns
from tallyhouse.llm.words import BYTES_PER_ROW, Words

# A task needs about 25 times its block's text size in memory.
BLOCK_BYTES = 8 << 20

# An address packs the input partition, the block index, and a word offset wide enough for any text.
_BLOCKS_PER_PARTITION = 1 << 11
_ADDRESSES_PER_BLOCK = 1 << 31
_MAX_RANK = np.iinfo(np.int64).max
_SPAN_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, stop long>>"


class Block:
    """The rows of one block, sorted by base address (``place``)."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("place")
        self.number = self.rows["block"][0].as_py()
        self._places = self.rows["place"].to_numpy()

    @cached_property
    def words(self) -> Words:
        """The words of all documents in this block."""
        return Words(self.rows["text"])

    def ranks(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``doc_id`` at each given position in :attr:`words`. Null ids rank last."""
        return (
            self.rows["doc_id"]
            .fill_null(_MAX_RANK)
            .to_numpy()[self.words.owner[positions]]
        )

    def addresses(self, positions: np.ndarray) -> np.ndarray:
        """Convert positions in :attr:`words` to global addresses."""
        return (
            positions
            + (self._places - self.words.bounds[:-1])[self.words.owner[positions]]
        )

    def positions(self, addresses: np.ndarray) -> np.ndarray:
        """Convert global addresses within this block to positions in :attr:`words`."""
        row_indices = np.searchsorted(self._places, addresses, side="right") - 1
        return addresses - self._places[row_indices] + self.words.bounds[row_indices]


class BlockedCorpus:
    """A corpus materialized in blocks of about ``block_bytes``. Documents are never split."""

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        metadata = (
            struct("*").withField("text", lit(None).cast("string")).alias("others")
        )
        row_bytes = zeroifnull(octet_length("text")).cast("long") + BYTES_PER_ROW
        addressed = select_text_columns(documents, metadata).withColumn(
            "place", _places(row_bytes, block_bytes)
        )
        blocked = addressed.withColumn("block", address_to_block_id("place"))
        self._rows, metrics = store_bucketed(
            blocked, "block", size=zeroifnull(F.sum(row_bytes))
        )
        self.size = metrics["size"]

    def each(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        blocks = self._rows.drop("others").groupBy("block")
        return blocks.applyInArrow(lambda rows: func(Block(rows)), schema)

    def meet(
        self,
        annotations: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with their ``annotations`` and apply ``func`` to each pair.

        ``annotations`` must have a ``block`` or an ``address`` column.
        """
        return self._cogroup(self._rows.drop("others"), annotations, func, schema)

    def cut(self, spans: DataFrame) -> DataFrame:
        """Remove ``length`` words starting at each ``address``; spans may overlap.

        Each input row yields ``document`` (a struct of all its columns with the remaining text),
        ``n_words``, ``n_removed`` and the ``removed`` word index ranges. Words are removed along
        with their trailing whitespace. Everything else is preserved, including nulls.
        """
        schema = StructType(
            [self._rows.schema["others"], *StructType.fromDDL(_SPAN_REMOVAL_SCHEMA)]
        )
        document = col("others").withField("text", col("text")).alias("document")
        result = self._cogroup(self._rows, spans, _remove_block_spans, schema)
        return result.select(document, "n_words", "n_removed", "removed")

    def _cogroup(
        self,
        df: DataFrame,
        annotations: DataFrame,
        func: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        if "block" not in annotations.columns:
            annotations = annotations.withColumn(
                "block", address_to_block_id("address")
            )
        cogrouped = df.groupBy("block").cogroup(annotations.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: func(Block(left), right), schema
        )


def address_to_block_id(address_col: str) -> Column:
    """Return the id of the block that contains a word address."""
    return expr(f"{address_col} DIV {_ADDRESSES_PER_BLOCK}")


def _places(row_bytes: Column, block_bytes: int) -> Column:
    """Compute each row's base address from the running total of row sizes in its partition."""

    def assign_local_addresses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for sizes in batches:
            row_offsets = total + lengths_to_offsets(sizes.to_numpy())
            total, (block, offset) = row_offsets[-1], np.divmod(
                row_offsets[:-1], block_bytes
            )
            if block.max(initial=0) >= _BLOCKS_PER_PARTITION:
                raise ValueError(
                    "A partition has too many blocks; split it or raise block_bytes"
                )
            yield pa.array(block * _ADDRESSES_PER_BLOCK + offset)

    partition_base = (
        spark_partition_id().cast("long") * _BLOCKS_PER_PARTITION * _ADDRESSES_PER_BLOCK
    )
    return partition_base + arrow_udf(
        assign_local_addresses, "long"
    ).asNondeterministic()(row_bytes)


def _remove_block_spans(block: Block, spans: pa.Table) -> pa.Table:
    words = block.words
    span_starts = block.positions(spans["address"].to_numpy())
    is_removed = spans_to_mask(
        span_starts, span_starts + spans["length"].to_numpy(), len(words)
    )
    runs = find_run_offsets(is_removed, words.owner)
    starts = runs[:-1][is_removed[runs[:-1]]]
    stops = runs[1:][is_removed[runs[:-1]]]
    row_indices = words.owner[starts]

    text_ends = words.byte_bounds[1:] - 1
    byte_starts = words.starts[starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops], text_ends[row_indices]
    )
    lengths = np.diff(
        np.c_[byte_starts, byte_stops].ravel(), prepend=0, append=len(words.data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    keep_mask[text_ends] = False
    row_offsets = np.searchsorted(row_indices, np.arange(len(text_ends) + 1))
    remaining_bytes = (
        np.diff(words.byte_bounds)
        - 1
        - segment_sums(byte_stops - byte_starts, row_offsets)
    )
    texts = to_string_array(words.data[keep_mask], lengths_to_offsets(remaining_bytes))

    removed = to_struct_array(
        start=starts - words.bounds[row_indices], stop=stops - words.bounds[row_indices]
    )
    return pa.table(
        {
            "others": block.rows["others"],
            "text": pc.if_else(block.rows["text"].is_valid(), texts, None),
            "n_words": words.counts,
            "n_removed": segment_sums(stops - starts, row_offsets),
            "removed": to_list_array(removed, row_offsets),
        }
    )
