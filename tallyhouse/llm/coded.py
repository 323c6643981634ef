"""A dictionary-encoded corpus for operations that run once per distinct word.

Exploding a corpus to one row per token would shuffle many times its size and skew on common words
such as "the". Instead, each block has a dictionary of its distinct words and stores its tokens as
dictionary indices (``slot``). Only the dictionaries are shuffled and joined; the results are then
cogrouped with their blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, size

from tallyhouse.llm.arrays import to_list_array, lengths_to_offsets
from tallyhouse.llm.stores import store, store_bucketed, select_text_columns
from tallyhouse.llm.words import rebatch

# Larger blocks duplicate fewer dictionary entries. A task needs about 8 times this in memory.
BLOCK_BYTES = 32 << 20

# A tokenizer that returns a flat array of all words and the word count of each text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# Each row holds a batch of documents and the words that it adds to its block's dictionary.
_ENCODED_BLOCK_SCHEMA = """block long, doc_ids array<long>, marks array<boolean>, lengths array<long>,
    slots binary, slot_stop int, words array<string>"""


class Run(NamedTuple):
    """A batch of documents in a block. Text ``t`` is ``slots[bounds[t]:bounds[t + 1]]``."""

    doc_ids: pa.Array
    marks: np.ndarray
    bounds: np.ndarray
    slots: np.ndarray


class EncodedBlock:
    """A block of documents that share a dictionary, with slots in ``[0, slot_count)``."""

    def __init__(self, rows: pa.Table):
        self._rows = rows
        self.number = rows["block"][0].as_py()
        self.slot_count = int(rows["slot_stop"].to_numpy().max())

    def words(self) -> pa.Array:
        """Return the words in slot order. Requires ``with_words`` in :meth:`EncodedCorpus.meet`."""
        return self._rows.sort_by("slot_stop")["words"].combine_chunks().flatten()

    def runs(self) -> Iterator[Run]:
        """Decompress and yield the documents in batches."""
        columns = self._rows.select(["doc_ids", "marks", "lengths", "slots"]).columns
        for doc_ids, flags, lengths, slots in zip(*columns, strict=True):
            planes = np.frombuffer(
                zstandard.decompress(slots.as_py()), np.uint8
            ).reshape(4, -1)
            yield Run(
                doc_ids.values,
                flags.values.to_numpy(zero_copy_only=False),
                lengths_to_offsets(lengths.values.to_numpy()),
                planes.T.ravel().view(np.int32),
            )


class EncodedCorpus:
    """A corpus tokenized, encoded and materialized once, with a boolean ``flag`` per document."""

    def __init__(
        self,
        documents: DataFrame,
        split: Splitter,
        flag: Column | bool = False,
        block_bytes: int = BLOCK_BYTES,
    ):
        texts = select_text_columns(
            documents, coalesce(lit(flag), lit(False)).alias("mark")
        )
        encoded = texts.mapInArrow(
            partial(_dictionary_encode_blocks, split=split, block_bytes=block_bytes),
            _ENCODED_BLOCK_SCHEMA,
        )
        self._rows, _ = store_bucketed(encoded, "block")
        self._entries: dict[DataFrame, DataFrame] = {}

    def words(self) -> DataFrame:
        """Return ``(block, slot, word)`` for each distinct word in each block."""
        first_slot = (col("slot_stop") - size("words")).alias("first")
        words_df = self._rows.select("block", first_slot, "words")
        exploded = words_df.select(
            "block", "first", posexplode("words").alias("offset", "word")
        )
        return exploded.select(
            "block", (col("first") + col("offset")).alias("slot"), "word"
        )

    def look_up(self, vocabulary: DataFrame) -> DataFrame:
        """Join ``vocabulary`` to the dictionaries, replacing ``word`` with ``block`` and ``slot``.

        The result is materialized and cached. The join has no hot keys, since even the most common
        word has at most one row per block.
        """
        if vocabulary not in self._entries:
            self._entries[vocabulary] = store(
                self.words().join(vocabulary, "word").drop("word")
            )
        return self._entries[vocabulary]

    def each(self, func: Callable[[EncodedBlock], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the combined rows."""
        return self._rows.groupBy("block").applyInArrow(
            lambda rows: func(EncodedBlock(rows)), schema
        )

    def meet(
        self,
        entries: DataFrame,
        func: Callable[[EncodedBlock, pa.Table], pa.Table],
        schema: str,
        with_words: bool = False,
    ) -> DataFrame:
        """Cogroup each block with its ``entries`` from :meth:`look_up` and apply ``func``."""
        blocks = self._rows if with_words else self._rows.drop("words")
        cogrouped = blocks.groupBy("block").cogroup(entries.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: func(EncodedBlock(left), right), schema
        )


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch], split: Splitter, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 24
    for block_id, block_batches in enumerate(
        rebatch(batches, block_bytes), first_block_id
    ):
        words, lengths = zip(
            *(split(batch["text"]) for batch in block_batches), strict=True
        )
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        offsets = lengths_to_offsets([len(chunk) for chunk in words])
        slot_count = 0
        for i, batch in enumerate(block_batches):
            slots = encoded.indices[offsets[i] : offsets[i + 1]].to_numpy()
            new_words = encoded.dictionary[
                slot_count : max(slots.max(initial=-1) + 1, slot_count)
            ]
            slot_count += len(new_words)
            # Split into byte planes: the high bytes are mostly zero and compress well when grouped.
            planes = slots.view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "doc_ids": to_list_array(batch["doc_id"], [0, len(batch)]),
                    "marks": to_list_array(batch["mark"], [0, len(batch)]),
                    "lengths": to_list_array(
                        lengths[i].astype(np.int64), [0, len(batch)]
                    ),
                    "slots": [zstandard.compress(planes, 1)],
                    "slot_stop": pa.array([slot_count], pa.int32()),
                    "words": to_list_array(new_words, [0, len(new_words)]),
                }
            )
