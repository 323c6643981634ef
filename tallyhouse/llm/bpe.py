"""Byte-level byte pair encoding (BPE) that encodes each distinct word in the corpus only once.

Texts are split into pre-tokens with their positions, the distinct pre-tokens of the whole corpus
are encoded, their ids are joined back, and the documents are reassembled by position.
Decoding joins the ids to an id-to-bytes lookup table.
"""

import base64
import os
from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
)
from tallyhouse.llm.coded import BLOCK_BYTES, EncodedBlock, EncodedCorpus
from tallyhouse.llm.pre_tokens import SPLIT_PATTERN, make_splitter
from tallyhouse.llm.stores import store_bucketed
from tallyhouse.operators.joins import repartition_for_fanout

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str | Path | None = None) -> dict[bytes, int]:
    """Load token ids from a rank file, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{file} lacks a token for some byte")
    return ranks


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into ``(doc_id, token_ids, packed_ids)``, without special tokens.

    ``packed_ids`` holds the ids as little-endian uint32, the format that training jobs load. Null
    and empty texts produce no tokens, and long texts and words are not truncated. Document ids may
    be null or duplicated, as rows are encoded independently. Extra columns are ignored, and empty
    input produces no rows.

    ``round_trip`` adds a ``decoded`` column as :func:`decode` would, computed in the same task.
    """
    corpus = EncodedCorpus(documents, make_splitter(pattern), block_bytes=block_bytes)
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(dict(ranks))
    # Use the smallest dtype that fits all ids to shrink the shuffle back to the blocks.
    id_type = np.min_scalar_type(max(ranks.values()))

    def encode_words(words: pa.Array) -> pa.Array:
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        token_ranks = broadcast_ranks.value
        ids = pa.array(
            [merge_pairs(word, token_ranks) for word in word_bytes],
            pa.list_(pa.int32()),
        )
        return to_binary_array(
            ids.flatten().to_numpy().astype(id_type), ids.offsets.to_numpy()
        )

    distinct_words = repartition_for_fanout(
        corpus.words().select("word"), "word"
    ).distinct()
    ids = arrow_udf(encode_words, "binary")("word")
    vocabulary, _ = store_bucketed(distinct_words.withColumn("ids", ids), "word")
    token_bytes = (
        _broadcast_token_bytes(documents.sparkSession, ranks) if round_trip else None
    )
    return corpus.meet(
        corpus.look_up(vocabulary),
        partial(_reassemble_documents, id_type=id_type, token_bytes=token_bytes),
        "doc_id long, token_ids array<int>, packed_ids binary"
        + ", decoded binary" * round_trip,
    )


def decode(
    encoded: DataFrame, ranks: Mapping[bytes, int], keep: list[str]
) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, retaining the ``keep`` columns.

    The lookup table is only as large as the tokenizer vocabulary, so it is broadcast and joined to
    each batch without a shuffle. A null or empty list decodes to empty bytes, and a list containing
    a null or unknown id decodes to null.
    """
    token_bytes = _broadcast_token_bytes(encoded.sparkSession, ranks)

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return _decode_token_ids(token_ids, token_bytes.value)

    return encoded.select(
        *keep, arrow_udf(decode_batch, "binary")("token_ids").alias("decoded")
    )


def merge_pairs(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token by merging adjacent pairs, lowest rank first and leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Doubly linked list of parts: each start offset maps to its stop and the previous part's start.
    stops = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = [
        (ranks.get(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    ]
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = stops[start]
        if not (start < middle < stop and stops[middle] == stop):
            continue
        stops[start], stops[middle], prev_starts[stop] = stop, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : stop])) is not None:
            heappush(heap, (rank, prev_starts[start], stop))
        if stop < size and (rank := ranks.get(word[start : stops[stop]])) is not None:
            heappush(heap, (rank, start, stops[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]


def _reassemble_documents(
    block: EncodedBlock,
    entries: pa.Table,
    id_type: np.dtype,
    token_bytes: Broadcast | None,
) -> pa.Table:
    packed = entries.sort_by("slot")["ids"]
    lengths = pc.binary_length(packed).to_numpy() // id_type.itemsize
    ids_by_slot = to_list_array(
        from_binary_array(packed, id_type).astype(np.int32), lengths_to_offsets(lengths)
    )
    batches = []
    for run in block.runs():
        ids_per_word = ids_by_slot.take(run.slots)
        ids = ids_per_word.flatten().to_numpy()
        offsets = lengths_to_offsets(ids_per_word.value_lengths().to_numpy())[
            run.bounds
        ]
        columns = {
            "doc_id": run.doc_ids,
            "token_ids": to_list_array(ids, offsets),
            "packed_ids": to_binary_array(np.asarray(ids, "<i4"), offsets),
        }
        if token_bytes:
            columns["decoded"] = _decode_token_ids(
                columns["token_ids"], token_bytes.value
            )
        batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(batches)


def _broadcast_token_bytes(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Broadcast:
    table = pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )
    return spark.sparkContext.broadcast(table)


def _decode_token_ids(token_ids: pa.Array, token_bytes: pa.RecordBatch) -> pa.Array:
    """Look up token ids with a left hash join, then concatenate the bytes for each list."""
    matches = token_bytes["bytes"].take(
        pc.index_in(token_ids.flatten(), token_bytes["id"])
    )
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(to_list_array(matches, offsets), b"")
