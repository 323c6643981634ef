"""Deduplicate word windows across documents, using a count-min sketch to select candidates.

The sketch is sharded by hash, so it scales with the corpus and never has to fit on one machine.
Each block sends a sparse partial sketch to the shards. Each shard merges the partial sketches and
flags, per block, the windows with an estimated count above one. A count-min sketch never
underestimates, so the exact grouping that follows misses no duplicates.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    find_run_offsets,
)
from tallyhouse.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from tallyhouse.llm.stores import store

WINDOW_WORDS = 13

# With this width and a depth of three, about 1% of unique windows are false positives.
COUNTERS_PER_WINDOW = 4.0

_CONFIRMED_REPEATS_PER_ROW = 256

# One odd multiplier for the hash function of each row of the sketch.
_ROW_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    counters_per_window: float = COUNTERS_PER_WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Windows are taken from the original input and compared by the 128-bit digests of their words.
    See :meth:`BlockedCorpus.cut` for the output. The last two parameters only affect performance.

    Null, empty and short texts have no windows and are left unchanged. Rows with the same id are
    not deduplicated against each other, and null ids sort last. Every input row, even a duplicate,
    produces one output row with all its columns. Empty input produces no rows.
    """
    corpus = BlockedCorpus(documents, block_bytes)
    candidates = store(
        estimate_repeats(corpus, window_words, counters_per_window, block_bytes)
    )
    groups = corpus.meet(
        candidates,
        partial(_group_candidate_windows, length=window_words),
        "high long, low long, rank long, addresses array<long>",
    )
    # Each block contributes only one document per window, which limits skew from frequent windows.
    min_rank = F.min("rank").over(Window.partitionBy("high", "low"))
    duplicates = groups.withColumn("earliest", min_rank).filter(
        "rank IS NULL OR rank > earliest"
    )
    starts = duplicates.select(explode("addresses").alias("address"))
    return corpus.cut(starts.withColumn("length", lit(window_words)))


def estimate_repeats(
    corpus: BlockedCorpus,
    window_words: int,
    counters_per_window: float,
    shard_bytes: int,
) -> DataFrame:
    """Flag candidate duplicate windows, returning ``(block, shard, flags)`` rows.

    ``flags`` has one byte per distinct window hash, in ascending hash order, set to 1 for a
    possible duplicate. The sketch uses one shard per ``shard_bytes`` of text.
    """
    sketches = corpus.each(
        partial(
            _sketch_block,
            length=window_words,
            shards=max(ceil(corpus.size / shard_bytes), 1),
        ),
        "block long, shard long, keys binary, counts binary",
    )
    return sketches.groupBy("shard").applyInArrow(
        lambda shard_sketches: _merge_and_query_sketch(
            shard_sketches, counters_per_window
        ),
        "block long, shard long, flags binary",
    )


def count_min_estimates(keys: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Build a count-min sketch from 32-bit ``keys`` and ``counts``; return each key's estimate."""
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    counts = counts.astype(np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        buckets = (keys * multiplier).astype(np.int64) * width >> 32
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _sketch_block(block: Block, length: int, shards: int) -> pa.Table:
    """Build a block's sparse partial sketch, with counts capped at two.

    The upper 32 bits of a hash select the shard and the lower 32 bits select the counters.
    """
    hashes = block.words.rolling_hashes(length)[block.words.windows(length)]
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    shard_ids = ((unique_hashes >> 32) * shards >> 32).astype(np.int64)
    offsets = find_run_offsets(shard_ids)
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block.number),
            "shard": shard_ids[offsets[:-1]],
            "keys": to_binary_array(unique_hashes.astype(np.uint32), offsets),
            "counts": to_binary_array(np.minimum(counts, 2).astype(np.uint8), offsets),
        }
    )


def _merge_and_query_sketch(sketches: pa.Table, counters_per_window: float) -> pa.Table:
    keys = from_binary_array(sketches["keys"], np.uint32)
    counts = from_binary_array(sketches["counts"], np.uint8)
    is_candidate = (
        count_min_estimates(keys, counts, ceil(len(keys) * counters_per_window)) > 1
    )
    flags = to_binary_array(
        is_candidate,
        lengths_to_offsets(pc.binary_length(sketches["counts"]).to_numpy()),
    )
    return sketches.select(["block", "shard"]).append_column("flags", flags)


def _group_candidate_windows(block: Block, answers: pa.Table, length: int) -> pa.Table:
    """Return each candidate window's digest and addresses in its earliest document in the block.

    Occurrences in later documents are confirmed duplicates. They are emitted with a null rank and
    separate keys, so a frequent window does not send all its occurrences to one task.
    """
    starts = block.words.windows(length)
    hashes = block.words.rolling_hashes(length)[starts]
    hash_order = np.argsort(hashes)
    flags = from_binary_array(answers.sort_by("shard")["flags"], bool)
    starts = np.sort(
        starts[hash_order][
            np.repeat(flags, np.diff(find_run_offsets(hashes[hash_order])))
        ]
    )

    digests = map(xxhash.xxh3_128_digest, block.words.phrases(starts, length))
    high, low = np.fromiter(digests, "V16").view(np.int64).reshape(-1, 2).T
    ranks = block.ranks(starts)
    order = np.lexsort((ranks, low, high))
    high = high[order]
    low = low[order]
    ranks = ranks[order]
    addresses = block.addresses(starts[order])
    offsets = find_run_offsets(high, low)
    group_starts = offsets[:-1]
    is_duplicate = ranks > np.repeat(ranks[group_starts], np.diff(offsets))
    confirmed = np.sort(addresses[is_duplicate])
    chunk_offsets = np.append(
        np.arange(0, len(confirmed), _CONFIRMED_REPEATS_PER_ROW), len(confirmed)
    )
    candidate_rows = {
        "high": high[group_starts],
        "low": low[group_starts],
        "rank": ranks[group_starts],
        "addresses": to_list_array(
            addresses[~is_duplicate], lengths_to_offsets(~is_duplicate)[offsets]
        ),
    }
    confirmed_rows = {
        "high": confirmed[chunk_offsets[:-1]],
        "addresses": to_list_array(confirmed, chunk_offsets),
    }
    return pa.concat_tables(
        map(pa.table, (candidate_rows, confirmed_rows)), promote_options="default"
    )
