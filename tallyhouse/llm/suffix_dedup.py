"""Deduplicate long passages across documents using a sparse suffix array.

Each window of ``min_words`` words selects a minimizer: the start of the ``head_words``-word n-gram
with the smallest hash. Identical windows select the same relative position, so the suffixes at
these positions, about one in twenty, are enough to find every duplicate. They are sorted twice:
first by prefix hash, to filter out unshared prefixes, and then by text. Adjacent suffixes determine
how far a match extends to the right, and their left contexts how far it extends to the left.

Both sorts use range partitioning with the address as the last key, which avoids skew even if one
passage makes up a third of the corpus. Tasks process the array one batch at a time. A final
aggregation resolves runs of equal prefixes that cross a batch boundary.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode

from tallyhouse.llm.arrays import merge_spans, find_run_offsets
from tallyhouse.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, address_to_block_id
from tallyhouse.llm.stores import store
from tallyhouse.llm.words import Words
from tallyhouse.sources.scratch import discard

MIN_WORDS = 50
PREFIX_WORDS = 12

# A suffix represents the windows that start between ``nearest`` and ``farthest`` words before it.
_SUFFIX_SCHEMA = "rank long, address long, nearest int, farthest int"
_MATCH_SCHEMA = "address long, length long, rank long, unsettled string"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    head_words: int = PREFIX_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words also found in a document with a smaller id.

    Words are split on whitespace and compared exactly. The earliest document keeps the passage.
    See :meth:`BlockedCorpus.cut` for the output. The last two parameters only affect performance.

    Null, empty and short texts are left unchanged, and long texts are searched in full. Rows with
    the same id are not deduplicated against each other, and null ids sort last. Every input row,
    even a duplicate, produces one output row with all its columns. Empty input produces no rows.
    """
    if not 0 < head_words <= min_words:
        raise ValueError("head_words must lie between 1 and min_words")
    length_kwargs = {"min_words": min_words, "head_words": head_words}
    corpus = BlockedCorpus(documents, block_bytes)
    prefixes = store(
        corpus.each(
            partial(_extract_minimizer_suffixes, **length_kwargs),
            f"head long, {_SUFFIX_SCHEMA}",
        )
    )
    candidates = _range_partition_and_sort(prefixes, "head").mapInArrow(
        _filter_shared_prefixes, _SUFFIX_SCHEMA
    )
    suffixes = corpus.meet(
        candidates,
        partial(_attach_window_text, min_words=min_words),
        f"{_SUFFIX_SCHEMA}, before string, suffix string",
    )
    matches = store(
        _range_partition_and_sort(suffixes, "suffix").mapInArrow(
            partial(_find_repeated_spans, **length_kwargs), _MATCH_SCHEMA
        )
    )
    discard(prefixes)

    # Each batch leaves a window unresolved in only one document, so it adds one row to that group.
    # Any number of rows can have the same or a null id, so collect addresses per block.
    cross_batch_spans = (
        matches.filter("unsettled IS NOT NULL")
        .groupBy("unsettled", "rank", "length", address_to_block_id("address"))
        .agg(collect_list("address").alias("addresses"))
        .withColumn("earliest", F.min("rank").over(Window.partitionBy("unsettled")))
        .filter("rank > earliest")
        .select(explode("addresses").alias("address"), "length")
    )
    within_batch_spans = matches.filter("unsettled IS NULL").select("address", "length")
    return corpus.cut(within_batch_spans.union(cross_batch_spans))


def find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the smallest hash in each sliding window, taking the leftmost on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima.astype(np.uint32).astype(np.int64)


def _range_partition_and_sort(suffixes: DataFrame, key: str) -> DataFrame:
    return suffixes.repartitionByRange(key, "address").sortWithinPartitions(
        key, "address"
    )


def _extract_minimizer_suffixes(
    block: Block, min_words: int, head_words: int
) -> pa.Table:
    hashes = block.words.rolling_hashes(head_words)
    windows = block.words.windows(min_words)
    minimizers = find_minimizers(hashes, min_words - head_words + 1)[windows]
    run_offsets = find_run_offsets(minimizers)
    starts = minimizers[run_offsets[:-1]]
    return pa.table(
        {
            "head": hashes[starts].view(np.int64),
            "rank": block.ranks(starts),
            "address": block.addresses(starts),
            "nearest": (starts - windows[run_offsets[1:] - 1]).astype(np.int32),
            "farthest": (starts - windows[run_offsets[:-1]]).astype(np.int32),
        }
    )


def _filter_shared_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep runs of equal prefixes that span multiple documents or may cross a batch boundary."""
    for batch in filter(len, batches):
        run_offsets = find_run_offsets(batch["head"].to_numpy())
        ranks = batch["rank"].to_numpy()
        keep_run = np.minimum.reduceat(ranks, run_offsets[:-1]) < np.maximum.reduceat(
            ranks, run_offsets[:-1]
        )
        keep_run[[0, -1]] = True
        yield batch.drop_columns("head").filter(
            np.repeat(keep_run, np.diff(run_offsets))
        )


def _attach_window_text(block: Block, suffixes: pa.Table, min_words: int) -> pa.Table:
    """Add each suffix's left context and text. A trailing space makes equal words sort together."""
    starts = block.positions(suffixes["address"].to_numpy())
    nearest = suffixes["nearest"].to_numpy()
    farthest = suffixes["farthest"].to_numpy()
    left_contexts = block.words.phrases(starts - farthest, farthest)
    suffix_texts = (
        phrase + b" " for phrase in block.words.phrases(starts, min_words - nearest)
    )
    with_context = suffixes.drop_columns("block").append_column(
        "before", pa.array(left_contexts, pa.string())
    )
    return with_context.append_column("suffix", pa.array(suffix_texts, pa.string()))


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], min_words: int, head_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's duplicate spans, then the unresolved windows at its boundaries."""
    for batch in filter(len, batches):
        ranks = batch["rank"].to_numpy()
        addresses = batch["address"].to_numpy()
        left_words = Words(batch["before"])
        suffix_words = Words(batch["suffix"])
        lookbacks = np.arange(min_words - head_words + 1)
        nearest, farthest = (
            batch[name].to_numpy()[:, None] for name in ("nearest", "farthest")
        )
        window_mask = (nearest <= lookbacks) & (lookbacks <= farthest)

        right_lcp = _common_prefix_lengths(
            _build_padded_code_matrix(suffix_words, min_words)
        )
        run_ids = np.cumsum(right_lcp < head_words)
        left_codes = _build_padded_code_matrix(
            left_words, len(lookbacks), backwards=True
        )
        is_duplicate = _extend_matches(
            right_lcp, np.c_[run_ids, left_codes], window_mask, ranks, min_words
        )

        row, lookback = np.nonzero(is_duplicate)
        starts, stops = merge_spans(
            addresses[row] - lookback, addresses[row] - lookback + min_words
        )
        null_columns = [
            pa.nulls(len(starts), pa.int64()),
            pa.nulls(len(starts), pa.string()),
        ]
        names = ["address", "length", "rank", "unsettled"]
        yield pa.record_batch([starts, stops - starts, *null_columns], names)

        row, lookback = np.nonzero(
            window_mask & ~is_duplicate & np.isin(run_ids, run_ids[[0, -1]])[:, None]
        )
        left_texts = left_words.phrases(left_words.bounds[row + 1] - lookback, lookback)
        right_texts = suffix_words.phrases(
            suffix_words.bounds[row], min_words - lookback
        )
        windows = [
            b" ".join(parts).lstrip(b" ")
            for parts in zip(left_texts, right_texts, strict=True)
        ]
        span_columns = [
            addresses[row] - lookback,
            np.full(len(row), min_words),
            ranks[row],
        ]
        yield pa.record_batch([*span_columns, pa.array(windows, pa.string())], names)


def _extend_matches(
    right_lcp: np.ndarray,
    left_keys: np.ndarray,
    window_mask: np.ndarray,
    ranks: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Return a ``[suffix, lookback]`` mask of the windows that also occur in an earlier document.

    Each window starts ``lookback`` words before its suffix. Two suffixes match over that window if
    they share ``lookback`` words on the left and the rest on the right. In sorted order, entries
    with a common prefix of a given length are contiguous. Each row of ``left_keys`` holds the id of
    the suffix's prefix run, followed by the preceding words in reverse order.
    """
    left_order = np.lexsort(left_keys.T[::-1])
    rank_order = np.argsort(ranks)
    left_lcp = _common_prefix_lengths(left_keys[left_order]) - 1
    left_inverse = np.argsort(left_order)
    is_duplicate = np.zeros_like(window_mask)
    for lookback in range(window_mask.shape[1]):
        right_groups = np.cumsum(right_lcp < min_words - lookback)
        left_groups = np.cumsum(left_lcp < lookback)[left_inverse]
        rows = rank_order[window_mask[rank_order, lookback]]
        window_keys = right_groups[rows] * (len(ranks) + 1) + left_groups[rows]
        _, first_indices, group_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_duplicate[rows, lookback] = (
            ranks[rows] > ranks[rows[first_indices]][group_ids]
        )
    return is_duplicate


def _build_padded_code_matrix(
    words: Words, width: int, backwards: bool = False
) -> np.ndarray:
    """Return one row of word codes per text, optionally reversed, padded with -1."""
    row, position = words.owner, np.arange(len(words))
    column = (
        words.bounds[row + 1] - 1 - position
        if backwards
        else position - words.bounds[row]
    )
    codes = np.full((len(words.counts), width), -1, np.int32)
    codes[row, column] = words.coded[1]
    return codes


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    return np.append(
        0, np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    )
