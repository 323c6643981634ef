"""A positional inverted index with phrase and proximity search.

The index is partitioned by document: each segment has its own posting lists, so even the most
common term is distributed evenly. A phrase is routed only to segments that contain its rarest
term. There its posting lists are intersected, shortest first, each shifted by the term's offset.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct, zeroifnull

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from tallyhouse.llm.stores import store, select_text_columns
from tallyhouse.llm.words import ALPHANUMERIC, Words, map_text_slices, rebatch
from tallyhouse.operators.joins import adaptive_skew_join

SEGMENT_BYTES = 16 << 20

# Number of candidate positions a search holds in memory; larger sets are processed in batches.
_CANDIDATES_AT_ONCE = 1 << 19

_INDEX_SCHEMA = (
    "segment long, term string, count int, gaps binary, doc_id long, start int"
)


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into runs of a-z, digits and non-ASCII characters, after lowercasing A-Z."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC, lower=True)
        return to_list_array(words.strings(), words.bounds)

    return map_text_slices(text, tokenize, "array<string>")


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the index without a shuffle. Materialize the result once to search it repeatedly.

    Positions run across all documents in a ``segment``. A row with a ``term`` is a posting list:
    the ``count`` of its positions and their delta-encoded 32-bit ``gaps``. A row with a null term
    describes an input row: its ``doc_id``, term ``count`` and ``start`` position. One position is
    reserved before each text, so ``(segment, start)`` uniquely identifies an input row.
    """
    return select_text_columns(documents).mapInArrow(
        partial(_build_segments, size=segment_bytes), _INDEX_SCHEMA
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``(segment, start, doc_id, n_words)`` for each indexed document."""
    n_words = col("count").cast("long").alias("n_words")
    return index.filter(col("term").isNull()).select(
        "segment", "start", "doc_id", n_words
    )


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all matches where the ``terms`` of a row of ``phrases`` occur in order in a document.

    A match may contain up to ``slop`` extra words in total; 0 requires an exact phrase. The
    shortest match from each starting word is returned, with ``first`` and ``last`` as zero-based
    positions in the document ``(segment, start, doc_id)``. ``phrase`` holds all columns of the
    phrase's row. Phrases that are null, empty or contain a null match nothing.
    """
    queries = store(phrases.select("terms", struct("*").alias("phrase")))
    query_terms = (
        queries.select("terms").distinct().withColumn("term", explode("terms"))
    )
    postings = adaptive_skew_join(
        index, store(query_terms.select("term").distinct()), ["term"], "semi"
    )
    term_counts = postings.groupBy("term").agg(F.sum("count").alias("total"))
    rarest = F.min(struct(zeroifnull("total"), "term"))["term"].alias("term")
    routing_terms = (
        adaptive_skew_join(query_terms, term_counts, ["term"], "left")
        .groupBy("terms")
        .agg(rarest)
    )
    routed = adaptive_skew_join(
        queries.join(routing_terms, "terms"),
        postings.select("term", "segment"),
        ["term"],
    )

    segments = postings.unionByName(index.filter(col("term").isNull())).groupBy(
        "segment"
    )
    schema = index.select("segment", "start", "doc_id").schema.add("first", "long")
    return segments.cogroup(store(routed.drop("term")).groupBy("segment")).applyInArrow(
        lambda rows, segment_queries: _SegmentPostings(rows).search(
            segment_queries, slop
        ),
        schema.add("last", "long").add(queries.schema["phrase"]),
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << 24
    for segment_id, segment_batches in enumerate(
        rebatch(batches, size), first_segment_id
    ):
        tokenized = (
            Words(batch["text"], ALPHANUMERIC, lower=True) for batch in segment_batches
        )
        terms, counts = zip(
            *((words.strings(), words.counts) for words in tokenized), strict=True
        )
        encoded = pa.chunked_array(terms).dictionary_encode().combine_chunks()
        counts = np.concatenate(counts)
        starts = lengths_to_offsets(counts + 1)[:-1] + 1

        postings = encoded.indices.to_numpy().astype(np.int64) << 32 | concat_ranges(
            starts, counts
        )
        postings.sort()
        positions = postings.astype(np.int32)
        offsets = find_run_offsets(postings >> 32)
        gaps = np.diff(positions, prepend=np.int32(0))
        gaps[offsets[:-1]] = positions[offsets[:-1]]

        term_cols = {
            "term": encoded.dictionary,
            "count": np.diff(offsets).astype(np.int32),
            "gaps": to_binary_array(gaps, offsets),
        }
        doc_cols = {
            "count": counts.astype(np.int32),
            "doc_id": pa.concat_arrays([batch["doc_id"] for batch in segment_batches]),
            "start": starts.astype(np.int32),
        }
        table = pa.concat_tables(
            [pa.table(term_cols), pa.table(doc_cols)], promote_options="default"
        )
        yield from table.add_column(
            0, "segment", [np.full(len(table), segment_id)]
        ).to_batches()


class _SegmentPostings:
    """A segment's postings for the query terms, as one sorted array of ``term << 32 | position``."""

    def __init__(self, rows: pa.Table):
        term_rows = rows.filter(rows["term"].is_valid())
        self._documents = rows.filter(rows["term"].is_null()).sort_by("start")
        self._terms = term_rows["term"].combine_chunks()
        self._counts = term_rows["count"].to_numpy()
        self._bounds, term_ids = lengths_to_offsets(self._counts), parent_indices(
            self._counts
        ).astype(np.int64)
        prefix_sums = lengths_to_offsets(from_binary_array(term_rows["gaps"], np.int32))
        postings = (
            term_ids << 32 | prefix_sums[1:] - prefix_sums[self._bounds[:-1]][term_ids]
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def search(self, phrases: pa.Table, slop: int) -> pa.Table:
        """Return the matches of ``phrases`` in this segment, batching phrases of equal length."""
        terms = phrases["terms"].combine_chunks()
        lengths = terms.value_lengths().to_numpy()
        term_ids = pc.index_in(terms.flatten(), self._terms).fill_null(-1).to_numpy()
        results = [np.empty((3, 0), np.int64)]
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            term_matrix = term_ids[
                lengths_to_offsets(lengths)[rows, None] + np.arange(length)
            ]
            has_all_terms = (term_matrix >= 0).all(axis=1)
            rows = rows[has_all_terms]
            term_matrix = term_matrix[has_all_terms]
            candidate_offsets = lengths_to_offsets(
                self._counts[term_matrix].min(axis=1) * (slop + 1)
            )[:-1]
            for start, stop in pairwise(
                find_run_offsets(candidate_offsets // _CANDIDATES_AT_ONCE)
            ):
                phrase_idx, first, last = self._intersect(term_matrix[start:stop], slop)
                results.append(np.stack([rows[start + phrase_idx], first, last]))

        phrase_idx, first, last = np.hstack(results)
        starts = self._documents["start"].to_numpy()
        doc_idx = np.searchsorted(starts, first, side="right") - 1
        matches = self._documents.select(["segment", "start", "doc_id"]).take(doc_idx)
        matches = matches.append_column("first", [first - starts[doc_idx]])
        matches = matches.append_column("last", [last - starts[doc_idx]])
        matches = matches.append_column("phrase", phrases["phrase"].take(phrase_idx))
        return matches.filter(
            last - starts[doc_idx] < self._documents["count"].to_numpy()[doc_idx]
        )

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return the row index in ``terms`` and the first and last position of each match."""
        offsets = np.argsort(self._counts[terms], axis=1)
        rarest = terms[np.arange(len(terms)), offsets[:, 0]]
        phrase_idx = parent_indices(self._counts[rarest]).astype(np.int64)
        positions = (
            self._postings[concat_ranges(self._bounds[rarest], self._counts[rarest])]
            & 0xFFFFFFFF
        )
        starts = (positions - offsets[phrase_idx, 0])[:, None] - np.arange(slop + 1)
        phrase_idx, first = np.divmod(
            np.unique((phrase_idx[:, None] << 32 | starts)[starts > 0]), 1 << 32
        )

        for offset in offsets.T[1:]:
            expected = first + offset[phrase_idx]
            valid = (
                self._next(terms[phrase_idx, offset[phrase_idx]], expected) - expected
                <= slop
            )
            phrase_idx = phrase_idx[valid]
            first = first[valid]

        # Verify term order: terms can be within slop of their expected positions but out of order.
        last = first - 1
        for offset in range(terms.shape[1]):
            last = self._next(terms[phrase_idx, offset], last + 1)
            valid = last - first - offset <= (slop if offset else 0)
            phrase_idx = phrase_idx[valid]
            first = first[valid]
            last = last[valid]
        return phrase_idx, first, last

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after the given position.

        If there is none, the result is greater than any valid position.
        """
        base = terms.astype(np.int64) << 32
        return self._postings[np.searchsorted(self._postings, base + positions)] - base
