"""Tokenize UTF-8 texts into word arrays without allocating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    parent_indices,
    find_run_offsets,
)

# An alphabet is a lookup table marking the byte values that can be part of a word.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# Texts are processed in slices that fit the CPU cache. Even an empty text has a per-row overhead.
SLICE_BYTES = 1 << 20
BYTES_PER_ROW = 64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """A flattened array of the words in a batch of texts. Null texts are treated as empty.

    Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` contains the words from ``bounds[t]``
    up to ``bounds[t + 1]``. Each text in ``data`` ends with a newline. ``lower`` affects only A-Z.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_SPACE, lower: bool = False
    ):
        terminated = pc.binary_join_element_wise(
            combine_chunks(texts).cast(pa.string()).fill_null(""), "", "\n"
        )
        self.byte_bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        raw = terminated.buffers()[2].to_pybytes()[: self.byte_bounds[-1]]
        self.data = np.frombuffer(raw.lower() if lower else raw, np.uint8)
        self._inside = np.frombuffer(raw.translate(alphabet), bool)
        word_boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.stops = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """A byte buffer of all words, each followed by one space, and the word offsets into it."""
        keep_mask = self._inside.copy()
        keep_mask[self.stops] = True
        data = self.data[keep_mask]
        offsets = lengths_to_offsets(self.stops - self.starts + 1)
        data[offsets[1:] - 1] = ord(" ")
        return data, offsets

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        return to_string_array(
            self.data[self._inside], lengths_to_offsets(self.stops - self.starts)
        )

    @cached_property
    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary encoding: the vocabulary and each word's index into it."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the ``lengths`` words from each start index, joined by single spaces."""
        data, offsets = self.spaced
        starts = offsets[start_indices]
        stops = np.maximum(offsets[start_indices + lengths] - 1, 0)
        return map(
            data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        end_text_indices = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_indices)] == end_text_indices)

    def rolling_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the ``length`` words at each position, stable across tasks."""
        vocabulary, codes = self.coded
        vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64
        )[codes]
        hashes = np.zeros(max(len(self) - length + 1, 0), np.uint64)
        for offset in range(length):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _ODD_MULTIPLIER
        return hashes


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return ``values`` as a single contiguous Arrow array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def slice_by_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each about ``SLICE_BYTES`` plus its last text."""
    byte_offsets = lengths_to_offsets(_estimate_row_bytes(texts))[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(byte_offsets // SLICE_BYTES).tolist())
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[pa.RecordBatch]]:
    """Split batches by ``text`` with :func:`slice_by_bytes`; yield lists of about ``size`` bytes."""
    group, group_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            group.append(batch[row_slice])
            group_bytes += _estimate_row_bytes(group[-1]["text"]).sum()
            if group_bytes >= size:
                yield group
                group, group_bytes = [], 0
    if group:
        yield group


def map_text_slices(
    text: Column | str, func: Callable[[pa.Array], pa.Array], schema: str
) -> Column:
    """Apply ``func`` to ``text`` in an Arrow UDF, one :func:`slice_by_bytes` slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return arrow_udf(apply_to_slices, schema)(text)


def _estimate_row_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + BYTES_PER_ROW
    )
