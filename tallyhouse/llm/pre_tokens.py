"""Pre-tokenization: split texts into the segments within which BPE merges are applied."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallyhouse.llm.arrays import to_string_array, lengths_to_offsets, from_binary_array
from tallyhouse.llm.coded import Splitter

# Matches contractions, then letters, digits or symbols with an optional leading space, then
# whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contraction suffixes in SPLIT_PATTERN, without the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Arrow treats the control characters in this range as whitespace, but the pattern does not.
_FIRST_SEPARATOR, _LAST_SEPARATOR = 0x1C, 0x1F


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Return a function that splits texts into matches of ``pattern``. Null texts have no matches.

    The default pattern uses a vectorized implementation with Arrow's letter and digit classes.
    Other patterns are matched one text at a time, using the ``regex`` package's classes.
    """
    return (
        _split_by_character_class
        if pattern == SPLIT_PATTERN
        else partial(_split_by_regex, pattern=pattern)
    )


def _split_by_regex(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    find_matches = regex.compile(pattern).finditer
    matches = [
        [match[0] for match in find_matches(text or "")] for text in texts.to_pylist()
    ]
    pre_tokens = pa.array(matches, pa.list_(pa.string()))
    return pre_tokens.flatten(), pre_tokens.value_lengths().to_numpy()


def _split_by_character_class(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at character class changes and before the last whitespace character preceding one.

    A plain space or the apostrophe of a contraction stays attached to the characters after it.
    """
    encoded = texts.cast(pa.binary()).fill_null(b"")
    data = from_binary_array(encoded, np.uint8)
    offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    text_bounds = np.searchsorted(
        offsets, lengths_to_offsets(pc.binary_length(encoded).to_numpy())
    )
    first_bytes = data[offsets[:-1]]
    is_letter, is_digit, is_space = _classify_characters(
        to_string_array(data, offsets), first_bytes
    )

    is_text_start = np.zeros(len(offsets), bool)
    is_text_start[text_bounds] = True
    is_token_start = is_text_start.copy()
    class_changes = np.diff(is_letter) | np.diff(is_digit) | np.diff(is_space)
    is_token_start[1:-1] |= class_changes & (first_bytes[:-1] != ord(" "))
    is_token_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]

    apostrophes = np.flatnonzero(is_token_start[:-1] & (first_bytes == ord("'")))
    masked_bytes = np.pad(first_bytes * ~is_text_start[:-1], (0, 2))
    lookahead = masked_bytes[apostrophes[:, None] + [1, 2]]
    for suffix in _CONTRACTIONS:
        matches = apostrophes[(lookahead[:, : len(suffix)] == list(suffix)).all(axis=1)]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    token_bounds = np.flatnonzero(is_token_start)
    return to_string_array(data, offsets[token_bounds]), np.diff(
        np.searchsorted(token_bounds, text_bounds)
    )


def _classify_characters(
    characters: pa.Array, first_bytes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return boolean masks for letters, digits and whitespace."""
    predicates = pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space
    is_letter, is_digit, is_space = (
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    )
    is_separator = (first_bytes >= _FIRST_SEPARATOR) & (first_bytes <= _LAST_SEPARATOR)
    return is_letter, is_digit, is_space & ~is_separator
