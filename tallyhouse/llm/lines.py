"""Line-level feature extraction and bounded sampling of lines for model training."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    floor,
    posexplode_outer,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    to_list_array,
    to_string_array,
    spans_to_mask,
    find_run_offsets,
    segment_sums,
)
from tallyhouse.llm.stores import select_text_columns
from tallyhouse.llm.words import Words, map_text_slices

# All features are in [0, 1]. Most are a fraction of the line's words or bytes.
FEATURES = (
    "constant",
    "length",
    "symbols",
    "exclamations",
    "capitals",
    "digits",
    "title_words",
    "short_words",
    "site_words",
    "repeated_words",
    "stutters",
    "ends_sentence",
    "seen_before",
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Matches URLs and words typical of menus, banners and footers.
BOILERPLATE_WORD_PATTERN = (
    r"^(https?://|www\.|©|cookies?\b|copyright|javascript|log-?in|newsletter|privacy"
    r"|sign-?(in|up)|sitemap|subscribe|unsubscribe)"
)

# Maximum lines per training sequence. Longer documents are split into several sequences.
CHAIN_LINES = 64

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


class Lines:
    """The flattened non-blank lines of a batch of texts, with per-text offsets in ``bounds``."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        self._breaks = np.r_[0, np.flatnonzero(words.data == ord("\n")) + 1]
        word_bounds = np.searchsorted(words.starts, self._breaks)
        self._worded = np.flatnonzero(np.diff(word_bounds))
        self._word_bounds = np.append(word_bounds[self._worded], len(words))
        self._byte_bounds = np.append(self._breaks[self._worded], len(words.data))
        self.bounds = np.searchsorted(self._word_bounds, words.bounds)
        self.owner = words.owner[self._word_bounds[:-1]]

    def numbers(self) -> np.ndarray:
        """Return each line's zero-based line number within its text, counting blank lines."""
        return (
            self._worded
            - np.searchsorted(self._breaks, self.words.byte_bounds)[self.owner]
        )

    def count(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each line that are in ``byte_values``."""
        mask = self.words.data.tobytes().translate(
            bytes(byte in byte_values for byte in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.diff(np.searchsorted(positions, self._byte_bounds))

    @cached_property
    def chars(self) -> np.ndarray:
        """The number of code points in each line's words."""
        word_bytes = segment_sums(
            self.words.stops - self.words.starts, self._word_bounds
        )
        return word_bytes - self.count(bytes(range(0x80, 0xC0)))

    @cached_property
    def seen_before(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text."""
        codes = (
            to_string_array(self.words.data, self._breaks)
            .dictionary_encode()
            .indices.to_numpy()
        )
        keys = self.owner.astype(np.int64) << 32 | codes[self._worded]
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """The number of words in each line covered by an n-gram that repeats within the text."""
        words = self.words
        starts = self.words.windows(REPEAT_WINDOW)
        hashes = words.rolling_hashes(REPEAT_WINDOW)[starts] + words.owner[
            starts
        ].astype(np.uint64)
        starts = starts[_is_duplicated(hashes)]
        ngrams = pa.array(words.phrases(starts, REPEAT_WINDOW), pa.binary())
        codes = ngrams.dictionary_encode().indices.to_numpy()
        starts = starts[
            _is_duplicated(words.owner[starts].astype(np.int64) << 32 | codes)
        ]
        return segment_sums(
            spans_to_mask(starts, starts + REPEAT_WINDOW, len(words)), self._word_bounds
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``FEATURES`` order."""
        words = self.words
        n_words = np.diff(self._word_bounds)
        vocabulary, codes = words.coded
        is_boilerplate_word = pc.match_substring_regex(
            pc.ascii_lower(vocabulary), BOILERPLATE_WORD_PATTERN
        )
        repeats_previous_word = np.diff(codes, prepend=-1) == 0
        repeats_previous_word[self._word_bounds[:-1]] = False

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return segment_sums(mask, self._word_bounds) / n_words

        last_bytes = words.data[words.stops[self._word_bounds[1:] - 1] - 1]
        feature_values = {
            "constant": np.ones(len(n_words)),
            "length": np.log1p(n_words) / 5,
            "symbols": 2 * self.count(SYMBOLS) / n_words,
            "exclamations": self.count(b"!") / n_words,
            "capitals": self.count(_CAPITALS) / (self.chars + 4),
            "digits": self.count(b"0123456789") / self.chars,
            "title_words": word_fraction(
                np.isin(words.data[words.starts], list(_CAPITALS))
            ),
            "short_words": word_fraction(words.stops - words.starts <= 3),
            "site_words": 4
            * word_fraction(is_boilerplate_word.to_numpy(zero_copy_only=False)[codes]),
            "repeated_words": self.repeated_words / n_words,
            "stutters": word_fraction(repeats_previous_word),
            "ends_sentence": np.isin(last_bytes, list(b".?!\"')")),
            "seen_before": self.seen_before,
        }
        return np.minimum(
            np.column_stack([feature_values[name] for name in FEATURES]), 1
        )


class LabeledLineSample(NamedTuple):
    """Per-line features and document labels, with sequence offsets in ``bounds``."""

    features: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray


def sample_lines(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> LabeledLineSample:
    """Sample up to ``max_lines`` lines from up to ``max_documents`` in ``labels(doc_id, label)``.

    Documents are sampled by a hash of their id, so the result is independent of partitioning.
    If the line limit is exceeded, the longest documents are truncated first.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = broadcast(labels.orderBy(sample_key, "label").limit(max_documents))
    features_col = map_text_slices(
        "text", _extract_feature_lists, "array<array<double>>"
    ).alias("lines")
    lines = (
        select_text_columns(documents)
        .join(sampled_labels, "doc_id")
        .select(
            xxhash64("doc_id", "text", "label").alias("draw"), "label", features_col
        )
        .select("draw", "label", posexplode_outer("lines").alias("line", "features"))
        .withColumn("chain", floor(col("line") / CHAIN_LINES))
        .orderBy(asc_nulls_last("chain"), "draw", "line")
        .limit(max_lines)
        .toArrow()
        .drop_null()
        .sort_by([("draw", "ascending"), ("line", "ascending")])
    )
    features = pc.list_flatten(lines["features"]).to_numpy().reshape(-1, len(FEATURES))
    bounds = find_run_offsets(lines["draw"].to_numpy(), lines["chain"].to_numpy())
    return LabeledLineSample(features, lines["label"].to_numpy(), bounds)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    lines = Lines(texts)
    values = lines.features().ravel()
    return to_list_array(
        to_list_array(values, np.arange(0, len(values) + 1, len(FEATURES))),
        lines.bounds,
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    sorted_values = np.sort(values)
    duplicates = pa.array(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
    return pc.is_in(values, duplicates).to_numpy(zero_copy_only=False)
