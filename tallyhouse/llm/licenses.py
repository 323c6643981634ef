"""Detect license notices in text using conditional compression.

A candidate block is a span of text that shares word trigrams with a template. Each block is
compressed once per template, using the template as a raw zstandard dictionary: the more bytes
saved, the better the match. Similar licenses give nearly the same savings, so the top candidates
are then verified with a word-level diff.
"""

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_sort,
    arrow_udf,
    lit,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.arrays import merge_spans
from tallyhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyhouse.llm.stores import select_text_columns
from tallyhouse.llm.words import ALPHANUMERIC, Words, slice_by_bytes

# Ordered from most permissive to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted")

# Maximum fraction of template words that may differ for a notice to be reported or confirmed.
# Confirmation also requires that no differing word is a number or in DECISIVE_WORDS.
MAX_REPORTED_DIFFERENCE = 0.25
MAX_CONFIRMED_DIFFERENCE = 0.1

# Words that distinguish one license from another or negate its meaning.
DECISIVE_WORDS = frozenset(
    "affero commercial except lesser nc nd never no non noncommercial not only sa without".split()
)
_NEGATION_WORDS = frozenset({"not", "never", "no"})

_CUE_WORDS = 3
_MARGIN_WORDS = 4
_BLOCK_CACHE_SIZE = 4096

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "confirmed": pa.bool_(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "saved_bytes": pa.int32(),
        "differences": pa.list_(pa.string()),
    }
)


def find_license_notices(
    text: Column | str, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> Column:
    """Return a text's license notices in order, ignoring case, punctuation and line breaks.

    Each notice spans the word offsets ``[start, stop)``. ``differences`` lists the words added
    (``+word``) and missing (``-word``) relative to the template. A notice that is not ``confirmed``
    is only an approximate match and needs manual review.
    """

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates)
        for texts in batches:
            results = [
                notices
                for chunk in slice_by_bytes(texts)
                for notices in scanner.scan(texts[chunk])
            ]
            yield pa.array(results, pa.list_(_NOTICE_TYPE))

    return arrow_udf(scan, from_arrow_type(pa.list_(_NOTICE_TYPE)))(text)


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, confirmed ``licenses``, their ``category`` and all ``notices`` per row.

    ``category`` is the most restrictive one, or null if no license is confirmed. Null and empty
    texts have no notices, and long texts are not truncated. Ties between templates are broken by
    list order. Rows are scanned independently, including those with null or duplicate ids. Other
    columns are ignored, and empty input returns no rows.
    """
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    ordered_categories = array_intersect(lit(list(CATEGORIES)), confirmed["category"])
    scanned = select_text_columns(documents).withColumn(
        "notices", find_license_notices("text", templates)
    )
    return scanned.select(
        "doc_id",
        array_sort(array_distinct(confirmed["license"])).alias("licenses"),
        try_element_at(ordered_categories, lit(-1)).alias("category"),
        "notices",
    )


class LicenseScanner:
    """Matches texts against license templates that are preprocessed once per task."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        words = _normalize_and_tokenize(
            pa.array([template.wording for template in templates], pa.string())
        )
        wordings = list(words.phrases(words.bounds[:-1], words.counts))
        self._templates = templates
        self._wordings = [wording.decode().split(" ") for wording in wordings]
        self._cues = pa.array(
            words.rolling_hashes(_CUE_WORDS)[words.windows(_CUE_WORDS)]
        )
        self._stride = 2 * int(words.counts.max(initial=1))
        self._plain, *self._primed = map(_build_compressor, [None, *wordings])
        self._identify = lru_cache(_BLOCK_CACHE_SIZE)(self._identify)

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the list of license notices for each text."""
        words = _normalize_and_tokenize(texts)
        notices_by_row = [[] for _ in range(len(texts))]
        starts, lengths = self._candidate_blocks(words)
        for start, block in zip(starts, words.phrases(starts, lengths), strict=True):
            row = words.owner[start]
            offset = int(start - words.bounds[row])
            for notice in self._identify(block):
                span = {
                    "start": notice["start"] + offset,
                    "stop": notice["stop"] + offset,
                }
                notices_by_row[row].append(notice | span)
        return [_drop_overlapping_notices(notices) for notices in notices_by_row]

    def savings(self, block: bytes) -> np.ndarray:
        """Return the bytes saved by compressing the block with each template as the dictionary."""
        sizes = np.array(
            [len(compressor.compress(block)) for compressor in self._primed]
        )
        return len(self._plain.compress(block)) - sizes

    def _candidate_blocks(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of the blocks around matching trigrams.

        Long spans are split into blocks that overlap by more than the longest template.
        """
        trigram_starts = words.windows(_CUE_WORDS)
        is_match = pc.is_in(
            words.rolling_hashes(_CUE_WORDS)[trigram_starts], self._cues
        )
        trigram_starts = trigram_starts[is_match.to_numpy(zero_copy_only=False)]
        spans = merge_spans(
            np.maximum(
                trigram_starts - _MARGIN_WORDS,
                words.bounds[words.owner[trigram_starts]],
            ),
            np.minimum(
                trigram_starts + _CUE_WORDS + _MARGIN_WORDS,
                words.bounds[words.owner[trigram_starts] + 1],
            ),
        )
        blocks = [
            (block_start, min(stop - block_start, 2 * self._stride))
            for start, stop in zip(*spans, strict=True)
            for block_start in range(
                start, max(stop - self._stride, start + 1), self._stride
            )
        ]
        return np.array(blocks, np.int64).reshape(-1, 2).T

    def _identify(self, block: bytes) -> list[dict]:
        """Find a block's notices greedily: take the best match, then search either side of it."""
        words, notices = block.decode().split(" "), []
        pending_spans = [(0, len(words))]
        while pending_spans:
            start, stop = pending_spans.pop()
            if stop - start >= _CUE_WORDS and (
                notice := self._best_notice(words, start, stop)
            ):
                notices.append(notice)
                pending_spans += [(start, notice["start"]), (notice["stop"], stop)]
        return notices

    def _best_notice(self, words: list[str], start: int, stop: int) -> dict | None:
        """Return the match that saves the most bytes, preferring confirmed matches, or None."""
        savings = self.savings(" ".join(words[start:stop]).encode())
        best_unconfirmed = None
        span_words = set(words[start:stop])
        for idx in np.argsort(-savings, kind="stable"):
            wording = self._wordings[idx]
            n_missing = sum(word not in span_words for word in wording)
            if n_missing <= MAX_REPORTED_DIFFERENCE * len(wording):
                if diff := _diff_against_template(wording, words, start, stop):
                    notice = (
                        self._templates[idx]._asdict()
                        | diff
                        | {"saved_bytes": savings[idx]}
                    )
                    if notice["confirmed"]:
                        return notice
                    best_unconfirmed = best_unconfirmed or notice
        return best_unconfirmed


def _normalize_and_tokenize(texts: pa.Array) -> Words:
    """Lowercase and tokenize, treating typographic spaces, dashes and quotes as separators."""
    normalized = pc.replace_substring_regex(texts, r"[\x{00A0}\x{2010}-\x{201F}]", " ")
    return Words(normalized, ALPHANUMERIC, lower=True)


def _build_compressor(wording: bytes | None) -> zstandard.ZstdCompressor:
    dictionary = wording and zstandard.ZstdCompressionDict(
        wording, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=9, dict_data=dictionary or None)


def _diff_against_template(
    wording: list[str], words: list[str], start: int, stop: int
) -> dict | None:
    """Diff ``words[start:stop]`` against a template, returning None if too many words differ."""
    max_edits = int(MAX_REPORTED_DIFFERENCE * len(wording))
    anchor = SequenceMatcher(None, wording, words, False).find_longest_match(
        0, None, start, stop
    )
    offset = max(start, anchor.b - anchor.a - max_edits)
    window = words[offset : min(stop, anchor.b - anchor.a + len(wording) + max_edits)]
    opcodes = SequenceMatcher(None, wording, window, False).get_opcodes()
    matched_spans = [(j1, j2) for tag, _, _, j1, j2 in opcodes if tag == "equal"]
    begin = matched_spans[0][0]
    end = matched_spans[-1][1]
    missing, added, n_edits = [], [], 0
    for tag, i1, i2, j1, j2 in opcodes:
        if tag != "equal":
            # Outside the matched range, count only as many words as are missing from the template.
            deleted = wording[i1:i2]
            inserted = window[
                max(j1, begin - len(deleted)) : min(j2, end + len(deleted))
            ]
            missing, added, n_edits = (
                missing + deleted,
                added + inserted,
                n_edits + max(len(deleted), len(inserted)),
            )
    if n_edits > max_edits:
        return None
    added += [
        word
        for word in words[max(offset + begin - 3, 0) : offset + begin]
        if word in _NEGATION_WORDS
    ]
    changes_meaning = any(
        word in DECISIVE_WORDS or word.isdigit() for word in missing + added
    )
    return {
        "confirmed": n_edits <= MAX_CONFIRMED_DIFFERENCE * len(wording)
        and not changes_meaning,
        "start": offset + begin,
        "stop": offset + end,
        "differences": [f"-{word}" for word in missing]
        + [f"+{word}" for word in added],
    }


def _drop_overlapping_notices(notices: list[dict]) -> list[dict]:
    """Deduplicate overlapping notices, preferring confirmed matches and then longer ones.

    Overlapping blocks can each report all or part of the same notice.
    """
    deduplicated = []
    for notice in sorted(notices, key=lambda notice: notice["start"]):
        candidates = (
            [deduplicated.pop(), notice]
            if deduplicated and notice["start"] < deduplicated[-1]["stop"]
            else [notice]
        )
        deduplicated.append(
            max(candidates, key=lambda x: (x["confirmed"], x["stop"] - x["start"]))
        )
    return deduplicated
