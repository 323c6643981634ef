"""Test vectorized text operations against pure Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import spans_to_mask
from tallyhouse.llm.words import ALPHANUMERIC, SLICE_BYTES, Words, rebatch
from tests.llm.corpora import ascii_lower, words_of

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(st.none() | st.text("aAb1 \n\t.é東\x00\xa0", max_size=30), max_size=6)


@hypothesis_settings
@given(texts)
def test_word_tokenization_matches_regex(texts):
    words = Words(pa.array([None, *texts], pa.string())[1:])
    assert words.strings().to_pylist() == [
        word for text in texts for word in words_of(text)
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    terms = Words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    normalized_texts = terms.phrases(terms.bounds[:-1], terms.counts)
    assert [text.decode() for text in normalized_texts] == [
        " ".join(tokens) for tokens in expected
    ]


@hypothesis_settings
@given(texts, st.integers(1, 4))
def test_windows_respect_text_boundaries_and_hash_by_content(texts, length):
    words = Words(pa.array(texts * 2, pa.string()))
    starts = words.windows(length)
    phrases = [phrase.decode() for phrase in words.phrases(starts, length)]
    assert phrases == [
        " ".join(tokens[i : i + length])
        for tokens in map(words_of, texts * 2)
        for i in range(len(tokens) - length + 1)
    ]
    hashes = words.rolling_hashes(length)[starts]
    assert (
        len(set(hashes))
        == len(set(phrases))
        == len(set(zip(hashes, phrases, strict=True)))
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 6))))
def test_spans_to_mask_marks_covered_positions(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    expected = {start + offset for start, length in spans for offset in range(length)}
    assert set(np.flatnonzero(spans_to_mask(starts, starts + lengths, 30))) == expected


def test_rebatch_preserves_rows_and_limits_group_size():
    texts = [None, "x" * 3 * SLICE_BYTES, *["y" * 1000] * 9000]
    batches = pa.table({"text": texts}).to_batches(777)
    groups = [
        pa.Table.from_batches(group) for group in rebatch(batches, 2 * SLICE_BYTES)
    ]
    assert pa.concat_tables(groups)["text"].to_pylist() == texts
    assert max(group.nbytes for group in groups[1:]) < 3 * SLICE_BYTES
