"""Test the vectorized pre-tokenizer against regex matching of the split pattern."""

import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe
from tallyhouse.llm.pre_tokens import SPLIT_PATTERN, make_splitter

FRAGMENTS = [
    *"'''   \n\t\x00\x1c\x85\xa0\u2028strevmldS1²½.-é\u0301漢😀",
    "'re",
    "'ll",
    "'s",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
)


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(TEXTS)
def test_pre_tokens_match_regex(texts):
    pre_tokens, counts = make_splitter()(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [regex.findall(SPLIT_PATTERN, text or "") for text in texts]
    assert pre_tokens.to_pylist() == [
        token for matches in expected for token in matches
    ]
    assert counts.tolist() == [len(matches) for matches in expected]


@pytest.mark.parametrize(
    ("kind", "neighbour"), [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(kind, neighbour):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    _, counts = make_splitter()(
        pa.array([neighbour + character for character in characters])
    )
    same_class = [
        character
        for character, count in zip(characters, counts, strict=True)
        if count == 1
    ]
    assert (
        "".join(same_class)
        == bytes(encoding.encode_ordinary("".join(characters))).decode()
    )


def test_custom_pattern_uses_full_match_and_ignores_capture_groups(session):
    ranks = bpe.read_ranks()
    pattern = r"(\d){1,2}|\D+"
    text = "in 2025 and 31415"
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    documents = session.createDataFrame([(1, text)], "doc_id long, text string")
    assert bpe.encode(
        documents, ranks, pattern
    ).first().token_ids == encoding.encode_ordinary(text)
