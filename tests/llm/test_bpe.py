"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import struct
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe, queries
from tests.llm.corpora import (
    make_documents_df,
    make_prose,
    sample_table,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_physical_plan, sample_dir


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def make_tiktoken_encoding(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_merge_pairs_matches_tiktoken(ranks):
    unsplit_encoding = make_tiktoken_encoding(ranks, "(?s).+")

    @settings(deadline=None, database=None, derandomize=True, max_examples=500)
    @given(st.text(min_size=1) | st.text("aeht -=", min_size=1, max_size=200))
    def check(word):
        assert bpe.merge_pairs(
            word.encode(), ranks
        ) == unsplit_encoding.encode_ordinary(word)

    check()


def test_edge_case_rows_match_tiktoken_and_round_trip(session, ranks):
    rows = with_edge_case_rows(
        [*(make_prose(seed, 60) for seed in range(30)), "<|endoftext|>"], 2000
    )
    encoded = bpe.encode(make_documents_df(session, rows), ranks, block_bytes=3000)
    decoded = bpe.decode(encoded, ranks, keep=encoded.columns)
    expected_ids = make_tiktoken_encoding(ranks).encode_ordinary_batch(
        [text or "" for _, text in rows]
    )
    expected = [
        (doc_id, token_ids, pack_token_ids(token_ids), (text or "").encode())
        for (doc_id, text), token_ids in zip(rows, expected_ids, strict=True)
    ]
    assert_rows(decoded, expected)


def test_decode_avoids_shuffle_and_returns_null_for_unknown_ids(session, ranks):
    a_id = ranks[b"a"]
    rows = [
        (None, None),
        (1, []),
        (2, [a_id] * 300),
        (3, [a_id] * 150 + [-5] + [a_id] * 150),
        (4, [None]),
    ]
    token_ids_df = session.createDataFrame(
        rows, "id long, token_ids array<int>"
    ).coalesce(1)
    decoded = bpe.decode(token_ids_df, ranks, keep=["id"])
    assert ") Exchange" not in get_physical_plan(decoded)
    assert_rows(decoded, [(None, b""), (1, b""), (2, b"a" * 300), (3, None), (4, None)])


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(session, ranks, rows):
    decoded = bpe.decode(
        bpe.encode(make_documents_df(session, rows), ranks), ranks, keep=["doc_id"]
    )
    assert_rows(decoded, [(doc_id, b"") for doc_id, _ in rows])


def test_rejects_rank_file_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        bpe.read_ranks(tmp_path / "ranks")


def test_sample_digests_match_reference(spark, ranks):
    encoding = make_tiktoken_encoding(ranks)
    expected = []
    for row in sample_table("documents"):
        token_ids = encoding.encode_ordinary(row["text"])
        digests = (
            sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(queries.token_round_trip(spark, sample_dir("0.01")), expected)
