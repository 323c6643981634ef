"""Test suffix-based and sketch-based substring deduplication against a brute-force reference."""

from collections import Counter
from functools import partial
from math import inf
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import plain_sql, queries
from tallyhouse.llm.blocks import BlockedCorpus
from tallyhouse.llm.substring_dedup import (
    COUNTERS_PER_WINDOW,
    count_min_estimates,
    estimate_repeats,
    remove_repeated_windows,
)
from tallyhouse.llm.suffix_dedup import find_minimizers, remove_repeated_passages
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_prose,
    query_corpus,
    sample_table,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_rows, get_physical_plan, sample_dir


def expected_removed_words(rows, length):
    """Return, per row, the indices of words in windows that also occur in an earlier document."""
    ranked = [
        (inf if doc_id is None else doc_id, words_of(text)) for doc_id, text in rows
    ]
    first_seen = {}

    def get_windows(words):
        return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]

    for rank, words in sorted(ranked):
        for window in get_windows(words):
            first_seen.setdefault(window, rank)
    return [
        {
            start + offset
            for start, window in enumerate(get_windows(words))
            if first_seen[window] < rank
            for offset in range(length)
        }
        for rank, words in ranked
    ]


def assert_matches_brute_force(deduped_df, rows, length):
    expected = Counter()
    for (doc_id, text), removed_indices in zip(
        rows, expected_removed_words(rows, length), strict=True
    ):
        remaining = tuple(
            word for i, word in enumerate(words_of(text)) if i not in removed_indices
        )
        expected[
            doc_id,
            len(words_of(text)),
            frozenset(removed_indices),
            remaining if removed_indices else text,
        ] += 1
    actual = Counter()
    for document, n_words, n_removed, removed_spans in deduped_df.collect():
        removed_indices = frozenset(i for span in removed_spans for i in range(*span))
        assert (
            n_removed == len(removed_indices)
            and list(document[2:]) == CONFLICTING_COLUMNS
        )
        remaining = tuple(words_of(document.text)) if removed_indices else document.text
        actual[document.doc_id, n_words, removed_indices, remaining] += 1
    assert actual == expected


def make_corpus_with_duplicates(length):
    """Build a corpus with exact duplicates and a passage shared by a third of the rows.

    Also includes repeated passages at the minimum length and one word below it.
    """
    common = make_prose(1, 3 * length)
    exact = make_prose(2, length)
    short = make_prose(3, length - 1)
    texts = [
        f"{make_prose(seed, 30)} {common}\n{make_prose(-seed, seed % 7)}"
        for seed in range(10, 130)
    ]
    texts += [
        f"before{n} {passage} after{n}" for n in range(2) for passage in (exact, short)
    ]
    texts += [f"decoy {exact.partition(' ')[2]} after05", *[make_prose(4, 90)] * 120]
    texts += [make_prose(seed, 80) for seed in range(200, 300)]
    return with_edge_case_rows(Random(0).sample(texts, len(texts)))


def make_two_word_corpus():
    """Build a corpus from two words, so most spans have many partial matches on both sides."""
    rng = Random(7)
    return with_edge_case_rows(
        [" ".join(rng.choices(["a", "ab"], k=40)) for _ in range(60)], 100
    )


@pytest.mark.parametrize(
    ("remove", "rows", "length"),
    [
        (remove_repeated_passages, make_corpus_with_duplicates(50), 50),
        (partial(remove_repeated_passages, head_words=3), make_two_word_corpus(), 11),
        (partial(remove_repeated_passages, head_words=11), make_two_word_corpus(), 11),
        (remove_repeated_windows, make_corpus_with_duplicates(13), 13),
        (
            partial(remove_repeated_windows, counters_per_window=0.01),
            make_two_word_corpus(),
            11,
        ),
    ],
    ids=[
        "suffixes",
        "crowded suffixes",
        "dense suffixes",
        "sketch",
        "saturated sketch",
    ],
)
def test_dedup_matches_brute_force(session, remove, rows, length):
    deduped_df = remove(make_documents_df(session, rows), length, block_bytes=8000)
    assert_matches_brute_force(deduped_df, rows, length)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_windows])
@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, "")]], ids=["no rows", "no words"]
)
def test_dedup_handles_empty_input(session, remove, rows):
    assert_matches_brute_force(remove(make_documents_df(session, rows)), rows, 13)


def test_dedup_preserves_remaining_whitespace_and_does_not_shuffle_text(session):
    rows = [(1, "b c d"), (2, " a\tb  c\nd\n\ne é\n"), (3, "b c d\n")]
    deduped_df = remove_repeated_windows(make_documents_df(session, rows), 3)
    assert_rows(deduped_df.select("document.text"), [("b c d",), (" a\te é\n",), ("",)])
    exchanges = [
        node
        for node in get_physical_plan(deduped_df).split("\n\n")
        if ") Exchange" in node
    ]
    assert len(exchanges) == 3 and not any("text#" in node for node in exchanges)


def test_minimizers_are_sparse_and_leftmost():
    hashes = np.random.default_rng(0).integers(0, 500, 5000).astype(np.uint64) << 40
    positions = find_minimizers(hashes, 39)
    assert positions.tolist() == [
        i + hashes[i : i + 39].argmin() for i in range(5000 - 38)
    ]
    assert len(set(positions)) < 0.06 * 5000


def test_count_min_never_underestimates():
    keys = np.random.default_rng(0).integers(0, 3000, 4000).astype(np.uint32)
    estimates = count_min_estimates(keys, np.ones(4000), 500)
    counts = np.bincount(keys)[keys]
    assert (estimates >= counts).all() and (estimates > counts).any()


def test_sketch_has_low_false_positive_rate(session):
    rows = [(seed, make_prose(seed, 300)) for seed in range(60)]
    corpus = BlockedCorpus(make_documents_df(session, rows), 20_000)
    estimates = estimate_repeats(corpus, 13, COUNTERS_PER_WINDOW, 20_000).collect()
    flags = b"".join(estimate.flags for estimate in estimates)
    assert len({estimate.shard for estimate in estimates}) > 3
    assert len(flags) == 60 * 288 and sum(flags) < 0.03 * len(flags)


def test_sample_windows_match_reference_sql(spark):
    expected = query_corpus(sample_dir("0.01"), plain_sql.REPEATED_WINDOWS_SQL)
    assert_rows(queries.repeated_windows(spark, sample_dir("0.01")), expected)


def test_sample_passages_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_table("documents")]
    expected = [
        (row[0], len(removed))
        for row, removed in zip(rows, expected_removed_words(rows, 50), strict=True)
    ]
    actual_df = queries.repeated_passages(spark, sample_dir("0.01"))
    assert_rows(actual_df.select("doc_id", "n_removed"), expected)
