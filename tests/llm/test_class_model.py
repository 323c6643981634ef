"""Tests for the class-based language model, using reference counts and held-out texts."""

from collections import Counter
from itertools import pairwise, product
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.class_model import fit_class_model, score_texts, build_word_corpus
from tallyhouse.llm.exchange import run_exchange_clustering, log_likelihood
from tests.llm.corpora import (
    make_documents_df,
    ascii_lower,
    sample_table,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_rows, sample_dir

END_TOKEN = None
WORD_CLASSES = ("article", "noun", "verb")


def tokens(text):
    return [*words_of(ascii_lower(text)), END_TOKEN]


def reference_unigram_stats(text, counts):
    """Return a text's token count, in-vocabulary count and add-one smoothed unigram score."""
    text_tokens = tokens(text)
    denominator = counts.total() + len(counts) + 1
    n_known = sum(token in counts for token in text_tokens)
    return (
        len(text_tokens),
        n_known,
        sum(log10((counts[token] + 1) / denominator) for token in text_tokens),
    )


def make_sentences(count):
    rng = Random(2)
    return [
        " ".join(f"{word_class}{rng.randrange(12)}" for word_class in WORD_CLASSES * 4)
        for _ in range(count)
    ]


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(0).poisson(2, (14, 14)).astype(float) ** 2

    def score_assignment(classes):
        return log_likelihood(np.eye(4)[classes].T @ bigrams @ np.eye(4)[classes])

    initial_classes = np.r_[np.arange(13) % 3, 3]
    best_classes = run_exchange_clustering(bigrams, initial_classes, 3)
    assert best_classes[-1] == 3 and score_assignment(best_classes) > score_assignment(
        initial_classes
    )
    for word_id, class_id in product(range(13), range(3)):
        assert (
            score_assignment(np.where(np.arange(14) == word_id, class_id, best_classes))
            <= score_assignment(best_classes) + 1e-6
        )


def test_sweeps_assign_non_seed_words_to_correct_classes(session):
    corpus = build_word_corpus(
        make_documents_df(session, list(enumerate(make_sentences(400)))),
        block_bytes=5000,
    )
    model = fit_class_model(corpus, classes=3, seed_words=15, sweeps=2)
    assignments = {
        (word.rstrip("0123456789"), class_id)
        for word, class_id, _ in model.lexicon.collect()
    }
    assert len(assignments) == len({class_id for _, class_id in assignments}) == 3

    unseen_rows = [(1, "article1 noun2 verb3"), (2, "verb3 noun2 article1")]
    grammatical, ungrammatical = sorted(
        score_texts(
            build_word_corpus(make_documents_df(session, unseen_rows)), model
        ).collect()
    )
    assert grammatical.base_score == pytest.approx(ungrammatical.base_score)
    assert grammatical.score > grammatical.base_score > ungrammatical.score


def test_edge_case_rows_match_reference_counts_and_scores(session):
    rows = with_edge_case_rows(
        [*make_sentences(300), *(f"Noun1 rare{n}" for n in range(9))], 2000
    )
    corpus = build_word_corpus(
        make_documents_df(session, rows), col("doc_id") % 5 == 0, block_bytes=4000
    )
    model = fit_class_model(corpus, classes=5, seed_words=20)
    train_sequences = [
        tokens(text) for doc_id, text in rows if doc_id is None or doc_id % 5
    ]
    counts = Counter(token for sequence in train_sequences for token in sequence)
    lexicon = model.lexicon.collect()
    assert sorted(row[::2] for row in lexicon) == sorted(
        row for row in counts.items() if row[0]
    )

    classes = {word: class_id for word, class_id, _ in lexicon} | {END_TOKEN: 6}
    bigram_counts = np.zeros((7, 7))
    for prev_token, token in (
        bigram
        for sequence in train_sequences
        for bigram in pairwise([END_TOKEN, *sequence])
    ):
        bigram_counts[classes[prev_token], classes[token]] += 1
    assert np.array_equal(model.pairs, bigram_counts) and model.tokens == counts.total()
    transitions = model.transitions()
    masses = model.masses()

    def compute_probability(prev_token, token):
        class_id = classes.get(token, 5)
        return (
            transitions[classes.get(prev_token, 5), class_id]
            * (counts[token] + 1)
            / masses[class_id]
        )

    for prev_token in (END_TOKEN, "noun1", "unknown"):
        assert sum(
            compute_probability(prev_token, token) for token in [*counts, "unknown"]
        ) == pytest.approx(1)
    expected = []
    for doc_id, text in rows:
        score = sum(
            log10(compute_probability(*bigram))
            for bigram in pairwise([END_TOKEN, *tokens(text)])
        )
        n_tokens, n_known, base_score = reference_unigram_stats(text, counts)
        expected.append(
            (doc_id, n_tokens, n_known, round(base_score, 5), round(score, 5))
        )
    rounded_scores = [F.round(name, 5) for name in ("base_score", "score")]
    scored = score_texts(corpus, model).select(
        "doc_id", "n_tokens", "n_known", *rounded_scores
    )
    assert_rows(scored, expected)


@pytest.mark.parametrize("rows", [[], [(1, "a b")]], ids=["no rows", "all held out"])
def test_handles_empty_training_set(session, rows):
    corpus = build_word_corpus(make_documents_df(session, rows), held_out=True)
    scored = score_texts(corpus, fit_class_model(corpus))
    assert_rows(scored, [(1, True, 3, 0, 0.0, 0.0, 1.0)] * len(rows))


def test_sample_baseline_matches_reference_and_model_improves_held_out_scores(spark):
    texts = {row["doc_id"]: row["text"] for row in sample_table("documents")}
    train_ids = {doc_id for doc_id in texts if crc32(b"%d" % doc_id) % 7 != 2}
    counts = Counter(token for doc_id in train_ids for token in tokens(texts[doc_id]))
    scores = queries.language_model_scores(spark, sample_dir("0.01")).collect()
    assert {row.doc_id for row in scores if not row.held_out} == train_ids
    assert {row.train_tokens for row in scores} == {counts.total()}
    for row in scores:
        stats = row.n_tokens, row.n_known, row.base_score
        assert stats == pytest.approx(
            reference_unigram_stats(texts[row.doc_id], counts)
        )
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in scores if row.held_out
    ]
    assert np.mean(gains) > 0.1
