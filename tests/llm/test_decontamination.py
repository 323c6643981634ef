"""Tests for phrase search and contamination detection against a brute-force scan."""

import re
from random import Random

import pytest

from tallyhouse.llm import inverted_index, plain_sql, queries
from tallyhouse.llm.decontamination import measure_contamination, drop_contaminated
from tallyhouse.llm.inverted_index import build_index, search
from tallyhouse.llm.stores import store
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    ascii_lower,
    make_prose,
    query_corpus,
    with_edge_case_rows,
)
from tests.support import assert_rows, sample_dir


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def scan(words, phrase, slop=0):
    """Yield the first and last word positions of the shortest match at each start position."""
    for first in (
        pos for pos, word in enumerate(words) if phrase and word == phrase[0]
    ):
        n_matched = 0
        for pos, word in enumerate(words[first : first + len(phrase) + slop], first):
            n_matched += word == phrase[n_matched]
            if n_matched == len(phrase):
                yield first, pos
                break


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force(monkeypatch, session, slop):
    monkeypatch.setattr(inverted_index, "_CANDIDATES_AT_ONCE", 50)
    rng = Random(1)
    texts = [" ".join(rng.choices("aaabbcd", k=rng.randint(1, 30))) for _ in range(300)]
    rows = with_edge_case_rows(texts, 50)
    phrases = [rng.choices("abcd", k=rng.randint(1, 5)) for _ in range(25)]
    phrases += [["a", "absent"], ["same"] * 3, ["東京"], [], None, ["a", None]]
    index = store(build_index(make_documents_df(session, rows), segment_bytes=2000))
    phrases_df = session.createDataFrame(
        enumerate(phrases), "segment long, terms array<string>"
    )
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, text in rows
        for phrase_id, phrase in enumerate(phrases)
        for span in scan(tokenize(text), phrase, slop)
    ]
    matches_df = search(index, phrases_df, slop).select(
        "doc_id", "phrase.segment", "first", "last"
    )
    assert_rows(matches_df, expected)


def test_contamination_matches_brute_force_on_edge_case_rows(session):
    long_item = make_prose(100, 30)
    common_item = make_prose(101, 12)
    items = [
        (10, long_item),
        (9, long_item[20:]),
        (2, common_item),
        (2, common_item),
        (3, "TICK, tock!"),
        (4, "..."),
    ]
    items += [(5, None), (None, "straße 東京")]
    texts = [
        long_item.upper(),
        "-".join(tokenize(long_item)[3:13]),
        " ".join(tokenize(long_item)[:9]),
        common_item * 2,
    ]
    texts += [
        f"{make_prose(seed, 20)} {common_item if seed % 2 else ''}"
        for seed in range(40)
    ]
    rows, expected = with_edge_case_rows(texts), []
    for doc_id, text in rows:
        hits = {
            (item_id, pos)
            for item_id, item in items
            for start in range(max(len(tokenize(item)) - 9, 1))
            for first, last in scan(tokenize(text), tokenize(item)[start : start + 10])
            for pos in range(first, last + 1)
        }
        item_ids = sorted({item_id for item_id, _ in hits} - {None})
        expected.append(
            (doc_id, len(tokenize(text)), len({pos for _, pos in hits}), item_ids)
        )
    index = store(build_index(make_documents_df(session, rows), segment_bytes=2000))
    assert_rows(
        measure_contamination(index, make_benchmark_df(session, items)), expected
    )


def test_drops_contaminated_documents(session):
    leaked_text = make_prose(100, 12)
    rows = [
        (1, make_prose(1, 30)),
        (2, None),
        (3, f"{make_prose(3, 30)} {leaked_text}"),
        (None, leaked_text),
    ]
    clean_df = drop_contaminated(
        make_documents_df(session, rows), make_benchmark_df(session, [(1, leaked_text)])
    )
    assert_rows(clean_df, [(*row, *CONFLICTING_COLUMNS) for row in rows[:2]])


def test_keeps_clean_rows_sharing_id_with_contaminated_row(session):
    leaked_text = make_prose(100, 12)
    clean_rows = [(1, make_prose(1, 30)), (None, make_prose(2, 30)), (None, None)] * 2
    documents = make_documents_df(
        session, [*clean_rows, (1, leaked_text), (None, leaked_text)]
    )
    clean_df = drop_contaminated(
        documents, make_benchmark_df(session, [(1, leaked_text)])
    )
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
    ids=["no documents", "no items", "no words"],
)
def test_handles_empty_input(session, rows, items):
    clean_df = drop_contaminated(
        make_documents_df(session, rows), make_benchmark_df(session, items)
    )
    assert_rows(clean_df.select("doc_id", "text"), rows)


def test_sample_matches_reference_sql(spark):
    expected = query_corpus(sample_dir("0.01"), plain_sql.BENCHMARK_LEAKS_SQL)
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_leaks(spark, sample_dir("0.01")), expected)
