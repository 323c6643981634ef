"""Test quality metrics against a Python reference, and both line models on held-out labels."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.lines import Lines, sample_lines
from tallyhouse.llm.quality_classifier import fit_quality_model, quality_score
from tallyhouse.llm.quality_rules import (
    drop_low_quality,
    fit_line_model,
    quality_report,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_garbled_text,
    make_prose,
    sample_table,
    with_edge_case_rows,
    words_of,
)
from tests.support import assert_rows, sample_dir

MIXED_QUALITY_DOCS = [
    (seed, make_prose(seed, 150) if seed % 4 else make_garbled_text(seed, 150))
    for seed in range(200)
]


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").withColumn(
        "text", lit(0)
    )


@pytest.fixture(scope="module")
def line_model(session):
    return fit_line_model(
        make_documents_df(
            session, with_edge_case_rows([text for _, text in MIXED_QUALITY_DOCS])
        )
    )


@pytest.fixture(scope="module")
def quality_model(session):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in MIXED_QUALITY_DOCS]
    labels += [(1, 1), (2, None), (None, 0), (999, 0), (500, 1)]
    documents = make_documents_df(
        session,
        [*MIXED_QUALITY_DOCS, MIXED_QUALITY_DOCS[1], (500, None), (None, "no id")],
    )
    return fit_quality_model(documents, make_labels_df(session, labels))


def test_quality_counts_match_reference_on_edge_cases(session, line_model):
    at_threshold = "a b c d e x a b c d e " + " ".join(map(str, range(39)))
    texts = [
        "a\n\n \na\na\r\n \na \na",
        "<é> & #",
        at_threshold,
        at_threshold[:-3],
        make_prose(1, 9),
        make_prose(1, 10),
    ]
    rows = with_edge_case_rows([*texts, "x\n" * 5000])
    report = quality_report("text", line_model).alias("report")
    report_df = (
        make_documents_df(session, rows)
        .select("doc_id", report)
        .select("doc_id", "report.*")
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert_rows(report_df.select(report_df.columns[:7]), expected)
    assert report_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_filters_documents_by_content_share(session, line_model):
    menu = "Home | News | Shop | Login\nSubscribe to our newsletter\n\n"
    texts = [
        menu + make_prose(1, 200),
        f"{make_prose(2, 30)}\n{make_garbled_text(3, 200)}",
        make_prose(4, 12),
        None,
    ]
    documents = make_documents_df(
        session, [*enumerate(texts), (None, texts[2]), (2, texts[2])]
    )
    expected = [(0, texts[0]), (2, texts[2]), (2, texts[2]), (None, texts[2])]
    assert_rows(
        drop_low_quality(documents, line_model),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )
    report = (
        documents.filter("doc_id = 0")
        .select(quality_report("text", line_model))
        .first()[0]
    )
    assert report.boilerplate_lines == [0, 1] and 0.9 < report.content_share < 1


def test_ambiguous_line_takes_label_of_adjacent_lines(line_model):
    def predict_label(line, context):
        lines = Lines(pa.array([f"{context} one\n{line}\ntwo {context[::-1]}"]))
        return line_model.viterbi(lines.features(), lines.bounds)[1]

    words = make_prose(5, 60).split()
    ambiguous_lines = [
        " ".join(words[:n]).replace(" ", "# ") + " ".join(words[n:]) for n in range(30)
    ]
    prose = make_prose(6, 9)
    garbled = make_garbled_text(3, 9)
    assert (1, 0) in {
        (predict_label(line, prose), predict_label(line, garbled))
        for line in ambiguous_lines
    }


def test_line_sample_respects_limits_and_is_independent_of_partitioning(session):
    documents = make_documents_df(
        session, [*MIXED_QUALITY_DOCS[:20], (None, "x"), (20, "x\n" * 9000)]
    )
    labels = documents.select("doc_id", lit(1).alias("label"))
    first, second = (
        sample_lines(documents.repartition(n), labels, 99, 300) for n in (1, 5)
    )
    assert len(first.features) == 300 and len(first.bounds) > 21
    assert np.array_equal(first.features, second.features)


def test_scores_weight_lines_by_length_and_handle_edge_cases(session, quality_model):
    good = make_prose(901, 400)
    bad = make_garbled_text(901, 400)
    texts = [good, f"{good}\n{bad[:600]}", f"{good[:600]}\n{bad}", bad, None]
    rows = with_edge_case_rows(texts)
    scored_df = make_documents_df(session, rows).select(
        "text", quality_score("text", quality_model)
    )
    actual = scored_df.collect()
    scores = dict(actual)
    assert len(actual) == len(rows) and all(
        0 <= score == scores[text] <= 1 for text, score in actual
    )
    assert (
        scores[good]
        > 0.95
        > scores[texts[1]]
        > 0.6
        > 0.4
        > scores[texts[2]]
        > 0.05
        > scores[bad]
    )
    assert scores[None] == scores[""] == 0


def test_empty_tables(session):
    empty_df = make_documents_df(session, [])
    documents = make_documents_df(session, MIXED_QUALITY_DOCS[:4])
    assert drop_low_quality(empty_df).isEmpty()
    assert_rows(
        drop_low_quality(documents, fit_line_model(empty_df)).select("doc_id"),
        [[1], [2], [3]],
    )
    untrained_model = fit_quality_model(documents, make_labels_df(session, []))
    assert_rows(documents.select(quality_score("text", untrained_model)), [(0.5,)] * 4)
    assert empty_df.select(quality_score("text", untrained_model)).isEmpty()


def test_rules_keep_good_and_reject_bad_sample_documents(spark):
    rows = queries.quality_verdicts(spark, sample_dir("0.01")).collect()
    verdicts = {row.doc_id: row for row in rows}
    for row in sample_table("documents"):
        assert verdicts[row["doc_id"]][1:7] == reference_counts(row["text"])
    labeled = [
        (row["quality"], verdicts[row["doc_id"]]) for row in sample_table("labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labeled if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_scores_are_accurate_on_held_out_set_without_label_leakage(spark, tmp_path):
    scores = {
        row[0]: row
        for row in queries.quality_scores(spark, sample_dir("0.01")).collect()
    }
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores.values()
    )
    labels = sample_table("labels")
    held_out = [row for row in labels if scores[row["doc_id"]].held_out]
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.97
    )

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    for name, rows in {
        "labels": labels,
        "documents": sample_table("documents"),
    }.items():
        pyarrow.parquet.write_table(
            pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet"
        )
    assert_rows(queries.quality_scores(spark, str(tmp_path)), scores.values())
