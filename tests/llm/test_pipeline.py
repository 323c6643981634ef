"""Tests that each pipeline stage takes effect and handles edge-case input."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_df,
    make_garbled_text,
    make_prose,
    with_edge_case_rows,
)
from tests.support import assert_rows, run_checks_concurrently

LEAK = make_prose(100, 15)
PASSAGE = make_prose(101, 60)
LONG = make_prose(102, 3000)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark = spark.createDataFrame([(1, LEAK)], "item_id long, text string")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, input_dir):
    clean_docs = {1: make_prose(1, 80), 2: LONG, 3: f"{make_prose(3, 80)} {PASSAGE}"}
    bad_docs = {
        0: make_garbled_text(0, 80),
        4: LONG,
        5: f"{LONG} End.",
        6: f"{make_prose(6, 80)} {LEAK}",
        7: PASSAGE,
    }
    rows = [
        *clean_docs.items(),
        *bad_docs.items(),
        (8, f"{PASSAGE}\n{make_prose(8, 80)}"),
        (9, None),
        (1, clean_docs[1]),
    ]
    make_documents_df(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    expected_texts = clean_docs | {8: make_prose(8, 80)}
    expected = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]
    assert_rows(
        corpus_pipeline.run(spark, input_dir).select("doc_id", "decoded_sha256"),
        expected,
    )


def test_passage_deduplication_updates_n_chars(spark, input_dir):
    documents = make_documents_df(
        spark, [(1, PASSAGE), (2, f"{PASSAGE} café"), (3, None)]
    )
    documents = documents.withColumn("n_chars", lit(-1).cast("long"))
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, documents, input_dir)
    assert_rows(deduplicated_df.select("doc_id", "n_chars"), [(1, -1), (2, 4), (3, -1)])


@pytest.fixture(scope="module")
def on_odd_input(request, spark, input_dir):
    rows = with_edge_case_rows([make_prose(seed, 70) for seed in range(6)], 1500)

    def check_stage(job):
        documents = make_documents_df(spark, rows)
        result = STAGES[job](spark, documents, input_dir)
        assert rows[5][0] in [row.doc_id for row in result.collect()]
        assert job == "byte_level_bpe" or result.dtypes == documents.dtypes
        assert not STAGES[job](spark, make_documents_df(spark, []), input_dir).collect()

    return run_checks_concurrently(request, check_stage)


@pytest.mark.parametrize("job", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(on_odd_input, job):
    on_odd_input[job].result()
