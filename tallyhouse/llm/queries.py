"""Queries that run each corpus operator on a full input table with default settings.

The input directory contains ``documents(doc_id, text, ...)``, ``benchmark(item_id, text)`` and
``labels(doc_id, quality)``. Large outputs are returned as digests for comparison across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallyhouse.llm import bpe, class_model
from tallyhouse.llm.archives import convert_archives
from tallyhouse.llm.decontamination import measure_contamination
from tallyhouse.llm.inverted_index import build_index
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.quality_classifier import fit_quality_model, quality_score
from tallyhouse.llm.quality_rules import fit_line_model, quality_report
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.stores import read_table, store, select_text_columns
from tallyhouse.llm.substring_dedup import remove_repeated_windows
from tallyhouse.llm.suffix_dedup import remove_repeated_passages

GOOD_SCORE = 0.7


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    documents = _documents(spark, input_dir)
    report = quality_report("text", fit_line_model(documents)).alias("report")
    return documents.select("doc_id", report).select("doc_id", "report.*")


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(_documents(spark, input_dir)).select(
        "document.doc_id",
        "n_words",
        "n_removed",
        (col("n_removed") > 0).alias("has_repeat"),
        "removed",
        col("document.text").alias("kept_text"),
    )


def token_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    return bpe.encode(
        _documents(spark, input_dir), bpe.read_ranks(), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_documents(spark, input_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    index = store(build_index(_documents(spark, input_dir)))
    sorted_item_ids = array_sort(col("item_ids").cast("array<string>"))
    return measure_contamination(
        index, read_table(spark, input_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels."""
    documents = _documents(spark, input_dir)
    held_out = _is_in_fold(2, of=4)
    model = fit_quality_model(
        documents, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    score = quality_score("text", model).alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= GOOD_SCORE).cast("int"))


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licenses detected in each document, along with the matching notices."""
    return scan_licenses(_documents(spark, input_dir))


def repeated_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 13-word windows that also appear in an earlier document."""
    normalized_text = trim(regexp_replace("document.text", r"\s\s+|[\t-\r]", " "))
    text_digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_windows(_documents(spark, input_dir))
    return deduplicated.select("document.doc_id", "n_words", "n_removed", text_digest)


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on six of seven folds."""
    corpus = class_model.build_word_corpus(
        _documents(spark, input_dir), held_out=_is_in_fold(2, of=7)
    )
    model = class_model.fit_class_model(corpus)
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return class_model.score_texts(corpus, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def convert_legacy_archives(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Convert every ARC file in a directory to WARC and list the output files."""
    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{arc,arc.gz}")
    return convert_archives(files.select("path"), output_dir)


def _documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return select_text_columns(read_table(spark, input_dir, "documents"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
