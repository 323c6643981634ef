"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.inverted_index import (
    build_index,
    get_indexed_documents,
    search,
    extract_terms,
)
from tallyhouse.llm.stores import store

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct sliding windows of each benchmark item as ``(item_id, terms)``.

    An item shorter than ``window_words`` produces a single window.
    """
    terms = extract_terms(col("text").cast("string")).alias("terms")
    items = benchmark.select("item_id", terms).filter(size("terms") > 0)
    starts = sequence(lit(1), greatest(size("terms") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("terms", start, window_words))
    return items.select("item_id", explode(windows).alias("terms")).distinct()


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids)`` for each document in a materialized ``index``.

    ``n_hit`` counts the words covered by any match of a benchmark window, and ``item_ids`` is the
    sorted list of matched items. A match may contain up to ``slop`` inserted words, which also
    detects lightly edited copies.

    Null and empty texts produce no words or windows, and long texts are not truncated. Document
    rows are evaluated independently, even with null or duplicate ids. Duplicate items count once,
    and items with a null id produce hits but are omitted from ``item_ids``. Other columns are
    ignored. An empty benchmark produces no hits, and an empty corpus returns no rows.
    """
    doc_key = ["segment", "start"]
    matches = search(index, build_benchmark_windows(benchmark, window_words), slop)
    hit_positions = transform(
        "spans", lambda span: sequence(span["first"], span["last"])
    )
    hits = (
        matches.groupBy(doc_key)
        .agg(
            collect_set(struct("first", "last")).alias("spans"),
            array_sort(collect_set("phrase.item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", size(array_distinct(flatten(hit_positions))).cast("long"))
    )
    return (
        get_indexed_documents(index)
        .join(hits, doc_key, "left")
        .select(
            "doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents with any hit in :func:`measure_contamination`, preserving all columns.

    Rows are indexed by a 64-bit hash of id and text, so each is evaluated on its own text even with
    a null or duplicate id. A hash collision could drop a clean row but never keep a contaminated one.
    """
    row_hash = xxhash64(documents["doc_id"], documents["text"])
    index = store(build_index(documents.select(row_hash.alias("doc_id"), "text")))
    report = measure_contamination(index, benchmark, window_words, slop)
    contaminated = store(report.filter(col("n_hit") > 0).select("doc_id").distinct())
    return documents.join(contaminated, row_hash == contaminated["doc_id"], "anti")
