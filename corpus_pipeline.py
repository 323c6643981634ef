"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous stage. Every stage except the last preserves
its input columns, regardless of their names, and every stage returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, size, when

from tallyhouse.llm import bpe
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.quality_rules import drop_low_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.stores import read_table, store
from tallyhouse.llm.suffix_dedup import remove_repeated_passages
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import discard


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate."""
    return drop_low_quality(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id in each SimHash group.

    Null and empty texts form one group. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, and update ``n_chars``.

    A document is dropped only if all its words are removed. Null and empty texts are unchanged.
    """
    is_unchanged = col("n_removed") == 0
    document = col("document")
    if "n_chars" in docs.columns:
        length = F.length(document["text"]).cast(docs.schema["n_chars"].dataType)
        document = when(is_unchanged, document).otherwise(
            document.withField("n_chars", length)
        )
    deduped_df = remove_repeated_passages(docs).filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    return deduped_df.select(document.alias("document")).select("document.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 of the decoded text. Null text has no tokens."""
    return bpe.encode(docs, bpe.read_ranks(), round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
