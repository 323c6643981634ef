"""Small test corpora. All texts, including the garbled ones, are synthetic."""

import re
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_dir

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "address block component_id count document fingerprint kept label length mark n_removed n_words"
    " others place rank segment start term token_ids word a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Leading and trailing space \n",
    "no break space\x85and\x1cseparators\x00too",
    "ÉCOLE İstanbul ǅ straße 東京 タワー 👩‍👩‍👧 é ٣٤٥",
    "it's THEY'RE we'll 1234567 x²   \n\n\n  end",
    "same " * 120,
    "tick tock " * 70,
    "z" * 30_000,
]


def make_prose(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words, a few sentences per line."""
    rng, text = Random(seed), ""
    while n_words:
        sentence_length = min(rng.randint(4, 14), n_words)
        word_ids = (int(vocab_size ** rng.random()) for _ in range(sentence_length))
        text += " ".join(map(_make_word, word_ids)).capitalize() + rng.choice(
            [". ", ". ", ".\n"]
        )
        n_words -= sentence_length
    return text.strip()


def make_garbled_text(seed: int, n_words: int) -> str:
    """Generate prose garbled in one of three ways, selected by the seed."""
    words = make_prose(seed, n_words).split(" ")
    return [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()][seed % 3]


def with_edge_case_rows(
    texts: list[str | None], long_text_words: int = 6000
) -> list[tuple]:
    """Return ``(doc_id, text)`` rows, adding edge cases, a long text, duplicates and null ids."""
    texts = [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_prose(-1, long_text_words) + " " + texts[0],
    ]
    rows = list(enumerate(texts, -3))
    return [
        *rows,
        rows[1],
        rows[1],
        (rows[2][0], texts[3]),
        (None, texts[4]),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of ``(doc_id, text)`` rows plus ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows, strict=True) if rows else ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def sample_table(table_name: str, scale: str = "0.01") -> list[dict]:
    """Read the rows of a sample table."""
    return pyarrow.parquet.read_table(
        f"{sample_dir(scale)}/{table_name}.parquet"
    ).to_pylist()


def query_corpus(input_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``input_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "pages"):
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{input_dir}/{table_name}.parquet'"
            )
        return connection.sql(query).fetchall()


def _make_word(number: int) -> str:
    return "".join(
        "ba ke li mo nu pa re si to vu".split()[int(digit)] for digit in str(number)
    )
