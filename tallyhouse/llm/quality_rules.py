"""Keep documents that are mostly content by labeling their lines as content or boilerplate.

Lines are labeled by a linear-chain conditional random field (CRF) with Viterbi decoding. Training
is weakly supervised and needs no annotated data: heuristics label the clear cases in a corpus
sample, and the CRF learns its feature and transition weights from those labels.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    segment_sums,
)
from tallyhouse.llm.crf import UNKNOWN, ChainModel
from tallyhouse.llm.lines import FEATURES, SYMBOLS, Lines, sample_lines
from tallyhouse.llm.stores import select_text_columns
from tallyhouse.llm.words import map_text_slices

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5

# Size limits for the sample used to train the CRF.
MAX_SAMPLE_DOCUMENTS = 2_000
MAX_SAMPLE_LINES = 40_000

BOILERPLATE, CONTENT = 0, 1

# A line is seeded as boilerplate if any one of these features reaches its threshold.
_BOILERPLATE_THRESHOLDS = {
    "symbols": 0.6,
    "capitals": 0.5,
    "digits": 0.7,
    "site_words": 0.6,
    "repeated_words": 0.9,
    "stutters": 0.5,
}

_REPORT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<long>"""


def fit_line_model(
    documents: DataFrame,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_lines: int = MAX_SAMPLE_LINES,
) -> ChainModel:
    """Fit the CRF on a bounded sample of lines labeled by :func:`seed_labels`.

    The prior favors content and gives each boilerplate feature a negative weight, so the model is
    usable even if the sample is empty or lacks some kinds of boilerplate.
    """
    ids = (
        select_text_columns(documents)
        .select("doc_id", lit(UNKNOWN).alias("label"))
        .dropna()
    )
    features, _, bounds = sample_lines(documents, ids, max_documents, max_lines)
    prior_weights = {"constant": 2.0} | {
        name: -3 / threshold for name, threshold in _BOILERPLATE_THRESHOLDS.items()
    }
    prior = ChainModel(
        np.array([prior_weights.get(name, 0.0) for name in FEATURES]), np.eye(2)
    )
    return prior.fit(features, seed_labels(features), bounds, penalty=2.0)


def seed_labels(features: np.ndarray) -> np.ndarray:
    """Label lines that are clearly boilerplate or prose, and mark the rest as ``UNKNOWN``."""
    columns = dict(zip(FEATURES, features.T, strict=True))
    boilerplate_score = np.max(
        [
            columns[name] / threshold
            for name, threshold in _BOILERPLATE_THRESHOLDS.items()
        ],
        axis=0,
    )
    is_menu = (
        (columns["title_words"] > 0.8)
        & (columns["length"] > 0.3)
        & (columns["ends_sentence"] == 0)
    )
    is_prose = (boilerplate_score < 0.5) & (
        (columns["ends_sentence"] == 1) | (columns["length"] > 0.45)
    )
    return np.select(
        [(boilerplate_score >= 1) | is_menu, is_prose], [BOILERPLATE, CONTENT], UNKNOWN
    )


def quality_report(
    text: Column | str, model: ChainModel, min_content_share: float = MIN_CONTENT_SHARE
) -> Column:
    """Return a struct column with a text's quality metrics and filter result.

    ``base_failed`` is true if the text has fewer than 10 words, or over 20% of its words are in
    repeated 5-grams. Otherwise the text is ``kept`` if ``content_share``, the fraction of word
    characters in content lines, is at least ``min_content_share``. ``boilerplate_lines`` holds the
    zero-based numbers of the boilerplate lines. Null and empty texts have all-zero metrics and
    fail. Long texts are not truncated.
    """
    return map_text_slices(
        text,
        partial(_compute_quality_report, model=model, min_share=min_content_share),
        _REPORT_SCHEMA,
    )


def drop_low_quality(
    documents: DataFrame,
    model: ChainModel | None = None,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return the documents that pass :func:`quality_report`, fitting a model on them by default.

    The filter uses only the text, so null ids, duplicate rows and all other columns pass through.
    Empty input returns no rows.
    """
    model = model or fit_line_model(documents)
    text = col("text").cast("string")
    return documents.filter(quality_report(text, model, min_content_share)["kept"])


def _compute_quality_report(
    texts: pa.Array, model: ChainModel, min_share: float
) -> pa.Array:
    lines = Lines(texts)
    is_content = model.viterbi(lines.features(), lines.bounds) == CONTENT
    n_words = lines.words.counts
    n_chars = segment_sums(lines.chars, lines.bounds)
    n_repeated = segment_sums(lines.repeated_words, lines.bounds)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    content_share = segment_sums(lines.chars * is_content, lines.bounds) / np.maximum(
        n_chars, 1
    )
    return to_struct_array(
        n_words=n_words,
        word_chars=n_chars,
        n_symbols=segment_sums(lines.count(SYMBOLS), lines.bounds),
        n_dup_lines=segment_sums(lines.seen_before, lines.bounds),
        n_repeat_words=n_repeated,
        base_failed=base_failed,
        kept=~base_failed & (content_share >= min_share),
        content_share=content_share,
        boilerplate_lines=to_list_array(
            lines.numbers()[~is_content], lengths_to_offsets(~is_content)[lines.bounds]
        ),
    )
