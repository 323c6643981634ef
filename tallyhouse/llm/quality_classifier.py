"""Score document quality with a conditional random field (CRF) over lines.

Each line is classified as good or bad from its own features and those of the adjacent lines.
A document's score is the mean forward-backward probability of "good", weighted by line length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from tallyhouse.llm.crf import ChainModel
from tallyhouse.llm.lines import CHAIN_LINES, Lines, sample_lines
from tallyhouse.llm.stores import select_text_columns
from tallyhouse.llm.words import map_text_slices

# Size limits for the labeled sample used to train the CRF.
MAX_SAMPLE_DOCUMENTS = 4_000
MAX_SAMPLE_LINES = 60_000


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_lines: int = MAX_SAMPLE_LINES,
) -> ChainModel:
    """Fit the CRF on a bounded sample of the documents in ``labels(doc_id, quality)``.

    Each line inherits its document's label. Documents are concatenated into training sequences so
    that the CRF sees transitions between labels. Null labels and labels with no matching document
    are ignored. Multiple labels for a document are resolved by majority vote, with ties counted as
    good. With no labels, every line scores 0.5.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("int")
    ).dropna()
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (avg("quality") >= 0.5).cast("int").alias("label")
    )
    matched_labels = majority_labels.join(
        select_text_columns(documents), "doc_id", "semi"
    )
    sample = sample_lines(documents, matched_labels, max_documents, max_lines)
    features = add_neighbor_features(sample.features, sample.bounds)
    sequence_bounds = np.append(np.arange(0, len(features), CHAIN_LINES), len(features))
    initial_model = ChainModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    return initial_model.fit(features, sample.labels, sequence_bounds, penalty=0.3)


def quality_score(text: Column | str, model: ChainModel) -> Column:
    """Return the expected fraction (0 to 1) of a text's word characters that are in good lines.

    Null and empty texts score 0, and long texts are not truncated. The score depends only on the
    text, so it is unaffected by null ids, duplicate rows and other columns.
    """
    return map_text_slices(text, partial(_scores, model=model), "double")


def add_neighbor_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features to each row, zero-padded at sequence ends."""
    is_boundary = np.zeros(len(features) + 1, bool)
    is_boundary[bounds] = True
    prev_features = np.roll(features, 1, axis=0) * ~is_boundary[:-1, None]
    next_features = np.roll(features, -1, axis=0) * ~is_boundary[1:, None]
    return np.hstack([features, prev_features, next_features])


def _scores(texts: pa.Array, model: ChainModel) -> pa.Array:
    lines = Lines(texts)
    good_probs = model.marginals(
        add_neighbor_features(lines.features(), lines.bounds), lines.bounds
    )
    good_chars, total_chars = (
        np.bincount(lines.owner, lines.chars * weight, len(texts))
        for weight in (good_probs, 1)
    )
    return pa.array(np.minimum(good_chars / np.maximum(total_chars, 1), 1.0))
