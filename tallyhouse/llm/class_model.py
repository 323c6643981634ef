"""Score texts with a class-based bigram language model (Brown et al., 1992).

P(word | previous) = P(class of word | class of previous) * P(word | its class). Training words are
assigned to classes by exchange clustering. The most frequent words are clustered sequentially on a
small bigram count matrix. Each sweep then reassigns all words in parallel: blocks count the context
classes of their words, and the counts are shuffled by word to select the best class. The vocabulary
is unbounded and stays distributed; only class-level matrices are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tallyhouse.llm.arrays import (
    to_list_array,
    parent_indices,
    find_run_offsets,
    segment_sums,
)
from tallyhouse.llm.coded import BLOCK_BYTES, EncodedBlock, EncodedCorpus, Run
from tallyhouse.llm.exchange import run_exchange_clustering, gain_per_context
from tallyhouse.llm.stores import store
from tallyhouse.llm.words import Words
from tallyhouse.sources.scratch import discard

NUM_CLASSES = 32
NUM_SEED_WORDS = 512
NUM_SWEEPS = 1

# Interpolation weight of the class unigram distribution in each transition probability.
BACKOFF = 0.2

_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, base_score double,
    score double"""


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model: ``lexicon(word, class, count)`` and the class bigram counts in ``pairs``.

    Two special classes follow the word classes: unknown words and end-of-text. The latter is also
    the context of a text's first word. ``sizes`` holds the number of distinct tokens per class.
    """

    lexicon: DataFrame
    pairs: np.ndarray
    sizes: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return int(self.pairs.sum())

    def masses(self) -> np.ndarray:
        """Return add-one smoothed token counts per class. The unknown class has a count of 1."""
        smoothed_counts = self.pairs.sum(axis=0) + self.sizes
        smoothed_counts[-2] = 1
        return smoothed_counts

    def transitions(self, backoff: float = BACKOFF) -> np.ndarray:
        """Return transition probabilities indexed by ``[previous class, class]``.

        Bigram frequencies are interpolated with class priors from :meth:`masses`. The rarer the
        previous class, the more weight the priors get. The unknown class always gets its prior.
        """
        priors = self.masses() / self.masses().sum()
        totals = self.pairs.sum(axis=1, keepdims=True)
        bigram_probs = (1 - priors[-2]) * self.pairs / np.maximum(totals, 1)
        bigram_probs[:, -2] = priors[-2]
        bigram_weight = (1 - backoff) * totals / (totals + len(priors))
        return bigram_weight * bigram_probs + (1 - bigram_weight) * priors


def build_word_corpus(
    documents: DataFrame,
    held_out: Column | bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> EncodedCorpus:
    """Build an encoded corpus by splitting ``documents`` on whitespace and lowercasing A-Z.

    Rows where ``held_out`` is true are scored but excluded from training; null counts as false.
    """
    return EncodedCorpus(documents, _split_words, held_out, block_bytes)


def fit_class_model(
    corpus: EncodedCorpus,
    classes: int = NUM_CLASSES,
    seed_words: int = NUM_SEED_WORDS,
    sweeps: int = NUM_SWEEPS,
) -> ClassBigramModel:
    """Cluster the training vocabulary into ``classes`` and fit the model on all training texts.

    The top ``seed_words`` words are clustered sequentially before the ``sweeps`` over all words.
    """
    if sweeps < 1:
        raise ValueError("It takes a sweep to give every word a class")
    lexicon, class_bigrams = _fit_seed_classes(corpus, classes, seed_words)
    for _ in range(sweeps):
        prev_lexicon = lexicon
        lexicon = store(
            _reassign_word_classes(corpus, corpus.look_up(prev_lexicon), class_bigrams)
        )
        discard(corpus.look_up(prev_lexicon))
        discard(prev_lexicon)
        class_bigrams = _count_class_bigrams(
            corpus, corpus.look_up(lexicon), classes + 2
        )
    sizes = np.zeros(classes + 2)
    for class_id, size in lexicon.groupBy("class").count().collect():
        sizes[class_id] = size
    sizes[-1] = class_bigrams.any()
    return ClassBigramModel(lexicon, class_bigrams, sizes)


def score_texts(
    corpus: EncodedCorpus, model: ClassBigramModel, backoff: float = BACKOFF
) -> DataFrame:
    """Score each row of ``corpus``, which need not be the training corpus.

    ``score`` is the log10 probability of the row's words plus an end-of-text token. The output also
    has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (from an add-one unigram model) and ``perplexity``.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Rows are
    counted and scored independently, even with null or duplicate ids. Ties in a word's class go to
    the lowest class id. Other columns are ignored. A model with no training texts scores every row
    0, and an empty corpus returns no rows.
    """
    masses = model.masses()
    steps = np.log10(
        np.maximum(model.transitions(backoff) / np.maximum(masses, 1), 1e-300)
    )
    end_count = model.pairs[:, -1].sum()
    score_fn = partial(
        _score_block, steps=steps, base_step=-np.log10(masses.sum()), ends=end_count
    )
    scores = corpus.meet(corpus.look_up(model.lexicon), score_fn, _SCORES_SCHEMA)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words(texts, lower=True)
    return words.strings(), words.counts


def _fit_seed_classes(
    corpus: EncodedCorpus, classes: int, max_words: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the most frequent words and return ``(word, class)`` and the class bigram counts.

    All other words are counted as unknown.
    """
    counts = corpus.each(_count_block_words, "word string, count long")
    totals = counts.groupBy("word").agg(F.sum("count").alias("count"))
    words = totals.orderBy(desc("count"), "word").limit(max_words).toArrow()["word"]

    def build_lexicon(class_ids: np.ndarray) -> DataFrame:
        table = pa.table(
            {"word": words, "class": class_ids[: len(words)].astype(np.int32)}
        )
        return broadcast(counts.sparkSession.createDataFrame(table))

    ranks = np.arange(len(words))
    bigrams = _count_class_bigrams(
        corpus, corpus.look_up(build_lexicon(ranks)), len(words) + 2
    )
    assignments = run_exchange_clustering(
        bigrams, np.r_[ranks % classes, classes, classes + 1], classes
    )
    membership = np.eye(classes + 2)[assignments]
    return build_lexicon(assignments), membership.T @ bigrams @ membership


def _count_class_bigrams(
    corpus: EncodedCorpus, entries: DataFrame, width: int
) -> np.ndarray:
    """Count class bigrams over all training texts, using the class assignments in ``entries``."""
    counts = corpus.meet(
        entries.drop("count"),
        partial(_count_block_bigrams, width=width),
        "cell long, count long",
    )
    totals = counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    class_bigrams = np.zeros(width * width)
    class_bigrams[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return class_bigrams.reshape(width, width)


def _reassign_word_classes(
    corpus: EncodedCorpus, entries: DataFrame, class_bigrams: np.ndarray
) -> DataFrame:
    """Return a lexicon that assigns each training word to the best class for its contexts."""
    contexts = corpus.meet(
        entries.drop("count"),
        partial(_count_word_contexts, width=len(class_bigrams)),
        "word string, contexts array<int>, counts array<int>",
        with_words=True,
    )
    assign_fn = partial(_choose_classes, gains=gain_per_context(class_bigrams)[:, :-2])
    sorted_contexts = contexts.repartition("word").sortWithinPartitions("word")
    return sorted_contexts.mapInArrow(assign_fn, "word string, class int, count long")


def _append_end_tokens(run: Run, end_token: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the run's slots with ``end_token`` after each text, and each token's document index.

    The last token is always ``end_token``, so rolling by one gives each token's predecessor.
    """
    return np.insert(run.slots, run.bounds[1:], end_token), parent_indices(
        np.diff(run.bounds) + 1
    )


def _get_training_tokens(block: EncodedBlock) -> np.ndarray:
    runs = ((run, *_append_end_tokens(run, block.slot_count)) for run in block.runs())
    return np.concatenate(
        [tokens[~run.marks[doc_idx]] for run, tokens, doc_idx in runs]
    )


def _map_slots_to_classes(
    block: EncodedBlock, entries: pa.Table, width: int
) -> np.ndarray:
    classes = np.full(block.slot_count + 1, width - 2, np.int32)
    classes[entries["slot"].to_numpy()] = entries["class"].to_numpy()
    classes[-1] = width - 1
    return classes


def _count_block_words(block: EncodedBlock) -> pa.Table:
    counts = np.bincount(_get_training_tokens(block), minlength=block.slot_count + 1)[
        :-1
    ]
    return pa.table({"word": block.words(), "count": counts}).filter(counts > 0)


def _count_block_bigrams(
    block: EncodedBlock, entries: pa.Table, width: int
) -> pa.Table:
    classes = _map_slots_to_classes(block, entries, width)[_get_training_tokens(block)]
    counts = np.bincount(np.roll(classes, 1) * width + classes)
    return pa.table({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _count_word_contexts(
    block: EncodedBlock, entries: pa.Table, width: int
) -> pa.Table:
    """Count how often each class precedes and follows each training word in a block."""
    tokens = _get_training_tokens(block)
    classes = _map_slots_to_classes(block, entries, width)[tokens]
    counts_by_side = []
    for shift, context_offset in ((1, 0), (-1, width)):
        keys = tokens.astype(np.int64) * (2 * width)
        keys += np.roll(classes, shift) + context_offset
        counts_by_side.append(np.unique(keys, return_counts=True))
    keys, counts = map(np.concatenate, zip(*counts_by_side, strict=True))
    order = np.argsort(keys, kind="stable")
    slots, contexts = np.divmod(keys[order], 2 * width)
    offsets = find_run_offsets(slots[slots < block.slot_count])
    return pa.table(
        {
            "word": block.words().take(slots[offsets[:-1]]),
            "contexts": to_list_array(contexts.astype(np.int32), offsets),
            "counts": to_list_array(counts[order].astype(np.int32), offsets),
        }
    )


def _choose_classes(
    batches: Iterator[pa.RecordBatch], gains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum the context counts of each word and select the class with the highest gain.

    Input must be sorted by word. A batch's last word is carried over, as its rows may continue in
    the next batch.
    """
    width = len(gains)

    def assign_classes(words: pa.Array, totals: np.ndarray) -> pa.RecordBatch:
        best_classes = (totals @ gains).round(6).argmax(axis=1).astype(np.int32)
        occurrences = totals.sum(axis=1).astype(np.int64) // 2
        return pa.record_batch(
            {"word": words, "class": best_classes, "count": occurrences}
        )

    last_word = pa.array([], pa.string())
    last_totals = np.zeros((0, width))
    for batch in filter(len, batches):
        encoded = pa.concat_arrays(
            [last_word, batch["word"].cast(pa.string())]
        ).dictionary_encode()
        words, word_ids = (
            encoded.dictionary,
            encoded.indices[len(last_word) :].to_numpy(),
        )
        cells = (
            word_ids[pc.list_parent_indices(batch["contexts"])].astype(np.int64) * width
        )
        cells += batch["contexts"].flatten().to_numpy()
        totals = np.bincount(cells, batch["counts"].flatten(), len(words) * width)
        totals = totals.reshape(-1, width)
        totals[: len(last_word)] += last_totals
        yield assign_classes(words[:-1], totals[:-1])
        last_word, last_totals = words[-1:], totals[-1:]
    yield assign_classes(last_word, last_totals)


def _score_block(
    block: EncodedBlock,
    entries: pa.Table,
    steps: np.ndarray,
    base_step: float,
    ends: float,
) -> pa.Table:
    """Score the documents in a block.

    A token's log probability is ``log10(count + 1) + steps[previous class, class]``.
    """
    slot_classes = _map_slots_to_classes(block, entries, len(steps))
    counts = np.zeros(block.slot_count + 1)
    counts[entries["slot"].to_numpy()] = entries["count"].to_numpy()
    counts[-1], slot_classes[-1] = ends, len(steps) - (1 if ends else 2)
    log_counts, batches = np.log10(counts + 1), []
    for run in block.runs():
        tokens, doc_idx = _append_end_tokens(run, block.slot_count)
        classes = slot_classes[tokens]
        columns = {
            "doc_id": run.doc_ids,
            "held_out": run.marks,
            "n_tokens": np.diff(run.bounds) + 1,
            "n_known": segment_sums(counts[tokens] > 0, find_run_offsets(doc_idx)),
            "base_score": np.bincount(doc_idx, log_counts[tokens] + base_step),
            "score": np.bincount(
                doc_idx, log_counts[tokens] + steps[np.roll(classes, 1), classes]
            ),
        }
        batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(batches)
