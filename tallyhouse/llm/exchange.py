"""Exchange clustering: assign each word to the class that maximizes the class bigram likelihood.

Up to a constant, the log likelihood is the sum of n log n over the class bigram counts minus
the same sum over their row totals and over their column totals (Kneser and Ney, 1993).
"""

import numpy as np

_MAX_PASSES = 20


def log_likelihood(counts: np.ndarray) -> float:
    """Return the log likelihood of a class bigram count matrix, up to a constant."""
    return (
        _xlogx(counts).sum()
        - _xlogx(counts.sum(axis=0)).sum()
        - _xlogx(counts.sum(axis=1)).sum()
    )


def run_exchange_clustering(
    bigrams: np.ndarray, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Reassign words one at a time by exact likelihood gain and return the new classes.

    Stops at convergence or after ``_MAX_PASSES`` passes. ``bigrams[v, w]`` counts word ``w`` after
    word ``v``. Classes with an id of ``num_classes`` or higher are fixed.
    """
    classes, membership = (
        classes.copy(),
        np.eye(max(classes.max() + 1, num_classes))[classes],
    )
    class_bigrams = membership.T @ bigrams @ membership
    for _ in range(_MAX_PASSES):
        prev_classes = classes.copy()
        for word in np.flatnonzero(classes < num_classes):
            membership[word] = 0
            contexts = (
                bigrams[word] @ membership,
                bigrams[:, word] @ membership,
                bigrams[word, word],
            )
            _update_bigram_counts(class_bigrams, classes[word], *contexts, sign=-1)
            gains = _compute_class_gains(class_bigrams, *contexts)[:num_classes]
            if gains.max() > gains[classes[word]] + 1e-6:
                classes[word] = gains.argmax()
            _update_bigram_counts(class_bigrams, classes[word], *contexts, sign=1)
            membership[word, classes[word]] = 1
        if (classes == prev_classes).all():
            break
    return classes


def gain_per_context(counts: np.ndarray) -> np.ndarray:
    """Return the log likelihood gain per word occurrence, indexed by ``[context, class]``.

    Rows list the previous word's classes, then the next word's. This is the gradient of the exact
    gain, so all words can be reassigned in parallel with the class bigram ``counts`` held fixed.
    """
    smoothed = counts + 1 / len(counts)
    p_next = smoothed / smoothed.sum(axis=1)[:, None]
    p_prev = smoothed / smoothed.sum(axis=0)
    return np.log(np.vstack([p_prev, p_next.T]))


def _compute_class_gains(
    counts: np.ndarray, n_next: np.ndarray, n_prev: np.ndarray, n_self: float
) -> np.ndarray:
    """Return the log likelihood gain from adding an unassigned word to each class."""
    row_gains = _xlogx(counts + n_next) - _xlogx(counts)
    col_gains = _xlogx(counts + n_prev[:, None]) - _xlogx(counts)
    diagonal = counts.diagonal()
    gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
    )
    gains += _xlogx(diagonal + n_next + n_prev + n_self) - _xlogx(diagonal)
    for totals, added in ((counts.sum(axis=1), n_next), (counts.sum(axis=0), n_prev)):
        gains -= _xlogx(totals + added.sum() + n_self) - _xlogx(totals)
    return gains


def _update_bigram_counts(
    counts: np.ndarray,
    class_id: int,
    n_next: np.ndarray,
    n_prev: np.ndarray,
    n_self: float,
    sign: int,
) -> None:
    counts[class_id] += sign * n_next
    counts[:, class_id] += sign * n_prev
    counts[class_id, class_id] += sign * n_self


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
