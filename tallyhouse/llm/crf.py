"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

Sequences are concatenated and delimited by ``offsets``. Each recurrence processes one timestep of
all sequences at once.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

_DISALLOWED_SCORE = -1e4


@dataclass(frozen=True)
class ChainModel:
    """A CRF whose emission score is ``features @ weights`` for label 1 and zero for label 0.

    Each pair of adjacent labels adds a score from ``transitions``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence. Ties resolve to label 0."""
        steps = _indices_by_timestep(offsets)
        best = self._forward(self._scores(features), steps, np.maximum)
        labels = best.argmax(axis=1)
        for idx in reversed(steps):
            labels[idx - 1] = (best[idx - 1] + self.transitions.T[labels[idx]]).argmax(
                axis=1
            )
        return labels

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, using forward-backward."""
        return self._expectations(self._scores(features), offsets)[1]

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float,
    ) -> "ChainModel":
        """Return the MAP estimate for ``labels`` under a Gaussian prior centered on this model.

        ``UNKNOWN`` labels are marginalized out. With no known labels, the parameters are unchanged.
        """
        prior = np.r_[self.weights, self.transitions.ravel()]
        mask = _DISALLOWED_SCORE * (labels[:, None] == [1, 0])

        def build_model(params: np.ndarray) -> ChainModel:
            return ChainModel(params[:-4], params[-4:].reshape(2, 2))

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            model, delta = build_model(params), params - prior
            scores = model._scores(features)
            free, clamped = (
                model._expectations(s, offsets) for s in (scores, scores + mask)
            )
            nll, emission_grad, transition_grad = (
                a - b for a, b in zip(free, clamped, strict=True)
            )
            grad = (
                np.r_[emission_grad @ features, transition_grad.ravel()]
                + penalty * delta
            )
            return nll + penalty * (delta @ delta) / 2, grad

        # The Hessian of a logistic regression on the same features is a good initial estimate.
        hessian = np.diag(np.full(len(prior), penalty + len(labels) / 1000))
        hessian[:-4, :-4] = features.T @ features / 50 + penalty * np.eye(
            len(self.weights)
        )
        return build_model(_minimize_bfgs(loss_and_grad, prior, np.linalg.inv(hessian)))

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return np.c_[np.zeros(len(features)), (features * self.weights).sum(axis=1)]

    def _forward(
        self, scores: np.ndarray, steps: list[np.ndarray], combine: np.ufunc
    ) -> np.ndarray:
        forward = scores.copy()
        for idx in steps:
            incoming = forward[idx - 1, :, None] + self.transitions
            forward[idx] += combine(incoming[:, 0], incoming[:, 1])
        return forward

    def _expectations(self, scores: np.ndarray, offsets: np.ndarray) -> tuple:
        """Return the log partition function, label 1 marginals and expected transition counts."""
        steps = _indices_by_timestep(offsets)
        backward = np.zeros_like(scores)
        forward = self._forward(scores, steps, np.logaddexp)
        for idx in reversed(steps):
            outgoing = self.transitions + (scores[idx] + backward[idx])[:, None, :]
            backward[idx - 1] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        node_scores = forward + backward
        log_z = np.logaddexp(*node_scores.T)
        idx = np.concatenate([np.empty(0, int), *steps])
        edge_scores = (
            forward[idx - 1, :, None]
            + (scores + backward - log_z[:, None])[idx, None, :]
        )
        transition_counts = np.exp(edge_scores + self.transitions).sum(axis=0)
        return (
            log_z.sum() - log_z[idx].sum(),
            np.exp(node_scores[:, 1] - log_z),
            transition_counts,
        )


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the item indices of all sequences grouped by timestep, skipping the first timestep."""
    lengths = np.diff(offsets)
    sorted_starts = offsets[:-1][np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    return [
        sorted_starts[:count] + step
        for step, count in enumerate(active_counts[1:-1], 1)
    ]


def _minimize_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    inv_hess: np.ndarray,
) -> np.ndarray:
    """Minimize ``loss_fn`` from ``x`` using BFGS with a backtracking line search.

    ``inv_hess`` is the initial estimate of the inverse Hessian.
    """
    loss, grad = loss_fn(x)
    for _ in range(200):
        step = -inv_hess @ grad
        if -(step @ grad) < 1e-3:
            break
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * (step @ grad) + 1e-9:
            step /= 2
        grad_delta = trial[1] - grad
        if (curvature := grad_delta @ step) > 1e-12:
            projection = np.eye(len(x)) - np.outer(step, grad_delta) / curvature
            inv_hess = (
                projection @ inv_hess @ projection.T + np.outer(step, step) / curvature
            )
        x, (loss, grad) = x + step, trial
    return x
