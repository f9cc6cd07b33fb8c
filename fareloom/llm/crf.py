"""A binary linear-chain conditional random field (CRF), vectorised over many chains.

An item's features give the log-odds of label 1, and adjacent items with the same label add
``coupling`` to the score. With two labels, each forward or backward message is a single log-odds.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from fareloom.llm.batches import counts_to_offsets, concat_ranges

MAX_STEPS = 150
# Number of recent steps that L-BFGS uses to estimate curvature.
LBFGS_HISTORY_SIZE = 12
# Chains up to this length are processed together, one position at a time; longer ones use a
# prefix scan (recursive doubling).
SWEPT_ITEMS = 256


class Chains:
    """A batch of contiguous chains, with items grouped by their distance from either end."""

    def __init__(self, bounds: np.ndarray) -> None:
        lengths = np.diff(bounds)
        from_start = concat_ranges(0, lengths)
        from_end = np.repeat(lengths, lengths) - 1 - from_start
        self.has_next = from_end > 0
        is_long = np.repeat(lengths > SWEPT_ITEMS, lengths)
        short = np.flatnonzero(~is_long)
        self.long = np.flatnonzero(is_long)
        self.distances = {1: from_start, -1: from_end}
        self.sweeps = {
            direction: _group_by_distance(short, distances)
            for direction, distances in self.distances.items()
        }

    def beliefs(
        self, unary_scores: np.ndarray, coupling: float, direction: int
    ) -> np.ndarray:
        """Return each item's forward (``direction`` 1) or backward (-1) log-odds, including itself."""
        beliefs = unary_scores.astype(np.float64)
        for items in self.sweeps[direction][1:]:
            previous = beliefs[items - direction]
            beliefs[items] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
                previous, coupling
            )
        if len(items := self.long[::direction]):
            beliefs[items] = _propagate_by_doubling(
                beliefs[items], self.distances[direction][items], coupling
            )
        return beliefs


class CrfParams(NamedTuple):
    """The feature weights and pairwise coupling of a CRF."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        return self.marginals_from(features @ self.weights, bounds)

    def marginals_from(
        self, unary_scores: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Compute marginals from precomputed unary scores (``features @ weights``)."""
        chains = Chains(bounds)
        forward, backward = (
            chains.beliefs(unary_scores, self.coupling, direction)
            for direction in (1, -1)
        )
        return _sigmoid(forward + backward - unary_scores)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, ridge: float
) -> CrfParams:
    """Fit a CRF by maximum likelihood with L2 regularisation of strength ``ridge``."""
    chains, features = Chains(bounds), features.astype(np.float64)

    def objective(theta: np.ndarray) -> tuple[float, np.ndarray]:
        params = CrfParams(theta[:-1], theta[-1])
        loss, gradient = negative_log_likelihood(params, features, labels, chains)
        return loss + ridge / 2 * theta @ theta, gradient + ridge * theta

    optimum = _minimise_lbfgs(objective, np.zeros(features.shape[1] + 1))
    return CrfParams(optimum[:-1], float(optimum[-1]))


def negative_log_likelihood(
    params: CrfParams, features: np.ndarray, labels: np.ndarray, chains: Chains
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient with respect to the weights, followed by the coupling."""
    unary_scores = features @ params.weights
    coupling = params.coupling
    forward, backward = (
        chains.beliefs(unary_scores, coupling, direction) for direction in (1, -1)
    )
    log_partition = np.logaddexp(forward, coupling * chains.has_next).sum()

    left = np.flatnonzero(chains.has_next)
    alpha, beta = forward[left], backward[left + 1]
    p_same_label = _sigmoid(
        coupling + np.logaddexp(alpha + beta, 0) - np.logaddexp(alpha, beta)
    )
    n_same_label = np.sum(labels[left] == labels[left + 1])
    errors = _sigmoid(forward + backward - unary_scores) - labels
    loss = log_partition - unary_scores @ labels - coupling * n_same_label
    return loss, np.append(errors @ features, p_same_label.sum() - n_same_label)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _group_by_distance(items: np.ndarray, distances: np.ndarray) -> list[np.ndarray]:
    sorted_items = items[np.argsort(distances[items], kind="stable")]
    return np.split(
        sorted_items, counts_to_offsets(np.bincount(distances[items]))[1:-1]
    )


def _propagate_by_doubling(
    unary_scores: np.ndarray, distances: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute beliefs along contiguous chains with a prefix scan, in O(log(max length)) steps.

    ``paths[a, b]`` is the log total weight of all labellings of the segment ending at an item, given
    preceding label ``a`` and final label ``b``. Each step merges two adjacent segments. A chain's
    first item ignores the preceding label, so no message crosses a chain boundary.
    """
    paths = np.eye(2)[:, :, None] * (coupling * (distances > 0))
    paths[:, 1] += unary_scores
    for stride in 2 ** np.arange(int(distances.max()).bit_length()):
        left = paths[:, :, :-stride]
        right = paths[:, :, stride:]
        merged = np.logaddexp(left[:, :1] + right[0], left[:, 1:] + right[1])
        right[:] = merged - merged[0, 0]
    return paths[0, 1] - paths[0, 0]


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], theta: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(theta)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step = -_apply_inverse_hessian(history, gradient)
        if -(step @ gradient) <= 1e-6 * max(loss, 1):
            break
        while (trial := objective(theta + step))[0] > loss + 1e-4 * step @ gradient:
            step /= 2
        history.append((step, trial[1] - gradient))
        theta, (loss, gradient) = theta + step, trial
    return theta


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
