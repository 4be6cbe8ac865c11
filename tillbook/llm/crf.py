"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira 2001).

Sequences are processed as a batch: they are concatenated into one array, and ``lengths`` gives the length of each.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    """CRF parameters. The score of a label sequence is the sum of ``features @ weights`` over the positions
    labelled 1, plus ``transitions[a, b]`` for every transition from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        emissions = features @ self.weights
        forward, backward = _forward_backward(emissions, self.transitions, lengths)
        return _sigmoid(forward + backward - emissions)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximising conditional log-likelihood minus ``l2_penalty`` times half the squared parameter norm."""
    labels = labels.astype(np.int64)
    prev_idx = np.delete(np.arange(len(labels)), lengths.cumsum() - 1)
    observed = np.append(
        labels @ features,
        np.bincount(2 * labels[prev_idx] + labels[prev_idx + 1], minlength=4),
    )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        forward, backward = _forward_backward(emissions, transitions, lengths)
        alpha = forward[prev_idx]
        beta = backward[prev_idx + 1]
        log_partition = (
            np.logaddexp(transitions[0, 0], alpha + transitions[1, 0]).sum()
            + np.logaddexp(0, forward[lengths.cumsum() - 1]).sum()
        )
        pair_scores = transitions.reshape(4, 1) + np.array(
            [np.zeros_like(beta), beta, alpha, alpha + beta]
        )
        pair_counts = np.exp(
            pair_scores - np.logaddexp.reduce(pair_scores, axis=0)
        ).sum(axis=1)
        expected = np.append(
            _sigmoid(forward + backward - emissions) @ features, pair_counts
        )
        loss = (
            log_partition
            - parameters @ observed
            + l2_penalty / 2 * parameters @ parameters
        )
        return loss, expected - observed + l2_penalty * parameters

    solution = _minimize(loss_and_gradient, np.zeros(len(observed)))
    return LinearChainCRF(solution[:-4], solution[-4:].reshape(2, 2))


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the forward and backward log-odds of label 1 at each position. Both include that position's emission."""
    return [
        _forward(emissions, transitions, lengths),
        _forward(emissions[::-1], transitions.T, lengths[::-1])[::-1],
    ]


def _forward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    log_odds = emissions.astype(float)
    ends = lengths.cumsum()
    positions = ends - lengths + 1
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        prev = log_odds[positions - 1]
        log_odds[positions] += np.logaddexp(trans_01, prev + trans_11) - np.logaddexp(
            trans_00, prev + trans_10
        )
        positions = positions + 1
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search, until the loss converges."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    while gradient.any():
        direction = -_inverse_hessian_times(gradient, history)
        while (trial := objective(x + direction))[
            0
        ] > loss + 1e-4 * direction @ gradient:
            direction /= 2
        if loss - trial[0] <= 1e-6 * loss:
            return x + direction
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x


def _inverse_hessian_times(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
