"""A binary linear-chain conditional random field (CRF), vectorised over many chains.

A labelling's score is the sum of the unary scores of the items labelled 1, plus ``coupling`` for
each adjacent pair with equal labels. With two labels, every message is a single log-odds value.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from closecast.llm.arrays import concat_ranges, segment_sums

# Longer chains are split into blocks of this many items, which are scanned in one vectorised pass.
BLOCK_ITEMS = 256

MAX_STEPS = 2000
LBFGS_HISTORY_SIZE = 30
TOLERANCE = 1e-6


@dataclass(frozen=True)
class ChainCrf:
    """A CRF defined by feature weights and a pairwise score for equal adjacent labels."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float,
    ) -> ChainCrf:
        """Maximise the conditional likelihood of the labelled chains under an L2 ``penalty``."""

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(parameters[:-1], parameters[-1]).loss(
                features, labels, offsets
            )
            return (
                loss + penalty * parameters @ parameters / 2,
                gradient + penalty * parameters,
            )

        optimum = _minimise(objective, np.zeros(features.shape[1] + 1))
        return cls(optimum[:-1], float(optimum[-1]))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        return self.weigh(np.einsum("ij,j->i", features, self.weights), offsets)

    def weigh(self, unary_scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the marginals from precomputed unary scores (features times weights)."""
        forward, backward = self._messages(unary_scores, offsets)
        return _sigmoid(forward + backward - unary_scores)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient for the weights and coupling."""
        unary_scores = np.einsum("ij,j->i", features, self.weights)
        forward, backward = self._messages(unary_scores, offsets)
        has_next = np.ones(len(labels), bool)
        has_next[offsets[1:] - 1] = False
        left = np.flatnonzero(has_next)
        n_agreements = (labels[left] == labels[left + 1]).sum()
        log_partition = np.logaddexp(forward, self.coupling * has_next).sum()

        alpha, beta = forward[left], backward[left + 1]
        agreement_log_odds = (
            self.coupling + np.logaddexp(alpha + beta, 0) - np.logaddexp(alpha, beta)
        )
        residuals = _sigmoid(forward + backward - unary_scores) - labels
        gradient = np.append(
            residuals @ features, _sigmoid(agreement_log_odds).sum() - n_agreements
        )
        return (
            log_partition - unary_scores @ labels - self.coupling * n_agreements,
            gradient,
        )

    def _messages(
        self, unary_scores: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward and backward log-odds. Both include its own unary score."""
        backward = self._forward(unary_scores[::-1], len(unary_scores) - offsets[::-1])[
            ::-1
        ]
        return self._forward(unary_scores, offsets), backward

    def _forward(self, unary_scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run a blocked forward scan: compute each block's transfer function, then chain them."""
        n_blocks = -(-np.diff(offsets) // BLOCK_ITEMS)
        block_indices = concat_ranges(0, n_blocks)
        coupling = self.coupling
        bounds = np.append(
            np.repeat(offsets[:-1], n_blocks) + block_indices * BLOCK_ITEMS,
            len(unary_scores),
        )
        incoming = np.zeros(len(block_indices))
        if block_indices.any():
            (log_weight_0, log_odds_0), (log_weight_1, log_odds_1) = (
                self._transfer(unary_scores, bounds, message)
                for message in (-coupling, coupling)
            )
            log_odds = self._sweep(unary_scores, bounds, 0.0)[bounds[1:] - 1]
            for block in np.flatnonzero(block_indices):
                incoming[block] = self._passed(log_odds[block - 1])
                score_from_0 = log_weight_0[block] + coupling
                score_from_1 = log_weight_1[block] + log_odds[block - 1]
                score_to_1 = np.logaddexp(
                    score_from_0 + log_odds_0[block], score_from_1 + log_odds_1[block]
                )
                log_odds[block] = score_to_1 - np.logaddexp(score_from_0, score_from_1)
        return self._sweep(unary_scores, bounds, incoming)

    def _transfer(
        self, unary_scores: np.ndarray, bounds: np.ndarray, incoming: float
    ) -> tuple:
        """Return each block's log-weight of ending in 0 and final log-odds after a known label."""
        log_odds = self._sweep(unary_scores, bounds, incoming)
        last = bounds[1:] - 1
        log_normalisers = np.logaddexp(log_odds, self.coupling)
        return (
            segment_sums(log_normalisers, bounds, np.float64) - log_normalisers[last],
            log_odds[last],
        )

    def _sweep(
        self, unary_scores: np.ndarray, bounds: np.ndarray, incoming: np.ndarray | float
    ) -> np.ndarray:
        lengths = np.diff(bounds)
        log_odds = unary_scores.copy()
        log_odds[bounds[:-1]] += incoming
        order = np.argsort(-lengths)
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(1, lengths.max(initial=0))
        )
        for step, n_active in enumerate(active_counts):
            idx = bounds[order[:n_active]] + step
            log_odds[idx + 1] += self._passed(log_odds[idx])
        return log_odds

    def _passed(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the message that an item with the given log-odds sends to its neighbour."""
        return np.logaddexp(log_odds + self.coupling, 0) - np.logaddexp(
            log_odds, self.coupling
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x

        while -gradient @ step > TOLERANCE * max(value, 1):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * gradient @ step:
                break
            step = step / 2
        else:
            return x
        history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    raise RuntimeError(f"The fit has not converged after {MAX_STEPS} steps.")
