"""A linear-chain conditional random field in numpy, vectorized across sequences.

Score arrays have one row per label and one column per token.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from stallbook.llm import arrays

LBFGS_HISTORY_SIZE = 5


@dataclass(frozen=True)
class Features:
    """Sparse features, stored once per token type, such as a distinct word or word shape.

    Token `t` has type `kinds[t]`, and type `holders[i]` has feature `ids[i]`.
    """

    kinds: np.ndarray
    holders: np.ndarray
    ids: np.ndarray
    n_kinds: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        type_scores = [
            np.bincount(self.holders, row[self.ids], self.n_kinds) for row in weights
        ]
        return np.array(type_scores, np.float32).take(self.kinds, axis=1)

    def totals(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """For each label and feature, sum `values` over the tokens that have the feature."""
        type_totals = (np.bincount(self.kinds, row, self.n_kinds) for row in values)
        return np.array(
            [
                np.bincount(self.ids, row[self.holders], n_features)
                for row in type_totals
            ]
        )


class _PackedSequences:
    """Tokens packed in time-major order, so that one step advances all sequences.

    Sequences are sorted longest first, so the active ones are a prefix of those at the previous step.
    """

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = arrays.lengths_to_offsets(batch_sizes)
        sequence_ids = np.argsort(-lengths, kind="stable")[
            arrays.concat_ranges(0, batch_sizes)
        ]
        positions = arrays.parent_indices(step_offsets)
        self.forward = offsets[sequence_ids] + positions
        self.backward = offsets[sequence_ids + 1] - 1 - positions
        self.has_next = np.ones(offsets[-1], bool)
        self.has_next[offsets[1:][lengths > 0] - 1] = False
        boundaries = step_offsets.tolist()
        self.steps = [
            (slice(prev_start, prev_start + stop - start), slice(start, stop))
            for prev_start, start, stop in zip(
                boundaries, boundaries[1:], boundaries[2:]
            )
        ]


@dataclass(frozen=True)
class ChainCrf:
    """`weights[label, feature]` holds emission weights, and `transitions[a, b]` scores label `b` following `a`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[Features],
        offsets: np.ndarray,
        labels: np.ndarray,
        weights_shape: tuple[int, int],
        iterations: int,
        l2: float = 1.0,
    ) -> ChainCrf:
        """Fit the model by maximizing the L2-regularized conditional log-likelihood of `labels`."""
        n_labels, n_features = weights_shape
        packed = _PackedSequences(offsets)
        one_hot = (labels == np.arange(n_labels)[:, None]).astype(np.float32)
        gold_pair_counts = (one_hot * packed.has_next) @ np.roll(one_hot, -1, axis=1).T

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(*np.hsplit(parameters.reshape(n_labels, -1), [n_features]))

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(parameters)
            scores = model._scores(features)
            posterior = _Posterior(scores, model.transitions, packed)
            gold_score = np.sum(one_hot * scores, dtype=float) + np.sum(
                gold_pair_counts * model.transitions, dtype=float
            )
            residuals = posterior.marginals - one_hot
            weight_gradient = sum(
                feature_set.totals(residuals, n_features) for feature_set in features
            )
            gradient = np.hstack(
                [weight_gradient, posterior.pair_counts() - gold_pair_counts],
                dtype=np.float32,
            ).ravel()
            penalty = l2 / 2 * float(parameters @ parameters)
            return (
                posterior.log_partition() - gold_score + penalty,
                gradient + l2 * parameters,
            )

        initial_parameters = np.zeros(n_labels * (n_features + n_labels), np.float32)
        return build_model(
            _minimize_lbfgs(loss_and_gradient, initial_parameters, iterations)
        )

    def marginals(
        self, features: Sequence[Features], offsets: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability of each label at each token, given the whole sequence."""
        return _Posterior(
            self._scores(features), self.transitions, _PackedSequences(offsets)
        ).marginals

    def viterbi(self, features: Sequence[Features], offsets: np.ndarray) -> np.ndarray:
        """Return each token's label on the highest-scoring path for its sequence. Ties go to the lower label."""
        packed = _PackedSequences(offsets)
        best_scores = self._scores(features).take(packed.forward, axis=1)
        transitions = self.transitions[:, :, None]
        for prev, curr in packed.steps:
            best_scores[:, curr] += (best_scores[:, None, prev] + transitions).max(
                axis=0
            )
        path = best_scores.argmax(axis=0)
        for prev, curr in reversed(packed.steps):
            path[prev] = (
                best_scores[:, prev] + self.transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[packed.forward] = path
        return labels

    def _scores(self, features: Sequence[Features]) -> np.ndarray:
        total = features[0].scores(self.weights)
        for feature_set in features[1:]:
            total += feature_set.scores(self.weights)
        return total


class _Posterior:
    """The forward-backward algorithm in probability space, rescaled at every token."""

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, packed: _PackedSequences
    ) -> None:
        self._has_next = packed.has_next
        self._peaks = scores.max(axis=0)
        self._moves = np.exp(transitions)
        # Clamp the exponent so that products avoid subnormal floats, which are very slow.
        self._potentials = np.exp(np.maximum(scores - self._peaks, -40))
        self._forward = _propagate_messages(
            self._potentials, self._moves.T.copy(), packed.forward, packed
        )
        self._following = np.roll(
            _propagate_messages(self._potentials, self._moves, packed.backward, packed),
            -1,
            axis=1,
        )
        self.marginals = self._forward * np.where(
            self._has_next, self._moves @ self._following, 1
        )
        self._totals = self.marginals.sum(axis=0)
        self.marginals /= self._totals

    def pair_counts(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        return self._moves * (
            (self._forward * (self._has_next / self._totals)) @ self._following.T
        )

    def log_partition(self) -> float:
        """Return the log partition function, summed over all sequences."""
        incoming = np.roll(
            np.where(self._has_next, self._moves.T @ self._forward, 1), 1, axis=1
        )
        return np.sum(
            np.log((incoming * self._potentials).sum(axis=0)) + self._peaks, dtype=float
        )


def _propagate_messages(
    potentials: np.ndarray,
    transition_potentials: np.ndarray,
    order: np.ndarray,
    packed: _PackedSequences,
) -> np.ndarray:
    """Return each token's label probabilities given that token and those preceding it in `order`."""
    beliefs = potentials.take(order, axis=1)
    beliefs /= beliefs.sum(axis=0)
    for prev, curr in packed.steps:
        belief = beliefs[:, curr]
        belief *= transition_potentials @ beliefs[:, prev]
        belief /= belief.sum(axis=0)
    unpacked = np.empty_like(beliefs)
    unpacked[:, order] = beliefs
    return unpacked


def _minimize_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimize the loss with L-BFGS, backtracking to a quarter of the step size if the loss does not decrease."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_size = 1.0
    loss, gradient = loss_and_gradient(parameters)
    for _ in range(iterations):
        step = -step_size * _quasi_newton_step(gradient, history)
        new_loss, new_gradient = loss_and_gradient(parameters + step)
        if not new_loss < loss:
            step_size /= 4
            continue
        if step @ (gradient_delta := new_gradient - gradient) > 0:
            history.append((step, gradient_delta))
        parameters = parameters + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return parameters


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += step * (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
