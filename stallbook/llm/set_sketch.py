"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element is hashed to one exponentially distributed value per register. A register stores the
minimum of those values, quantized on a logarithmic scale. The probability that two sets agree on a
register is at least their Jaccard similarity, and the sketch of a union is the element-wise maximum
of the registers.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

ELEMENT_BATCH_SIZE = 1 << 16
SEARCH_STEPS = 24
SEED = 2021


@dataclass(frozen=True)
class SetSketch:
    """A sketch of `size` 16-bit registers, quantized on a logarithmic scale with the given `base`."""

    size: int = 128
    base: float = 1.001
    rate: float = 20.0

    def registers(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of registers per set in a ragged array of 64-bit hashes. Empty sets are all zeros.

        Elements are processed in batches that fit in the CPU cache. If a set spans several batches,
        its partial sketches are merged.
        """
        sketches = np.zeros((len(offsets) - 1, self.size), np.uint16)
        multipliers, increments = np.random.default_rng(SEED).integers(
            2**32, size=(2, self.size), dtype=np.uint32
        )
        for batch_start in range(0, len(hashes), ELEMENT_BATCH_SIZE):
            batch = (
                hashes[batch_start : batch_start + ELEMENT_BATCH_SIZE] >> 32
            ).astype(np.uint32)
            batch_offsets = np.clip(offsets - batch_start, 0, len(batch))
            set_indices = np.flatnonzero(np.diff(batch_offsets))
            starts = batch_offsets[set_indices]
            minima = [
                np.minimum.reduceat(batch * a + b, starts)
                for a, b in zip(multipliers | 1, increments)
            ]
            sketches[set_indices] = self.merge(
                sketches[set_indices], self._truncate(np.stack(minima, axis=1))
            )
        return sketches

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.maximum(left, right)

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum-likelihood Jaccard similarity and a log-likelihood ratio for each pair of sets.

        The ratio compares the estimate with the most likely similarity at or above `threshold`, so
        larger values are stronger evidence that the pair falls below it. The ratio is infinite when
        the set sizes alone make the threshold unreachable.
        """
        log_likelihood = self._log_likelihood(
            left, right, left_size / (left_size + right_size)
        )
        max_similarity = np.minimum(left_size, right_size) / np.maximum(
            left_size, right_size
        )
        low, high = np.zeros(len(left)), max_similarity
        # The log-likelihood is concave, so a ternary search finds its maximum.
        for _ in range(SEARCH_STEPS):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = log_likelihood(mid_low) < log_likelihood(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        estimate = (low + high) / 2
        log_ratio = log_likelihood(estimate) - log_likelihood(
            np.maximum(estimate, threshold)
        )
        return estimate, np.where(max_similarity < threshold, np.inf, log_ratio)

    def _truncate(self, minima: np.ndarray) -> np.ndarray:
        exponential = -np.log1p(-(minima + 0.5) / 2**32) / self.rate
        levels = np.floor(1 - np.log(exponential) / np.log(self.base))
        return np.clip(levels, 0, 2**16 - 1).astype(np.uint16)

    def _log_likelihood(
        self, left: np.ndarray, right: np.ndarray, left_fraction: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build the log-likelihood function of the similarity from the counts of greater, smaller and equal registers."""
        counts = np.stack([left > right, left < right, left == right]).sum(axis=2)
        size_fractions = np.stack([left_fraction, 1 - left_fraction])

        def evaluate(similarity: np.ndarray) -> np.ndarray:
            exclusive_fractions = size_fractions - size_fractions[::-1] * similarity
            p_greater = -np.log1p(
                -exclusive_fractions * (self.base - 1) / self.base
            ) / np.log(self.base)
            probabilities = np.vstack([p_greater, 1 - p_greater.sum(axis=0)])
            return (counts * np.log(np.maximum(probabilities, 1e-12))).sum(axis=0)

        return evaluate
