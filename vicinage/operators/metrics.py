"""Distance and similarity metrics for pairs of vectors."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

from vicinage.functions.distances import (
    ROUNDING_TOLERANCE,
    IndexPairs,
    max_distance_for_lower_bound,
    pair_distances,
    squared_distance_lower_bounds,
)
from vicinage.functions.matrices import normalize_rows

# Sentinel estimate for a pair that must never be a hit.
EXCLUDED = np.inf


class Metric(Protocol):
    """Computes cheap estimates for all pairs in a block, then exact values for the candidates."""

    column: str
    descending: bool

    def estimate(self, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return a query-by-item matrix of estimates, where lower is better."""

    def cutoff(self, queries: np.ndarray, estimates: np.ndarray) -> np.ndarray:
        """Return, per query, the worst estimate that could still tie a pair with the given one."""

    def measure(
        self,
        queries: np.ndarray,
        items: np.ndarray,
        pairs: IndexPairs,
        estimates: np.ndarray,
    ) -> np.ndarray:
        """Return exact values for `pairs`, given as row and column indices into `estimates`."""


class Euclidean:
    column = "dst"
    descending = False

    def estimate(self, queries, items):
        return squared_distance_lower_bounds(queries, items)

    def cutoff(self, queries, estimates):
        return (
            max_distance_for_lower_bound(queries, estimates) + ROUNDING_TOLERANCE
        ) ** 2

    def measure(self, queries, items, pairs, estimates):
        return pair_distances(queries, items, pairs)


@dataclass(frozen=True)
class InnerProduct:
    """Inner product, or cosine similarity if `normalised`. Cosine excludes zero vectors."""

    normalised: bool
    column = "score"
    descending = True

    def estimate(self, queries, items):
        queries = queries.astype(np.float64)
        items = items.astype(np.float64)
        if not self.normalised:
            return -queries @ items.T
        negated_scores = -normalize_rows(queries) @ normalize_rows(items).T
        negated_scores[~queries.any(axis=1)] = EXCLUDED
        negated_scores[:, ~items.any(axis=1)] = EXCLUDED
        return negated_scores

    def cutoff(self, queries, estimates):
        return estimates + ROUNDING_TOLERANCE

    def measure(self, queries, items, pairs, estimates):
        return -estimates[pairs]


EUCLIDEAN = Euclidean()
INNER_PRODUCT = InnerProduct(normalised=False)
COSINE = InnerProduct(normalised=True)
