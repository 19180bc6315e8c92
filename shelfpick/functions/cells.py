"""Strategies for partitioning a vector space into cells, so a search can prune most of them.

Both classes share an interface. ``assign`` returns each vector's cell; ``ceilings`` returns an
upper bound on the score per query and cell; ``scores`` scores a batch of queries against a batch of
targets, and ``pair_scores`` scores them row by row at full precision. ``layout`` orders points so
that those scoring highly for the same queries are adjacent.
"""

from collections.abc import Callable

import numpy as np

from shelfpick.functions.vectors import squared_distances, squared_norms

_ROWS_PER_BATCH = 4096
_DISTANCES_PER_BATCH = 1 << 19
_KMEANS_ITERATIONS = 4


class NormBands:
    """Cells for maximum inner product search: ranges of vector norms, largest first."""

    def __init__(self, sample: np.ndarray, num_cells: int):
        norms = np.sort(np.linalg.norm(sample, axis=1))[::-1]
        self.longest = norms[np.arange(1, num_cells) * len(norms) // num_cells]

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            -self.longest, -np.linalg.norm(vectors, axis=1), side="right"
        )

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        upper_bounds = np.outer(np.linalg.norm(queries, axis=1), self.longest)
        return np.column_stack([np.full(len(queries), np.inf), upper_bounds])

    @staticmethod
    def scores(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return queries @ targets.T

    @staticmethod
    def pair_scores(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (queries * targets).sum(axis=-1)

    @staticmethod
    def layout(points: np.ndarray, weights: np.ndarray, num_groups: int) -> np.ndarray:
        """Order points by descending norm, since larger norms allow higher scores for any query."""
        return np.argsort(-squared_norms(points), kind="stable")


class VoronoiCells:
    """Cells for nearest-neighbour search, one per centroid. Scores are negated squared distances."""

    def __init__(self, sample: np.ndarray, num_cells: int):
        self.centres = np.unique(
            np.random.default_rng(0).permutation(sample)[:num_cells], axis=0
        )
        for _ in range(_KMEANS_ITERATIONS):
            labels = self.assign(sample)
            sizes = np.bincount(labels)
            sums = np.column_stack([np.bincount(labels, values) for values in sample.T])
            self.centres = sums[sizes > 0] / sizes[sizes > 0, None]

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        batch_size = min(_ROWS_PER_BATCH, _DISTANCES_PER_BATCH // len(self.centres) + 1)
        chunks = np.array_split(vectors, len(vectors) // batch_size + 1)
        return np.concatenate(
            [squared_distances(rows, self.centres).argmin(1) for rows in chunks]
        )

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Bound scores using the bisector of each cell's centroid and the query's nearest one."""
        distances = squared_distances(queries, self.centres)
        centroid_distances = squared_distances(
            self.centres[distances.argmin(axis=1)], self.centres
        )
        excess = distances - distances.min(axis=1, keepdims=True)
        return -np.square(excess / 2) / np.maximum(centroid_distances, 1e-12)

    @staticmethod
    def scores(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return -squared_distances(queries, targets)

    @staticmethod
    def pair_scores(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        # Round-trip through the square root so scores tie exactly when the reported distances do.
        return -np.square(np.sqrt(squared_norms(queries - targets)))

    @classmethod
    def layout(
        cls, points: np.ndarray, weights: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Order points into compact, equal-weight groups by recursive principal-axis bisection."""
        if num_groups < 2 or len(points) < 2:
            return np.arange(len(points))
        centred = points - points.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        )
        split_idx = np.searchsorted(
            weights[order].cumsum(), weights.sum() * (num_groups // 2) / num_groups
        )
        halves = zip(
            np.split(order, [split_idx]),
            (num_groups // 2, num_groups - num_groups // 2),
        )
        return np.concatenate(
            [idx[cls.layout(points[idx], weights[idx], n)] for idx, n in halves]
        )


Cells = NormBands | VoronoiCells
# Builds cells from a sample of vectors and a target cell count.
CellFactory = Callable[[np.ndarray, int], Cells]
