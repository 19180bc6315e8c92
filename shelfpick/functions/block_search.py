"""Task-level top-k vector search of a query batch against one size-bounded block."""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpick.functions.cells import CellFactory
from shelfpick.functions.vectors import to_match_array, to_matrix

_LEAF_ROWS = 192
_QUERIES_PER_BATCH = 4096
_UPPER_BOUNDS_PER_BATCH = 1 << 20
_SCORES_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-12


class _Pairs(NamedTuple):
    """Query-target pairs, as indices into the query batch and the block."""

    queries: np.ndarray
    targets: np.ndarray


class Block:
    """Targets (id column first, plus ``vector``) partitioned into leaves that queries can prune."""

    def __init__(self, targets: pa.Table, cell_factory: CellFactory):
        targets = targets.sort_by(targets.column_names[0]).combine_chunks()
        self.rows = targets.drop_columns("vector")
        self.vectors = to_matrix(targets["vector"])
        self.cells = cell_factory(self.vectors, ceil(len(targets) / _LEAF_ROWS))
        cell_ids = self.cells.assign(self.vectors)
        self.leaves: list[np.ndarray] = []
        for cell in np.unique(cell_ids):
            members = np.flatnonzero(cell_ids == cell)
            self.leaves += np.array_split(
                members, ceil(len(members) / (4 * _LEAF_ROWS))
            )
        self.leaf_cells = cell_ids[[members[0] for members in self.leaves]]

    def matches(
        self, queries: pa.Table, k: int, passthrough_cols: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's ``passthrough_cols`` with its top ``k`` targets as ``matches``.

        Targets must score above the query's ``floor`` and not be in its ``barred`` ids.
        """
        batch_size = min(
            _QUERIES_PER_BATCH, ceil(_UPPER_BOUNDS_PER_BATCH / len(self.leaves))
        )
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size).combine_chunks()
            vectors = to_matrix(batch["vector"])
            indices = self._search(
                vectors, batch["floor"].to_numpy(), self._barred(batch), k
            )
            scores = self.cells.pair_scores(vectors[:, None], self.vectors[indices])
            order = np.lexsort((indices, -scores, indices < 0))
            indices, scores = (
                np.take_along_axis(arr, order, axis=1) for arr in (indices, scores)
            )
            matches = to_match_array(self.rows, indices, scores)
            yield from batch.select(passthrough_cols).append_column(
                "matches", matches
            ).to_batches()

    def _barred(self, queries: pa.Table) -> _Pairs:
        excluded_ids = queries["barred"].combine_chunks()
        target_idx = pc.index_in(excluded_ids.flatten(), self.rows[0].combine_chunks())
        query_idx = pc.list_parent_indices(excluded_ids).filter(target_idx.is_valid())
        return _Pairs(query_idx.to_numpy(), target_idx.drop_null().to_numpy())

    def _search(
        self, queries: np.ndarray, thresholds: np.ndarray, excluded: _Pairs, k: int
    ) -> np.ndarray:
        """Return the indices of each query's top ``k`` targets, unordered and padded with -1."""
        top_scores = np.repeat(thresholds[:, None], k, axis=1)
        top_indices = np.full(top_scores.shape, -1)
        thresholds = thresholds.copy()

        def search_leaf(members: np.ndarray, is_active: np.ndarray) -> None:
            in_leaf = is_active[excluded.queries] & np.isin(
                excluded.targets, members, kind="table"
            )
            query_idx = excluded.queries[in_leaf]
            target_idx = members.searchsorted(excluded.targets[in_leaf])
            rows = np.flatnonzero(is_active)
            for batch in np.array_split(
                rows, ceil(len(rows) * len(members) / _SCORES_PER_BATCH)
            ):
                span = slice(*query_idx.searchsorted([batch[0], batch[-1] + 1]))
                update_top_k(
                    members,
                    batch,
                    _Pairs(batch.searchsorted(query_idx[span]), target_idx[span]),
                )

        def update_top_k(
            members: np.ndarray, rows: np.ndarray, batch_excluded: _Pairs
        ) -> None:
            scores = self.cells.scores(queries[rows], self.vectors[members])
            scores[batch_excluded] = -np.inf

            has_candidate = scores.max(axis=1) > thresholds[rows]
            rows = rows[has_candidate]
            scores = scores[has_candidate]
            merged_scores = np.hstack([top_scores[rows], scores])
            merged_indices = np.hstack(
                [top_indices[rows], np.where(scores > -np.inf, members, -1)]
            )
            top_k = np.argpartition(merged_scores, -k, axis=1)[:, -k:]
            top_scores[rows] = np.take_along_axis(merged_scores, top_k, axis=1)
            top_indices[rows] = np.take_along_axis(merged_indices, top_k, axis=1)
            thresholds[rows] = top_scores[rows, 0]

        # Search the leaf with the highest upper bound first, so the threshold prunes most others.
        upper_bounds = self.cells.ceilings(queries)[:, self.leaf_cells].T
        best_leaf = upper_bounds.argmax(axis=0)
        for is_first_pass in (True, False):
            for leaf, members in enumerate(self.leaves):
                is_active = ((best_leaf == leaf) == is_first_pass) & (
                    upper_bounds[leaf] > thresholds + _ROUNDING_TOLERANCE
                )
                if is_active.any():
                    search_leaf(members, is_active)
        return top_indices
