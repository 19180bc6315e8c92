"""Task-level top-k vector search over each query's probed cells in one block."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfpick.functions.cells import Cells
from shelfpick.functions.vectors import to_match_array, to_matrix, squared_norms

_SCORES_PER_BATCH = 1 << 17
_LISTS_PER_BATCH = 2048
# A conservative bound on a matrix product's rounding error, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12


class CellBlock:
    """Search targets (id column first, plus ``vector`` and ``cell``). Ties are broken by id."""

    def __init__(self, targets: pa.Table, metric: type[Cells]):
        id_order = pc.sort_indices(targets[0]).to_numpy()
        self.measure = metric
        self.rows = (
            targets.drop_columns(["vector", "cell"]).take(id_order).combine_chunks()
        )
        cell_ids = targets["cell"].to_numpy()[id_order]
        # Vectors are sorted by cell; ``places`` maps each one to its index in ``rows``.
        self.places = np.argsort(cell_ids, kind="stable")
        self.cells = cell_ids[self.places]
        self.vectors = np.empty(
            (len(targets), len(targets["vector"][0]) if len(targets) else 0)
        )
        slots = np.argsort(id_order[self.places])
        for chunk in filter(len, targets["vector"].chunks):
            self.vectors[slots[: len(chunk)]], slots = (
                to_matrix(chunk),
                slots[len(chunk) :],
            )

    def matches(
        self, queries: pa.Table, k: int, passthrough_cols: list[str], exclude_self: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's ``passthrough_cols`` with its top ``k`` targets as ``matches``.

        Targets must be in the query's ``cells`` and score at least its ``floor``.
        """
        self_indices = np.full(len(queries), -1)
        if exclude_self:
            self_indices = (
                pc.index_in(queries[0], self.rows[0]).fill_null(-1).to_numpy()
            )
        indices, scores = self._search(queries, self_indices, k)
        for start in range(0, len(queries), _LISTS_PER_BATCH):
            span = slice(start, start + _LISTS_PER_BATCH)
            matches = to_match_array(self.rows, indices[span], scores[span])
            yield from queries.select(passthrough_cols)[span].append_column(
                "matches", matches
            ).to_batches()

    def _search(
        self, queries: pa.Table, self_indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top ``k`` target indices, ranked and padded with -1, and scores."""
        vectors = to_matrix(queries["vector"])
        thresholds = queries["floor"].to_numpy().copy()
        top_scores = np.full((len(vectors), k), -np.inf)
        top_indices = np.full((len(vectors), k), -1)
        for rows, members in self._meetings(queries["cells"].combine_chunks()):
            target_rows = self.places[members]
            query_idx, target_idx, scores = self._reaching(
                vectors[rows], self.vectors[members], thresholds[rows], k + 1
            )
            is_not_self = self_indices[rows[query_idx]] != target_rows[target_idx]
            if not is_not_self.any():
                continue
            counts = np.bincount(query_idx[is_not_self], minlength=len(rows))
            rows = rows[counts > 0]
            counts = counts[counts > 0]
            is_new = np.arange(counts.max()) < counts[:, None]
            merged_scores = np.hstack(
                [top_scores[rows], np.full(is_new.shape, -np.inf)]
            )
            merged_indices = np.hstack([top_indices[rows], np.full(is_new.shape, -1)])
            merged_scores[:, k:][is_new] = scores[is_not_self]
            merged_indices[:, k:][is_new] = target_rows[target_idx[is_not_self]]
            top_k = (
                np.arange(len(rows))[:, None],
                np.lexsort((merged_indices, -merged_scores))[:, :k],
            )
            top_scores[rows], top_indices[rows] = (
                merged_scores[top_k],
                merged_indices[top_k],
            )
            thresholds[rows] = np.maximum(thresholds[rows], top_scores[rows, -1])
        return top_indices, top_scores

    def _meetings(
        self, probe_lists: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield batches of query indices for each probed cell, with the slice of its targets."""
        probes = probe_lists.flatten().to_numpy()
        order = np.argsort(probes, kind="stable")
        probes = probes[order]
        query_idx = probe_lists.value_parent_indices().to_numpy()[order]
        offsets = np.flatnonzero(np.diff(probes, prepend=-1, append=-1))
        cells = probes[offsets[:-1]]
        target_ranges = zip(
            self.cells.searchsorted(cells), self.cells.searchsorted(cells, "right")
        )
        for (start, end), (low, high) in zip(pairwise(offsets), target_ranges):
            if high > low:
                batch_size = _SCORES_PER_BATCH // (high - low) + 1
                for offset in range(start, end, batch_size):
                    yield query_idx[offset : min(offset + batch_size, end)], slice(
                        low, high
                    )

    def _reaching(
        self, queries: np.ndarray, targets: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scored pairs that meet a query's threshold and may be in its top ``k``.

        One matrix product prunes nearly all pairs; only the rest are rescored at full precision.
        """
        approx_scores = self.measure.scores(queries, targets)
        tolerance = _ROUNDING_TOLERANCE * (
            squared_norms(queries) + squared_norms(targets).max()
        )
        is_candidate = approx_scores >= (thresholds - tolerance)[:, None]
        if len(
            rows_over_k := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
        ):
            cutoff = (
                np.partition(approx_scores[rows_over_k], -k, axis=1)[:, -k]
                - tolerance[rows_over_k]
            )
            is_candidate[rows_over_k] = approx_scores[rows_over_k] >= cutoff[:, None]
        query_idx, target_idx = np.divmod(np.flatnonzero(is_candidate), len(targets))
        (scores,) = self.measure.pair_scores(
            queries[query_idx], targets[None, target_idx]
        )
        meets_threshold = scores >= thresholds[query_idx]
        return (
            query_idx[meets_threshold],
            target_idx[meets_threshold],
            scores[meets_threshold],
        )
