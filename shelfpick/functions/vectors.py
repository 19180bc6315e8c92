"""NumPy operations on an Arrow batch of vectors with the same dimension."""

import numpy as np
import pyarrow as pa

_TIE_TOLERANCE = 1e-9


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty list column to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    num_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def to_match_array(
    targets: pa.Table, indices: np.ndarray, scores: np.ndarray
) -> pa.ListArray:
    """Build a list of scored ``targets`` for each row of ``indices``, skipping -1 padding."""
    is_valid = indices >= 0
    entries = targets.take(indices[is_valid]).append_column(
        "score", pa.array(scores[is_valid])
    )
    fields = [column.combine_chunks() for column in entries.columns]
    offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, entries.column_names)
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=-1)


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the ``points`` by ``targets`` squared distance matrix with one matrix product."""
    distances = points @ (-2 * targets.T)
    distances += squared_norms(targets)
    distances += squared_norms(points)[:, None]
    return distances


def nearest_centre(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid (lowest index on ties) and the squared distance to it.

    Rounding in a matrix product depends on the batch shape, so near ties are recomputed directly.
    This makes each point's result independent of batching.
    """
    distances = squared_distances(points, centroids)
    nearest = distances.argmin(axis=1)
    min_distances = np.take_along_axis(distances, nearest[:, None], axis=1)
    near_ties = np.flatnonzero(
        (distances <= min_distances + _TIE_TOLERANCE).sum(axis=1) > 1
    )
    nearest[near_ties] = squared_norms(points[near_ties, None] - centroids).argmin(
        axis=1
    )
    return nearest, squared_norms(points - centroids[nearest])
