"""k-means clustering of customer ``feature`` vectors. Tasks emit only per-cluster sums.

Sampling uses hashes of ``cust_id`` and sums are exact, so the clusters do not depend on row order
or partitioning.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.vectors import to_matrix, nearest_centre, squared_norms

# Values are summed as two integers, in units of 1/_FIXED_POINT_SCALE and its square. Unlike
# floating-point sums, integer sums do not depend on row order.
_FIXED_POINT_SCALE = float(1 << 26)
# Above this many tasks, partial sums are aggregated in a shuffle before being collected.
_MAX_TASKS_COLLECTED = 64
_SEEDING_PASSES = 3
_SEEDS_PER_CENTRE = 3


def fit_centres(vectors: DataFrame, k: int, iterations: int, seed: int) -> np.ndarray:
    """Fit ``k`` centres, one per row, or fewer if there are not enough distinct vectors."""
    with _cached(vectors.select("cust_id", "feature")) as points:
        centres, _ = _run_lloyd_iterations(
            points, _init_centres(points, [k], seed), iterations
        )
    return centres[0] if centres else np.empty((0, 0))


def assign(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's index (``groups``) and squared distance (``sq_distance``)."""

    @F.arrow_udf("groups int, sq_distance double")
    def find_nearest(feature: pa.Array) -> pa.Array:
        labels, distances = nearest_centre(to_matrix(feature), centres)
        columns = [pa.array(labels, pa.int32()), pa.array(distances)]
        return pa.StructArray.from_arrays(columns, ["groups", "sq_distance"])

    return vectors.withColumn("nearest", find_nearest("feature")).select(
        *vectors.columns, "nearest.*"
    )


def first_vectors(vectors: DataFrame, order_by: Sequence, limit: int) -> np.ndarray:
    """Collect the first ``limit`` vectors, sorted by ``order_by``, into a matrix."""
    rows = vectors.orderBy(*order_by).limit(limit).select("feature").collect()
    return np.array([row.feature for row in rows])


def refine_centres(
    vectors: DataFrame, initial_centres: Sequence[np.ndarray], iterations: int
) -> tuple[list[np.ndarray], list[float]]:
    """Run Lloyd's algorithm from several sets of initial centres; return final centres and costs.

    All sets share each pass over the data, and converged sets are skipped. The result does not
    depend on row order or partitioning. Features must be scaled.
    """
    with _cached(vectors.select("feature")) as points:
        return _run_lloyd_iterations(points, initial_centres, iterations)


def sweep_costs(
    vectors: DataFrame, k_values: Sequence[int], iterations: int, seed: int
) -> list[tuple[int, float]]:
    """Return the clustering cost for each k in ``k_values``, or an empty list for empty input."""
    with _cached(vectors.select("cust_id", "feature")) as points:
        _, costs = _run_lloyd_iterations(
            points, _init_centres(points, k_values, seed), iterations
        )
    return list(zip(k_values, costs))


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _run_lloyd_iterations(
    points: DataFrame, initial_centres: Sequence[np.ndarray], iterations: int
) -> tuple[list[np.ndarray], list[float]]:
    centres = list(initial_centres)
    costs = [0.0] * len(initial_centres)
    active_runs = list(range(len(initial_centres)))
    for iteration in range(iterations + 1):
        if not active_runs:
            break
        totals = _cluster_totals(points, [centres[run] for run in active_runs])
        for run, run_totals in zip(list(active_runs), totals):
            counts = run_totals[:, :1]
            sums = run_totals[:, 2:]
            costs[run] = float(run_totals[:, 1].sum())
            means = np.divide(sums, counts, out=centres[run].copy(), where=counts > 0)
            if iteration == iterations or np.array_equal(means, centres[run]):
                active_runs.remove(run)
            else:
                centres[run] = means
    return centres, costs


def _init_centres(
    points: DataFrame, k_values: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Initialize centres for each of ``k_values`` with scalable k-means++ (Bahmani et al., 2012).

    Each pass samples rows in proportion to their squared distance from the nearest existing
    candidate. The candidates, weighted by the number of rows assigned to them, then approximate
    the full dataset.
    """
    candidates = first_vectors(
        points, [F.xxhash64(F.lit(seed), "cust_id"), "cust_id"], 1
    )
    if not len(candidates):
        return []
    for step in range(_SEEDING_PASSES):
        uniform = F.xxhash64(F.lit(seed), F.lit(step), "cust_id") / 2.0**64 + 0.5
        # Taking the smallest exponential keys gives a weighted sample without replacement.
        sample_key = F.try_divide(-F.log(uniform), "sq_distance")
        # Rows equal to a candidate sort last and are deduplicated. Filtering them out would make
        # Spark compute the distances twice, with a second Python worker in every task.
        order_by = [F.col("sq_distance") == 0, sample_key, "cust_id"]
        sampled = first_vectors(
            assign(points, candidates), order_by, _SEEDS_PER_CENTRE * max(k_values)
        )
        candidates = np.unique([*candidates, *sampled], axis=0)
    weights = _cluster_totals(points, [candidates])[0][:, 0]
    rng = np.random.default_rng(seed)
    return [_weighted_kmeans_plus_plus(candidates, weights, k, rng) for k in k_values]


def _weighted_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``k`` centres by weight times squared distance to the nearest chosen centre."""
    centres = [rng.choice(candidates, p=weights / weights.sum())]
    costs = weights * squared_norms(candidates - centres[0])
    while len(centres) < k and costs.any():
        centres.append(rng.choice(candidates, p=costs / costs.sum()))
        costs = np.minimum(costs, weights * squared_norms(candidates - centres[-1]))
    return np.array(centres)


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Split ``values`` into coarse and fine integer-valued fixed-point components."""
    coarse = np.floor(values * _FIXED_POINT_SCALE)
    return np.stack(
        [coarse, np.rint((values * _FIXED_POINT_SCALE - coarse) * _FIXED_POINT_SCALE)]
    )


def _cluster_totals(
    points: DataFrame, centre_sets: list[np.ndarray]
) -> list[np.ndarray]:
    """For each set, return a row per centre: point count, sum of squared distances, vector sum."""
    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    shape = (end_offsets[-1], centre_sets[0].shape[1] + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, *shape), np.int64)
        for batch in batches:
            matrix = to_matrix(batch["feature"])
            values = _to_fixed_point(
                np.column_stack([np.ones((len(matrix), 2)), matrix])
            )
            for centres, end in zip(centre_sets, end_offsets):
                labels, distances = nearest_centre(matrix, centres)
                values[:, :, 1] = _to_fixed_point(distances)
                membership = np.eye(len(centres))[:, labels]
                totals[:, end - len(centres) : end] += (membership @ values).astype(
                    np.int64
                )
        coarse, fine = totals.reshape(2, -1)
        yield pa.record_batch(
            {"cell": np.arange(len(coarse)), "coarse": coarse, "fine": fine}
        )

    sums = points.select("feature").mapInArrow(
        sum_partition, "cell bigint, coarse bigint, fine bigint"
    )
    if points.rdd.getNumPartitions() > _MAX_TASKS_COLLECTED:
        sums = sums.groupBy("cell").sum("coarse", "fine")
    flat_indices, *components = (column.to_numpy() for column in sums.toArrow().columns)
    coarse, fine = totals = np.zeros((2, np.prod(shape)), np.int64)
    for total, component in zip(totals, components):
        np.add.at(total, flat_indices, component)
    return np.split(
        ((coarse + fine / _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE).reshape(shape),
        end_offsets[:-1],
    )
