"""Peer group statistics and label alignment. ``members`` has ``feature`` and ``groups`` columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.columns import long_array_literal
from shelfpick.functions.vectors import to_matrix, squared_norms


def summarise_groups(
    members: DataFrame, num_features: int, *extra_aggs: Column
) -> DataFrame:
    """Return each group's size (``customers``), mean vector (``centre``), sum of squared distances
    to the centre (``ssd``) and any ``extra_aggs``. ``num_features`` is the vector length.
    """
    means = ", ".join(f"avg(feature[{i}])" for i in range(num_features))
    variances = " + ".join(f"var_pop(feature[{i}])" for i in range(num_features))
    return members.groupBy("groups").agg(
        F.count("*").alias("customers"),
        F.expr(f"array({means})").alias("centre"),
        F.expr(f"count(*) * ({variances})").alias("ssd"),
        *extra_aggs,
    )


def with_silhouette(members: DataFrame, num_features: int) -> DataFrame:
    """Add each member's ``silhouette`` coefficient, using squared Euclidean distance.

    The mean squared distance to a group's members equals the squared distance to their mean plus
    their variance, so per-group summaries avoid computing pairwise distances.
    """
    summaries = sorted(summarise_groups(members, num_features).collect())
    if len(summaries) < 2:
        return members.withColumn("silhouette", F.lit(0.0))
    labels, sizes, centres, ssds = map(np.array, zip(*summaries))

    @F.arrow_udf("double")
    def compute_silhouette(feature: pa.Array, groups: pa.Array) -> pa.Array:
        points = to_matrix(feature)
        centre_dists = np.column_stack(
            [squared_norms(points - centre) for centre in centres]
        )
        mean_dists = centre_dists + ssds / sizes
        row_idx = np.arange(len(points))
        group_idx = np.searchsorted(labels, groups.to_numpy())
        intra_dist = (
            mean_dists[row_idx, group_idx]
            * sizes[group_idx]
            / np.maximum(sizes[group_idx] - 1, 1)
        )
        mean_dists[row_idx, group_idx] = np.inf
        inter_dist = mean_dists.min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (sizes[group_idx] > 1) & (max_dist > 0)
        return pa.array(
            np.divide(
                inter_dist - intra_dist,
                max_dist,
                np.zeros(len(points)),
                where=is_defined,
            )
        )

    return members.withColumn("silhouette", compute_silhouette("feature", "groups"))


def align_group_labels(
    new_members: DataFrame, old_members: DataFrame, k: int
) -> DataFrame:
    """Return ``old_group`` and ``new_group``, both below ``k``, for each of ``new_members``.

    The new groups are relabelled so that as many customers as possible keep their previous label.
    """
    joined = new_members.select("cust_id", "groups").join(
        old_members.selectExpr("cust_id", "groups AS old_group"), "cust_id", "left"
    )
    overlap = np.zeros((k, k), np.int64)
    transitions = joined.dropna().groupBy("groups", "old_group").count()
    for group, old_group, num_customers in transitions.collect():
        overlap[group, old_group] = num_customers
    aligned_label = long_array_literal(solve_linear_assignment(overlap))[
        F.col("groups")
    ].cast("int")
    return joined.select("cust_id", "old_group", aligned_label.alias("new_group"))


def solve_linear_assignment(gain: np.ndarray) -> np.ndarray:
    """Assign a distinct column to each row of a square integer matrix, maximizing total gain.

    Uses successive shortest paths: rows are added one at a time along the maximum-gain augmenting
    path to an unassigned column, which keeps the assignment optimal.
    """
    size = len(gain)
    row_for_col = np.full(size, -1)
    for row in range(size):
        path_gain = gain[row].copy()
        predecessor = np.full(size, -1)
        pending = set(np.flatnonzero(row_for_col >= 0))
        while pending:
            col = pending.pop()
            new_gain = (
                path_gain[col] + gain[row_for_col[col]] - gain[row_for_col[col], col]
            )
            improved = new_gain > path_gain
            path_gain[improved], predecessor[improved] = new_gain[improved], col
            pending.update(np.flatnonzero(improved & (row_for_col >= 0)))
        free_cols = np.flatnonzero(row_for_col < 0)
        col = free_cols[path_gain[free_cols].argmax()]
        while predecessor[col] >= 0:
            row_for_col[col] = row_for_col[predecessor[col]]
            col = predecessor[col]
        row_for_col[col] = row
    return np.argsort(row_for_col)
