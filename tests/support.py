"""Test helpers and single-machine reference implementations for checking job output."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from shelfpick.plans import shared_sql
from shelfpick.plans.customers import USER_FEATURES_SCALED_SQL
from shelfpick.sources.shop import SCHEMAS


class Tables:
    """DuckDB views over a directory of shop tables stored as Parquet."""

    def __init__(self, path: str):
        self.path = path
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.execute(f"CREATE VIEW {name} AS FROM '{path}/{name}.parquet'")

    def __repr__(self) -> str:
        return f"Tables({self.path})"

    def sql(self, query: str) -> pa.Table:
        return pa.table(self.database.sql(query))

    def frame(self, query: str) -> pd.DataFrame:
        return self.sql(query).to_pandas()

    def ratings(self) -> pd.DataFrame:
        return self.frame(f"WITH {shared_sql.RATINGS_CTE} FROM ratings")

    def vectors(self) -> pd.Series:
        features = self.frame(f"{USER_FEATURES_SCALED_SQL} ORDER BY cust_id")
        return features.set_index("cust_id").feature


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order, with a float tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
        else:
            assert left.to_pylist() == right.to_pylist(), name


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing ``counter`` each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def collect_sorted_rows(df: pd.DataFrame, *columns: str) -> list[tuple]:
    """Return the given columns as a sorted list of tuples."""
    return sorted(zip(*(df[column] for column in columns)))


def to_matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=float)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def assert_ranked(
    df: pd.DataFrame, group_col: str, item_col: str, score_col: str, ascending=False
) -> None:
    """Assert that each group has unique items, ranked consecutively from 1 by ``score_col``."""
    for _, group in df.sort_values("rank").groupby(group_col):
        assert group["rank"].tolist() == list(range(1, len(group) + 1))
        assert group[item_col].is_unique
        assert (group[score_col] * (1 if ascending else -1)).is_monotonic_increasing


def reference_kmeans_distances(
    points: np.ndarray, centroids: np.ndarray, iterations: int = 20
) -> np.ndarray:
    """Run Lloyd's k-means and return the squared distance from each point to each centroid."""
    centroids = centroids.copy()
    for _ in range(iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return squared_distances(points, centroids)


def median_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the median cost of several independent runs with k-means++ initialisation."""
    costs = []
    for rng in map(np.random.default_rng, range(100, 105)):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (sq_dists := squared_distances(points, centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [
                    centroids,
                    points[rng.choice(len(points), p=sq_dists / sq_dists.sum())],
                ]
            )
        costs.append(reference_kmeans_distances(points, centroids).min(axis=1).sum())
    return float(np.median(costs))


def max_loss_ratio(
    ratings: pd.DataFrame,
    factors: pd.Series,
    fixed_factors: pd.Series,
    id_col: str,
    fixed_id_col: str,
) -> float:
    """Return the largest ratio of a factor's regularised loss to its least-squares optimum."""
    max_ratio = 1.0
    for factor_id, group in ratings.groupby(id_col):
        fixed, scores = (
            to_matrix(fixed_factors[group[fixed_id_col]]),
            group.score.to_numpy(),
        )
        penalty = 0.01 * len(group)
        optimum = np.linalg.solve(
            fixed.T @ fixed + penalty * np.eye(fixed.shape[1]), fixed.T @ scores
        )
        actual_loss, min_loss = (
            ((fixed @ vector - scores) ** 2).sum() + penalty * (vector**2).sum()
            for vector in (factors[factor_id].astype(float), optimum)
        )
        max_ratio = max(max_ratio, actual_loss / min_loss)
    return max_ratio


def expected_group_lists(tables: Tables, members: pd.DataFrame) -> pd.DataFrame:
    """Return each peer group's top 30 goods by purchase count, given members' ``groups`` IDs."""
    purchases = tables.frame(
        "SELECT cust_id, good_id FROM shop_orders JOIN order_items USING (ord_id)"
    )
    counts = (
        purchases.merge(members[["cust_id", "groups"]])
        .groupby(["groups", "good_id"])
        .size()
    )
    rankings = counts.reset_index(name="group_buy_count")
    rankings = rankings.sort_values(
        ["group_buy_count", "good_id"], ascending=[False, True]
    )
    rankings["rank"] = rankings.groupby("groups").cumcount() + 1
    return rankings[rankings["rank"] <= 30]
