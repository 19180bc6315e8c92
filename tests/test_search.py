"""Test vector search against brute-force scoring, with broadcast and cell-partitioned targets."""

import numpy as np
import pytest

from shelfpick.functions.cells import NormBands, VoronoiCells
from shelfpick.operators.probing import find_approximate_matches
from shelfpick.operators.search import BLOCK_ROWS, find_top_k_matches
from tests.support import assert_ranked, squared_distances

REFERENCE_SCORERS = {
    NormBands: lambda queries, targets: queries @ targets.T,
    VoronoiCells: lambda queries, targets: -squared_distances(queries, targets),
}


def make_edge_case_vectors(count: int, seed: int) -> np.ndarray:
    """Generate vectors with widely varying norms; one is zero and a third are identical."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 6)) * rng.lognormal(size=(count, 1))
    vectors[::3] = 1.0
    vectors[1] = 0.0
    return vectors


def table(spark, id_col: str, vectors: np.ndarray):
    return spark.createDataFrame(
        enumerate(vectors.tolist()), f"{id_col} int, vector array<double>"
    )


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS, 300])
@pytest.mark.parametrize("cells", REFERENCE_SCORERS)
def test_search_is_exact_and_skips_excluded_pairs(spark, cells, block_rows):
    queries = make_edge_case_vectors(400, 1)
    targets = make_edge_case_vectors(2500, 2)
    scores = REFERENCE_SCORERS[cells](queries, targets)
    top_nine = np.argsort(-scores[:50], axis=1)[:, :9].tolist()
    excluded = [
        (query, target)
        for query, top_targets in enumerate(top_nine)
        for target in top_targets
    ]
    excluded += [(50, target) for target in range(2500)] + [
        (52, target) for target in range(2497)
    ]
    scores[tuple(zip(*excluded))] = -np.inf

    actual = find_top_k_matches(
        table(spark, "query", queries),
        table(spark, "target", targets),
        12,
        cells,
        spark.createDataFrame(excluded, "query int, target int"),
        block_rows,
    ).toPandas()

    assert_ranked(actual, "query", "target", "score")
    np.testing.assert_allclose(
        actual.score, scores[actual["query"], actual.target], atol=1e-9
    )
    top_scores = -np.sort(-scores, axis=1)[:, :12]
    actual_scores = actual.sort_values(["query", "rank"]).score
    np.testing.assert_allclose(
        actual_scores, top_scores[np.isfinite(top_scores)], atol=1e-9
    )


@pytest.mark.parametrize("measure", REFERENCE_SCORERS)
def test_approximate_search_has_high_recall_and_scores_few_pairs(spark, measure):
    rng = np.random.default_rng(3)
    pairs_scored = spark.sparkContext.accumulator(0)
    queries = rng.normal(size=(300, 10))
    targets = rng.normal(size=(6000, 10))

    class CountingMeasure(measure):
        @staticmethod
        def pair_scores(left, right):
            pairs_scored.add(len(left) * len(right))
            return measure.pair_scores(left, right)

    inputs = table(spark, "query", queries), table(spark, "target", targets)
    actual = find_approximate_matches(*inputs, 10, CountingMeasure).toPandas()
    tenth_best_scores = np.sort(REFERENCE_SCORERS[measure](queries, targets), axis=1)[
        :, -10
    ]
    assert len(actual) == 3000
    assert (actual.score >= tenth_best_scores[actual["query"]] - 1e-9).mean() > 0.97
    assert pairs_scored.value / len(queries) < 15 * np.sqrt(len(targets))


@pytest.mark.parametrize("measure", REFERENCE_SCORERS)
def test_approximate_search_is_independent_of_partitioning(spark, settings, measure):
    queries, targets = (
        table(spark, name, make_edge_case_vectors(2000, 2))
        for name in ("query", "target")
    )
    baseline = sorted(
        find_approximate_matches(
            queries, targets, 5, measure, others_only=True
        ).collect()
    )
    assert len(baseline) == 10_000 and all(row.query != row.target for row in baseline)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = queries.repartition(3), targets.repartition(5)
    actual = find_approximate_matches(
        *inputs, 5, measure, others_only=True, block_rows=300
    )
    assert sorted(actual.collect()) == baseline


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS, 2])
def test_large_k_returns_all_targets_even_with_negative_scores(spark, block_rows):
    targets = np.array([[1.0, 0], [2, 0], [3, 0], [4, 0], [5, 0]])
    actual = find_top_k_matches(
        table(spark, "query", np.array([[-1.0, 0]])),
        table(spark, "target", targets),
        8,
        NormBands,
        block_rows=block_rows,
    )
    assert [row.target for row in actual.orderBy("rank").collect()] == [0, 1, 2, 3, 4]
