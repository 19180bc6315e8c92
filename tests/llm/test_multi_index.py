"""Test the inverted multi-index against brute-force nearest neighbour search."""

from functools import reduce
from math import inf, nan
from operator import add

import numpy as np
import pyarrow as pa

from shelfpick.llm import jobs
from shelfpick.llm.multi_index import (
    Codebooks,
    MultiIndex,
    find_nearest_neighbours,
    prepare_vectors,
)
from shelfpick.sources.scratch import materialize
from tests.llm.corpora import sample_dir, read_sample_rows, with_conflicting_columns


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    rows = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(rows))


def find_exact_neighbours(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    """Return the exact top k in the search's row format, summing scores in dimension order."""
    neighbours = []
    for query_id in query_ids:
        scores = reduce(add, (vectors * vectors[query_id]).T)
        ranked = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        neighbours += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked[:k], 1)
        ]
    return neighbours


def compute_recall(actual: list, expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    pairs = [
        {(query_id, *rest) for query_id, _, *rest in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_walk_visits_each_cell_once_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    distances = np.add.outer(
        codebooks.first @ -query[:2], codebooks.second @ -query[2:]
    )
    assert list(codebooks.walk(query)) == np.argsort(distances.ravel()).tolist()


def test_exhaustive_search_is_exact_and_tiling_does_not_affect_results(
    spark, no_broadcast
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 7)) * rng.lognormal(size=(600, 1))
    vectors[::3] = vectors[0] * 9
    vectors_df = materialize(prepare_vectors(table(spark, enumerate(vectors)), 7))
    index = MultiIndex(vectors_df)
    queries = vectors_df.filter("vec_id % 10 = 0")

    def search(probes: int, **kwargs: int) -> list:
        return sorted(index.search(queries, 5, probes, **kwargs).collect())

    assert index.sizes.sum() == 600
    assert search(10_000, tile_size=70) == find_exact_neighbours(
        vectors, range(0, 600, 10), 5
    )
    assert search(3) == search(3, tile_size=40, queries_per_task=9)


def test_clustered_vectors_need_few_probes_even_for_unsampled_queries(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 16))[np.arange(6000) % 60] + rng.normal(
        0, 0.2, (6000, 16)
    )
    vectors_df = materialize(prepare_vectors(table(spark, enumerate(vectors)), 16))
    index = MultiIndex(vectors_df, sample_size=2000)
    queries = vectors_df.filter("vec_id % 7 = 0")
    probes = index.probes_for(queries, 10, recall=0.95, sample_size=200)
    actual = sorted(index.search(queries, 10, probes).collect())
    assert (
        compute_recall(actual, find_exact_neighbours(vectors, range(0, 6000, 7), 10))
        >= 0.9
    )
    assert probes < np.count_nonzero(index.sizes) / 4


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (0, [1.0, 0.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0, 0.0]),
        (4, [-1.0, 1.0, 0.0]),
    ]
    duplicates = [valid[0], (4, [7.0, 7.0, 7.0])]
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [nan, 1.0, 1.0],
        [1.0, -inf, 1.0],
    ]
    df = table(
        spark, [*valid, *duplicates, *enumerate(invalid, 20), (None, [9.0, 9.0, 9.0])]
    )
    neighbours = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 20"))
    assert sorted(neighbours.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]

    one_row_df = df.filter("vec_id = 3")
    for candidates, queries in (
        (df.limit(0), df),
        (df, df.limit(0)),
        (one_row_df, one_row_df),
    ):
        result = find_nearest_neighbours(candidates, queries)
        assert result.isEmpty() and result.dtypes == neighbours.dtypes


def test_recall_on_sample_data(spark):
    rows = sorted(read_sample_rows("embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    actual = sorted(jobs.embedding_neighbours(spark, sample_dir()).collect())
    assert (
        compute_recall(
            actual, find_exact_neighbours(vectors, range(0, len(rows), 20), 20)
        )
        >= 0.95
    )
