"""Tests for the shuffle volume of vector searches."""

import numpy as np

from shelfpick.functions.cells import NormBands, VoronoiCells
from shelfpick.operators import probing, search
from tests.test_search import table


def test_lists_finalized_in_first_block_are_not_reranked(spark, monkeypatch):
    rng = np.random.default_rng(4)
    original_merge = search.merged_lists
    merge_input_counts = []
    queries = rng.normal(size=(200, 4))
    targets = rng.normal(size=(2000, 4)) * rng.lognormal(size=(2000, 1))

    def merge_spy(initial, additional, size):
        merge_input_counts.append(initial.count())
        return original_merge(initial, additional, size)

    monkeypatch.setattr(search, "merged_lists", merge_spy)
    inputs = table(spark, "query", queries), table(spark, "target", targets)
    top_k_lists = sorted(
        search.find_top_k_lists(*inputs, 5, NormBands, block_rows=800).collect()
    )
    actual = [[match.target for match in row.matches] for row in top_k_lists]
    assert actual == np.argsort(-queries @ targets.T)[:, :5].tolist()
    assert merge_input_counts[0] < len(queries) / 10


def test_approximate_search_replicates_blocks_for_only_two_passes(spark, monkeypatch):
    rng = np.random.default_rng(6)
    original_visit_blocks = probing.visit_blocks
    query_counts = []
    vectors = rng.normal(size=(1500, 3))
    inputs = table(spark, "query", vectors), table(spark, "target", vectors)
    single_block_matches = sorted(
        probing.find_approximate_matches(*inputs, 5, VoronoiCells).collect()
    )

    def visit_blocks_spy(routed_queries, *args):
        query_counts.append(routed_queries.count())
        return original_visit_blocks(routed_queries, *args)

    monkeypatch.setattr(probing, "visit_blocks", visit_blocks_spy)
    actual = probing.find_approximate_matches(*inputs, 5, VoronoiCells, block_rows=800)
    assert sorted(actual.collect()) == single_block_matches
    assert len(query_counts) == 2 and query_counts[0] == len(vectors)
