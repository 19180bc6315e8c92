"""Test the rating k-core, connected components and biases against reference implementations."""

import numpy as np
import pandas as pd
import pytest

from shelfpick.operators.components import label_connected_components
from shelfpick.operators.rating_graph import compute_k_core
from shelfpick.plans import ratings as jobs
from tests.support import collect_sorted_rows


def reference_k_core(ratings: pd.DataFrame, min_degree: int) -> pd.DataFrame:
    while True:
        degrees = [
            ratings.groupby(key).score.transform("size")
            for key in ("cust_id", "good_id")
        ]
        meets_min_degree = np.minimum(*degrees) >= min_degree
        if meets_min_degree.all():
            return ratings
        ratings = ratings[meets_min_degree]


def reference_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("minimum", [3, 5])
def test_k_core_matches_iterative_pruning(results, odd, minimum):
    for tables, core in results(jobs.ratings_core, minimum=minimum):
        expected = reference_k_core(tables.ratings(), minimum)
        # The edge-case dataset is too sparse to have a 5-core, so every rating is pruned.
        assert expected.empty == (tables is odd and minimum == 5)
        assert len(expected) < len(tables.ratings())
        assert collect_sorted_rows(core, *core.columns) == collect_sorted_rows(
            expected, "cust_id", "good_id", "score"
        )


def test_k_core_prunes_long_chain_until_convergence(spark):
    core_edges = [(f"c{a}", f"g{b}", 1) for a in (0, "x") for b in (0, "x")]
    chain_edges = [
        (f"c{step + 1}", f"g{step + offset}", 1)
        for step in range(7)
        for offset in (0, 1)
    ]
    ratings = spark.createDataFrame(
        core_edges + chain_edges, "cust_id string, good_id string, score bigint"
    )
    assert sorted(map(tuple, compute_k_core(ratings, 2).collect())) == sorted(
        core_edges
    )


def test_components_are_labelled_by_min_customer_id(results):
    for tables, members in results(jobs.rating_components):
        pairs = collect_sorted_rows(tables.ratings(), "cust_id", "good_id")
        expected = []
        for component in reference_components(
            (("customer", a), ("good", b)) for a, b in pairs
        ):
            customers = [node_id for side, node_id in component if side == "customer"]
            summary = (min(customers), len(customers), len(component) - len(customers))
            expected += [(*member, *summary) for member in component]
        assert collect_sorted_rows(members, *members.columns) == sorted(expected)


def test_component_labels_separate_chains_stars_and_pairs(spark):
    edges = [(step, step + 1) for step in range(600)]
    edges += [(1000, leaf) for leaf in range(1001, 1400)]
    edges += [(node, node + 1) for node in range(2000, 2100, 2)]
    labels = label_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).toPandas()
    assert labels.node.is_unique
    assert {
        frozenset(nodes) for _, nodes in labels.groupby("label").node
    } == reference_components(edges)


def test_biases_match_zero_initialized_alternating_updates(results):
    for tables, actual in results(jobs.rating_bias_baseline):
        ratings = tables.ratings()
        residual = ratings.score - ratings.score.mean()
        other_bias = 0.0
        expected = {}
        for side, key in [("good", "good_id"), ("customer", "cust_id")] * 20:
            grouped = (residual - other_bias).groupby(ratings[key])
            expected[side] = pd.DataFrame({"n": grouped.size(), "sum": grouped.sum()})
            expected[side]["bias"] = grouped.sum() / (grouped.size() + 10)
            other_bias = ratings[key].map(expected[side].bias)

        expected = pd.concat(expected).sort_index()
        actual = actual.set_index(["side", "id"]).sort_index()
        assert actual.index.tolist() == expected.index.tolist()
        assert actual.ratings.tolist() == expected.n.tolist()
        np.testing.assert_allclose(actual.bias, expected.bias, atol=1e-9)
        np.testing.assert_allclose(actual.mean_score, ratings.score.mean())
