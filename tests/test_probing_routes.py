"""Tests for the number of blocks each query is routed to in approximate search."""

import numpy as np
import pytest

from shelfpick.functions.cells import NormBands, VoronoiCells
from shelfpick.operators.probing import _CellLayout


@pytest.mark.parametrize("measure", [NormBands, VoronoiCells])
def test_query_routes_to_few_blocks_without_duplicate_cells(measure):
    rng = np.random.default_rng(5)
    centroids = np.unique(
        rng.normal(size=(4000, 4)) * rng.lognormal(size=(4000, 1)), axis=0
    )
    queries = rng.normal(size=(200, 4))
    routes = (
        _CellLayout(centroids, np.full(4000, 10), measure, 1000)
        .routes(queries, 40, 100)
        .to_pylist()
    )
    for route, ranked_cells in zip(
        routes, np.argsort(-measure.scores(queries, centroids)), strict=True
    ):
        assert sorted(cell for visit in route for cell in visit["cells"]) == sorted(
            ranked_cells[:40]
        )
        assert ranked_cells[0] in route[0]["cells"]
    assert np.mean([len(route) for route in routes]) < 7
