"""Unit tests for exact vector search within a single block that run without Spark."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfpick.functions.block_search import Block
from shelfpick.functions.cells import NormBands
from shelfpick.functions.vectors import to_list_array


def test_full_query_batch_searches_large_leaves_with_bounded_memory():
    rng = np.random.default_rng(8)
    queries = rng.normal(size=(4096, 16))
    targets = rng.choice([-1.0, 1.0], (1500, 16))
    scores = queries @ targets.T
    excluded = np.argsort(-scores)[:, :3]
    np.put_along_axis(scores, excluded, -np.inf, axis=1)
    block = Block(
        pa.table({"target": range(1500), "vector": to_list_array(targets)}), NormBands
    )
    query_batch = {"vector": to_list_array(queries), "barred": to_list_array(excluded)}
    query_batch = pa.table(
        {"query": range(4096), "floor": np.full(4096, -np.inf), **query_batch}
    )

    tracemalloc.start()
    try:
        top_k = pa.Table.from_batches(block.matches(query_batch, 5, ["query"]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    assert peak_bytes < 16 << 20
    actual = [
        [match["score"] for match in matches]
        for matches in top_k["matches"].to_pylist()
    ]
    np.testing.assert_allclose(actual, -np.sort(-scores)[:, :5])
