"""Tests for the volume of data sent between tasks during ALS training."""

import numpy as np
import pyarrow as pa
import pytest

from shelfpick.functions.packing import compress_array, restored
from shelfpick.operators.als import AlsSettings, _Layout
from shelfpick.operators.factors import FactorModel
from shelfpick.sizing import estimated_bytes
from shelfpick.sources.scratch import IterationCheckpoint, materialize


def test_multi_block_fit_matches_baseline_with_bounded_vector_replication(
    spark, monkeypatch
):
    n_items = 2000
    original_store = IterationCheckpoint.store
    checkpoint_sizes = []
    pairs = spark.range(80_000).selectExpr(
        "int(id % 1500) uid", f"pmod(hash(id), {n_items}) gid"
    )
    ratings = materialize(
        pairs.distinct().selectExpr(
            "*",
            "string(uid) cust_id",
            "string(gid) good_id",
            "1 + pmod(hash(uid, gid), 8) score",
        )
    )
    baseline = FactorModel.fit(ratings, AlsSettings(iterations=2))

    def store_spy(checkpoint, df):
        stored = original_store(checkpoint, df)
        checkpoint_sizes.append(estimated_bytes(stored))
        return stored

    monkeypatch.setattr(IterationCheckpoint, "store", store_spy)
    model = FactorModel.fit(ratings, AlsSettings(iterations=2, ratings_per_task=7000))
    assert (
        max(checkpoint_sizes)
        < 4 * n_items * model.settings.factors * np.float32().itemsize
    )
    assert sorted(model.as_table().collect()) == sorted(baseline.as_table().collect())


@pytest.mark.parametrize(("ids", "ratings_each"), [(5_000_000, 5), (7_000_000, 25)])
def test_layout_uses_one_receiver_per_block_for_sparse_or_large_inputs(
    ids, ratings_each
):
    layout = _Layout.of(ids * ratings_each, ids, 12, AlsSettings())
    assert (layout.receivers, layout.readers) == (layout.blocks, 1)


@pytest.mark.parametrize(
    "values",
    [
        np.array([[0.1, -0.0, np.inf], [np.nan, 1e-42, -3e38]], np.float32),
        np.array([0, -1, 2**63 - 1]),
        np.array([True, False]),
        np.zeros(0, np.int32),
    ],
)
def test_compression_round_trip_is_lossless(values):
    assert (
        restored(pa.scalar(compress_array(values)), values.dtype.type).tobytes()
        == values.tobytes()
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_densely_rated_vectors_are_written_once_per_half_step(
    spark, monkeypatch, implicit
):
    n_ids = 600
    original_store = IterationCheckpoint.store
    copies_per_vector = []
    pairs = spark.range(60_000).selectExpr(
        f"int(id % {n_ids}) uid", f"pmod(hash(id), {n_ids}) gid"
    )
    ratings = materialize(
        pairs.distinct().selectExpr(
            "*",
            "string(uid) cust_id",
            "string(gid) good_id",
            "1 + pmod(hash(uid, gid), 8) score",
        )
    )
    baseline = FactorModel.fit(ratings, AlsSettings(iterations=2, implicit=implicit))

    def store_spy(checkpoint, df):
        stored = original_store(checkpoint, df)
        id_gaps = stored.toArrow()["id_gaps"].drop_null()
        copies_per_vector.append(
            sum(len(restored(gaps, np.int32)) for gaps in id_gaps) / n_ids
        )
        return stored

    monkeypatch.setattr(IterationCheckpoint, "store", store_spy)
    multi_block_settings = AlsSettings(
        iterations=2, implicit=implicit, ratings_per_task=5000
    )
    models = FactorModel.fit(ratings, multi_block_settings), baseline
    assert set(copies_per_vector) == {1}
    actual, expected = (
        [row.factors for row in sorted(m.as_table().collect())] for m in models
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-4, atol=1e-6)
