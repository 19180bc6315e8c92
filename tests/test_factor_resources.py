"""Tests for disk usage during ALS training."""

import time
from pathlib import Path

from shelfpick.operators.factors import FactorModel
from shelfpick.plans import collaborative as jobs
from shelfpick.sources.scratch import IterationCheckpoint, get_scratch_root


def list_shuffle_ids_on_disk(spark) -> set[str]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    roots = (Path(local_dir.getPath()) for local_dir in disk_manager.localDirs())
    return {
        path.name.split("_")[1]
        for root in roots
        for path in root.glob("*/shuffle_*.data")
    }


def test_tuning_cleans_up_shuffle_files_and_model_checkpoints(spark, odd, monkeypatch):
    scratch_root = Path(get_scratch_root(spark))
    initial_checkpoints = set(scratch_root.rglob("state-*"))
    prior_ids = set()
    store = IterationCheckpoint.store
    fit = FactorModel.fit
    shuffle_counts = []

    def fit_spy(*args):
        prior_ids.update(list_shuffle_ids_on_disk(spark))
        return fit(*args)

    def store_spy(checkpoint, df):
        stored = store(checkpoint, df)
        time.sleep(0.2)
        shuffle_counts.append(len(list_shuffle_ids_on_disk(spark) - prior_ids))
        return stored

    monkeypatch.setattr(FactorModel, "fit", fit_spy)
    monkeypatch.setattr(IterationCheckpoint, "store", store_spy)
    assert jobs.als_tuning(spark, odd.path, [5], [0.1, 1.0]).count() == 2
    # Each fit runs 40 shuffles, with 10 between consecutive checkpoints.
    assert max(shuffle_counts) < 20
    assert set(scratch_root.rglob("state-*")) == initial_checkpoints
