"""Tests for running the recall batch from the CLI and for README coverage of the jobs."""

from datetime import date
from pathlib import Path

import pytest

from shelfpick.cli import find_jobs, main
from shelfpick.plans.hot import HOT_RECALL_SQL


def get_file_mtimes(*folders: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for folder in folders for path in folder.iterdir()
    }


def test_cli_runs_job_with_options(spark, preferred_settings, odd, tmp_path):
    options = (
        f"--data-dir {odd.path} --output-dir {tmp_path} --result-dir {tmp_path}/result"
    )
    main(f"recall_batch_run {options} --stages sellable hot --as-of 2024-06-01".split())
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        odd.sql(HOT_RECALL_SQL)
    )

    with pytest.raises(SystemExit, match="'order_items' is missing"):
        main(["hot_goods", "--data-dir", str(tmp_path)])


def test_every_job_is_in_the_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []
