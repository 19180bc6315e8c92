"""Tests for running jobs from only the four shop tables and raw log files. Extra log lines are synthetic."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from shelfpick.plans import collaborative, logs, nightly, ranking
from shelfpick.sources import logs as log_files
from shelfpick.sources.files import MissingInputError
from shelfpick.sources.shop import Shop
from shelfpick.sources.warehouse import Warehouse
from tests.support import assert_ranked, assert_same_rows, collect_sorted_rows

PAIR_KEY = ["cust_id", "good_id"]


@pytest.fixture
def raw_shop(odd, tmp_path) -> Path:
    folder = tmp_path / "shop"
    (folder / "logs").mkdir(parents=True)
    for name in ("goods", "customs", "shop_orders", "order_items"):
        shutil.copy(f"{odd.path}/{name}.parquet", folder)
    for name, rows in odd.frame("FROM action_log").groupby("log_file"):
        (folder / "logs" / name).write_text(
            "".join(f"{line}\n" for line in rows.line), "utf-8"
        )
    return folder


def test_nightly_job_runs_without_log_table(spark, odd, raw_shop, tmp_path):
    out = tmp_path / "out"
    served = nightly.nightly_recommendations(spark, raw_shop, out).toPandas()
    assert_ranked(served, "cust_id", "good_id", "probability")
    ranked = (
        ranking.lr_rank(spark, odd.path, out, reuse=True)
        .toPandas()
        .round({"probability": 7})
    )
    for source, folder in (("hot", "hot"), ("group", "peer_group"), ("als", "als")):
        published = pd.read_parquet(
            out / f"{folder}_recall", columns=[*PAIR_KEY, "rank"]
        )
        ranked = ranked.merge(
            published.rename(columns={"rank": f"{source}_rank"}), how="left"
        )
    served = served.round({"probability": 7}).fillna(0)
    assert collect_sorted_rows(served, *served) == collect_sorted_rows(
        ranked.fillna(0), *served
    )

    with pytest.raises(MissingInputError):
        nightly.nightly_recommendations(
            spark, raw_shop, out, log_dir=tmp_path / "nowhere"
        )
    assert Warehouse(spark, out).read(nightly.RECOMMENDATIONS_FOLDER).count() == len(
        served
    )


def test_other_jobs_discover_log_files_in_shop_folder(spark, odd, raw_shop):
    assert_same_rows(Shop(spark, raw_shop).log.toArrow(), odd.sql("FROM action_log"))
    assert (
        collaborative.als_factors(spark, raw_shop).count()
        == odd.ratings()[PAIR_KEY].nunique().sum()
    )


def test_ingested_log_is_usable_in_place_of_archive(spark, odd, raw_shop, tmp_path):
    loaded = logs.action_log_load(spark, tmp_path / "tables", raw_shop / "logs")
    assert_same_rows(loaded.toArrow(), odd.sql("FROM action_log"))
    scores = logs.action_scores(spark, tmp_path / "tables")
    assert_same_rows(scores.toArrow(), odd.sql(logs.ACTION_SCORES_SQL))


def test_incremental_load_reads_only_new_and_changed_files(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "logs"
    files_read = []
    with_origin = log_files._with_origin

    def with_origin_spy(lines):
        files_read.extend(lines.inputFiles())
        return with_origin(lines)

    def write_and_load(contents: dict[str, str]) -> Counter:
        files_read.clear()
        for name, text in contents.items():
            (folder / name).write_text(text)
        return Counter(map(tuple, logs.action_log_load(spark, tmp_path).collect()))

    monkeypatch.setattr(log_files, "_with_origin", with_origin_spy)
    folder.mkdir()
    assert not write_and_load({})
    special_name = "a b+%20[1]-2024-05-01.log"
    day1 = date(2024, 5, 1)
    day2 = date(2024, 5, 2)
    undated = {"c-2024-02-30.log": "no\n", "error.log": "no\n"}
    write_and_load(
        {
            special_name: "x\n\nx\n",
            "b-2024-05-01.log": "old\n",
            "d-2024-05-01.txt": "no\n",
            **undated,
        }
    )
    row_counts = write_and_load(
        {"b-2024-05-01.log": "changed\n", "b-2024-05-02.log": " new "}
    )
    assert len(files_read) == 2
    assert row_counts == {
        (special_name, day1, "x"): 2,
        (special_name, day1, ""): 1,
        ("b-2024-05-01.log", day1, "changed"): 1,
        ("b-2024-05-02.log", day2, " new "): 1,
    }
    assert write_and_load({}) == row_counts and not files_read
    reported = Warehouse(spark, tmp_path).read(logs.UNDATED_FILES_FOLDER)
    assert sorted(name for (name,) in reported.collect()) == list(undated)
