"""Tests for log files, scratch files, versioned tables and the jobs that maintain those tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfpick.plans import catalogue, customers, logs
from shelfpick.session import run_concurrently
from shelfpick.sources import files
from shelfpick.sources.logs import read_log_files, restore_log_files
from shelfpick.sources.scratch import materialize, get_scratch_root, working_files
from shelfpick.sources.shop import Shop
from shelfpick.sources.versioned import VersionedTable
from shelfpick.sources.warehouse import Warehouse
from tests.made_up_shop import EDGE_CASE_LINES
from tests.support import assert_same_rows

SCHEMA = "key string, value int"


def test_reads_only_log_files_and_quarantines_short_lines(spark, empty, tmp_path):
    # These log lines are synthetic.
    folder = tmp_path / "logs"
    (folder / "web1").mkdir(parents=True)
    (folder / "a.log").write_bytes("BUY t 客 g app\r\n\ncut short \n".encode())
    (folder / "web1" / "b.log").write_text("BROWSE t c g app")
    (folder / "notes.txt").write_text("this is not a log line")
    (folder / "a.log.partial").write_text("BUY t c g app")

    actions = logs.parse_action_log(spark, empty.path, tmp_path / "out", str(folder))
    assert sorted(row.cust_id for row in actions.collect()) == ["c", "客"]
    rejects = Warehouse(spark, tmp_path / "out").read(logs.SHORT_LINES_FOLDER)
    assert sorted(row.line for row in rejects.collect()) == ["", "cut short "]


def test_restored_log_files_contain_archived_lines(spark):
    lines = spark.sparkContext.parallelize(
        [(line,) for line in EDGE_CASE_LINES], len(EDGE_CASE_LINES)
    )
    restored = read_log_files(spark, restore_log_files(lines.toDF("line string")))
    assert sorted(row.line for row in restored.collect()) == sorted(EDGE_CASE_LINES)


def test_working_files_use_scratch_root_and_are_deleted_on_context_exit(spark):
    def write_scratch_file() -> Path:
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    unscoped_path = write_scratch_file()
    with working_files(spark):
        scoped_paths = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(
            path.exists() and path.is_relative_to(get_scratch_root(spark))
            for path in scoped_paths
        )
    assert unscoped_path.exists()
    assert not any(path.exists() for path in scoped_paths)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), SCHEMA, key=["key"], merge_after=2)


def contents(table: VersionedTable, keys=None) -> list[tuple]:
    return sorted(map(tuple, table.read(keys).collect()))


def get_input_folders(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles()}


def test_small_batch_reads_and_compacts_only_affected_partition(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], "length(key)", merge_after=2
    )
    table.upsert(
        0, spark.createDataFrame([("k" * size, 0) for size in range(1, 6)], SCHEMA)
    )
    untouched = {
        folder for folder in get_input_folders(table.read()) if folder.name != "part=2"
    }
    for version in (1, 2):
        batch = spark.createDataFrame([("kk", version)], SCHEMA)
        assert {
            folder.name for folder in get_input_folders(table.read(batch.select("key")))
        } == {"part=2"}
        table.upsert(version, batch)
    assert len(untouched) == 4 and len(get_input_folders(table.read()) - untouched) == 1
    assert contents(table)[:3] == [("k", 0), ("kk", 2), ("kkk", 0)]


def test_appends_are_compacted_once_and_survive_truncated_version_hint(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, merge_after=1)
    for version in range(4):
        table.upsert(version, spark.sql("SELECT 'same' AS key, 1 AS value"))
    (tmp_path / "_latest.json").write_bytes(b"")
    assert contents(table) == [("same", 1)] * 4
    assert len(get_input_folders(table.read())) == 2


def test_failed_publish_preserves_existing_output(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path)
    original_rename = files.rename

    def fail_staging_rename(session, source, target):
        if "_staging" in source:
            raise ConnectionError
        original_rename(session, source, target)

    warehouse.publish("list", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.publish("list", spark.range(9).filter("assert_true(id < 8) IS NULL"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "rename", fail_staging_rename)
        warehouse.publish("list", spark.range(9))
    assert spark.read.parquet(warehouse.path("list")).count() == 3
    assert warehouse.publish("list", spark.range(5)).count() == 5


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, table):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, SCHEMA)

    assert contents(table) == []
    table.upsert(0, make_df(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.upsert(
        1,
        make_df(("a", 3), ("c", 2)),
        delete=make_df(("b", 0), ("c", 0), ("unknown", 0)),
    )
    assert contents(table) == [("a", 3), ("c", 2)]

    table.upsert(2, make_df(("d", 1)), note="third")
    assert len(get_input_folders(table.read())) == 1
    assert table.note() == "third"
    table.upsert(3, make_df(("b", 5)), delete=make_df(("d", 0)))
    assert contents(table) == [("a", 3), ("b", 5), ("c", 2)]
    assert contents(table, make_df(("b", 0), ("d", 0)).select("key")) == [("b", 5)]

    table.replace(4, make_df(("z", 9)))
    assert contents(table) == [("z", 9)]


def test_replayed_or_failed_commit_leaves_table_unchanged(spark, table):
    initial_df = spark.createDataFrame([("a", 1)], SCHEMA)
    table.upsert(0, initial_df)
    table.upsert(0, initial_df.withColumn("value", F.lit(2)))
    with pytest.raises(PySparkException):
        table.upsert(
            1, initial_df.withColumn("value", F.raise_error("lost").cast("int"))
        )
    assert contents(table) == [("a", 1)]

    table.upsert(1, initial_df.withColumn("value", F.lit(3)))
    with pytest.raises(ValueError, match="lost its checkpoint"):
        table.upsert(0, initial_df)
    assert contents(table) == [("a", 3)]


def test_log_days_are_merged_exactly_once_regardless_of_arrival_order(
    spark, odd, tmp_path
):
    log = Shop(spark, odd.path).log
    days = sorted(odd.frame("SELECT DISTINCT log_date FROM action_log").log_date)
    for batch_days in (days[20:], days[5:25], days[:10], days):
        logs.merge_log_days(
            logs.score_table(Warehouse(spark, tmp_path)), log, batch_days
        )
    scores = logs.score_table(Warehouse(spark, tmp_path))
    assert scores.next_version() == 3
    assert_same_rows(
        scores.read().toArrow(), odd.sql(logs.ACTION_SCORES_DAILY_MERGE_SQL)
    )


def test_extending_id_map_is_idempotent(spark, odd, tmp_path):
    catalogue.dense_ids_extend(spark, odd.path, tmp_path)
    rerun_df = catalogue.dense_ids_extend(spark, odd.path, tmp_path)
    assert_same_rows(rerun_df.toArrow(), odd.sql(catalogue.DENSE_IDS_EXTEND_SQL))


def test_single_day_backfill_overwrites_only_that_snapshot(spark, odd, empty, tmp_path):
    day = date(2024, 3, 1)
    customers.purchase_totals_backfill(spark, odd.path, tmp_path)
    remaining = customers.purchase_totals_backfill(spark, empty.path, tmp_path, [day])
    other_days_sql = (
        f"FROM ({customers.PURCHASE_TOTALS_BACKFILL_SQL}) WHERE as_of <> '{day}'"
    )
    assert_same_rows(remaining.toArrow(), odd.sql(other_days_sql))


def test_single_partition_table_is_written_without_partition_by(
    spark, tmp_path, monkeypatch
):
    df = spark.range(5)
    table = VersionedTable(spark, str(tmp_path), "id bigint", ["id"])
    monkeypatch.delattr(type(df.write), "partitionBy")
    table.replace(0, df)
    table.upsert(1, df.limit(0), delete=df.filter("id > 2"))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2]
