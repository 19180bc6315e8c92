"""Tests for merging micro-batches into the recent goods lists. All log lines are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfpick.sources.shop import Shop
from shelfpick.sources.versioned import VersionedTable
from shelfpick.sources.warehouse import Warehouse
from shelfpick.streaming import activity
from shelfpick.streaming.feeds import Replay
from tests.made_up_shop import make_log_rows, write_shop
from tests.support import Tables, assert_same_rows


def count_stored_rows(df) -> int:
    return sum(pq.read_table(path).num_rows for path in df.inputFiles())


def test_small_batch_writes_only_affected_customers(spark, no_broadcast, tmp_path):
    lines = [f"BROWSE 2024-05-01T10:00:00 c{n} tea app" for n in range(500)]
    lines.append("BUY 2024-05-02T10:00:00 c7 tea app")
    rows = {"goods": [("tea", None, 1)], "customs": [(f"c{n}",) for n in range(500)]}
    tables = Tables(
        write_shop(tmp_path / "shop", action_log=make_log_rows(lines), **rows)
    )
    shop = Shop(spark, tables.path)
    replay = Replay(Warehouse(spark, tmp_path / "out"), shop, deliveries=2)
    stream = replay.stream("log", shop.log, F.col("line").startswith("BUY").cast("int"))
    replay.run(activity.build_recent_goods_writer(stream, shop, replay.warehouse))
    recent_goods = activity.recent_goods_table(replay.warehouse).read()
    assert_same_rows(recent_goods.toArrow(), tables.sql(activity.RECENT_GOODS_SQL))
    assert count_stored_rows(recent_goods) == 501


@pytest.mark.parametrize("write", ["upsert", "replace"])
def test_recovers_from_crash_after_commit_on_edge_case_data(
    spark, odd, tmp_path, monkeypatch, write
):
    commit = getattr(VersionedTable, write)

    def commit_then_crash(table, version, rows):
        commit(table, version, rows)
        if version == 1:
            raise ConnectionError

    monkeypatch.setattr(activity, "fits_broadcast", lambda _: write == "upsert")
    monkeypatch.setattr(activity, "estimated_bytes", lambda _: 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Connection"
    ):
        patch.setattr(VersionedTable, write, commit_then_crash)
        activity.stream_recent_goods(spark, odd.path, tmp_path)
    recent_goods = activity.stream_recent_goods(spark, odd.path, tmp_path)
    assert_same_rows(recent_goods.toArrow(), odd.sql(activity.RECENT_GOODS_SQL))
