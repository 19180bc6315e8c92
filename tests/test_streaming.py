"""Test streaming jobs with late data and restarts. Other tests compare final tables with SQL.

All log lines here are synthetic.
"""

import shutil
import time
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfpick.operators.factors import FactorModel
from shelfpick.plans.collaborative import model_table
from shelfpick.plans.customers import NEW_CUSTOMER_FEATURES_SQL
from shelfpick.sources.shop import Shop
from shelfpick.sources.warehouse import Warehouse
from shelfpick.streaming import activity, customers, ingest, popular
from shelfpick.streaming.feeds import Replay
from tests.made_up_shop import write_shop
from tests.support import (
    to_matrix,
    squared_distances,
)


def replay_deliveries(spark, base_dir, build_writer, *batches: list[str]) -> Warehouse:
    """Run a job over micro-batches of ``"ACT day time"`` events for one customer and product."""
    shop = Shop(
        spark, write_shop(base_dir / "shop", goods=[("g", None, 1)], customs=[("c",)])
    )
    rows = [
        ("{} 2024-05-{}T{} c g app".format(*event.split()), batch_id)
        for batch_id, events in enumerate(batches)
        for event in events
    ]
    replay = Replay(Warehouse(spark, base_dir / "replay"), shop, len(batches))
    lines = replay.stream(
        "log", spark.createDataFrame(rows, "line string, nth int"), F.col("nth")
    )
    replay.run(build_writer(lines, shop, replay.warehouse))
    return replay.warehouse


def test_late_event_merges_two_sessions(spark, tmp_path):
    warehouse = replay_deliveries(
        spark,
        tmp_path,
        activity.keep_visits,
        ["BROWSE 01 10:00:00", "BROWSE 01 11:00:00", "BROWSE 01 11:30:01"],
        ["BUY 01 10:30:00", "COLLECT 01 09:45:00"],
    )
    sessions = sorted(activity.read_sessions(warehouse).drop("cust_id").collect())
    assert list(map(tuple, sessions)) == [
        (datetime(2024, 5, 1, 9, 45), datetime(2024, 5, 1, 11), 4, 12),
        (datetime(2024, 5, 1, 11, 30, 1), datetime(2024, 5, 1, 11, 30, 1), 1, 1),
    ]


def test_session_extends_across_two_weekly_partitions(spark, tmp_path):
    batches = ["BROWSE 02 00:10:00"], ["BROWSE 01 23:50:00"], ["BROWSE 02 00:40:00"]
    warehouse = replay_deliveries(spark, tmp_path, activity.keep_visits, *batches)
    session = ("c", datetime(2024, 5, 1, 23, 50), datetime(2024, 5, 2, 0, 40), 3, 3)
    assert activity.read_sessions(warehouse).collect() == [session]
    assert (
        activity.sessions_table(warehouse).read().drop("week").collect()
        == [session] * 2
    )


def test_purchase_clears_carts_from_previous_24_hours_regardless_of_arrival_order(
    spark, tmp_path
):
    warehouse = replay_deliveries(
        spark,
        tmp_path,
        activity.keep_abandoned_carts,
        ["BUYCAR 01 11:59:59", "BUYCAR 01 12:00:00", "BUY 09 08:00:00"],
        ["BUY 02 12:00:00", "BUYCAR 09 08:00:00", "BUYCAR 09 08:00:01"],
        ["BUYCAR 01 12:00:00", "BUY 20 00:00:00"],
    )
    carts = activity.abandoned_carts_table(warehouse).read().collect()
    assert sorted(row.cart_time for row in carts) == [
        datetime(2024, 5, 1, 11, 59, 59),
        datetime(2024, 5, 9, 8, 0, 1),
    ]


def test_returns_remove_product_from_hot_goods(spark, empty, tmp_path):
    rows = [("a", 5, 0), ("b", 3, 0), ("a", -4, 1)]
    replay = Replay(Warehouse(spark, tmp_path), Shop(spark, empty.path), deliveries=2)
    items = spark.createDataFrame(rows, "good_id string, buy_num int, nth int")
    stream = replay.stream("items", items, F.col("nth"))
    replay.run(popular.build_hot_goods_writer(stream, replay.warehouse, size=1))
    assert list(
        map(tuple, popular.hot_goods_table(replay.warehouse).read().collect())
    ) == [(1, "b", 3)]


def test_order_items_are_buffered_until_their_order_arrives(spark, tmp_path):
    rows = {"shop_orders": [(1, "c")], "order_items": [(1, "g", 2), (2, "g", 5)]}
    shop = write_shop(tmp_path / "shop", goods=[("g", Decimal("1.50"), 1)], **rows)

    def ingest_and_get_totals(table_name: str) -> list[tuple]:
        shutil.copy(f"{shop}/{table_name}.parquet", tmp_path / "inbox" / table_name)
        totals = customers.stream_purchase_totals(
            spark, shop, tmp_path / "out", tmp_path / "inbox"
        )
        return list(map(tuple, totals.collect()))

    for table_name in rows:
        (tmp_path / "inbox" / table_name).mkdir(parents=True)
    assert ingest_and_get_totals("order_items") == []
    assert ingest_and_get_totals("shop_orders") == [("c", 1, Decimal("3.00"))]


def test_ingest_stores_or_quarantines_each_line_exactly_once_across_reruns(
    spark, odd, tmp_path
):
    for _ in range(2):
        stored_count = (
            ingest.stream_log_ingest(spark, odd.path, tmp_path).toPandas().actions.sum()
        )
    warehouse = Warehouse(spark, tmp_path / "log_ingest")
    quarantined = warehouse.read(ingest.QUARANTINE_FOLDER).toPandas()
    lines = odd.frame("FROM action_log").line
    assert stored_count + len(quarantined) == len(lines)
    assert set(quarantined.line) <= set(lines)


def test_new_customers_are_assigned_to_nearest_saved_centroid(results):
    for tables, actual in results(customers.stream_new_customer_groups):
        expected = tables.frame(f"{NEW_CUSTOMER_FEATURES_SQL} ORDER BY cust_id")
        actual = actual.sort_values("cust_id")
        assert actual.cust_id.tolist() == expected.cust_id.tolist()
        np.testing.assert_allclose(
            to_matrix(actual.feature), to_matrix(expected.feature), atol=1e-12
        )
        distances = squared_distances(
            to_matrix(actual.feature), to_matrix(actual.centre)
        )
        np.testing.assert_allclose(distances.diagonal(), distances.min(axis=1))
        assert actual.groups.nunique() == len(
            np.unique(to_matrix(actual.centre), axis=0)
        )


def weekly_versions(tables) -> pd.DataFrame:
    """Return each purchase with its weekly list version, assuming the log starts on April 20."""
    return tables.frame("""
        SELECT DISTINCT ord_id, good_id, cust_id,
               CASE WHEN ord_time >= '2024-04-21'
                    THEN (ord_time::DATE - DATE '2024-04-21') // 7 + 1 END AS list_version,
               DATE '2024-04-14' + 7 * list_version::INT AS live_from
        FROM shop_orders JOIN order_items USING (ord_id)
        WHERE cust_id IS NOT NULL AND good_id IS NOT NULL""")
