"""Tests for best-seller recommendation cases not covered by the SQL comparisons."""

from datetime import datetime

from shelfpick.operators.best_sellers import top_unowned_goods
from shelfpick.plans import hot
from shelfpick.sources.warehouse import Warehouse
from tests.made_up_shop import write_shop
from tests.support import assert_same_rows


def test_top_unowned_goods_is_complete_for_any_purchase_history_size(spark):
    items = [f"g{number:05d}" for number in range(9000)]
    owned = {
        "nothing": [],
        "a few": items[1:6:2],
        "most of the head": items[:4] + items[5:16],
        "a long run": items[:8500],
        "all but two": items[1:-1],
        "everything": items,
    }
    actual = top_unowned_goods(
        spark.createDataFrame(
            [(item, 7) for item in items], "good_id string, sellnum bigint"
        ),
        spark.createDataFrame([(cust_id,) for cust_id in owned], "cust_id string"),
        spark.createDataFrame(
            [
                (cust_id, item)
                for cust_id, owned_items in owned.items()
                for item in owned_items
            ],
            "cust_id string, good_id string",
        ),
        size=5,
    )
    expected = [
        (cust_id, rank, item)
        for cust_id, owned_items in owned.items()
        for rank, item in enumerate(sorted(set(items) - set(owned_items))[:5], start=1)
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_delta_publish_updates_serving_table_idempotently(spark, odd, tmp_path):
    changes = hot.recall_delta_publish(spark, odd.path, tmp_path)
    serving_table = hot.served_hot_table(Warehouse(spark, tmp_path))
    assert_same_rows(serving_table.read().toArrow(), odd.sql(hot.HOT_RECALL_SQL))

    hot.apply_changes(serving_table, changes)
    assert_same_rows(serving_table.read().toArrow(), odd.sql(hot.HOT_RECALL_SQL))
    assert hot.recall_delta_publish(spark, odd.path, tmp_path).isEmpty()
    saved_changes = Warehouse(spark, tmp_path).read(f"{hot.CHANGES_FOLDER}/0000000001")
    assert_same_rows(saved_changes.toArrow(), odd.sql(hot.RECALL_DELTA_PUBLISH_SQL))


def test_delta_publish_deletes_recommendations_for_removed_customers(spark, tmp_path):
    sales = {
        "shop_orders": [(1, "stays", datetime(2024, 1, 1))],
        "order_items": [(1, "g", 1)],
    }
    before = write_shop(tmp_path / "before", customs=[("stays",), ("leaves",)], **sales)
    after = write_shop(tmp_path / "after", customs=[("stays",), ("joins",)], **sales)

    hot.recall_delta_publish(spark, before, tmp_path / "out")
    changes = hot.recall_delta_publish(spark, after, tmp_path / "out")
    assert sorted(map(tuple, changes.collect())) == [
        ("joins", "g", "insert", None, 1),
        ("leaves", "g", "delete", 1, None),
    ]
