"""Streaming rankings of best-selling and trending goods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfpick.defaults import HOT_LIST_SIZE, LIST_SIZE
from shelfpick.functions.actions import act_weight
from shelfpick.operators.actions import parse_timed_actions
from shelfpick.operators.best_sellers import hot_list, units_sold
from shelfpick.operators.catalogue import filter_sellable
from shelfpick.operators.ranking import top_n_per_group
from shelfpick.plans import shared_sql
from shelfpick.sources.shop import Shop
from shelfpick.sources.versioned import VersionedTable, partition_by_week
from shelfpick.sources.warehouse import Warehouse
from shelfpick.streaming.batches import store_each_batch
from shelfpick.streaming.feeds import open_feed


def hot_goods_table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.table("hot_goods", "rank int, good_id string, sellnum bigint")


def trending_goods_table(warehouse: Warehouse) -> VersionedTable:
    schema = "period_start timestamp_ntz, rank int, good_id string, score bigint"
    return warehouse.table(
        "trending_goods", schema, ["period_start"], partition_by_week("period_start")
    )


def build_hot_goods_writer(
    order_items: DataFrame, warehouse: Warehouse, size: int = HOT_LIST_SIZE
) -> DataStreamWriter:
    """Build a writer that overwrites the best-seller list after each batch.

    Returned items can drop a good from the list and promote one that is not in the batch, so the
    list is recomputed from the totals of all goods.
    """
    table = hot_goods_table(warehouse)
    return store_each_batch(
        units_sold(order_items),
        lambda best_sellers, batch_id: table.replace(batch_id, best_sellers),
        summarise=lambda sales: hot_list(sales, size),
        mode="complete",
    )


def build_trending_goods_writer(
    lines: DataFrame,
    shop: Shop,
    warehouse: Warehouse,
    size: int = LIST_SIZE,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataStreamWriter:
    """Build a writer that upserts the top N of each sliding window a batch affects, however old.

    Scores never decrease, so a window's new top N needs only its old top N and the updated goods.
    """
    table = trending_goods_table(warehouse)
    scores = (
        parse_timed_actions(lines)
        .groupBy(F.window("time", window_duration, slide_duration), "good_id")
        .agg(F.sum(act_weight()).alias("score"))
        .selectExpr("window.start AS period_start", "good_id", "score")
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        existing = table.read(updates.select("period_start").distinct()).drop("rank")
        candidates = (
            updates.join(filter_sellable(shop.goods), "good_id", "left_semi")
            .unionByName(existing)
            .groupBy("period_start", "good_id")
            .agg(F.max("score").alias("score"))
        )
        order_by = [F.desc("score"), "good_id"]
        table.upsert(
            batch_id, top_n_per_group(candidates, ["period_start"], order_by, size)
        )

    return store_each_batch(scores, write_batch, mode="update")


def stream_hot_goods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    size: int = HOT_LIST_SIZE,
) -> DataFrame:
    """Maintain the best-seller list as order items arrive.

    Once all items have arrived, the result matches ``hot_goods``.
    """
    feed = open_feed(Shop(spark, data_dir), "live_hot_goods", output_dir, inbox_dir)
    feed.run(build_hot_goods_writer(feed.table("order_items"), feed.warehouse, size))
    return hot_goods_table(feed.warehouse).read()


def stream_trending_goods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Track the top sellable goods by weighted action score over sliding 24-hour windows.

    Windows slide every six hours. Late events update the rankings of the windows they belong to.
    """
    shop = Shop(spark, data_dir)
    feed = open_feed(shop, "live_trending_goods", output_dir, inbox_dir)
    feed.run(build_trending_goods_writer(feed.log_lines(), shop, feed.warehouse, size))
    return trending_goods_table(feed.warehouse).read()


TRENDING_GOODS_SQL = f"""
WITH {shared_sql.ACTIONS_CTE},
periods AS (
    SELECT good_id, weight,
           time::DATE + to_hours(6 * (hour(time) // 6 - unnest([0, 1, 2, 3]))) AS period_start
    FROM actions
    WHERE time IS NOT NULL AND good_id IN (SELECT good_id FROM goods WHERE is_sale = 1)
)
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY sum(weight) DESC, good_id)::INT
           AS rank,
       good_id, sum(weight)::BIGINT AS score
FROM periods GROUP BY period_start, good_id
QUALIFY rank <= {LIST_SIZE}
"""
