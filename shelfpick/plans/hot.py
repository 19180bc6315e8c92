"""Popularity-based jobs that use the hot list (best sellers) as candidates for every customer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.defaults import CUTOFF, HOT_LIST_SIZE
from shelfpick.functions.columns import midnight, null_or_before
from shelfpick.operators import best_sellers
from shelfpick.operators.best_sellers import hot_candidates, hot_list, units_sold
from shelfpick.operators.catalogue import filter_sellable
from shelfpick.operators.metrics import list_quality
from shelfpick.operators.purchases import (
    get_order_lines,
    get_customer_orders,
    owned_goods,
)
from shelfpick.plans import shared_sql
from shelfpick.sources.shop import Shop
from shelfpick.sources.versioned import VersionedTable
from shelfpick.sources.warehouse import Warehouse

HOT_RECALL_FOLDER = "hot_recall"
CHANGES_FOLDER = "hot_recall_changes"


def publish_hot_recall(
    shop: Shop, warehouse: Warehouse, size: int = HOT_LIST_SIZE
) -> DataFrame:
    """Publish the hot list as candidates for every customer."""
    return warehouse.publish(
        HOT_RECALL_FOLDER, hot_candidates(shop.customers, shop.order_items, size)
    )


def filter_orders_before(shop: Shop, cutoff: date) -> Shop:
    """Return ``shop`` filtered to orders placed before ``cutoff`` and their order lines."""
    orders = shop.orders.filter(F.col("ord_time") < midnight(cutoff))
    return shop.replace(
        orders=orders, order_items=get_order_lines(shop.order_items, orders)
    )


def get_purchases_since(shop: Shop, cutoff: date) -> DataFrame:
    """Return distinct customer-good pairs from known customers' orders on or after ``cutoff``."""
    orders = shop.orders.filter(F.col("ord_time") >= midnight(cutoff))
    return owned_goods(shop.order_items, get_customer_orders(orders, shop.customers))


def hot_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = HOT_LIST_SIZE,
) -> DataFrame:
    """Publish the best-selling goods as candidates for every customer, active or not.

    Goods are ranked by units sold net of returns, with ties broken by ID. Delisted goods are
    filtered out later, at serving time.
    """
    return publish_hot_recall(Shop(spark, data_dir), Warehouse(spark, output_dir), size)


def hot_goods(
    spark: SparkSession, data_dir: str, size: int = HOT_LIST_SIZE
) -> DataFrame:
    """Return the hot list with units sold, for pages shown to anonymous visitors.

    Units sold are net of returns, and ties are broken by ID.
    """
    return hot_list(units_sold(Shop(spark, data_dir).order_items), size)


def goods_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank goods by units sold, with a running total to show the sales coverage of a top-N list.

    Uses the same ordering as the hot list but includes every good that appears on an order line.
    """
    return best_sellers.sales_ranking(units_sold(Shop(spark, data_dir).order_items))


def hot_goods_rolling(
    spark: SparkSession, data_dir: str, days: int = 7, size: int = HOT_LIST_SIZE
) -> DataFrame:
    """Build daily hot lists over a rolling window to track current demand.

    Each date with an order gets a list covering the trailing ``days`` days, including that date.
    """
    shop = Shop(spark, data_dir)
    return best_sellers.rolling_hot_lists(shop.orders, shop.order_items, days, size)


def hot_recall_unbought(
    spark: SparkSession, data_dir: str, size: int = HOT_LIST_SIZE
) -> DataFrame:
    """Recommend the top ``size`` sellable best sellers that each customer has not ordered.

    Purchased goods are replaced by the next goods in the sales ranking to keep the list full.
    """
    shop = Shop(spark, data_dir)
    sales = units_sold(shop.order_items).join(
        filter_sellable(shop.goods), "good_id", "left_semi"
    )
    purchases = owned_goods(shop.order_items, shop.orders)
    return best_sellers.top_unowned_goods(sales, shop.customers, purchases, size)


def hot_recall_text_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = HOT_LIST_SIZE,
) -> DataFrame:
    """Export the hot candidates as ``[cust_id,good_id,rank]`` lines for text-based consumers.

    Values are not escaped, so rows with a line break in an ID are dropped.
    """
    shop = Shop(spark, data_dir)

    def is_single_line(column: str) -> Column:
        return ~F.col(column).contains("\n") & ~F.col(column).contains("\r")

    lines = (
        hot_candidates(shop.customers, shop.order_items, size)
        .filter(is_single_line("cust_id") & is_single_line("good_id"))
        .selectExpr("concat('[', cust_id, ',', good_id, ',', rank, ']') AS line")
    )
    return Warehouse(spark, output_dir).publish_text("hot_recall_text", lines)


def served_hot_table(warehouse: Warehouse) -> VersionedTable:
    """Return the serving table of hot candidates, which is updated incrementally by change sets."""
    schema = "cust_id string, good_id string, rank int"
    return warehouse.table("hot_recall_served", schema, key=["cust_id", "good_id"])


def apply_changes(serving_table: VersionedTable, changes: DataFrame) -> None:
    """Apply a change set to the serving table. This operation is idempotent."""
    is_delete = F.col("change") == "delete"
    upserts = changes.filter(~is_delete).withColumnRenamed("new_rank", "rank")
    serving_table.upsert(
        serving_table.next_version(), upserts, delete=changes.filter(is_delete)
    )


def recall_delta_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_published: date = CUTOFF,
    size: int = HOT_LIST_SIZE,
) -> DataFrame:
    """Incrementally update the hot candidates serving table and publish the change set.

    The first run initialises the table with the list as of ``first_published``. Each change set is
    stored in ``hot_recall_changes`` under the table version it produces, so consumers can apply
    them in order and reruns do not overwrite earlier change sets.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    serving_table = served_hot_table(warehouse)
    if not serving_table.has(0):
        customers = shop.customers.filter(null_or_before("create_at", first_published))
        order_items = filter_orders_before(shop, first_published).order_items
        serving_table.replace(0, hot_candidates(customers, order_items, size))
    current_hot_list = hot_list(units_sold(shop.order_items), size)
    changes = best_sellers.hot_candidate_changes(
        serving_table.read(), shop.customers, current_hot_list
    )
    changes = warehouse.section(CHANGES_FOLDER).publish(
        f"{serving_table.next_version():010d}", changes
    )
    apply_changes(serving_table, changes)
    return changes


def hot_recall_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    lengths: Sequence[int] = (10, 30, HOT_LIST_SIZE),
) -> DataFrame:
    """Backtest the hot list as of ``cutoff`` against subsequent purchases.

    Returns one row per list length ``k``. Recall and NDCG are macro-averaged over buyers, so
    wholesale accounts have the same weight as other customers.
    """
    shop = Shop(spark, data_dir)
    cutoff_hot_list = hot_list(
        units_sold(filter_orders_before(shop, cutoff).order_items), max(lengths)
    )
    ground_truth = get_purchases_since(shop, cutoff).join(
        F.broadcast(cutoff_hot_list), "good_id", "left"
    )
    return list_quality(ground_truth, lengths)


_EARLIER_RANKING_CTE = shared_sql.ranking(
    "earlier",
    f"(SELECT * FROM order_items JOIN shop_orders USING (ord_id) WHERE ord_time < '{CUTOFF}')",
)

HOT_RECALL_SQL = f"WITH {shared_sql.HOT_CANDIDATES_CTE} SELECT * FROM hot_candidates"

HOT_GOODS_SQL = f"""
WITH {shared_sql.ranking("ranking")}
SELECT rank::INT AS rank, good_id, sellnum FROM ranking WHERE rank <= {HOT_LIST_SIZE}
"""

GOODS_SALES_RANK_SQL = f"""
WITH {shared_sql.ranking("ranking")}
SELECT *, (sum(coalesce(sellnum, 0)) OVER (ORDER BY rank))::BIGINT AS running_units FROM ranking
"""

HOT_GOODS_ROLLING_SQL = f"""
SELECT list_date,
       row_number() OVER (PARTITION BY list_date ORDER BY sum(buy_num) DESC, good_id)::INT AS rank,
       good_id, sum(buy_num)::BIGINT AS sellnum
FROM order_items
JOIN shop_orders USING (ord_id)
JOIN (SELECT DISTINCT ord_time::DATE AS list_date FROM shop_orders)
    ON ord_time::DATE BETWEEN list_date - 6 AND list_date
WHERE good_id IS NOT NULL AND buy_num IS NOT NULL
GROUP BY list_date, good_id
QUALIFY rank <= {HOT_LIST_SIZE}
"""

HOT_RECALL_UNBOUGHT_SQL = f"""
WITH sellable_lines AS (FROM order_items SEMI JOIN (FROM goods WHERE is_sale = 1) USING (good_id)),
{shared_sql.ranking("ranking", "sellable_lines")},
{shared_sql.PURCHASED_GOODS_CTE},
depths AS (
    SELECT cust_id, {HOT_LIST_SIZE} + count(good_id) AS depth
    FROM customs LEFT JOIN owned USING (cust_id) GROUP BY ALL
),
unowned AS (
    SELECT cust_id, good_id, rank AS place
    FROM depths JOIN ranking ON rank <= depth ANTI JOIN owned USING (cust_id, good_id)
)
SELECT cust_id, row_number() OVER (PARTITION BY cust_id ORDER BY place)::INT AS rank, good_id
FROM unowned QUALIFY rank <= {HOT_LIST_SIZE}
"""

HOT_RECALL_TEXT_EXPORT_SQL = f"""
WITH {shared_sql.HOT_CANDIDATES_CTE}
SELECT '[' || cust_id || ',' || good_id || ',' || rank || ']' AS line
FROM hot_candidates WHERE NOT regexp_matches(cust_id || good_id, '[\\r\\n]')
"""

RECALL_DELTA_PUBLISH_SQL = f"""
WITH {shared_sql.HOT_CANDIDATES_CTE}, {_EARLIER_RANKING_CTE},
published AS (
    SELECT cust_id, good_id, rank::INT AS old_rank
    FROM customs JOIN earlier ON rank <= {HOT_LIST_SIZE}
    WHERE create_at IS NULL OR create_at < '{CUTOFF}'
)
SELECT cust_id, good_id,
       CASE WHEN old_rank IS NULL THEN 'insert' WHEN rank IS NULL THEN 'delete' ELSE 'update' END
           AS change,
       old_rank, rank AS new_rank
FROM published FULL JOIN hot_candidates USING (cust_id, good_id)
WHERE old_rank IS DISTINCT FROM rank
"""

HOT_RECALL_BACKTEST_SQL = f"""
WITH {_EARLIER_RANKING_CTE},
wanted AS (
    SELECT DISTINCT cust_id, good_id, unnest([10, 30, {HOT_LIST_SIZE}]) AS k
    FROM shop_orders JOIN order_items USING (ord_id) JOIN customs USING (cust_id)
    WHERE ord_time >= '{CUTOFF}' AND good_id IS NOT NULL
),
buyers AS (
    SELECT k, cust_id, count(*) AS goods, count(*) FILTER (rank <= k) AS found,
           coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain
    FROM wanted LEFT JOIN earlier USING (good_id) GROUP BY ALL
)
SELECT k, count(cust_id) AS buyers, coalesce(sum(found), 0)::BIGINT AS hits,
       count(*) FILTER (found > 0) AS hit_buyers, avg(found / goods) AS mean_recall,
       avg(gain / list_sum([1 / log2(r + 1) FOR r IN range(1, least(k, goods) + 1)])) AS mean_ndcg
FROM (SELECT unnest([10, 30, {HOT_LIST_SIZE}]) AS k) LEFT JOIN buyers USING (k)
GROUP BY k
"""
