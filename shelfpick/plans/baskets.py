"""Co-purchase recommendation jobs based on goods that appear in the same order."""

from pyspark.sql import DataFrame, SparkSession

from shelfpick.defaults import LIST_SIZE
from shelfpick.operators.baskets import partner_candidates, top_partners
from shelfpick.operators.catalogue import filter_sellable
from shelfpick.operators.purchases import get_customer_orders, owned_goods
from shelfpick.plans import shared_sql
from shelfpick.sources.shop import Shop


def bought_together(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE
) -> DataFrame:
    """Return the top co-purchased goods for each good, with no limit on order size.

    Each order counts once per pair, regardless of quantities or duplicate lines. Unsellable goods
    are included so that a delisted good's product page still has recommendations.
    """
    return top_partners(Shop(spark, data_dir).order_items, size)


def bought_together_recall(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE
) -> DataFrame:
    """Recommend the sellable goods most often co-purchased with each buyer's past purchases.

    Candidates come from the top ``size`` co-purchased goods of each purchased good, and ``score``
    is the sum of their shared order counts. Already purchased goods are excluded.
    """
    shop = Shop(spark, data_dir)
    sellable_ids = filter_sellable(shop.goods).selectExpr("good_id AS other_id")
    co_purchases = top_partners(shop.order_items, size).join(
        sellable_ids, "other_id", "left_semi"
    )
    purchases = owned_goods(
        shop.order_items, get_customer_orders(shop.orders, shop.customers)
    )
    return partner_candidates(co_purchases, purchases, size)


_CO_PURCHASE_CTE = f"""
members AS (SELECT DISTINCT ord_id, good_id FROM order_items),
partners AS (
    SELECT a.good_id,
           row_number() OVER (PARTITION BY a.good_id ORDER BY count(*) DESC, b.good_id)::INT
               AS rank,
           b.good_id AS other_id, count(*) AS shared_orders
    FROM members a JOIN members b ON a.ord_id = b.ord_id AND a.good_id <> b.good_id
    GROUP BY a.good_id, b.good_id
    QUALIFY rank <= {LIST_SIZE}
)"""

BOUGHT_TOGETHER_SQL = f"WITH {_CO_PURCHASE_CTE} SELECT * FROM partners"

BOUGHT_TOGETHER_RECALL_SQL = f"""
WITH {_CO_PURCHASE_CTE}, {shared_sql.PURCHASED_GOODS_CTE},
scores AS (
    SELECT cust_id, other_id AS good_id, sum(shared_orders)::BIGINT AS score
    FROM owned JOIN partners USING (good_id)
    WHERE other_id IN (SELECT good_id FROM goods WHERE is_sale = 1)
    GROUP BY cust_id, other_id
)
SELECT cust_id, row_number() OVER (PARTITION BY cust_id ORDER BY score DESC, good_id)::INT AS rank,
       good_id, score
FROM scores ANTI JOIN owned USING (cust_id, good_id)
QUALIFY rank <= {LIST_SIZE}
"""
