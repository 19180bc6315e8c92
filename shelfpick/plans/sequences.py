"""Jobs that recommend from event sequences, which ratings and baskets do not capture."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.defaults import AS_OF, LIST_SIZE, SESSION_GAP_SECONDS
from shelfpick.functions.columns import midnight
from shelfpick.operators.actions import filter_known_pairs, parse_timed_actions
from shelfpick.operators.catalogue import active, filter_sellable
from shelfpick.operators.purchases import daily_purchases
from shelfpick.operators.ranking import top_n_per_group
from shelfpick.operators.sequences import (
    find_due_repurchases,
    rank_next_goods,
    extract_session_transitions,
)
from shelfpick.plans import shared_sql
from shelfpick.sources.shop import Shop

MIN_ORDER_DAYS = 3
REMINDER_DAYS = 30


def viewed_next(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    size: int = LIST_SIZE,
) -> DataFrame:
    """For each product, rank the sellable products that customers visit next in the same session.

    Serving only needs the current product, so this also works for cold-start visitors.
    """
    shop = Shop(spark, data_dir)
    transitions = extract_session_transitions(
        parse_timed_actions(shop.log), gap_seconds
    )
    return rank_next_goods(
        transitions, shop.customers, filter_sellable(shop.goods), size
    )


def repurchase_recall(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    size: int = LIST_SIZE,
    least_order_days: int = MIN_ORDER_DAYS,
    expiry_days: int = REMINDER_DAYS,
) -> DataFrame:
    """Recommend sellable products that active customers order regularly and are due to repurchase.

    The main recommendations exclude all previous purchases; this list reintroduces consumables.
    A product must have been bought on at least ``least_order_days`` distinct days, excluding
    returns, and its reminder expires ``expiry_days`` after the due date. Products are ranked by
    number of purchase days, then by most recent due date.
    """
    shop = Shop(spark, data_dir)
    orders = shop.orders.filter(
        F.isnotnull("cust_id") & (F.col("ord_time") < midnight(as_of))
    )
    purchases = daily_purchases(shop.order_items, orders)
    due_repurchases = find_due_repurchases(
        purchases, as_of, least_order_days, expiry_days
    )
    candidates = filter_known_pairs(
        due_repurchases, active(shop.customers), filter_sellable(shop.goods)
    )
    order_by = [F.desc("order_days"), F.desc("due_day"), "good_id"]
    ranked = top_n_per_group(candidates, ["cust_id"], order_by, size)
    return ranked.select(
        "cust_id", "rank", "good_id", "order_days", "usual_gap", "due_day"
    )


VIEWED_NEXT_SQL = f"""
WITH {shared_sql.ACTIONS_CTE},
steps AS (
    SELECT cust_id, good_id, lead(good_id) OVER in_order AS next_id,
           epoch(lead(time) OVER in_order) - epoch(time) AS pause
    FROM actions SEMI JOIN customs USING (cust_id) WHERE time IS NOT NULL
    WINDOW in_order AS (PARTITION BY cust_id ORDER BY time, good_id)
),
counted AS (
    SELECT good_id, next_id, count(DISTINCT cust_id) AS customers FROM steps
    WHERE pause BETWEEN 1 AND {SESSION_GAP_SECONDS} AND next_id <> good_id
      AND next_id IN (SELECT good_id FROM goods WHERE is_sale = 1)
    GROUP BY ALL
)
SELECT good_id,
       row_number() OVER (PARTITION BY good_id ORDER BY customers DESC, next_id)::INT AS rank,
       next_id, customers
FROM counted QUALIFY rank <= {LIST_SIZE}
"""

REPURCHASE_RECALL_SQL = f"""
WITH days AS (
    SELECT DISTINCT cust_id, good_id, ord_time::DATE AS day
    FROM shop_orders JOIN order_items USING (ord_id) JOIN customs USING (cust_id)
    JOIN goods USING (good_id)
    WHERE ord_time < '{AS_OF}' AND active <> 0 AND is_sale = 1 AND buy_num > 0
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY cust_id, good_id ORDER BY day) AS gap FROM days
),
habits AS (
    SELECT cust_id, good_id, count(*) AS order_days, ceil(avg(gap))::INT AS usual_gap,
           max(day) + usual_gap AS due_day
    FROM gaps GROUP BY cust_id, good_id
)
SELECT cust_id,
       row_number() OVER (
           PARTITION BY cust_id ORDER BY order_days DESC, due_day DESC, good_id
       )::INT AS rank,
       good_id, order_days, usual_gap, due_day
FROM habits
WHERE order_days >= {MIN_ORDER_DAYS} AND DATE '{AS_OF}' - due_day BETWEEN 0 AND {REMINDER_DAYS}
QUALIFY rank <= {LIST_SIZE}
"""
