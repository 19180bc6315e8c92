"""Jobs that report on input data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.functions.actions import GUEST_ID
from shelfpick.operators.actions import PAIR_KEY, parse_actions, with_time
from shelfpick.operators.audits import log_faults, purchase_agreement, table_faults
from shelfpick.operators.catalogue import filter_sellable
from shelfpick.operators.purchases import daily_purchases
from shelfpick.plans import shared_sql
from shelfpick.sources.shop import Shop


def source_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in shop tables that silently affect features and best-seller lists.

    Each check produces one row, even with no failures, so reports can be compared from day to day.
    A single input row can fail several checks.
    """
    return table_faults(Shop(spark, data_dir))


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, duplicate, late and unknown-action lines in each log file.

    Unknown action types get the same weight as a purchase, so ``odd_acts`` inflate ratings. A
    duplicate is attributed to the later file, even when its first occurrence is in another file.
    """
    return log_faults(Shop(spark, data_dir).log)


def purchase_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's BUY log lines with its orders to show which purchases the ratings miss.

    Purchases are deduplicated by customer, product and day. Returns are excluded, and all guests
    count as one customer on both sides. A BUY line is dated by its timestamp, falling back to the
    file's date if that is invalid. An ordered purchase is classified as ``rated``,
    ``logged_unrated`` (unknown customer or unsellable product) or ``only_ordered``.
    ``rated_share`` is null on days without orders.
    """
    shop = Shop(spark, data_dir)
    buy_actions = with_time(
        parse_actions(shop.log.filter(F.col("line").startswith("BUY ")))
    )
    logged = buy_actions.selectExpr(*PAIR_KEY, "coalesce(date(time), log_date) AS day")
    ordered = daily_purchases(shop.order_items, shop.orders).fillna(
        {"cust_id": GUEST_ID}
    )
    return purchase_agreement(
        ordered, logged, shop.customers, filter_sellable(shop.goods)
    )


SOURCE_TABLE_AUDIT_SQL = """
SELECT 'price_missing' AS check_name, 'goods' AS table_name, count(*) AS examined,
       count(*) FILTER (price IS NULL) AS failed FROM goods
UNION ALL
SELECT 'price_not_positive', 'goods', count(*), count(*) FILTER (price <= 0) FROM goods
UNION ALL
SELECT 'company_missing', 'customs', count(*), count(*) - count(company) FROM customs
UNION ALL
SELECT 'idno_unreadable', 'customs', count(*),
       count(*) - count(*) FILTER (regexp_full_match(substring(idno, 7, 8), '[0-9]{8}'))
FROM customs
UNION ALL
SELECT 'customer_unknown', 'shop_orders', count(*), count(*) - count(customs.cust_id)
FROM shop_orders LEFT JOIN customs USING (cust_id)
UNION ALL
SELECT 'order_empty', 'shop_orders', count(*), count(*) - count(filled.ord_id)
FROM shop_orders LEFT JOIN (SELECT DISTINCT ord_id FROM order_items) filled USING (ord_id)
UNION ALL
SELECT 'order_unknown', 'order_items', count(*), count(*) - count(shop_orders.ord_id)
FROM order_items LEFT JOIN shop_orders USING (ord_id)
UNION ALL
SELECT 'good_unknown', 'order_items', count(*), count(*) - count(goods.good_id)
FROM order_items LEFT JOIN goods USING (good_id)
UNION ALL
SELECT 'amount_odd', 'order_items', count(*), count(*) - count(*) FILTER (buy_num >= 1)
FROM order_items
UNION ALL
SELECT 'line_repeated', 'order_items', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
FROM order_items
"""

LOG_FILE_AUDIT_SQL = f"""
WITH {shared_sql.LINES_CTE}
SELECT log_file, count(*) AS line_count, count(*) FILTER (NOT is_action) AS short_lines,
       count(*) FILTER (is_action AND weight = 8 AND act <> 'BUY') AS odd_acts,
       count(*) FILTER (is_action AND time IS NULL) AS bad_times,
       count(*) FILTER (is_action AND time::DATE < log_date) AS late_actions,
       count(*) FILTER (nth > 1) AS repeated_lines
FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY log_date, log_file) AS nth FROM lines)
GROUP BY log_file
"""

PURCHASE_LOG_AUDIT_SQL = f"""
WITH {shared_sql.RATINGS_CTE},
ordered AS (
    SELECT DISTINCT coalesce(cust_id, '{GUEST_ID}') AS cust_id, good_id, ord_time::DATE AS day,
           1 AS in_orders
    FROM shop_orders JOIN order_items USING (ord_id)
    WHERE buy_num > 0 AND good_id IS NOT NULL AND ord_time IS NOT NULL
),
logged AS (
    SELECT DISTINCT cust_id, good_id, coalesce(time::DATE, log_date) AS day, 1 AS in_log
    FROM actions WHERE act = 'BUY'
)
SELECT day, count(in_orders + in_log + score) AS rated,
       count(in_orders + in_log) - rated AS logged_unrated,
       count(*) - count(in_log) AS only_ordered, count(*) - count(in_orders) AS only_logged,
       rated / nullif(count(in_orders), 0) AS rated_share
FROM ordered FULL JOIN logged USING (cust_id, good_id, day)
LEFT JOIN ratings USING (cust_id, good_id)
GROUP BY day
"""
