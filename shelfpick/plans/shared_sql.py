"""Common table expressions (CTEs) shared by the SQL queries of several jobs (DuckDB dialect)."""

from shelfpick.defaults import AS_OF, HOT_LIST_SIZE

LINES_CTE = """
lines AS (
    SELECT log_file, log_date, line, len(t) >= 5 AS is_action,
           t[1] AS act, t[2] AS act_time, t[3] AS cust_id, t[4] AS good_id, t[5] AS browse,
           CASE t[1] WHEN 'BROWSE' THEN 1 WHEN 'COLLECT' THEN 2 WHEN 'BUYCAR' THEN 3 ELSE 8 END
               AS weight,
           CASE WHEN year(parsed) >= 1 AND replace(parsed::VARCHAR, ' ', 'T') = t[2]
                THEN parsed END AS time
    FROM (
        SELECT *, try_strptime(t[2], '%Y-%m-%dT%H:%M:%S') AS parsed
        FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS t FROM action_log)
    )
)"""

ACTIONS_CTE = f"""{LINES_CTE},
actions AS (SELECT * FROM lines WHERE is_action)"""

RATED_ACTIONS_CTE = f"""{ACTIONS_CTE},
rated_actions AS (
    SELECT * FROM actions
    WHERE cust_id IN (SELECT cust_id FROM customs)
      AND good_id IN (SELECT good_id FROM goods WHERE is_sale = 1)
)"""

RATINGS_CTE = f"""{RATED_ACTIONS_CTE},
ratings AS (
    SELECT cust_id, good_id, sum(weight)::BIGINT AS score FROM rated_actions GROUP BY ALL
)"""

PURCHASED_GOODS_CTE = """
owned AS (
    SELECT DISTINCT cust_id, good_id FROM shop_orders JOIN order_items USING (ord_id)
    WHERE good_id IS NOT NULL AND cust_id IN (SELECT cust_id FROM customs)
)"""

PRICED_ORDERS_CTE = """
priced_orders AS (
    SELECT o.ord_id, o.cust_id, o.ord_time, sum(i.buy_num * g.price) AS amount
    FROM shop_orders o
    LEFT JOIN order_items i ON i.ord_id = o.ord_id
    LEFT JOIN goods g ON g.good_id = i.good_id AND g.is_sale = 1
    GROUP BY ALL
)"""

TOTALS_CTE = f"""{PRICED_ORDERS_CTE},
totals AS (
    SELECT cust_id, count(ord_id) AS buycount, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS pay
    FROM customs LEFT JOIN priced_orders USING (cust_id)
    GROUP BY ALL
)"""


def ranking(cte_name: str, source_table: str = "order_items") -> str:
    """Build a CTE named ``cte_name`` that ranks the products in ``source_table`` by units sold."""
    return f"""
{cte_name} AS (
    SELECT good_id, sum(buy_num)::BIGINT AS sellnum,
           row_number() OVER (ORDER BY sum(buy_num) DESC NULLS LAST, good_id) AS rank
    FROM {source_table} WHERE good_id IS NOT NULL GROUP BY good_id
)"""


HOT_CANDIDATES_CTE = f"""{ranking("ranking")},
hot_candidates AS (
    SELECT cust_id, good_id, rank::INT AS rank FROM customs JOIN ranking ON rank <= {HOT_LIST_SIZE}
)"""


def features(fit_predicate: str = "true") -> str:
    """Build the feature CTEs for all active customers, fitted on those matching ``fit_predicate``."""
    return f"""{TOTALS_CTE},
profiles AS (
    SELECT *, {fit_predicate} AS is_base,
           CASE WHEN regexp_full_match(substring(idno, 7, 8), '[0-9]{{8}}')
                THEN {AS_OF.year} - substring(idno, 7, 4)::INT
                     - (substring(idno, 11, 4) > '{AS_OF:%m%d}')::INT END AS years
    FROM customs WHERE active <> 0
),
companies AS (
    SELECT company, row_number() OVER (ORDER BY count(*) DESC, company) - 1 AS number
    FROM profiles WHERE is_base AND company IS NOT NULL GROUP BY company
),
features AS (
    SELECT cust_id, is_base,
           coalesce(province_id, 0) AS province_id, coalesce(city_id, 0) AS city_id,
           coalesce(district_id, 0) AS district_id, coalesce(sex, 0) AS sex,
           coalesce(marital_status, 0) AS marital_status,
           coalesce(education_id, 0) AS education_id,
           coalesce(vocation, 0) AS vocation, coalesce(post, 0) AS post,
           coalesce(number, (SELECT count(*) FROM companies))::INT AS comp_id,
           CASE WHEN membership_level >= 1000 THEN 4 WHEN membership_level >= 500 THEN 3
                WHEN membership_level >= 100 THEN 2 WHEN membership_level < 100 THEN 1
                ELSE 0 END AS mslevel,
           coalesce(create_at::DATE - (SELECT min(create_at)::DATE FROM profiles WHERE is_base),
                    0)::INT AS reg_date,
           coalesce(last_login_time::DATE
                    - (SELECT min(last_login_time)::DATE FROM profiles WHERE is_base),
                    0)::INT AS lasttime,
           CASE WHEN years >= 70 THEN 7 WHEN years >= 50 THEN 6 WHEN years >= 35 THEN 5
                WHEN years >= 23 THEN 4 WHEN years >= 18 THEN 3 WHEN years >= 10 THEN 2
                WHEN years < 10 THEN 1 ELSE 0 END AS age,
           CASE WHEN biz_point >= 500 THEN 3 WHEN biz_point >= 100 THEN 2
                WHEN biz_point < 100 THEN 1 ELSE 0 END AS user_score,
           CASE WHEN login_count >= 500 THEN 2 WHEN login_count < 500 THEN 1
                ELSE 0 END AS logincount,
           buycount, pay
    FROM profiles LEFT JOIN companies USING (company) JOIN totals USING (cust_id)
),
feature_values AS (
    SELECT cust_id, is_base, unnest(range(1, 18))::INT AS position,
           unnest([province_id, city_id, district_id, sex, marital_status, education_id, vocation,
                   post, comp_id, mslevel, reg_date, lasttime, age, user_score, logincount,
                   buycount, pay::DOUBLE]) AS value
    FROM features
),
vectors AS (
    SELECT cust_id, is_base,
           list(CASE WHEN low = high THEN 0.5 ELSE (value - low) / (high - low) END
                ORDER BY position) AS feature
    FROM feature_values
    JOIN (
        SELECT position, min(value) AS low, max(value) AS high
        FROM feature_values WHERE is_base GROUP BY position
    ) USING (position)
    GROUP BY cust_id, is_base
)"""
