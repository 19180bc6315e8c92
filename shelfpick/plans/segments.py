"""Explainable, rule-based recommendations for customer segments by profile attribute and area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfpick.defaults import LIST_SIZE
from shelfpick.operators.catalogue import active
from shelfpick.operators.segments import area_candidates, attribute_lists
from shelfpick.sources.shop import Shop

SEGMENT_ATTRIBUTES = (
    "province_id",
    "sex",
    "marital_status",
    "education_id",
    "vocation",
)


def segment_top_goods(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = SEGMENT_ATTRIBUTES,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Find the products most often ordered by active customers who share an attribute value.

    A customer is in one segment for each of the ``attributes``. ``buy_count`` counts order lines.
    """
    shop = Shop(spark, data_dir)
    return attribute_lists(
        active(shop.customers), shop.orders, shop.order_items, attributes, size
    )


def area_recall(spark: SparkSession, data_dir: str, size: int = LIST_SIZE) -> DataFrame:
    """Recommend the top products in a customer's district, falling back to city and province.

    Products are ranked by order line count in the district, with ties broken by the city count and
    then the province count. Only active customers are included, and null area codes default to 0.
    """
    shop = Shop(spark, data_dir)
    return area_candidates(active(shop.customers), shop.orders, shop.order_items, size)


SEGMENT_TOP_GOODS_SQL = f"""
WITH segments AS (
    SELECT cust_id, unnest({list(SEGMENT_ATTRIBUTES)}) AS attribute,
           unnest([{", ".join(f"coalesce({name}, 0)" for name in SEGMENT_ATTRIBUTES)}]) AS code
    FROM customs WHERE active <> 0
)
SELECT attribute, code,
       row_number() OVER (PARTITION BY attribute, code ORDER BY count(*) DESC, good_id)::INT
           AS rank,
       good_id, count(*) AS buy_count
FROM segments JOIN shop_orders USING (cust_id) JOIN order_items USING (ord_id)
WHERE good_id IS NOT NULL
GROUP BY attribute, code, good_id
QUALIFY rank <= {LIST_SIZE}
"""

AREA_RECALL_SQL = f"""
WITH homes AS (
    SELECT cust_id, coalesce(province_id, 0) AS province, coalesce(city_id, 0) AS city,
           coalesce(district_id, 0) AS district
    FROM customs WHERE active <> 0
),
lines AS (
    SELECT * FROM homes JOIN shop_orders USING (cust_id) JOIN order_items USING (ord_id)
    WHERE good_id IS NOT NULL
),
lists AS (
    SELECT province, city, district, good_id, coalesce(d.n, 0) AS district_lines,
           coalesce(c.n, 0) AS city_lines, p.n AS province_lines,
           row_number() OVER (
               PARTITION BY province, city, district
               ORDER BY d.n DESC NULLS LAST, c.n DESC NULLS LAST, p.n DESC, good_id
           )::INT AS rank
    FROM (SELECT DISTINCT province, city, district FROM homes)
    JOIN (SELECT province, good_id, count(*) AS n FROM lines GROUP BY ALL) p USING (province)
    LEFT JOIN (SELECT province, city, good_id, count(*) AS n FROM lines GROUP BY ALL) c
        USING (province, city, good_id)
    LEFT JOIN (SELECT province, city, district, good_id, count(*) AS n FROM lines GROUP BY ALL) d
        USING (province, city, district, good_id)
    QUALIFY rank <= {LIST_SIZE}
)
SELECT cust_id, rank, good_id, district_lines, city_lines, province_lines
FROM homes JOIN lists USING (province, city, district)
"""
