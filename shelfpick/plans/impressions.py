"""Jobs that measure and model customer responses to recommendation impressions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.defaults import CUTOFF
from shelfpick.functions.columns import midnight
from shelfpick.operators import impressions
from shelfpick.operators.actions import parse_timed_actions
from shelfpick.operators.purchase_model import COUNT_FEATURES, PurchaseModel
from shelfpick.plans import shared_sql
from shelfpick.session import run_concurrently
from shelfpick.sources.scratch import materialize
from shelfpick.sources.shop import Shop
from shelfpick.sources.warehouse import Warehouse

RESPONSE_MODEL_FOLDER = "response_model"
RESPONSE_INPUTS = ("ranked_above", *COUNT_FEATURES)


def recall_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through and conversion rates by candidate source and rank.

    The attribution window is 30 minutes for views and 24 hours for orders, excluding returns. An
    event can be attributed to multiple impressions. Guests and incomplete rows are dropped.
    """
    shop = Shop(spark, data_dir)
    valid_impressions = materialize(
        impressions.filter_valid_impressions(shop.table("impressions"), shop.customers)
    )
    views = parse_timed_actions(shop.log.filter(F.col("line").startswith("BROWSE ")))
    view_counts = impressions.count_actions_by_time(views)
    return (
        impressions.with_responses(
            valid_impressions, view_counts, shop.orders, shop.order_items
        )
        .groupBy("source", "rank")
        .agg(
            F.count("*").alias("shown"),
            *(F.count_if(c).alias(c) for c in ("viewed", "bought")),
        )
        .selectExpr("*", "viewed / shown AS view_rate", "bought / shown AS buy_rate")
    )


def impression_response_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each impression's probability of a view or purchase from point-in-time features.

    The model uses the rank and the ranking model's six count features. It is trained on impressions
    before ``cutoff``, then saved and reloaded to score all impressions. ``probability`` is null if
    the training set is empty.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    valid_impressions = impressions.filter_valid_impressions(
        shop.table("impressions"), shop.customers
    )
    action_counts = impressions.count_actions_by_time(parse_timed_actions(shop.log))
    materialized = run_concurrently(
        spark,
        partial(materialize, valid_impressions),
        partial(materialize, action_counts),
    )
    inputs = (*materialized, shop.orders, shop.order_items)
    examples = materialize(
        impressions.with_responses(*inputs)
        .join(impressions.point_in_time_counts(*inputs), "imp_id")
        .withColumn("held_out", F.col("shown_at") >= midnight(cutoff))
        .withColumn("ranked_above", F.col("rank") - 1)
        .selectExpr(
            "imp_id", *RESPONSE_INPUTS, "int(viewed OR bought) AS label", "held_out"
        )
    )
    train_df = examples.filter("NOT held_out")
    warehouse.swap_in(
        RESPONSE_MODEL_FOLDER, PurchaseModel.fit(train_df, RESPONSE_INPUTS).save
    )
    model = PurchaseModel.load(warehouse.path(RESPONSE_MODEL_FOLDER), RESPONSE_INPUTS)
    probability = F.when(F.lit(not train_df.isEmpty()), model.probability())
    return examples.withColumn("probability", probability).drop("ranked_above")


_RESPONSES_CTE = f"""{shared_sql.ACTIONS_CTE},
order_lines AS (SELECT * FROM shop_orders JOIN order_items USING (ord_id)),
responses AS (
    SELECT *,
           EXISTS (
               FROM actions a
               WHERE a.cust_id = i.cust_id AND a.good_id = i.good_id AND act = 'BROWSE'
                 AND time BETWEEN shown_at AND shown_at + INTERVAL 30 MINUTE
           ) AS viewed,
           EXISTS (
               FROM order_lines l
               WHERE l.cust_id = i.cust_id AND l.good_id = i.good_id AND buy_num > 0
                 AND ord_time BETWEEN shown_at AND shown_at + INTERVAL 24 HOUR
           ) AS bought
    FROM impressions i SEMI JOIN customs USING (cust_id)
    WHERE rank >= 1 AND good_id IS NOT NULL AND source IS NOT NULL AND shown_at IS NOT NULL
)"""

CLICK_THROUGH_SQL = f"""
WITH {_RESPONSES_CTE}
SELECT source, rank, count(*) AS shown, count(*) FILTER (viewed) AS viewed,
       count(*) FILTER (bought) AS bought, avg(viewed::INT) AS view_rate,
       avg(bought::INT) AS buy_rate
FROM responses GROUP BY source, rank
"""

# Matches the output of ``impression_response_model``, excluding the ``probability`` column.
RESPONSE_EXAMPLES_SQL = f"""
WITH {_RESPONSES_CTE},
earlier AS (
    SELECT imp_id, count(*) FILTER (weight = 1) AS browses,
           count(*) FILTER (weight = 2) AS collects, count(*) FILTER (weight = 3) AS carts,
           count(*) FILTER (weight = 8) AS other_acts
    FROM responses r
    LEFT JOIN actions a ON a.cust_id = r.cust_id AND a.good_id = r.good_id AND time < shown_at
    GROUP BY imp_id
)
SELECT earlier.*,
       (SELECT count(*) FROM order_lines l WHERE l.good_id = r.good_id AND ord_time < shown_at)
           AS good_lines,
       (SELECT count(*) FROM shop_orders o WHERE o.cust_id = r.cust_id AND ord_time < shown_at)
           AS buycount,
       (viewed OR bought)::INT AS label, shown_at >= '{CUTOFF}' AS held_out
FROM responses r JOIN earlier USING (imp_id)
"""
