"""Jobs that build the ratings and assess their suitability for matrix factorisation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfpick.operators import actions, rating_graph
from shelfpick.operators.als import Numbering
from shelfpick.operators.catalogue import filter_sellable
from shelfpick.plans import shared_sql
from shelfpick.plans.catalogue import publish_sellable
from shelfpick.plans.logs import SHORT_LINES_FOLDER, log_lines
from shelfpick.session import run_concurrently
from shelfpick.sources.scratch import materialize
from shelfpick.sources.shop import Shop
from shelfpick.sources.warehouse import Warehouse


def build_shop_ratings(shop: Shop) -> DataFrame:
    """Build ratings for known customers and sellable products, with IDs and integer indices."""
    scores = actions.interest_scores(actions.parse_actions(shop.log))
    return Numbering.of(shop.customers, filter_sellable(shop.goods)).ratings(scores)


def with_stage_inputs(shop: Shop, warehouse: Warehouse, log_dir: str | None) -> Shop:
    """Return ``shop`` with the collaborative filtering inputs: published products and log lines."""
    goods, log = run_concurrently(
        shop.spark,
        partial(publish_sellable, shop, warehouse),
        partial(log_lines, shop, log_dir),
    )
    return shop.replace(goods=goods, log=log)


def build_ratings_and_write_rejects(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Build the shop's ratings and quarantine log lines with too few fields in the warehouse."""

    def process_log() -> DataFrame:
        scores, malformed_lines = actions.compute_scores_and_malformed_lines(shop.log)
        warehouse.publish(SHORT_LINES_FOLDER, malformed_lines)
        return scores

    scores, id_mapping = run_concurrently(
        shop.spark,
        process_log,
        partial(Numbering.of, shop.customers, filter_sellable(shop.goods)),
    )
    return id_mapping.ratings(scores)


def _materialize_ratings(shop: Shop) -> DataFrame:
    return materialize(
        actions.ratings(shop.log, shop.customers, filter_sellable(shop.goods))
    )


def als_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Convert raw log files into integer-indexed customer-product ratings for ALS training.

    Only known customers and published sellable products are indexed, so other actions are dropped.
    """
    warehouse = Warehouse(spark, output_dir)
    shop = with_stage_inputs(Shop(spark, data_dir), warehouse, log_dir)
    return build_ratings_and_write_rejects(shop, warehouse).selectExpr(
        "uid", "gid", "double(score) AS score"
    )


def ratings_core(spark: SparkSession, data_dir: str, minimum: int = 5) -> DataFrame:
    """Return the k-core of the customer-product rating graph.

    Each customer and product needs at least ``minimum`` remaining ratings. Removals can cascade, so
    pruning repeats until convergence; the result may be empty.
    """
    return rating_graph.compute_k_core(
        _materialize_ratings(Shop(spark, data_dir)), minimum
    )


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; predictions across them are meaningless.

    Each customer and product with a rating gets a row with its component's label and size.
    """
    return rating_graph.find_connected_components(
        _materialize_ratings(Shop(spark, data_dir))
    )


def rating_bias_baseline(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 10
) -> DataFrame:
    """Estimate customer and product biases as a baseline for the factorisation model.

    ``mean_score`` plus the two biases predicts a rating without latent factors.
    """
    return rating_graph.compute_biases(
        _materialize_ratings(Shop(spark, data_dir)), iterations, damping
    )


ALS_RATINGS_SQL = f"""
WITH {shared_sql.RATINGS_CTE}
SELECT uid::INT AS uid, gid::INT AS gid, score::DOUBLE AS score
FROM ratings
JOIN (SELECT cust_id, row_number() OVER (ORDER BY cust_id) AS uid FROM customs) USING (cust_id)
JOIN (SELECT good_id, row_number() OVER (ORDER BY good_id) AS gid FROM goods WHERE is_sale = 1)
    USING (good_id)
"""
