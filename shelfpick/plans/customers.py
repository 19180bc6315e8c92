"""Jobs that compute customer purchase totals and features for clustering."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfpick.defaults import AS_OF, NEW_SINCE
from shelfpick.functions.columns import null_or_before
from shelfpick.operators.catalogue import active, filter_sellable
from shelfpick.operators.features import (
    FEATURES,
    MIN_BIN_SHARE,
    FeatureModel,
    ProfileEncoder,
    RangeScaler,
    company_numbers,
    compute_feature_drift,
    compute_feature_stats,
)
from shelfpick.operators.purchases import (
    MONEY_TYPE,
    compute_purchase_totals,
    compute_totals_as_of,
    with_purchase_totals,
)
from shelfpick.operators.sketches import compute_approx_percentiles
from shelfpick.plans import shared_sql
from shelfpick.plans.catalogue import publish_sellable
from shelfpick.session import run_concurrently
from shelfpick.sources.scratch import materialize
from shelfpick.sources.shop import Shop
from shelfpick.sources.warehouse import Warehouse

FEATURE_MODEL_FOLDER = "feature_model"
MONTH_STARTS = tuple(date(AS_OF.year, month, 1) for month in range(1, AS_OF.month + 1))

_SNAPSHOT_SCHEMA = f"as_of date, cust_id string, buycount bigint, pay {MONEY_TYPE}"


def compute_shop_totals(shop: Shop) -> DataFrame:
    """Compute each buyer's order count and total spend on currently sellable goods."""
    return compute_purchase_totals(
        shop.orders, shop.order_items, filter_sellable(shop.goods)
    )


class FittedFeatures(NamedTuple):
    """A fitted feature model, its training set vectors, and purchase totals for all buyers."""

    model: FeatureModel
    vectors: DataFrame
    totals: DataFrame


def fit_features(shop: Shop, customers: DataFrame, as_of: date) -> FittedFeatures:
    """Fit the profile encoder and min-max scaler on ``customers``."""
    encoder, totals = run_concurrently(
        shop.spark,
        partial(ProfileEncoder.fit, customers),
        lambda: materialize(compute_shop_totals(shop)),
    )
    features = materialize(encoder.transform(customers, totals, as_of))
    scaler = RangeScaler.fit(features)
    return FittedFeatures(
        FeatureModel(encoder, scaler), scaler.transform(features), totals
    )


def build_customer_vectors(shop: Shop, as_of: date) -> DataFrame:
    """Return each active customer's unscaled features and scaled ``feature`` vector."""
    return fit_features(shop, active(shop.customers), as_of).vectors


def user_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's order count and exact total spend on sellable goods.

    Spend uses current prices and is net of returns. Customers without orders get zeros.
    """
    shop = Shop(spark, data_dir)
    return with_purchase_totals(
        shop.customers.select("cust_id"), compute_shop_totals(shop)
    )


def purchase_totals_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] = MONTH_STARTS,
) -> DataFrame:
    """Backfill point-in-time purchase totals for the given ``days``, for backtesting.

    Output is partitioned by date, and only the requested partitions are overwritten. Returns all
    snapshots in the output location.
    """
    shop, days = Shop(spark, data_dir), sorted(set(days))
    folder = Warehouse(spark, output_dir).section("purchase_totals")
    totals = compute_totals_as_of(
        days, shop.customers, shop.orders, shop.order_items, filter_sellable(shop.goods)
    )
    write_tasks = (
        partial(folder.publish, f"as_of={day}", df) for day, df in zip(days, totals)
    )
    run_concurrently(spark, *write_tasks)
    snapshots = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(folder.root)
    return snapshots.select("as_of", "cust_id", "buycount", "pay")


def company_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index active customers' companies by descending frequency, with no cardinality limit.

    The most frequent company gets index 0 and null gets the last index. Names are not normalised,
    so each spelling is a separate category.
    """
    return company_numbers(active(Shop(spark, data_dir).customers))


def user_features(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute 17 unscaled features per active customer: category codes, buckets, tenure and spend.

    Points, logins and age on ``as_of`` map to 1-based buckets. Registration and last login are
    encoded as days since the earliest value among active customers. Nulls are filled with 0.
    """
    shop = Shop(spark, data_dir)
    customers = active(shop.customers)
    return ProfileEncoder.fit(customers).transform(
        customers, compute_shop_totals(shop), as_of
    )


def user_features_scaled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each active customer's features, min-max scaled to [0, 1] for clustering.

    ``feature`` holds the values in ``FEATURES`` order. Scaling prevents large category codes and
    monetary amounts from dominating the bucketed features in distance calculations.
    """
    shop = Shop(spark, data_dir)
    shop = shop.replace(goods=publish_sellable(shop, Warehouse(spark, output_dir)))
    return build_customer_vectors(shop, as_of).select("cust_id", "feature")


def new_customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    new_since: date = NEW_SINCE,
) -> DataFrame:
    """Fit a feature model on existing customers, save it, and use it to transform new customers.

    New customers are those registered on or after ``new_since``. Their values are not clipped and
    may fall outside [0, 1]. Unseen companies are treated as null.
    """
    shop = Shop(spark, data_dir)
    model_path = Warehouse(spark, output_dir).path(FEATURE_MODEL_FOLDER)
    customers = active(shop.customers)
    is_baseline = null_or_before("create_at", new_since)
    model, _, totals = fit_features(shop, customers.filter(is_baseline), as_of)
    model.save(model_path)
    vectors = FeatureModel.load(spark, model_path).transform(
        customers.filter(~is_baseline), totals, as_of
    )
    return vectors.select("cust_id", "feature")


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    new_since: date = NEW_SINCE,
    bins: int = 10,
) -> DataFrame:
    """Measure per-feature drift between baseline and new customers to decide when to refit.

    Saved scaling ranges and clusters fit new customers worse as ``stability_index`` (PSI) rises;
    above 0.25, drift is commonly considered large. Returns no rows if either cohort is empty.
    """
    shop = Shop(spark, data_dir)
    is_baseline = null_or_before("create_at", new_since)
    customers = active(shop.customers)
    model, baseline, totals = fit_features(shop, customers.filter(is_baseline), as_of)
    return compute_feature_drift(
        baseline, model.transform(customers.filter(~is_baseline), totals, as_of), bins
    )


def feature_ranges(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each feature's range and standard deviation to show which dominate customer distances.

    ``scaled_spread`` is the standard deviation after scaling. A single outlier that widens the
    range lowers this value, reducing the feature's influence on clustering.
    """
    return compute_feature_stats(user_features(spark, data_dir, as_of))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of points, logins, order count and spend to check bucket boundaries.

    Only active customers are included. Null points and logins are ignored, while customers without
    orders have an order count and spend of 0.
    """
    shop = Shop(spark, data_dir)
    metric_cols = ["membership_level", "biz_point", "login_count", "buycount", "pay"]
    return compute_approx_percentiles(
        with_purchase_totals(active(shop.customers), compute_shop_totals(shop)),
        metric_cols,
    )


USER_PURCHASE_TOTALS_SQL = f"WITH {shared_sql.TOTALS_CTE} SELECT * FROM totals"

PURCHASE_TOTALS_BACKFILL_SQL = f"""
WITH {shared_sql.PRICED_ORDERS_CTE}
SELECT as_of, c.cust_id, count(ord_id) AS buycount, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS pay
FROM (SELECT *, unnest({[str(day) for day in MONTH_STARTS]})::DATE AS as_of FROM customs) c
LEFT JOIN priced_orders o ON o.cust_id = c.cust_id AND o.ord_time < as_of
WHERE create_at IS NULL OR create_at < as_of
GROUP BY ALL
"""

COMPANY_INDEX_SQL = """
SELECT (row_number() OVER (ORDER BY company IS NULL, count(*) DESC, company) - 1)::INT AS comp_id,
       company, count(*) AS customers
FROM customs WHERE active <> 0 GROUP BY company
"""

USER_FEATURES_SQL = (
    f"WITH {shared_sql.features()} SELECT * EXCLUDE (is_base) FROM features"
)

USER_FEATURES_SCALED_SQL = (
    f"WITH {shared_sql.features()} SELECT cust_id, feature FROM vectors"
)

_BASELINE_FEATURES_CTE = shared_sql.features(
    f"coalesce(create_at < '{NEW_SINCE}', true)"
)

NEW_CUSTOMER_FEATURES_SQL = f"""
WITH {_BASELINE_FEATURES_CTE} SELECT cust_id, feature FROM vectors WHERE NOT is_base
"""

FEATURE_DRIFT_SQL = f"""
WITH {_BASELINE_FEATURES_CTE},
scaled AS (
    SELECT is_base, unnest({list(FEATURES)}) AS name, unnest(feature) AS value FROM vectors
),
shares AS (
    SELECT name,
           CASE WHEN value < 0 THEN -1 WHEN value > 1 THEN 10
                ELSE least(floor(value * 10), 9) END AS bin,
           count(*) FILTER (is_base) / (SELECT count(*) FROM vectors WHERE is_base) AS base_share,
           count(*) FILTER (NOT is_base) / (SELECT count(*) FROM vectors WHERE NOT is_base)
               AS new_share
    FROM scaled WHERE EXISTS (FROM vectors WHERE NOT is_base) GROUP BY name, bin
)
SELECT name AS feature, sum(if(bin IN (-1, 10), new_share, 0)) AS outside_share,
       sum((q - p) * ln(q / p)) AS stability_index
FROM (
    SELECT *, greatest(base_share, {MIN_BIN_SHARE}) p, greatest(new_share, {MIN_BIN_SHARE}) q
    FROM shares
)
GROUP BY name
"""

FEATURE_RANGES_SQL = f"""
WITH {shared_sql.features()}
SELECT {list(FEATURES)}[position] AS feature, position,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_pop(value) AS spread,
       coalesce(stddev_pop(value) / nullif(max(value) - min(value), 0), 0) AS scaled_spread
FROM feature_values GROUP BY position
"""
