"""Collaborative filtering jobs: ALS training, recommendation and evaluation.

When ``model_dir`` (the output directory of ``als_factors``) is provided, a job loads the saved
model instead of training a new one.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfpick.defaults import CUTOFF, LIST_SIZE, SEED
from shelfpick.functions.columns import midnight
from shelfpick.operators.actions import PAIR_KEY
from shelfpick.operators.als import CUSTOMER, AlsSettings
from shelfpick.operators.factors import MODEL_SCHEMA, FactorModel, to_model_rows
from shelfpick.operators.joins import HotKeys
from shelfpick.operators.metrics import rmse
from shelfpick.operators.probing import NUM_PROBES
from shelfpick.plans.ratings import (
    build_ratings_and_write_rejects,
    build_shop_ratings,
    with_stage_inputs,
)
from shelfpick.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    create_small_df,
    create_empty_df,
    clone_session,
)
from shelfpick.sources.files import MissingInputError
from shelfpick.sources.scratch import materialize, working_files
from shelfpick.sources.shop import Shop
from shelfpick.sources.versioned import VersionedTable
from shelfpick.sources.warehouse import Warehouse

ALS_RECALL_FOLDER = "als_recall"

_TUNING_SCHEMA = (
    "factor_count int, regularisation decimal(3,2), train_ratings bigint, test_ratings bigint, "
    "baseline_rmse double, train_rmse double, test_rmse double, best boolean"
)


def publish_als_recall(
    shop: Shop, warehouse: Warehouse, size: int = LIST_SIZE
) -> DataFrame:
    """Train on the action log and publish the top recommendations per customer with ratings."""
    model = FactorModel.fit(
        materialize(build_ratings_and_write_rejects(shop, warehouse))
    )
    return warehouse.publish(
        ALS_RECALL_FOLDER, model.recommend(size).select(*PAIR_KEY, "score", "rank")
    )


def model_table(warehouse: Warehouse) -> VersionedTable:
    """Return the factor model table. A new version replaces the old one only once fully written."""
    return warehouse.table("factor_model", MODEL_SCHEMA, key=["side", "id"])


def load_model(warehouse: Warehouse) -> FactorModel:
    """Load the factor model from ``warehouse``, raising ``MissingInputError`` if none exists."""
    table = model_table(warehouse)
    if not table.has(0):
        raise MissingInputError(
            f"No factor model is saved in {warehouse.root}; run als_factors"
        )
    return FactorModel.from_table(table.read())


def _materialize_ratings(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    return materialize(build_shop_ratings(Shop(spark, data_dir, log_dir)))


def _model(spark: SparkSession, data_dir: str, model_dir: str | None) -> FactorModel:
    if model_dir:
        return load_model(Warehouse(spark, model_dir))
    return FactorModel.fit(_materialize_ratings(spark, data_dir))


def als_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Train on the log files and publish the top recommendations per customer with ratings.

    ``score`` is the predicted rating and ``rank`` is the position in the customer's list. Goods the
    customer has interacted with are included; use ``als_recall_unseen`` to exclude them.
    """
    warehouse = Warehouse(spark, output_dir)
    shop = with_stage_inputs(Shop(spark, data_dir), warehouse, log_dir)
    return publish_als_recall(shop, warehouse, size)


def als_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Train the factor model and save its vectors, keyed by original ID, for later scoring.

    Returns the saved model: one row per customer or good with ratings, distinguished by ``side``.
    """
    table = model_table(Warehouse(spark, output_dir))
    model = FactorModel.fit(_materialize_ratings(spark, data_dir, log_dir))
    table.replace(table.next_version(), model.as_table())
    return table.read()


def als_fold_in(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_since: date = CUTOFF,
) -> DataFrame:
    """Train and save a base model, then fold in newly registered customers without retraining.

    Returns the factor vectors of the model's goods and the new customers.
    """
    shop = Shop(spark, data_dir)
    table = model_table(Warehouse(spark, output_dir))
    new_customers = shop.customers.filter(
        F.col("create_at") >= midnight(new_since)
    ).select("cust_id")
    ratings = _materialize_ratings(spark, data_dir)
    hot_keys = HotKeys(ratings, "cust_id")
    base_model = FactorModel.fit(
        materialize(hot_keys.join(ratings, new_customers, "left_anti"))
    )
    table.replace(table.next_version(), base_model.as_table())

    model = FactorModel.from_table(table.read())
    fold_in_model = model.fold_in(hot_keys.join(ratings, new_customers, "left_semi"))
    table.upsert(table.next_version(), to_model_rows(fold_in_model.customers, CUSTOMER))
    return fold_in_model.as_table()


def als_implicit_recall(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE
) -> DataFrame:
    """Recommend with implicit-feedback ALS, treating unobserved pairs as weak negatives.

    Ratings act as confidence weights, since few clicks do not imply dislike. The output ``score``
    predicts whether a customer interacts with a good and lies roughly between 0 and 1.
    """
    return FactorModel.fit(
        _materialize_ratings(spark, data_dir), AlsSettings(implicit=True)
    ).recommend(size)


def als_recall_unseen(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Recommend the top ``size`` goods that each customer has not interacted with.

    Seen goods are excluded during retrieval, so even highly active customers get a full list.
    Each row includes the two factor vectors used to compute its ``score``.
    """
    ratings = _materialize_ratings(spark, data_dir)
    model = (
        load_model(Warehouse(spark, model_dir))
        if model_dir
        else FactorModel.fit(ratings)
    )
    return model.recommend(size, barred=ratings, vectors=True)


def als_recall_approx(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    size: int = LIST_SIZE,
    probes: int = NUM_PROBES,
) -> DataFrame:
    """Retrieve each customer's top-scoring goods using approximate nearest neighbour search.

    Goods are clustered into cells, and each customer is scored against only the top ``probes``
    cells. Each row includes the two factor vectors used to compute its ``score``.
    """
    return _model(spark, data_dir, model_dir).recommend_nearly(size, probes)


def als_good_audience(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Return the top-scoring customers for each rated good, for promotion targeting.

    Closed accounts and customers who have already interacted with the good are eligible. Each row
    includes the two factor vectors used to compute its ``score``.
    """
    return _model(spark, data_dir, model_dir).audience(size, vectors=True)


def als_similar_goods(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Return the nearest neighbours of each rated good, for product pages.

    ``similarity`` is the cosine similarity of the factor vectors. The search is approximate, with
    high recall.
    """
    return _model(spark, data_dir, model_dir).similar_goods(size)


def als_holdout_rmse(
    spark: SparkSession, data_dir: str, held_out_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Train with a random holdout and return predictions for all ratings, with RMSE per split.

    The split hashes the customer-good pair, so it is deterministic across task retries.
    """
    split_hash = F.xxhash64(F.lit(seed), *PAIR_KEY) / 2.0**64 + 0.5
    ratings = _materialize_ratings(spark, data_dir).withColumn(
        "held_out", split_hash < held_out_share
    )
    model = FactorModel.fit(ratings.filter("NOT held_out"))
    pairs = ratings.selectExpr(*PAIR_KEY, "double(score) AS score", "held_out")
    predictions = materialize(model.predict(pairs))
    rmse_by_split = predictions.groupBy("held_out").agg(
        rmse(F.col("prediction")).alias("rmse")
    )
    return predictions.join(F.broadcast(rmse_by_split), "held_out").select(
        *predictions.columns, "rmse"
    )


def als_tuning(
    spark: SparkSession,
    data_dir: str,
    factor_counts: Sequence[int] = (5, 10),
    regularisations: Sequence[float] = (0.01, 0.1, 1.0),
) -> DataFrame:
    """Grid search ALS hyperparameters on a fixed train/test split and flag the best trial.

    Ties on test RMSE favour the simpler model: fewer factors, then stronger regularisation. Trials
    run sequentially and delete their temporary files, so peak disk usage is that of one trial.
    """
    holdout_condition = F.expr("(bigint(uid) + gid) % 5 = 0")
    tuning_session = clone_session(spark, SHUFFLE_CLEANUP_SETTINGS)
    ratings = _materialize_ratings(tuning_session, data_dir).withColumn(
        "held_out", holdout_condition
    )
    train_df = ratings.filter("NOT held_out")
    is_held_out = F.col("held_out")
    mean_rating = train_df.agg(F.avg("score")).first()[0]
    if mean_rating is None:
        return create_empty_df(spark, _TUNING_SCHEMA)

    def run_trial(factor_count: int, regularisation: float) -> Row:
        model = FactorModel.fit(
            train_df, AlsSettings(factor_count, regularisation=regularisation)
        )
        prediction = F.col("prediction")
        is_scored_holdout = is_held_out & prediction.isNotNull()
        metrics = model.predict(ratings).agg(
            F.lit(factor_count).alias("factor_count"),
            F.lit(Decimal(str(regularisation))).alias("regularisation"),
            F.count_if(~is_held_out),
            F.count_if(is_scored_holdout),
            rmse(F.when(is_scored_holdout, mean_rating)),
            rmse(F.when(~is_held_out, prediction)),
            rmse(F.when(is_scored_holdout, prediction)).alias("test_rmse"),
        )
        return metrics.first()

    trials = []
    for params in product(factor_counts, regularisations):
        with working_files(spark):
            trials.append(run_trial(*params))
    best_trial = min(
        trials,
        key=lambda row: (row.test_rmse or 0, row.factor_count, -row.regularisation),
    )
    return create_small_df(
        spark, [(*row, row is best_trial) for row in trials], _TUNING_SCHEMA
    )
