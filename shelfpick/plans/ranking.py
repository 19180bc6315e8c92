"""Jobs that train and evaluate the purchase-probability model, and rank candidates with it."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.defaults import AS_OF, CUTOFF, LABEL_DAYS, LIST_SIZE
from shelfpick.operators.actions import PAIR_KEY
from shelfpick.operators.candidates import (
    RANKS,
    Candidates,
    best_sellers_only,
    most_personal_first,
)
from shelfpick.operators.catalogue import filter_sellable
from shelfpick.operators.metrics import classifier_quality, list_quality
from shelfpick.operators.purchase_model import (
    COUNT_FEATURES,
    History,
    PurchaseModel,
    build_training_table,
)
from shelfpick.operators.purchases import owned_goods
from shelfpick.operators.ranking import top_n_per_group
from shelfpick.plans import shared_sql
from shelfpick.plans.hot import get_purchases_since
from shelfpick.plans.serving import known_before, published_lists, servable_candidates
from shelfpick.session import run_concurrently
from shelfpick.sources.scratch import run_sequentially, materialize
from shelfpick.sources.shop import Shop
from shelfpick.sources.warehouse import Warehouse

MODEL_FOLDER = "purchase_model"


@dataclass(frozen=True)
class Ranker:
    """A purchase model with its historical features and order line counts per sellable product."""

    model: PurchaseModel
    history: History
    goods: DataFrame

    @classmethod
    def train(
        cls, shop: Shop, as_of: date, label_days: int, warehouse: Warehouse
    ) -> "Ranker":
        """Train on the ``label_days`` before ``as_of``, then save and reload the model."""
        train_history, history = History.before_each(
            shop, as_of - timedelta(days=label_days), as_of
        )
        fitted_model = PurchaseModel.fit(
            build_training_table(shop, train_history, label_days)
        )
        warehouse.swap_in(MODEL_FOLDER, fitted_model.save)
        model = PurchaseModel.load(warehouse.path(MODEL_FOLDER))
        return cls(model, history, history.with_good_lines(filter_sellable(shop.goods)))

    def most_probable_first(
        self, candidates: Candidates, purchased: DataFrame, size: int
    ) -> DataFrame:
        """Return each customer's top ``size`` servable candidates by ``probability``."""
        servable = candidates.servable(
            self.goods, purchased, self.history.pairs, self.history.buyers
        )
        probability = self.model.probability().alias("probability")
        scored = servable.fillna(0, COUNT_FEATURES).select(
            *PAIR_KEY, probability, *RANKS
        )
        ranked = top_n_per_group(
            scored, ["cust_id"], [F.desc("probability"), "good_id"], size
        )
        return ranked.select("cust_id", "rank", "good_id", "probability", *RANKS)


def ranked_lists(
    shop: Shop,
    warehouse: Warehouse,
    as_of: date,
    label_days: int,
    size: int,
    reuse: bool = False,
) -> DataFrame:
    """Publish or ``reuse`` the three candidate lists while training the model, then rank them."""
    candidates, ranker = run_concurrently(
        shop.spark,
        partial(published_lists, shop, warehouse, as_of, reuse),
        partial(Ranker.train, shop, as_of, label_days, warehouse),
    )
    return ranker.most_probable_first(
        candidates, owned_goods(shop.order_items, shop.orders), size
    )


def lr_training_table(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    label_days: int = LABEL_DAYS,
) -> DataFrame:
    """Build labelled customer-product examples whose features all precede the label window.

    Each example pairs a known customer with a sellable product they interacted with before
    ``cutoff``. Its ``label`` is 1 if they order it in the ``label_days`` starting at ``cutoff``.
    """
    shop = Shop(spark, data_dir)
    return build_training_table(shop, History.before(shop, cutoff), label_days)


def lr_model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    label_days: int = LABEL_DAYS,
) -> DataFrame:
    """Fit and save the model, then score the training set with the original and reloaded models.

    ``probability`` and ``loaded_probability`` must match for the saved model to be safe to serve.
    """
    warehouse = Warehouse(spark, output_dir)
    examples = materialize(lr_training_table(spark, data_dir, cutoff, label_days))
    model = PurchaseModel.fit(examples)
    warehouse.swap_in(MODEL_FOLDER, model.save)
    return examples.select(
        *PAIR_KEY,
        "label",
        model.probability().alias("probability"),
        PurchaseModel.load(warehouse.path(MODEL_FOLDER))
        .probability()
        .alias("loaded_probability"),
    )


def lr_rank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    reuse: bool = False,
    label_days: int = LABEL_DAYS,
    size: int = LIST_SIZE,
    log_dir: str | None = None,
) -> DataFrame:
    """Publish each customer's top merged and filtered candidates by purchase probability.

    The model is trained on the ``label_days`` before ``as_of``, and scores using all history
    available at ``as_of``.
    """
    shop = Shop(spark, data_dir, log_dir)
    warehouse = Warehouse(spark, output_dir)
    ranked = ranked_lists(shop, warehouse, as_of, label_days, size, reuse)
    return warehouse.publish("ranked_lists", ranked.drop(*RANKS))


def lr_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    label_days: int = LABEL_DAYS,
) -> DataFrame:
    """Train on the label window ending at ``cutoff``, and evaluate on that window and the next.

    A much lower ``auc`` or higher ``log_loss`` on the test period means that the model does not
    generalise over time.
    """
    shop = Shop(spark, data_dir)

    def build_examples(history: History) -> DataFrame:
        return materialize(
            build_training_table(shop, history, label_days).drop(*PAIR_KEY)
        )

    histories = History.before_each(shop, cutoff - timedelta(days=label_days), cutoff)
    train, test = run_concurrently(
        spark, *(partial(build_examples, history) for history in histories)
    )
    probability = PurchaseModel.fit(train).probability()
    is_trained = not train.isEmpty()

    def evaluate(period: str, examples: DataFrame) -> DataFrame:
        metrics = classifier_quality(examples.withColumn("probability", probability))
        metric_cols = [
            F.when(F.lit(is_trained), F.col(name)).alias(name)
            for name in ("mean_probability", "log_loss", "auc")
        ]
        return metrics.select(
            F.lit(period).alias("period"), "examples", "positives", *metric_cols
        )

    train_metrics, test_metrics = run_concurrently(
        spark, partial(evaluate, "train", train), partial(evaluate, "test", test)
    )
    return train_metrics.unionByName(test_metrics)


def ranking_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    lengths: Sequence[int] = (10, LIST_SIZE),
) -> DataFrame:
    """Compare the model's ranking against baseline rankings on held-out purchases.

    The candidates and model are built from data available before ``cutoff``. Each ``ordering`` is
    published under ``ranking_backtest`` in the output directory and evaluated at each list length
    in ``lengths``. The ground truth is each customer's first-time purchases on or after ``cutoff``.
    """
    shop, size = Shop(spark, data_dir), max(lengths)
    warehouse = Warehouse(spark, output_dir).section("ranking_backtest")
    snapshot = known_before(shop, cutoff)
    purchased = materialize(owned_goods(snapshot.order_items, snapshot.orders))
    candidates, ranker, ground_truth = run_sequentially(
        spark,
        partial(published_lists, snapshot, warehouse, cutoff),
        partial(Ranker.train, snapshot, cutoff, LABEL_DAYS, warehouse),
        partial(
            materialize,
            get_purchases_since(shop, cutoff).join(purchased, PAIR_KEY, "left_anti"),
        ),
    )
    servable = servable_candidates(snapshot, candidates)
    orderings = {
        "best_sellers": best_sellers_only(servable, size),
        "most_personal": most_personal_first(servable, size),
        "most_probable": ranker.most_probable_first(candidates, purchased, size),
    }

    def evaluate(name: str) -> DataFrame:
        recommendations = warehouse.publish(
            name, orderings[name].select(*PAIR_KEY, "rank")
        )
        metrics = list_quality(
            ground_truth.join(recommendations, PAIR_KEY, "left"), lengths
        )
        return materialize(metrics.select(F.lit(name).alias("ordering"), "*"))

    reports = run_sequentially(spark, *(partial(evaluate, name) for name in orderings))
    return reduce(DataFrame.unionByName, reports)


LR_TRAINING_TABLE_SQL = f"""
WITH {shared_sql.RATED_ACTIONS_CTE},
order_lines AS (SELECT * FROM shop_orders JOIN order_items USING (ord_id))
SELECT cust_id, good_id, count(*) FILTER (weight = 1) AS browses,
       count(*) FILTER (weight = 2) AS collects, count(*) FILTER (weight = 3) AS carts,
       count(*) FILTER (weight = 8) AS other_acts,
       (SELECT count(*) FROM order_lines l WHERE l.good_id = a.good_id AND ord_time < '{CUTOFF}')
           AS good_lines,
       (SELECT count(*) FROM shop_orders o WHERE o.cust_id = a.cust_id AND ord_time < '{CUTOFF}')
           AS buycount,
       (EXISTS (
           FROM order_lines l
           WHERE l.cust_id = a.cust_id AND l.good_id = a.good_id
             AND ord_time >= '{CUTOFF}' AND ord_time < DATE '{CUTOFF}' + {LABEL_DAYS}
       ))::INT AS label
FROM rated_actions a WHERE time < '{CUTOFF}' GROUP BY cust_id, good_id
"""
