"""Ranking model: logistic regression for the probability that a customer orders a product soon."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.actions import act_counts
from shelfpick.functions.columns import midnight
from shelfpick.operators.actions import PAIR_KEY, parse_timed_actions
from shelfpick.operators.catalogue import filter_sellable
from shelfpick.operators.purchases import ordered_goods, owned_goods
from shelfpick.session import run_concurrently
from shelfpick.sources.scratch import materialize
from shelfpick.sources.shop import Shop

# The model's features are the log1p of these counts.
COUNT_FEATURES = (
    "browses",
    "collects",
    "carts",
    "other_acts",
    "good_lines",
    "buycount",
)


@dataclass(frozen=True)
class History:
    """Counts as of ``cutoff``: actions per pair, order lines per product and orders per buyer."""

    cutoff: date
    pairs: DataFrame
    goods: DataFrame
    buyers: DataFrame

    @classmethod
    def before(cls, shop: Shop, cutoff: date) -> "History":
        return cls(cutoff, *_aggregate_counts(shop, [cutoff]))

    @classmethod
    def before_each(cls, shop: Shop, *cutoffs: date) -> list["History"]:
        """Build the history as of each cutoff in a single pass over the log and the orders."""
        pairs, *totals = _aggregate_counts(shop, cutoffs, "known_by")
        # Sorted ids compress better, both here and in each history's shuffle.
        sorted_pairs = pairs.sortWithinPartitions("good_id", "cust_id")
        tasks = (partial(materialize, df) for df in (sorted_pairs, *totals))
        count_dfs = run_concurrently(shop.spark, *tasks)
        return [
            cls(day, *(_sum_counts_up_to(day, df) for df in count_dfs))
            for day in cutoffs
        ]

    def with_good_lines(self, goods: DataFrame) -> DataFrame:
        """Materialize a lookup table of the order line count for each ``good_id`` in ``goods``."""
        return materialize(goods.select("good_id").join(self.goods, "good_id", "left"))

    def with_buycount(self, df: DataFrame) -> DataFrame:
        """Add each customer's order count to ``df``, which must not be skewed on ``cust_id``."""
        return df.join(self.buyers, "cust_id", "left")


def _aggregate_counts(
    shop: Shop, cutoffs: Sequence[date], *extra_keys: str
) -> list[DataFrame]:
    """Aggregate counts per pair, per product and per buyer up to the latest cutoff.

    ``extra_keys`` may include ``known_by``, the earliest cutoff that an action or order precedes.
    """

    def assign_cutoff(df: DataFrame, time_col: str) -> DataFrame:
        cutoff_cases = (
            F.when(F.col(time_col) < midnight(day), day) for day in sorted(cutoffs)
        )
        filtered = df.filter(F.col(time_col) < midnight(max(cutoffs)))
        return filtered.withColumn("known_by", F.coalesce(*cutoff_cases))

    actions = assign_cutoff(parse_timed_actions(shop.log), "time")
    orders = assign_cutoff(shop.orders, "ord_time")
    lines = ordered_goods(shop.order_items, orders.select("ord_id", *extra_keys))
    return [
        actions.groupBy(*PAIR_KEY, *extra_keys).agg(*act_counts()),
        lines.groupBy("good_id", *extra_keys).agg(F.count("*").alias("good_lines")),
        orders.groupBy("cust_id", *extra_keys).agg(F.count("*").alias("buycount")),
    ]


def _sum_counts_up_to(cutoff: date, counts: DataFrame) -> DataFrame:
    keys = [name for name in counts.columns if name in PAIR_KEY]
    sums = [
        F.sum(name).alias(name) for name in counts.columns if name in COUNT_FEATURES
    ]
    return counts.filter(F.col("known_by") <= cutoff).groupBy(keys).agg(*sums)


def build_training_table(shop: Shop, history: History, label_days: int) -> DataFrame:
    """Return the pairs with actions in ``history``, with their count features and a ``label``.

    The label is 1 if the customer orders the product in the ``label_days`` starting at the cutoff,
    so no data from the label window leaks into the features.
    """
    order_time = F.col("ord_time")
    label_end = history.cutoff + timedelta(days=label_days)
    label_orders = shop.orders.filter(
        (order_time >= midnight(history.cutoff)) & (order_time < midnight(label_end))
    )
    positives = owned_goods(shop.order_items, label_orders).withColumn(
        "label", F.lit(1)
    )
    goods, customers = run_concurrently(
        shop.spark,
        partial(history.with_good_lines, filter_sellable(shop.goods)),
        partial(materialize, history.with_buycount(shop.customers.select("cust_id"))),
    )
    # Each materialized table filters the pairs and adds its count, in a join Spark can split.
    return (
        history.pairs.join(positives, PAIR_KEY, "left")
        .join(goods, "good_id")
        .join(customers, "cust_id")
        .select(*PAIR_KEY, *COUNT_FEATURES, "label")
        .fillna(0)
    )


def deduplicate_examples(
    examples: DataFrame, feature_cols: Sequence[str] = COUNT_FEATURES
) -> DataFrame:
    """Deduplicate on features and label, keeping the number of occurrences as ``weight``."""
    return examples.groupBy(*feature_cols, "label").agg(F.count("*").alias("weight"))


@dataclass(frozen=True)
class PurchaseModel:
    """An unregularized logistic regression with an intercept, fitted on the ``counts`` columns."""

    regression: LogisticRegressionModel
    counts: Sequence[str] = COUNT_FEATURES

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str] = COUNT_FEATURES
    ) -> "PurchaseModel":
        """Fit by maximum likelihood. Single-class input predicts that class; empty input, 0.

        Identical examples are first collapsed into weighted rows, which preserves the likelihood
        and greatly reduces the rows processed per iteration.
        """
        weighted = materialize(deduplicate_examples(examples, feature_cols))
        if weighted.isEmpty():
            zero_exprs = [f"0 AS {name}" for name in (*feature_cols, "label")]
            weighted = examples.sparkSession.range(1).selectExpr(
                *zero_exprs, "1 AS weight"
            )
        features = array_to_vector(F.array(*map(F.log1p, feature_cols)))
        regression = LogisticRegression(
            family="binomial", weightCol="weight", maxIter=200, tol=1e-12
        )
        return cls(
            regression.fit(weighted.withColumn("features", features)), feature_cols
        )

    @classmethod
    def load(
        cls, path: str, feature_cols: Sequence[str] = COUNT_FEATURES
    ) -> "PurchaseModel":
        return cls(LogisticRegressionModel.load(path), feature_cols)

    def save(self, path: str) -> None:
        """Save the model to a new directory; use ``Warehouse.swap_in`` to replace an old one."""
        self.regression.save(path)

    def probability(self) -> Column:
        """Return the probability of label 1 as a native column expression over the features."""
        margin = F.lit(self.regression.intercept)
        for name, coefficient in zip(
            self.counts, self.regression.coefficients.toArray()
        ):
            margin += F.log1p(name) * float(coefficient)
        return 1 / (1 + F.exp(-margin))
