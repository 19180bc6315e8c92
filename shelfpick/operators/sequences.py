"""Sequential patterns: product transitions within a session, and repurchase intervals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpick.functions.columns import to_ordinal_seconds
from shelfpick.operators.actions import PAIR_KEY
from shelfpick.operators.ranking import top_n_per_group

_GAPS_PER_TIME_BUCKET = 16


def extract_session_transitions(actions: DataFrame, gap_seconds: int) -> DataFrame:
    """Return each customer transition from ``good_id`` to ``next_id`` within ``gap_seconds``.

    The log has no ordering within a second, so the lowest ``good_id`` is treated as first and the
    highest as last. Events are sorted per time bucket, each overlapping the start of the next,
    which bounds the sort size even for very active accounts.
    """
    bucket_seconds = _GAPS_PER_TIME_BUCKET * gap_seconds
    event_bucket = F.floor(F.col("second") / bucket_seconds)
    earliest_bucket = F.floor((F.col("second") - gap_seconds) / bucket_seconds)
    bucket_window = Window.partitionBy("cust_id", "stretch").orderBy("second")
    return (
        actions.groupBy("cust_id", to_ordinal_seconds("time").alias("second"))
        .agg(F.min("good_id").alias("entered_by"), F.max("good_id").alias("good_id"))
        .withColumn("stretch", F.explode(F.sequence(earliest_bucket, event_bucket)))
        .withColumn("next_id", F.lead("entered_by").over(bucket_window))
        .withColumn("pause", F.lead("second").over(bucket_window) - F.col("second"))
        .filter((F.col("stretch") == event_bucket) & (F.col("pause") <= gap_seconds))
        .filter("next_id != good_id")
        .select(*PAIR_KEY, "next_id")
    )


def rank_next_goods(
    transitions: DataFrame, customers: DataFrame, goods: DataFrame, n: int
) -> DataFrame:
    """Return each product's top ``n`` successors in ``goods``, by distinct ``customers``.

    Transitions are deduplicated per customer, so a crawler counts no more than any other shopper.
    """
    transition_counts = (
        transitions.distinct()
        .join(customers.select("cust_id"), "cust_id", "left_semi")
        .groupBy("good_id", "next_id")
        .agg(F.count("*").alias("customers"))
        .join(goods.selectExpr("good_id AS next_id"), "next_id", "left_semi")
    )
    ranked = top_n_per_group(
        transition_counts, ["good_id"], [F.desc("customers"), "next_id"], n
    )
    return ranked.select("good_id", "rank", "next_id", "customers")


def find_due_repurchases(
    purchases: DataFrame, as_of: date, min_order_days: int, expiry_days: int
) -> DataFrame:
    """Return the customer-product pairs due for repurchase in the ``expiry_days`` up to ``as_of``.

    ``purchases`` must have a ``day`` column. A pair needs at least ``min_order_days`` distinct
    days, and never fewer than two. ``usual_gap`` is their mean interval in days, rounded up.
    """
    mean_interval = F.ceil(
        F.try_divide(F.datediff("last_day", "first_day"), F.col("order_days") - 1)
    )
    return (
        purchases.groupBy(PAIR_KEY)
        .agg(
            F.count_distinct("day").alias("order_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("order_days") >= min_order_days)
        .withColumn("usual_gap", mean_interval.cast("int"))
        .withColumn("due_day", F.date_add("last_day", "usual_gap"))
        .filter(F.col("due_day").between(as_of - timedelta(expiry_days), as_of))
        .select(*PAIR_KEY, "order_days", "usual_gap", "due_day")
    )
