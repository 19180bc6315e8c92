"""Parse raw log lines into actions and aggregate them into customer-product interest scores."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.actions import (
    ACTION_FIELDS,
    act_counts,
    act_weight,
    tokenize_line,
    parse_timestamp,
)
from shelfpick.functions.columns import evaluate_once, midnight
from shelfpick.operators.joins import lookup_each, lookup_join, probe_bloom_filter
from shelfpick.sources.scratch import materialize

PAIR_KEY = ["cust_id", "good_id"]


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the five fields of each ``line`` and an ``is_action`` flag, true if all are present."""
    fields = {name: F.get("_tokens", index) for index, name in enumerate(ACTION_FIELDS)}
    return (
        lines.withColumn("_tokens", evaluate_once(tokenize_line()))
        .withColumns({**fields, "is_action": F.size("_tokens") >= len(ACTION_FIELDS)})
        .drop("_tokens")
    )


def with_time(actions: DataFrame) -> DataFrame:
    """Add a ``time`` column parsed from ``act_time``; invalid timestamps become null."""
    return actions.withColumn("time", evaluate_once(parse_timestamp()))


def parse_actions(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its five action fields, dropping malformed lines."""
    return split_lines(lines).filter("is_action").drop("line", "is_action")


def parse_timed_actions(lines: DataFrame) -> DataFrame:
    """Parse log lines into actions and keep those with a valid ``time``."""
    return with_time(parse_actions(lines)).filter("time IS NOT NULL")


def short_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that have too few fields to parse as actions."""
    return lines.filter(F.size(tokenize_line()) < len(ACTION_FIELDS))


def find_rejected_lines(
    lines: DataFrame, customers: DataFrame, goods: DataFrame
) -> DataFrame:
    """Return the lines excluded from ratings, each with the first ``reason`` that applies.

    Distinct ids are validated first, so only lines that may contain an invalid id are shuffled.
    """
    known_customers = customers.selectExpr("cust_id", "true AS is_customer")
    known_goods = goods.selectExpr("good_id", "is_sale <=> 1 AS is_sellable")
    with_ids = split_lines(lines).select(*lines.columns, *PAIR_KEY, "is_action")
    log_ids = with_ids.select(F.posexplode(F.array(PAIR_KEY)).alias("side", "id"))
    valid_ids = customers.selectExpr("0 AS side", "cust_id AS id").union(
        known_goods.filter("is_sellable").selectExpr("1", "good_id")
    )
    invalid_ids = log_ids.distinct().join(valid_ids, ["side", "id"], "left_anti")
    keys = (F.xxhash64(F.lit(side), name) for side, name in enumerate(PAIR_KEY))
    probed, maybe_invalid = probe_bloom_filter(
        with_ids, invalid_ids.select(F.xxhash64("side", "id")), *keys
    )
    candidates = materialize(
        probed.filter(~F.col("is_action") | maybe_invalid).select(with_ids.columns)
    )
    joined = lookup_each(
        candidates, "left", cust_id=known_customers, good_id=known_goods
    )
    reason = (
        F.when(~F.col("is_action"), "short_line")
        .when(F.isnull("is_customer"), "unknown_customer")
        .when(F.isnull("is_sellable"), "unknown_good")
        .when(~F.col("is_sellable"), "not_sellable")
    )
    return joined.select(*lines.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def filter_known_pairs(
    pairs: DataFrame, customers: DataFrame, goods: DataFrame
) -> DataFrame:
    """Keep the rows whose customer and product exist in the given tables.

    Aggregate to pairs first to limit skew: a popular product then has at most one row per customer
    and a crawler at most one per product, which adaptive query execution (AQE) can rebalance.
    """
    return (
        pairs.join(customers.select("cust_id"), "cust_id", "left_semi")
        .join(goods.select("good_id"), "good_id", "left_semi")
        .select(pairs.columns)
    )


def interest_scores(actions: DataFrame) -> DataFrame:
    """Count actions by type and sum their weights for each customer-product pair."""
    return actions.groupBy(PAIR_KEY).agg(
        *act_counts(), F.sum(act_weight()).alias("score")
    )


def compute_scores_and_malformed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each pair's interest ``score`` and the malformed lines, computed in a single pass.

    Each malformed line gets a unique grouping key, so the aggregation preserves duplicates.
    """
    is_malformed = ~F.col("is_action")
    aggregated = materialize(
        split_lines(lines.select("line"))
        .withColumn("copy", F.when(is_malformed, F.monotonically_increasing_id()))
        .groupBy(*PAIR_KEY, F.when(is_malformed, F.col("line")).alias("line"), "copy")
        .agg(F.sum(act_weight()).alias("score"))
        .drop("copy")
        # Sorted ids compress better, both here and in the downstream shuffle on good_id.
        .sortWithinPartitions("good_id", "cust_id")
    )
    return (
        aggregated.filter("line IS NULL").drop("line"),
        aggregated.select("line").dropna(),
    )


def ratings(lines: DataFrame, customers: DataFrame, goods: DataFrame) -> DataFrame:
    """Compute the interest ``score`` of each logged pair within ``customers`` and ``goods``."""
    return filter_known_pairs(
        interest_scores(parse_actions(lines)).select(*PAIR_KEY, "score"),
        customers,
        goods,
    )


def decayed_scores(actions: DataFrame, as_of: date, half_life_days: float) -> DataFrame:
    """Sum each pair's action weights before ``as_of``, applying exponential time decay."""
    decay = F.pow(
        0.5, F.datediff(F.lit(as_of), F.col("time").cast("date")) / half_life_days
    )
    return (
        actions.filter(F.col("time") < midnight(as_of))
        .groupBy(PAIR_KEY)
        .agg(
            F.sum(act_weight() * decay).alias("score"), F.max("time").alias("last_time")
        )
    )


def compute_funnel(actions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the customers who viewed, added to cart and bought each product, in that order.

    Only a pair's first view and last purchase matter, so both are reduced to one row before the
    shuffle. Cart timestamps are then joined to that row, which avoids sorting a pair's actions in
    a single task.
    """
    act, time = F.col("act"), F.col("time")
    steps = materialize(
        actions.filter(act.isin("BROWSE", "BUYCAR", "BUY"))
        .groupBy(*PAIR_KEY, F.when(act == "BUYCAR", time).alias("cart_time"))
        .agg(
            F.min(F.when(act == "BROWSE", time)).alias("first_view"),
            F.max(F.when(act == "BUY", time)).alias("last_buy"),
        )
    )
    viewers = (
        steps.filter("first_view IS NOT NULL")
        .drop("cart_time")
        .join(customers.select("cust_id"), "cust_id", "left_semi")
    )
    carts = steps.filter("cart_time IS NOT NULL").select(*PAIR_KEY, "cart_time")
    conversion_counts = (
        lookup_join(carts, viewers, PAIR_KEY)
        .filter("cart_time >= first_view")
        .groupBy(PAIR_KEY)
        .agg(F.expr("bool_or(last_buy >= cart_time) AS has_bought"))
        .groupBy("good_id")
        .agg(F.count("*").alias("carted"), F.count_if("has_bought").alias("bought"))
    )
    viewer_counts = viewers.groupBy("good_id").agg(F.count("*").alias("browsed"))
    return viewer_counts.join(conversion_counts, "good_id", "left").fillna(0)
