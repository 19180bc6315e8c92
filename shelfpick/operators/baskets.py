"""Co-purchase counts and recommendations for products that are ordered together.

A basket of n products yields n * (n - 1) pairs, so pairs are enumerated only for baskets up to a
fixed size. Larger baskets are still counted exactly, using equivalence classes: products that appear
in the same large baskets share the same number of those baskets with any other product. Each class
therefore needs only one representative, and only its first few members by id can enter a top-N list
based on those baskets alone. A basket containing the whole catalogue yields a single class.

Large baskets are processed in size tiers, largest first, so that many moderately large baskets do
not fragment a very large one into many classes.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.operators.actions import PAIR_KEY
from shelfpick.operators.joins import HotKeys, WideLookup, lookup_join
from shelfpick.operators.ranking import top_n_per_group
from shelfpick.session import run_concurrently
from shelfpick.sizing import fits_broadcast, spread
from shelfpick.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 256
OWNED_PER_TASK = 1 << 16
_TIER_GROWTH = 8
_GOOD_PAIR_KEY = ["good_id", "other_id"]
_REPRESENTATIVE_PAIR_KEY = ["good_stand_in", "other_stand_in"]


class _Tier(NamedTuple):
    # good_id, stand_in: each product's class representative, over this tier and all larger tiers.
    twins: DataFrame
    # good_id, other_id, shared_orders: co-occurrence counts of representatives within this tier.
    overlap: DataFrame


def top_partners(
    order_items: DataFrame, size: int, plain_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return each product's top ``size`` co-purchases by ``shared_orders``, breaking ties by id."""
    items = materialize(order_items.select("ord_id", "good_id").dropna().distinct())
    tier_number = F.floor(
        F.log(float(_TIER_GROWTH), F.col("count") / plain_size)
    ).alias("tier")
    basket_sizes = items.groupBy("ord_id").count()
    large_baskets = materialize(
        basket_sizes.filter(F.col("count") > plain_size).select("ord_id", tier_number)
    )

    hot_orders = HotKeys(items, "ord_id")
    pairs = _count_small_basket_pairs(
        hot_orders.join(items, large_baskets, "left_anti")
    )
    if tier_numbers := [
        row.tier for row in large_baskets.select("tier").distinct().collect()
    ]:
        large_basket_items = materialize(hot_orders.join(items, large_baskets))
        pairs = _with_large_baskets(
            pairs, large_basket_items, tier_numbers, size, plain_size
        )
    return _top_pairs_per_good(pairs, size).select(
        "good_id", "rank", "other_id", "shared_orders"
    )


def partner_candidates(
    partners: DataFrame,
    owned: DataFrame,
    size: int,
    owned_per_task: int = OWNED_PER_TASK,
) -> DataFrame:
    """Return each customer's top ``size`` co-purchase candidates by total ``shared_orders``.

    Products the customer already owns are excluded. Each product's co-purchases are packed into one
    row, joined to its owners, then summed and ranked within each partition. Only customers who own
    more than ``owned_per_task`` products have their exploded rows shuffled across all tasks.

    The join makes each row much wider, and a task buffers its shuffle output, so the join tasks are
    also limited to about ``owned_per_task`` rows each. If ``partners`` is small enough to broadcast,
    the join is deferred until after the shuffle by customer.
    """
    spark = owned.sparkSession
    partner_lists = (
        partners.groupBy("good_id")
        .agg(F.collect_list(F.struct("other_id", "shared_orders")).alias("entries"))
        .selectExpr(
            "good_id", "entries.other_id AS others", "entries.shared_orders AS votes"
        )
    )
    partner_lists, owned = run_concurrently(
        spark, partial(materialize, partner_lists), partial(materialize, owned)
    )
    # Safe to broadcast: each of these customers fills a task, so there are fewer of them than tasks.
    hot_keys = owned.groupBy("cust_id").count().filter(F.col("count") > owned_per_task)
    hot_keys, lookup = F.broadcast(materialize(hot_keys)), WideLookup(
        owned, "good_id", owned_per_task
    )
    regular_df, skewed_df = (
        owned.join(hot_keys, "cust_id", how) for how in ("left_anti", "left_semi")
    )
    if fits_broadcast(partner_lists):
        regular_df = lookup.join(
            regular_df.repartition(lookup.partitions, "cust_id"), partner_lists, "left"
        )
    else:
        regular_df = lookup.join(regular_df, partner_lists, "left").repartition(
            lookup.partitions, "cust_id"
        )
    skewed_df = lookup.join(spread(skewed_df, *PAIR_KEY), partner_lists, "left")
    return _top_voted_goods(regular_df, size).unionByName(
        _top_voted_goods(skewed_df, size)
    )


def _top_voted_goods(candidates: DataFrame, size: int) -> DataFrame:
    """Return each customer's top-scoring unowned products. A null ``vote`` flags an owned one."""
    entries = (
        "arrays_zip(ifnull(others, array()) || array(good_id), ifnull(votes, array()))"
    )
    scores = (
        candidates.selectExpr("cust_id", f"inline({entries}) AS (good_id, vote)")
        .groupBy(PAIR_KEY)
        .agg(
            F.sum("vote").alias("score"), F.bool_or(F.isnull("vote")).alias("is_owned")
        )
        .filter("NOT is_owned")
    )
    ranked = top_n_per_group(scores, ["cust_id"], [F.desc("score"), "good_id"], size)
    return ranked.select("cust_id", "rank", "good_id", "score")


def _sum_shared_orders(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_GOOD_PAIR_KEY).agg(
        F.sum("shared_orders").alias("shared_orders")
    )


def _top_pairs_per_good(pairs: DataFrame, size: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["good_id"], [F.desc("shared_orders"), "other_id"], size
    )


def _count_small_basket_pairs(items: DataFrame) -> DataFrame:
    """Count co-occurrences in small baskets, shuffling each pair once before mirroring it."""
    return (
        spread(items, "ord_id")
        .groupBy("ord_id")
        .agg(F.sort_array(F.collect_list("good_id")).alias("basket"))
        .selectExpr("basket", "posexplode(basket) AS (place, low)")
        .selectExpr("low", "explode(slice(basket, place + 2, size(basket))) AS high")
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared_orders"))
        .selectExpr(
            "stack(2, low, high, high, low) AS (good_id, other_id)", "shared_orders"
        )
    )


def _with_large_baskets(
    pairs: DataFrame,
    items: DataFrame,
    tier_numbers: list[int],
    size: int,
    chunk_size: int,
) -> DataFrame:
    """Extend ``pairs`` with top-N candidates and co-occurrence counts from large baskets."""
    tiers: list[_Tier] = []
    for tier in sorted(tier_numbers, reverse=True):
        classes = materialize(
            _assign_representatives(items.filter(F.col("tier") >= tier))
        )
        overlap = materialize(
            _count_shared_baskets(
                items.filter(F.col("tier") == tier), classes, chunk_size
            )
        )
        pairs = pairs.unionByName(
            _generate_candidate_pairs(_add_tier_counts(overlap, tiers), classes, size)
        )
        tiers.append(_Tier(classes, overlap))
    return _add_tier_counts(
        _sum_shared_orders(pairs.filter("good_id != other_id")), tiers
    )


def _assign_representatives(items: DataFrame) -> DataFrame:
    """Set ``stand_in`` to the lowest product id with the same baskets, compared by 128-bit hash."""
    digests = items.groupBy("good_id").agg(
        F.bit_xor(F.xxhash64("ord_id")).alias("high"),
        F.bit_xor(F.xxhash64("ord_id", "ord_id")).alias("low"),
    )
    digests = materialize(digests)
    representatives = digests.groupBy("high", "low").agg(
        F.min("good_id").alias("stand_in")
    )
    return lookup_join(digests, representatives, ["high", "low"]).select(
        "good_id", "stand_in"
    )


def _count_shared_baskets(
    items: DataFrame, classes: DataFrame, chunk_size: int
) -> DataFrame:
    """Count baskets per pair of representatives, including self-pairs, chunking each basket."""
    rep_items = items.join(classes.filter("good_id = stand_in"), "good_id", "left_semi")
    chunk_counts = rep_items.groupBy("ord_id").agg(
        F.ceil(F.count("*") / chunk_size).alias("chunks")
    )
    rep_items = materialize(lookup_join(rep_items, chunk_counts, "ord_id"))
    chunks = rep_items.groupBy(
        "ord_id", F.expr("pmod(xxhash64(good_id), chunks) AS chunk")
    ).agg(F.collect_list("good_id").alias("others"))
    return (
        spread(rep_items, "good_id")
        .withColumn("chunk", F.expr("explode(sequence(0, chunks - 1))"))
        .join(chunks, ["ord_id", "chunk"])
        .select("good_id", F.explode("others").alias("other_id"))
        .groupBy(_GOOD_PAIR_KEY)
        .agg(F.count("*").alias("shared_orders"))
    )


def _add_tier_counts(pairs: DataFrame, tiers: list[_Tier]) -> DataFrame:
    """Add the co-occurrence counts from ``tiers`` to each pair's ``shared_orders``."""
    for classes, overlap in tiers:
        for id_col, rep_col in zip(_GOOD_PAIR_KEY, _REPRESENTATIVE_PAIR_KEY):
            pairs = pairs.join(classes.toDF(id_col, rep_col), id_col, "left")
        tier_counts = overlap.toDF(*_REPRESENTATIVE_PAIR_KEY, "more")
        pairs = lookup_join(
            materialize(pairs), tier_counts, _REPRESENTATIVE_PAIR_KEY, "left"
        ).selectExpr(
            *_GOOD_PAIR_KEY, "shared_orders + coalesce(more, 0) AS shared_orders"
        )
    return pairs


def _generate_candidate_pairs(
    pair_counts: DataFrame, classes: DataFrame, size: int
) -> DataFrame:
    """Return each product's top-N candidates from these baskets, with ``shared_orders`` set to 0.

    Keeps ``size`` + 1 candidates because the product itself may be among them.
    """
    top_members = top_n_per_group(classes, ["stand_in"], ["good_id"], size + 1)
    candidates = pair_counts.withColumnRenamed("other_id", "stand_in").join(
        top_members.selectExpr("stand_in", "good_id AS other_id"), "stand_in"
    )
    candidate_lists = (
        _top_pairs_per_good(candidates, size + 1)
        .groupBy(F.col("good_id").alias("stand_in"))
        .agg(F.collect_list("other_id").alias("others"))
    )
    return lookup_join(classes, materialize(candidate_lists), "stand_in").selectExpr(
        "good_id", "explode(others) AS other_id", "0L AS shared_orders"
    )
