"""Shop-wide best-seller rankings and the recommendation lists derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.operators.joins import lookup_join
from shelfpick.operators.ranking import top_n_overall, top_n_per_group, with_position
from shelfpick.sizing import spread
from shelfpick.sources.scratch import materialize

_HEAD_SIZE_MULTIPLIER = 3
_RANGE_SIZE = 4096


def units_sold(order_items: DataFrame) -> DataFrame:
    """Sum units net of returns per product as ``sellnum``; null if all quantities are null."""
    valid_items = order_items.filter("good_id IS NOT NULL")
    return valid_items.groupBy("good_id").agg(F.sum("buy_num").alias("sellnum"))


def _sales_sort_order() -> list[Column]:
    return [F.isnull("sellnum"), -F.col("sellnum"), F.col("good_id")]


def hot_list(sales: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` products by ``sellnum`` with their ``rank``, breaking ties by id."""
    return top_n_overall(sales, _sales_sort_order(), size)


def sales_ranking(sales: DataFrame) -> DataFrame:
    """Add each product's sales ``rank`` and the cumulative units sold as ``running_units``."""
    ranked = with_position(
        sales, _sales_sort_order(), running={"running_units": "sellnum"}
    )
    return ranked.withColumnRenamed("position", "rank")


def cross_join_customers(customers: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join customers with ``small_df``, which must have a bounded row count.

    ``small_df`` is sent to each task as a single array, so the large result is never shuffled.
    """
    entries = small_df.agg(F.collect_list(F.struct(*small_df.columns))).scalar()
    customer_ids = spread(customers.select("cust_id"), "cust_id")
    return customer_ids.withColumn("entries", entries).select(
        "cust_id", F.inline("entries")
    )


def hot_candidates(
    customers: DataFrame, order_items: DataFrame, size: int
) -> DataFrame:
    """Return the best-seller list for every customer as ``cust_id``, ``good_id`` and ``rank``."""
    best_sellers = hot_list(units_sold(order_items), size)
    return cross_join_customers(customers, best_sellers.select("good_id", "rank"))


def hot_candidate_changes(
    published: DataFrame, customers: DataFrame, new_list: DataFrame
) -> DataFrame:
    """Compute the inserts, updates and deletes to apply to the ``published`` candidates.

    All customers share one list, so the old and new lists are diffed once and the diff is cross
    joined with retained customers. Added or removed customers get the full list inserted or deleted.
    """
    old_ranks = materialize(
        published.selectExpr("good_id", "rank AS old_rank").distinct()
    )
    new_ranks = new_list.selectExpr("good_id", "rank AS new_rank")
    rank_changes = old_ranks.join(new_ranks, "good_id", "full").filter(
        "old_rank IS DISTINCT FROM new_rank"
    )
    old_ids = published.filter("rank = 1").select("cust_id")
    new_ids = customers.select("cust_id")
    changes = cross_join_customers(
        new_ids.join(old_ids, "cust_id", "left_semi"), rank_changes
    )
    for left, right, ranks in (
        (new_ids, old_ids, new_ranks),
        (old_ids, new_ids, old_ranks),
    ):
        full_lists = cross_join_customers(
            left.join(right, "cust_id", "left_anti"), ranks
        )
        changes = changes.unionByName(full_lists, allowMissingColumns=True)
    change_type = F.when(F.isnull("old_rank"), "insert").when(
        F.isnull("new_rank"), "delete"
    )
    return changes.select(
        "cust_id",
        "good_id",
        change_type.otherwise("update").alias("change"),
        "old_rank",
        "new_rank",
    )


def rolling_hot_lists(
    orders: DataFrame, order_items: DataFrame, days: int, size: int
) -> DataFrame:
    """Rank best sellers over a rolling window of ``days`` days ending on each order date."""
    order_dates = orders.filter("ord_time IS NOT NULL").selectExpr(
        "ord_id", "date(ord_time) AS day"
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    sales = (
        lookup_join(order_items.dropna(), order_dates, "ord_id")
        .groupBy("day", "good_id")
        .agg(F.sum("buy_num").alias("sellnum"))
        .withColumn("later", day_offsets)
        .groupBy(F.date_add("day", "later").alias("list_date"), "good_id")
        .agg(F.sum("sellnum").alias("sellnum"))
    )
    return (
        top_n_per_group(sales, ["list_date"], [F.desc("sellnum"), "good_id"], size)
        .join(
            order_dates.selectExpr("day AS list_date").distinct(),
            "list_date",
            "left_semi",
        )
        .select("list_date", "rank", "good_id", "sellnum")
    )


def top_unowned_goods(
    sales: DataFrame, customers: DataFrame, owned: DataFrame, size: int
) -> DataFrame:
    """Return the top ``size`` best sellers that each customer does not already own.

    Most lists come from an array difference against the head of the ranking, whose length is a small
    multiple of ``size``. Customers who own most of the head are backfilled from lower ranks.
    """
    head_length = _HEAD_SIZE_MULTIPLIER * size
    ranking = with_position(sales, _sales_sort_order()).select("good_id", "position")
    in_head = F.col("position") <= head_length
    head = ranking.filter(in_head).agg(
        F.expr("sort_array(collect_list(struct(position, good_id))).good_id")
    )
    owned_summary = (
        owned.join(F.broadcast(ranking.filter(in_head)), "good_id", "left")
        .groupBy("cust_id")
        .agg(
            F.collect_list(F.when(in_head, F.col("good_id"))).alias("skipped"),
            F.count("*").alias("owned"),
        )
    )
    exclusions = materialize(
        customers.join(owned_summary, "cust_id", "left").selectExpr(
            "cust_id", "coalesce(skipped, array()) AS skipped", "owned"
        )
    )
    unowned = f"slice(array_except(slice(head, 1, {size} + size(skipped)), skipped), 1, {size})"
    head_candidates = (
        spread(exclusions, "cust_id")
        .withColumn("head", head.scalar())
        .selectExpr("cust_id", f"posexplode({unowned}) AS (place, good_id)")
        .selectExpr("cust_id", "place + 1 AS rank", "good_id")
    )
    incomplete = exclusions.withColumn(
        "served", head_length - F.size("skipped")
    ).filter(f"served < {size}")
    if incomplete.isEmpty():
        return head_candidates
    return head_candidates.unionByName(
        _backfill_short_lists(incomplete, ranking, owned, head_length + 1, size)
    )


def _backfill_short_lists(
    incomplete: DataFrame,
    ranking: DataFrame,
    owned: DataFrame,
    start_pos: int,
    size: int,
) -> DataFrame:
    """Backfill incomplete lists with products ranked from ``start_pos`` onwards.

    A customer who owns n products needs at most the first ``size`` + n positions, so the work is
    proportional to n. The positions are split into ranges that are distributed across tasks.
    """
    end_pos = f"{size} + owned"
    candidates = (
        incomplete.withColumn(
            "start", F.expr(f"explode(sequence({start_pos}, {end_pos}, {_RANGE_SIZE}))")
        )
        .repartition("cust_id", "start")
        .selectExpr(
            "cust_id",
            "served",
            f"explode(sequence(start, least(start + {_RANGE_SIZE - 1}, {end_pos}))) AS position",
        )
        .join(ranking, "position")
        .join(owned, ["cust_id", "good_id"], "left_anti")
    )
    return (
        top_n_per_group(candidates, ["cust_id"], ["position"], size)
        .selectExpr("cust_id", "served + rank AS rank", "good_id")
        .filter(F.col("rank") <= size)
    )
