"""Streaming customer activity: recent goods, sessions and abandoned carts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfpick.defaults import LIST_SIZE, SESSION_GAP_SECONDS
from shelfpick.functions.actions import act_weight
from shelfpick.functions.columns import to_ordinal_seconds
from shelfpick.operators.actions import (
    PAIR_KEY,
    filter_known_pairs,
    parse_timed_actions,
)
from shelfpick.operators.catalogue import filter_sellable
from shelfpick.operators.joins import lookup_each
from shelfpick.operators.ranking import top_n_per_group
from shelfpick.plans import shared_sql
from shelfpick.sizing import estimated_bytes, fits_broadcast
from shelfpick.sources.scratch import materialize
from shelfpick.sources.shop import Shop
from shelfpick.sources.versioned import (
    VersionedTable,
    partition_by_hash,
    partition_by_week,
)
from shelfpick.sources.warehouse import Warehouse
from shelfpick.streaming.batches import store_each_batch
from shelfpick.streaming.feeds import open_feed


def recent_goods_table(warehouse: Warehouse) -> VersionedTable:
    schema = "cust_id string, rank int, good_id string, last_time timestamp_ntz"
    return warehouse.table(
        "recent_goods",
        schema,
        ["cust_id"],
        partition_by_hash(warehouse.spark, "cust_id"),
    )


def sessions_table(warehouse: Warehouse) -> VersionedTable:
    """Return the sessions table, with a row for each ``week`` a session overlaps (usually one)."""
    schema = (
        "cust_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, "
        "actions bigint, score bigint, week bigint"
    )
    return warehouse.table("visits", schema, ["cust_id", "visit_start", "week"], "week")


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Read all sessions, deduplicated across week partitions."""
    return (
        sessions_table(warehouse)
        .read()
        .filter(f"week = {partition_by_week('visit_start')}")
        .drop("week")
    )


def abandoned_carts_table(warehouse: Warehouse) -> VersionedTable:
    schema = "cust_id string, good_id string, cart_time timestamp_ntz, day date"
    return warehouse.table(
        "abandoned_carts",
        schema,
        [*PAIR_KEY, "day", "cart_time"],
        partition_by_week("day"),
    )


def build_recent_goods_writer(
    lines: DataFrame, shop: Shop, warehouse: Warehouse, size: int = LIST_SIZE
) -> DataStreamWriter:
    """Build a writer that upserts the recent-goods lists of customers with new actions.

    An evicted good can only re-enter a list through a new action, so no other state is needed.

    Each batch is reduced to its top N goods per customer and merged with those customers' stored
    lists. A backlog of at least half the table's size is merged with the full table instead. That
    takes one scan of each and leaves no stale lists for later reads to filter out.
    """
    table = recent_goods_table(warehouse)

    def get_latest_per_pair(interactions: DataFrame) -> DataFrame:
        return interactions.groupBy(PAIR_KEY).agg(F.max("last_time").alias("last_time"))

    def rank_by_recency(interactions: DataFrame) -> DataFrame:
        return top_n_per_group(
            interactions, ["cust_id"], [F.desc("last_time"), "good_id"], size
        )

    def aggregate_batch(actions: DataFrame) -> DataFrame:
        interactions = get_latest_per_pair(
            actions.withColumnRenamed("time", "last_time")
        )
        return rank_by_recency(
            filter_known_pairs(
                interactions, shop.customers, filter_sellable(shop.goods)
            )
        )

    def merge_lists(updates: DataFrame, existing: DataFrame) -> DataFrame:
        # Each customer has at most two lists, so aggregation and ranking share a skew-free shuffle.
        return rank_by_recency(
            get_latest_per_pair(updates.unionByName(existing).repartition("cust_id"))
        )

    def is_backlog(updates: DataFrame) -> bool:
        if fits_broadcast(updates):
            return False
        return estimated_bytes(updates) >= estimated_bytes(table.read()) / 2

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if not table.has(0):
            table.upsert(batch_id, updates)
        elif is_backlog(updates):
            table.replace(batch_id, merge_lists(updates, table.read()))
        else:
            customers = updates.filter("rank = 1").select("cust_id")
            table.upsert(batch_id, merge_lists(updates, table.read(customers)))

    return store_each_batch(parse_timed_actions(lines), write_batch, aggregate_batch)


def keep_visits(
    lines: DataFrame,
    shop: Shop,
    warehouse: Warehouse,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataStreamWriter:
    """Build a writer that inserts new sessions and replaces those a batch extends or merges.

    Actions in the same ``gap_seconds`` time bucket always share a session, so they are aggregated
    before the shuffle. Even a crawler then has only one partial session per bucket to sort, along
    with its stored sessions from the affected weeks.
    """
    table = sessions_table(warehouse)
    gap = f"INTERVAL {gap_seconds} SECONDS"

    def explode_weeks(start: str = "visit_start", end: str = "visit_end") -> Column:
        return F.expr(
            f"explode(sequence({partition_by_week(start)}, {partition_by_week(end)})) AS week"
        )

    def aggregate_batch(actions: DataFrame) -> DataFrame:
        time_bucket = F.floor(to_ordinal_seconds("time") / gap_seconds)
        partial_sessions = actions.groupBy("cust_id", time_bucket.alias("slot")).agg(
            F.min("time").alias("visit_start"),
            F.max("time").alias("visit_end"),
            F.count("*").alias("actions"),
            F.sum(act_weight()).alias("score"),
        )
        return partial_sessions.join(shop.customers, "cust_id", "left_semi").drop(
            "slot"
        )

    def write_batch(partial_sessions: DataFrame, batch_id: int) -> None:
        lookup_keys = partial_sessions.select(
            "cust_id", explode_weeks(f"visit_start - {gap}", f"visit_end + {gap}")
        )
        existing = table.read(lookup_keys.distinct()).drop("week").distinct()
        customer_window = Window.partitionBy("cust_id").orderBy("visit_start")
        max_previous_end = F.max("visit_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = F.col("visit_start") <= max_previous_end + F.expr(gap)
        updates = materialize(
            existing.withColumn("stored_start", F.col("visit_start"))
            .unionByName(partial_sessions, allowMissingColumns=True)
            .withColumn("opens", F.when(continues_session, 0).otherwise(1))
            .withColumn("visit", F.sum("opens").over(customer_window))
            .groupBy("cust_id", "visit")
            .agg(
                F.min("visit_start").alias("visit_start"),
                F.max("visit_end").alias("visit_end"),
                F.sum("actions").alias("actions"),
                F.sum("score").alias("score"),
                F.collect_list("stored_start").alias("replaces"),
                F.bool_or(F.isnull("stored_start")).alias("has_news"),
            )
            .filter("has_news")
        )
        updates = updates.select("*", explode_weeks())
        replaced_keys = updates.select(
            "cust_id", "week", F.explode("replaces").alias("visit_start")
        )
        table.upsert(batch_id, updates, delete=replaced_keys)

    return store_each_batch(parse_timed_actions(lines), write_batch, aggregate_batch)


def keep_abandoned_carts(
    lines: DataFrame, shop: Shop, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that upserts carts with no purchase within 24 hours and deletes the rest.

    Only two purchases matter for a cart: the last on the same day and the first on the next.
    Storing just those per customer, good and day turns the range join into an equi-join.
    """
    carts = abandoned_carts_table(warehouse)
    day_key = [*PAIR_KEY, "day"]
    purchases_schema = "cust_id string, good_id string, day date, last_buy timestamp_ntz, next_buy timestamp_ntz"
    purchases = warehouse.table(
        "daily_purchases", purchases_schema, day_key, partition_by_week("day")
    )
    purchase_aggs = [
        F.max("last_buy").alias("last_buy"),
        F.min("next_buy").alias("next_buy"),
    ]

    def aggregate_batch(actions: DataFrame) -> DataFrame:
        events = (
            actions.filter("act IN ('BUYCAR', 'BUY')")
            .withColumn(
                "back", F.expr("explode(if(act = 'BUY', array(0, 1), array(0)))")
            )
            .selectExpr(
                *PAIR_KEY,
                "date(time) - back AS day",
                "if(act = 'BUYCAR', time, NULL) AS cart_time",
                "if(act = 'BUY' AND back = 0, time, NULL) AS last_buy",
                "if(back = 1, time, NULL) AS next_buy",
            )
        )
        return events.groupBy(*day_key, "cart_time").agg(*purchase_aggs)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        new_purchases = updates.filter("cart_time IS NULL").drop("cart_time")
        all_purchases = new_purchases.unionByName(
            purchases.read(new_purchases.select(day_key))
        )
        purchases.upsert(batch_id, all_purchases.groupBy(day_key).agg(*purchase_aggs))

        # Carts still have one row per timestamp, so hot customer or good keys need salting.
        new_carts = lookup_each(
            updates.filter("cart_time IS NOT NULL").select(carts.columns),
            "left_semi",
            cust_id=shop.customers.select("cust_id"),
            good_id=filter_sellable(shop.goods).select("good_id"),
        )
        affected_carts = new_carts.unionByName(
            carts.read(new_purchases.select(day_key))
        ).distinct()
        joined = materialize(
            affected_carts.join(
                purchases.read(updates.select(day_key)), day_key, "left"
            )
        )
        is_purchased = F.expr(
            "(cart_time <= last_buy OR cart_time + INTERVAL 1 DAY >= next_buy) IS TRUE"
        )
        carts.upsert(
            batch_id, joined.filter(~is_purchased), delete=joined.filter(is_purchased)
        )

    return store_each_batch(parse_timed_actions(lines), write_batch, aggregate_batch)


def stream_recent_goods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Track each customer's most recent sellable goods, as candidates between batch runs.

    Goods are ranked by event time rather than arrival time, so late events are ordered correctly.
    """
    shop = Shop(spark, data_dir)
    feed = open_feed(shop, "live_recent_goods", output_dir, inbox_dir)
    feed.run(build_recent_goods_writer(feed.log_lines(), shop, feed.warehouse, size))
    return recent_goods_table(feed.warehouse).read()


def stream_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Sessionize each customer's action stream and compute an engagement score per session.

    A session ends after more than 30 minutes of inactivity. A late event can extend a stored
    session or merge two sessions.
    """
    shop = Shop(spark, data_dir)
    feed = open_feed(shop, "live_visits", output_dir, inbox_dir)
    feed.run(keep_visits(feed.log_lines(), shop, feed.warehouse))
    return read_sessions(feed.warehouse)


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Track goods added to a cart but not purchased within a day, as reminder candidates.

    A cart is inserted immediately and deleted when its purchase arrives, so only send reminders
    for carts that are more than a day old.
    """
    shop = Shop(spark, data_dir)
    feed = open_feed(shop, "live_abandoned_carts", output_dir, inbox_dir)
    feed.run(keep_abandoned_carts(feed.log_lines(), shop, feed.warehouse))
    return abandoned_carts_table(feed.warehouse).read().drop("day")


RECENT_GOODS_SQL = f"""
WITH {shared_sql.RATED_ACTIONS_CTE}
SELECT cust_id,
       row_number() OVER (PARTITION BY cust_id ORDER BY max(time) DESC, good_id)::INT AS rank,
       good_id, max(time) AS last_time
FROM rated_actions WHERE time IS NOT NULL GROUP BY cust_id, good_id
QUALIFY rank <= {LIST_SIZE}
"""

VISITS_SQL = f"""
WITH {shared_sql.ACTIONS_CTE},
steps AS (
    SELECT cust_id, time, weight,
           epoch(time) - epoch(lag(time) OVER (PARTITION BY cust_id ORDER BY time)) AS pause
    FROM actions SEMI JOIN customs USING (cust_id) WHERE time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > {SESSION_GAP_SECONDS})
                  OVER (PARTITION BY cust_id ORDER BY time) AS visit
    FROM steps
)
SELECT cust_id, min(time) AS visit_start, max(time) AS visit_end, count(*) AS actions,
       sum(weight)::BIGINT AS score
FROM numbered GROUP BY cust_id, visit
"""

ABANDONED_CARTS_SQL = f"""
WITH {shared_sql.RATED_ACTIONS_CTE}
SELECT DISTINCT cust_id, good_id, time AS cart_time
FROM rated_actions cart
WHERE act = 'BUYCAR' AND time IS NOT NULL AND NOT EXISTS (
    FROM rated_actions buy
    WHERE buy.act = 'BUY' AND buy.cust_id = cart.cust_id AND buy.good_id = cart.good_id
      AND buy.time BETWEEN cart.time AND cart.time + INTERVAL 24 HOUR
)
"""
