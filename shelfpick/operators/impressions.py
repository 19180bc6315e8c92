"""Response labels and point-in-time features for recommendation impressions."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpick.functions.actions import act_counts
from shelfpick.functions.columns import to_ordinal_seconds
from shelfpick.operators.actions import PAIR_KEY
from shelfpick.operators.joins import HotKeys, lookup_join
from shelfpick.operators.purchase_model import COUNT_FEATURES
from shelfpick.operators.purchases import ordered_goods
from shelfpick.operators.ranking import with_position
from shelfpick.sizing import estimate_partitions, estimate_partitions_for_rows
from shelfpick.sources.scratch import materialize

VIEW_PERIOD = timedelta(minutes=30)
BUY_PERIOD = timedelta(hours=24)

_ROWS_PER_TASK = 1 << 20
# Log timestamps have one-second resolution, and a week has fewer seconds than _ROWS_PER_TASK.
_WEEK = timedelta(weeks=1)


def filter_valid_impressions(impressions: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep impressions with no nulls, a rank of at least 1 and a ``cust_id`` in ``customers``."""
    complete = impressions.dropna().filter("rank >= 1")
    return lookup_join(complete, customers.select("cust_id"), "cust_id", "left_semi")


def count_actions_by_time(actions: DataFrame) -> DataFrame:
    """Count timestamped actions of each type per customer, product and ``time``."""
    return actions.groupBy(*PAIR_KEY, "time").agg(*act_counts())


def with_responses(
    shown: DataFrame,
    action_counts: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
) -> DataFrame:
    """Add ``viewed`` and ``bought`` labels to materialized impressions.

    One shuffle co-locates impressions with their candidate views and purchases by customer, product
    and week, and a window scans them in descending time order. Hot keys, which have too many
    impressions and purchases for one task, use a time-bucketed join instead. A key's views for one
    week always fit in a task, so ``action_counts`` needs no skew detection pass: it is computed
    once, and recomputed only for hot keys.
    """
    order_lines = ordered_goods(order_items.filter("buy_num > 0"), orders.dropna())
    purchases = materialize(order_lines.selectExpr(*PAIR_KEY, "ord_time AS time"))
    responses = {
        "viewed": (action_counts.filter("browses > 0"), VIEW_PERIOD),
        "bought": (purchases, BUY_PERIOD),
    }
    hot_keys = HotKeys(_union_by_name([shown, purchases]), PAIR_KEY)
    tasks = estimate_partitions_for_rows(
        shown.sparkSession, hot_keys.row_count(), _ROWS_PER_TASK
    ) + estimate_partitions(action_counts)

    is_hot = hot_keys.is_hot()
    time = F.col("time")
    event_type = F.col("kind")
    timeline = shown.filter("imp_id IS NOT NULL").withColumnRenamed("shown_at", "time")
    timeline = timeline.withColumn("week", _week_index(time))
    desc_window = Window.partitionBy(*PAIR_KEY, "week").orderBy(
        time.desc(), event_type.asc_nulls_last()
    )
    lookahead_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    label_cols = {}
    hot_impressions = shown.filter(is_hot)
    for type_id, (label, (events, period)) in enumerate(responses.items()):
        # An event early in a week can also be attributed to impressions from the previous week.
        weeks = F.explode(
            F.sequence(_week_index(time - F.lit(period)), _week_index(time))
        ).alias("week")
        timeline = _union_by_name(
            [
                timeline,
                events.select(*PAIR_KEY, "time", weeks, F.lit(type_id).alias("kind")),
            ]
        )
        label_cols[label] = F.min(F.when(event_type == type_id, time)).over(
            lookahead_window
        ) <= time + F.lit(period)
        matched_ids = _answered(shown.filter(is_hot), events.filter(is_hot), period)
        hot_impressions = hot_impressions.join(
            matched_ids.withColumn(label, F.lit(True)), "imp_id", "left"
        )
    return (
        _repartition_by_entity(timeline, ~is_hot, "week", tasks=tasks)
        .withColumns(label_cols)
        .filter(event_type.isNull())
        .drop("week", "kind")
        .withColumnRenamed("time", "shown_at")
        .unionByName(hot_impressions)
        .fillna(False, list(responses))
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _week_index(time: Column) -> Column:
    return F.floor(F.unix_date(time.cast("date")) / _WEEK.days)


def _repartition_by_entity(
    df: DataFrame, condition: Column, *extra_keys: str, tasks: int = 0
) -> DataFrame:
    """Filter on ``condition`` and repartition by customer and product, sized to sort in memory.

    If ``tasks`` is omitted, ``df`` is counted first and should therefore be materialized.
    """
    tasks = tasks or estimate_partitions_for_rows(
        df.sparkSession, df.count(), _ROWS_PER_TASK
    )
    return df.filter(condition).repartition(tasks, *PAIR_KEY, *extra_keys)


def _answered(shown: DataFrame, events: DataFrame, period: timedelta) -> DataFrame:
    """Return the ``imp_id`` of impressions followed by an event within ``period``, ends inclusive.

    With time buckets of length ``period``, only two events matter: the last in the impression's
    bucket and the first in the next. This turns the range join into a single-row lookup.
    """

    def time_bucket(time_col: str) -> Column:
        return F.floor(to_ordinal_seconds(time_col) / period.total_seconds())

    boundary_events = (
        events.withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy(*PAIR_KEY, (time_bucket("time") - F.col("back")).alias("slot"))
        .agg(
            F.expr("max(time) FILTER (WHERE back = 0) AS last_here"),
            F.expr("min(time) FILTER (WHERE back = 1) AS first_next"),
        )
    )
    bucketed = shown.select(
        "imp_id", *PAIR_KEY, "shown_at", time_bucket("shown_at").alias("slot")
    )
    start = F.col("shown_at")
    return (
        lookup_join(bucketed, boundary_events, [*PAIR_KEY, "slot"])
        .filter(
            (F.col("last_here") >= start)
            | (F.col("first_next") <= start + F.lit(period))
        )
        .select("imp_id")
    )


def point_in_time_counts(
    shown: DataFrame,
    action_counts: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
) -> DataFrame:
    """Compute the ranking model's count features per ``imp_id`` from events before ``shown_at``.

    Events are keyed by customer-product pair, by product or by customer. Each impression adds one
    probe row for each of these three entities. Rows are sorted by time within each entity, and the
    running totals are read at the probe rows.
    """
    timestamped_orders = orders.filter("ord_time IS NOT NULL").withColumnRenamed(
        "ord_time", "time"
    )
    order_lines = materialize(
        ordered_goods(order_items, timestamped_orders.drop("cust_id")).drop("ord_id")
    )
    product_events = order_lines.selectExpr("good_id", "time", "1L AS good_lines")
    customer_events = timestamped_orders.dropna().selectExpr(
        "cust_id", "time", "1L AS buycount"
    )
    probes = shown.selectExpr(
        "stack(3, cust_id, good_id, NULL, good_id, cust_id, NULL) AS (cust_id, good_id)",
        "shown_at AS time",
        "imp_id",
    )
    timeline = _union_by_name([action_counts, product_events, customer_events, probes])
    is_hot = HotKeys(timeline, PAIR_KEY).is_hot()
    order = [F.asc_nulls_last("time"), F.asc_nulls_last("imp_id")]
    entity_window = Window.partitionBy(PAIR_KEY).orderBy(order)
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = (
        F.sum(F.zeroifnull(name)).over(running_window).alias(name)
        for name in COUNT_FEATURES
    )
    return (
        _repartition_by_entity(timeline, ~is_hot)
        .select("imp_id", *totals)
        .unionByName(
            _range_partitioned_running_totals(
                materialize(timeline.filter(is_hot)), order
            )
        )
        .filter("imp_id IS NOT NULL")
        .groupBy("imp_id")
        .agg(*(F.sum(name).alias(name) for name in COUNT_FEATURES))
    )


def _range_partitioned_running_totals(
    df: DataFrame, order: Sequence[Column]
) -> DataFrame:
    """Compute running totals for keys too large for one task, using a range-partitioned sort.

    A trailing row per key holds its negated totals, which resets the sums for the next key.
    """
    reset_rows = df.groupBy(PAIR_KEY).agg(
        *((-F.sum(name)).alias(name) for name in COUNT_FEATURES)
    )
    running_cols = {f"{name}_so_far": name for name in COUNT_FEATURES}
    totals = with_position(
        _union_by_name([df, reset_rows]), [*PAIR_KEY, *order], running_cols
    )
    return totals.select("imp_id", *running_cols).withColumnsRenamed(running_cols)
