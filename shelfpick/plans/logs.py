"""Jobs that read the action log: parsing, quarantine, interest scores and traffic estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpick.defaults import AS_OF, DAILY_START_DATE
from shelfpick.functions.actions import act_weight
from shelfpick.operators import actions, sketches
from shelfpick.operators.actions import PAIR_KEY, parse_actions, parse_timed_actions
from shelfpick.operators.catalogue import filter_sellable
from shelfpick.plans import shared_sql
from shelfpick.session import create_small_df
from shelfpick.sources.logs import (
    load_log_files,
    log_lines_table,
    read_log_files,
    restore_log_files,
)
from shelfpick.sources.scratch import materialize, working_files
from shelfpick.sources.shop import LOG_FOLDER, Shop
from shelfpick.sources.versioned import VersionedTable, partition_by_hash
from shelfpick.sources.warehouse import Warehouse

SHORT_LINES_FOLDER = "short_log_lines"
UNDATED_FILES_FOLDER = "undated_log_files"


def log_lines(shop: Shop, log_dir: str | None) -> DataFrame:
    """Read the lines of the ``*.log`` files in ``log_dir``, falling back to the shop's log.

    An archived log is restored to ``*.log`` files first.
    """
    if not log_dir and not shop.holds("action_log"):
        return shop.log.select("line")
    return read_log_files(shop.spark, log_dir or restore_log_files(shop.log)).select(
        "line"
    )


def action_log_load(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Load new and modified ``*.log`` files into the log lines table read by downstream jobs.

    The table is stored in ``data_dir``, and ``log_dir`` defaults to ``<data_dir>/logs``. File names
    must end in a date; those that do not are reported in ``undated_log_files``.
    """
    table = log_lines_table(spark, data_dir)
    undated_files = load_log_files(table, str(log_dir or f"{data_dir}/{LOG_FOLDER}"))
    report = create_small_df(
        spark, [(name,) for name in undated_files], "log_file string"
    )
    Warehouse(spark, data_dir).publish(UNDATED_FILES_FOLDER, report)
    return table.read()


def parse_action_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Parse log files into five-field actions, quarantining shorter lines without failing the job.

    Fields are split on single spaces and are not validated; extra fields are ignored.
    """
    lines = log_lines(Shop(spark, data_dir), log_dir)
    Warehouse(spark, output_dir).publish(SHORT_LINES_FOLDER, actions.short_lines(lines))
    return parse_actions(lines)


def action_log_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every log line excluded from the ratings, with its rejection reason.

    Reasons are checked in this order: too few fields, unknown customer, unknown product, product
    not sellable. Lines are written unchanged, including duplicates.
    """
    shop = Shop(spark, data_dir)
    rejected = actions.find_rejected_lines(
        shop.log.drop("log_date"), shop.customers, shop.goods
    )
    return Warehouse(spark, output_dir).publish("rejected_log_lines", rejected)


def action_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted interest score and action counts for each customer-product pair.

    The weights are 1 for a view, 2 for a bookmark, 3 for an add-to-cart and 8 for any other action.
    IDs are not validated against the shop's tables.
    """
    return actions.interest_scores(parse_actions(Shop(spark, data_dir).log))


def action_scores_decayed(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, half_life_days: float = 14
) -> DataFrame:
    """Build ratings with exponential time decay, so recommendations reflect recent interest.

    An action's weight halves every ``half_life_days`` before ``as_of``. Only known customers,
    sellable products and valid timestamps before that date are included.
    """
    shop = Shop(spark, data_dir)
    scores = actions.decayed_scores(
        parse_timed_actions(shop.log), as_of, half_life_days
    )
    return actions.filter_known_pairs(
        scores, shop.customers, filter_sellable(shop.goods)
    )


def score_table(warehouse: Warehouse) -> VersionedTable:
    """Return the interest score table. Each commit records all log dates merged so far."""
    schema = "cust_id string, good_id string, score bigint, last_log_date date"
    return warehouse.table(
        "action_scores", schema, PAIR_KEY, partition_by_hash(warehouse.spark, "cust_id")
    )


def merge_log_days(scores: VersionedTable, log: DataFrame, days: list[date]) -> None:
    """Merge the actions from ``days`` into ``scores``, skipping days already processed.

    Scores and processed days are committed atomically, so replaying a batch or retrying an
    interrupted one is idempotent.
    """
    processed_days = set(scores.note() or [])
    pending_days = [day for day in days if day.isoformat() not in processed_days]
    if not pending_days:
        return

    def aggregate_scores(df: DataFrame) -> DataFrame:
        last_log_date = F.max("last_log_date").alias("last_log_date")
        return df.groupBy(PAIR_KEY).agg(F.sum("score").alias("score"), last_log_date)

    new_actions = parse_actions(log.filter(F.col("log_date").isin(pending_days)))
    weighted = new_actions.withColumns(
        {"score": act_weight(), "last_log_date": F.col("log_date")}
    )
    updates = aggregate_scores(weighted)
    with working_files(scores.spark):
        if processed_days:
            updates = materialize(updates)
            updates = aggregate_scores(
                updates.unionByName(scores.read(updates.select(PAIR_KEY)))
            )
        merged_days = sorted(
            processed_days.union(day.isoformat() for day in pending_days)
        )
        scores.upsert(scores.next_version(), updates, note=merged_days)


def action_scores_daily_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    daily_from: date = DAILY_START_DATE,
) -> DataFrame:
    """Update the interest score table incrementally, without reprocessing the full history.

    Days before ``daily_from`` are backfilled in one batch; the rest are merged one at a time. Each
    day is applied only once, so the job is safe to run nightly or retry after a failure.
    """
    log = Shop(spark, data_dir).log
    scores = score_table(Warehouse(spark, output_dir))
    days = sorted(row.log_date for row in log.select("log_date").distinct().collect())
    incremental_days = [day for day in days if day >= daily_from]
    merge_log_days(scores, log, [day for day in days if day < daily_from])
    for day in incremental_days:
        merge_log_days(scores, log, [day])
    return scores.read()


def action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in each product's view-cart-purchase funnel, to validate the action weights.

    A step counts only if it occurs at or after the previous one, with no time limit. Guests and
    actions without a valid timestamp are excluded.
    """
    shop = Shop(spark, data_dir)
    return actions.compute_funnel(parse_timed_actions(shop.log), shop.customers)


def heavy_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters (popular products and likely crawlers) without counting every ID.

    Every ID with a frequency above ``share`` is reported, and none with one below ``share / 2``.
    """
    return sketches.find_heavy_hitters(parse_actions(Shop(spark, data_dir).log), share)


def good_reach_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and overall distinct customers per product from daily sketches.

    Daily distinct counts are not additive, but sketches are mergeable, so any period can be
    queried without rescanning the log. Only known customers are counted.
    """
    shop = Shop(spark, data_dir)
    action_counts = parse_actions(shop.log).groupBy(*PAIR_KEY, "log_date").count()
    matched_counts = action_counts.join(
        shop.customers.select("cust_id"), "cust_id", "left_semi"
    )
    daily_sketches = sketches.build_daily_reach_sketches(matched_counts, weight="count")
    return sketches.estimate_reach_by_period(
        Warehouse(spark, output_dir).publish("daily_reach", daily_sketches)
    )


PARSE_ACTION_LOG_SQL = f"""
WITH {shared_sql.ACTIONS_CTE} SELECT act, act_time, cust_id, good_id, browse FROM actions
"""

ACTION_LOG_REJECTS_SQL = f"""
WITH {shared_sql.LINES_CTE}
SELECT log_file, line,
       CASE WHEN NOT is_action THEN 'short_line'
            WHEN cust_id NOT IN (SELECT cust_id FROM customs) THEN 'unknown_customer'
            WHEN good_id NOT IN (SELECT good_id FROM goods) THEN 'unknown_good'
            WHEN good_id NOT IN (SELECT good_id FROM goods WHERE is_sale = 1) THEN 'not_sellable'
       END AS reason
FROM lines WHERE reason IS NOT NULL
"""

ACTION_SCORES_SQL = f"""
WITH {shared_sql.ACTIONS_CTE}
SELECT cust_id, good_id, count(*) FILTER (weight = 1) AS browses,
       count(*) FILTER (weight = 2) AS collects, count(*) FILTER (weight = 3) AS carts,
       count(*) FILTER (weight = 8) AS other_acts, sum(weight)::BIGINT AS score
FROM actions GROUP BY ALL
"""

ACTION_SCORES_DECAYED_SQL = f"""
WITH {shared_sql.RATED_ACTIONS_CTE}
SELECT cust_id, good_id, sum(weight * pow(0.5, (DATE '{AS_OF}' - time::DATE) / 14)) AS score,
       max(time) AS last_time
FROM rated_actions WHERE time < '{AS_OF}' GROUP BY ALL
"""

ACTION_SCORES_DAILY_MERGE_SQL = f"""
WITH {shared_sql.ACTIONS_CTE}
SELECT cust_id, good_id, sum(weight)::BIGINT AS score, max(log_date) AS last_log_date
FROM actions GROUP BY ALL
"""

ACTION_FUNNEL_SQL = f"""
WITH {shared_sql.ACTIONS_CTE},
viewed AS (
    SELECT cust_id, good_id, min(time) AS since FROM actions SEMI JOIN customs USING (cust_id)
    WHERE act = 'BROWSE' AND time IS NOT NULL GROUP BY ALL
),
put_in_cart AS (
    SELECT cust_id, good_id, min(time) AS since FROM actions JOIN viewed USING (cust_id, good_id)
    WHERE act = 'BUYCAR' AND time >= viewed.since GROUP BY ALL
),
paid AS (
    SELECT cust_id, good_id, min(time) AS since
    FROM actions JOIN put_in_cart USING (cust_id, good_id)
    WHERE act = 'BUY' AND time >= put_in_cart.since GROUP BY ALL
)
SELECT good_id, count(*) AS browsed, count(put_in_cart.since) AS carted, count(paid.since) AS bought
FROM viewed LEFT JOIN put_in_cart USING (cust_id, good_id) LEFT JOIN paid USING (cust_id, good_id)
GROUP BY good_id
"""
