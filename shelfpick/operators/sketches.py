"""Approximate heavy hitters, distinct counts and percentiles using bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.columns import doubles

_MERGE_LANES = 256
_HLL_PRECISION = 14
_PERCENTILE_ACCURACY = 10_000


def find_heavy_hitters(actions: DataFrame, min_share: float) -> DataFrame:
    """Find the customers and products that account for more than ``min_share`` of all actions.

    The estimation error is below ``min_share * total / 4``, so no id under half of ``min_share``
    is reported. Each task shuffles one frequent-items sketch per side, regardless of cardinality,
    and the sketches are merged in two stages so that no single task merges them all.
    """
    max_items_tracked = ceil(16 / min_share)
    sketches = (
        actions.selectExpr("cust_id AS customer", "good_id AS good")
        .unpivot([], ["customer", "good"], "side", "id")
        .withColumn("lane", F.spark_partition_id() % _MERGE_LANES)
        .groupBy("side", "lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {max_items_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
        .groupBy("side")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    frequent_items = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")
    )
    return sketches.select(
        "side", frequent_items.alias("id", "estimate"), "total"
    ).filter(F.col("estimate") > F.col("total") * (0.75 * min_share))


def build_daily_reach_sketches(
    actions: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count ``actions`` and build a HyperLogLog customer ``sketch`` per product and ``log_date``.

    ``weight`` names a column with the number of actions per row; by default, each row counts once.
    """
    return actions.groupBy("good_id", "log_date").agg(
        F.sum(weight or F.lit(1)).alias("actions"),
        F.hll_sketch_agg(F.xxhash64("cust_id"), _HLL_PRECISION).alias("sketch"),
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into reach per product, by week (keyed by Monday) and for ``all``."""
    week_start = F.trunc("log_date", "week").cast("string")
    return (
        sketches.withColumn("period", F.explode(F.array(week_start, F.lit("all"))))
        .groupBy("good_id", "period")
        .agg(
            F.sum("actions").alias("actions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
        )
    )


def compute_approx_percentiles(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1-99 of each measure to a rank error of 0.0001, ignoring nulls."""
    probabilities = doubles(percent / 100 for percent in range(1, 100))
    return (
        df.select([F.col(measure).cast("double") for measure in measures])
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure")
        .agg(
            F.percentile_approx("value", probabilities, _PERCENTILE_ACCURACY).alias(
                "estimates"
            )
        )
        .select("measure", F.posexplode("estimates").alias("place", "estimate"))
        .select("measure", (F.col("place") + 1).alias("percentile"), "estimate")
    )
