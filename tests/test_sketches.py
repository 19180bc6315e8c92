"""Test sketch estimates against exact counts."""

import numpy as np

from shelfpick.operators import sketches
from shelfpick.plans import shared_sql
from shelfpick.plans.customers import feature_quantiles_approx
from shelfpick.plans.logs import good_reach_approx, heavy_keys_approx


def assert_heavy_hitters(actual, actions):
    total = len(actions)
    assert set(actual.total) == {total}
    for side, column in (("customer", "cust_id"), ("good", "good_id")):
        counts = actions[column].value_counts()
        estimates = actual[actual.side == side].set_index("id").estimate
        assert estimates.index.is_unique
        assert set(counts[counts > total / 1000].index) <= set(estimates.index)
        assert (counts[estimates.index] >= total / 2000).all()
        assert ((estimates - counts[estimates.index]).abs() <= total / 2000).all()


def test_finds_heavy_hitters_in_action_log(results):
    for tables, actual in results(heavy_keys_approx):
        assert_heavy_hitters(
            actual, tables.frame(f"WITH {shared_sql.ACTIONS_CTE} FROM actions")
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    actions = spark.range(0, 600_000, 1, 300).selectExpr(
        "string(if(id % 3 = 0, -1, id)) AS cust_id",
        "string(if(id < 200000, int(pow(id, 0.45)), id)) AS good_id",
    )
    assert_heavy_hitters(
        sketches.find_heavy_hitters(actions, 0.001).toPandas(),
        actions.toArrow().to_pandas(),
    )


def test_weekly_and_overall_reach_are_within_tolerance(results):
    for tables, actual in results(good_reach_approx):
        exact = tables.frame(f"""
            WITH {shared_sql.ACTIONS_CTE}
            SELECT good_id, period, count(*) AS actions, count(DISTINCT cust_id) AS customers
            FROM (
                SELECT *, unnest(['all', date_trunc('week', log_date)::DATE::VARCHAR]) AS period
                FROM actions SEMI JOIN customs USING (cust_id)
            ) GROUP BY ALL""")
        joined = actual.merge(exact)
        assert len(joined) == len(actual) == len(exact)
        assert (
            (joined.reach - joined.customers).abs()
            <= np.maximum(2, 0.05 * joined.customers)
        ).all()


def test_reach_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    actions = spark.range(400_000).selectExpr(
        "'g' AS good_id",
        "DATE '2024-05-06' + int(id % 7) AS log_date",
        "string(id % 99991) AS cust_id",
    )
    daily = sketches.build_daily_reach_sketches(actions)
    assert max(len(row.sketch) for row in daily.collect()) < 20_000
    for row in sketches.estimate_reach_by_period(daily).collect():
        assert abs(row.reach - 99_991) < 0.03 * 99_991


def test_percentiles_are_observed_values_within_rank_tolerance(results):
    for tables, actual in results(feature_quantiles_approx):
        customers = tables.frame(
            f"WITH {shared_sql.TOTALS_CTE} FROM customs JOIN totals USING (cust_id) WHERE active <> 0"
        )
        assert len(actual) == 5 * 99
        for measure, rows in actual.sort_values("percentile").groupby("measure"):
            values = customers[measure].dropna().astype(float)
            assert rows.estimate.is_monotonic_increasing
            for percentile, estimate in zip(rows.percentile, rows.estimate):
                assert (values == estimate).any()
                assert (values < estimate).mean() <= percentile / 100 + 0.001
                assert (values <= estimate).mean() >= percentile / 100 - 0.001
