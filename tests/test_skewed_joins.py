"""Verify that adaptive query execution (AQE) splits unsalted skewed joins without being forced."""

import pytest
from pyspark.sql import DataFrame

from shelfpick.defaults import CUTOFF
from shelfpick.operators import baskets, factors
from shelfpick.operators.actions import filter_known_pairs, compute_funnel
from shelfpick.operators.als import AlsSettings, Numbering
from shelfpick.operators.purchase_model import (
    COUNT_FEATURES,
    History,
    build_training_table,
)
from shelfpick.operators.sequences import rank_next_goods
from shelfpick.plans import baskets as basket_jobs
from shelfpick.sources.shop import Shop


@pytest.fixture(autouse=True)
def low_thresholds(settings, no_broadcast):
    settings("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1.3)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def split_keys(capsys):
    def get_skew_join_keys(df: DataFrame) -> set[str]:
        """Execute ``df`` and return the left join keys of the skewed joins that AQE split."""
        df.collect()
        df.explain()
        skew_joins = capsys.readouterr().out.split("Join(skew=true) [")[1:]
        return {join.split("#")[0] for join in skew_joins}

    return get_skew_join_keys


@pytest.fixture
def pairs(spark) -> DataFrame:
    """Return distinct skewed pairs: a third share one ``cust_id`` and a third one ``good_id``."""
    return spark.range(0, 12_000, 1, 6).selectExpr(
        "md5(string(if(id % 3 = 0, 0, id))) AS cust_id",
        "md5(string(if(id % 3 = 1, 0, id))) AS good_id",
    )


@pytest.fixture
def ids(spark):
    def build_id_table(key_col: str, *extra_exprs: str) -> DataFrame:
        return spark.range(0, 12_000, 1, 2).selectExpr(
            f"md5(string(id)) AS {key_col}", *extra_exprs
        )

    return build_id_table


def test_ratings(pairs, ids, split_keys):
    id_mapping = Numbering(ids("cust_id", "id AS uid"), ids("good_id", "id AS gid"))
    assert split_keys(id_mapping.ratings(pairs.selectExpr("*", "1 AS score"))) == set(
        pairs.columns
    )
    assert split_keys(filter_known_pairs(pairs, ids("cust_id"), ids("good_id"))) == set(
        pairs.columns
    )


def test_training_table(spark, empty, pairs, ids, split_keys):
    counts_df = pairs.selectExpr("*", *(f"1 AS {name}" for name in COUNT_FEATURES[:4]))
    totals_dfs = ids("good_id", "1 AS good_lines"), ids("cust_id", "1 AS buycount")
    shop = Shop(spark, empty.path)
    shop = shop.replace(goods=ids("good_id", "1 AS is_sale"), customers=ids("cust_id"))
    training_df = build_training_table(shop, History(CUTOFF, counts_df, *totals_dfs), 1)
    assert split_keys(training_df) == set(pairs.columns)


def test_rank_next_goods(pairs, ids, split_keys):
    transitions_df = pairs.selectExpr(
        "cust_id", "md5(cust_id || good_id) AS good_id", "good_id AS next_id"
    )
    ranked_df = rank_next_goods(transitions_df, ids("cust_id"), ids("good_id"), 3)
    assert split_keys(ranked_df) == {"cust_id", "next_id"}


def test_fold_in(pairs, ids, split_keys, monkeypatch):
    monkeypatch.setattr(factors, "materialize", lambda df: df)
    factors_df = ids("good_id", "array(float(id)) AS good_factors")
    model = factors.FactorModel(factors_df, factors_df, AlsSettings(factors=1))
    assert split_keys(model.fold_in(pairs.selectExpr("*", "1 AS score")).customers) == {
        "good_id"
    }


def test_large_baskets(pairs, ids, split_keys, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        baskets, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    representatives_df = ids("good_id", "md5(string(id - id % 2)) AS stand_in")
    baskets._count_shared_baskets(
        pairs.toDF("ord_id", "good_id"), representatives_df, 100
    )
    cooccurrence_df = pairs.selectExpr(
        "good_id", "cust_id AS other_id", "1 AS shared_orders"
    )
    baskets._add_tier_counts(
        cooccurrence_df, [baskets._Tier(representatives_df, cooccurrence_df)]
    )
    assert "good_id" in split_keys(materialized_dfs[0])
    assert {"good_id", "other_id"} <= split_keys(materialized_dfs[1])


def test_sellable_partners(spark, empty, pairs, ids, split_keys, monkeypatch):
    partners_df = pairs.selectExpr("cust_id AS good_id", "lower(good_id) AS other_id")
    shop = Shop(spark, empty.path).replace(goods=ids("good_id", "1 AS is_sale"))
    monkeypatch.setattr(basket_jobs, "Shop", lambda *_: shop)
    monkeypatch.setattr(basket_jobs, "top_partners", lambda *_: partners_df)
    monkeypatch.setattr(basket_jobs, "partner_candidates", lambda df, *_: df)
    assert split_keys(basket_jobs.bought_together_recall(spark, empty.path)) == {
        "other_id"
    }
