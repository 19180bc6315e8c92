"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from shelfpick.operators.best_sellers import hot_candidates
from shelfpick.operators.catalogue import filter_sellable
from shelfpick.plans import (
    audits,
    baskets,
    catalogue,
    customers,
    hot,
    logs,
    ranking,
    segments,
    sequences,
)
from shelfpick.sources.shop import Shop


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        catalogue.dense_ids_users,
        hot.goods_sales_rank,
        hot.hot_goods_rolling,
        hot.hot_recall_unbought,
        customers.user_features,
        segments.segment_top_goods,
        sequences.viewed_next,
        sequences.repurchase_recall,
        baskets.bought_together,
        logs.action_scores_decayed,
        audits.log_file_audit,
        ranking.lr_training_table,
    ],
)
def test_plan_has_no_cross_join_global_window_or_python_udf(
    spark, sample, no_broadcast, plan_of, job
):
    plan = plan_of(job(spark, sample.path))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(filter_sellable(Shop(spark, sample.path).goods).select("good_id"))
    assert "EqualTo(is_sale,1)" in plan
    assert "ReadSchema: struct<good_id:string,is_sale:int>" in plan
    assert "ReadSchema: struct<line:string>" in plan_of(
        logs.action_scores(spark, sample.path)
    )


def test_log_line_is_split_only_once(spark, sample, plan_of):
    assert plan_of(logs.action_scores_decayed(spark, sample.path)).count("split(") == 1


def test_hot_candidates_are_not_shuffled_after_explode(spark, sample, plan_of):
    shop = Shop(spark, sample.path)
    plan = plan_of(hot_candidates(shop.customers, shop.order_items, 100))
    assert "TakeOrderedAndProject" in plan
    assert plan.index("Generate inline") < plan.index("Exchange")


def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan_of):
    plan = plan_of(segments.segment_top_goods(spark, sample.path))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)
