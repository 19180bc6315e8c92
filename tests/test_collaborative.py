"""Test ALS factors for optimality, and recommendations against brute-force scoring."""

import re

import numpy as np
import pandas as pd
import pytest

from shelfpick.operators.als import AlsSettings
from shelfpick.operators.factors import FactorModel
from shelfpick.plans import collaborative as jobs
from shelfpick.plans.ratings import ALS_RATINGS_SQL, build_shop_ratings
from shelfpick.sources.files import MissingInputError
from shelfpick.sources.scratch import IterationCheckpoint, materialize
from shelfpick.sources.shop import Shop
from shelfpick.sources.warehouse import Warehouse
from tests.support import assert_ranked, max_loss_ratio, to_matrix, collect_sorted_rows


def split_factors(model: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    return tuple(
        model[model.side == side].set_index("id").factors
        for side in ("customer", "good")
    )


@pytest.fixture(scope="module")
def models(spark, sample, odd) -> dict:
    """Return each dataset's model. Training is deterministic, so other jobs fit the same one."""
    return {
        tables: jobs.als_factors(spark, tables.path).toArrow().to_pandas()
        for tables in (sample, odd)
    }


def predict_all_scores(model: pd.DataFrame) -> pd.DataFrame:
    customers, items = split_factors(model)
    return pd.DataFrame(
        to_matrix(customers) @ to_matrix(items).T, customers.index, items.index
    )


def lookup_values(
    table: pd.DataFrame, rows: pd.Series, columns: pd.Series
) -> np.ndarray:
    return table.to_numpy()[
        table.index.get_indexer(rows), table.columns.get_indexer(columns)
    ]


def check_top_k_precision(
    recs: pd.DataFrame,
    scores: pd.DataFrame,
    key_col: str,
    item_col: str,
    score_col="score",
):
    """Validate recommendation counts, ranks and scores, and return precision@30."""
    assert len(recs) == 30 * len(scores)
    assert_ranked(recs, key_col, item_col, score_col)
    np.testing.assert_allclose(
        recs[score_col],
        lookup_values(scores, recs[key_col], recs[item_col]),
        1e-3,
        1e-3,
    )
    cutoffs = pd.Series(np.sort(scores, axis=1)[:, -30], scores.index)
    return (
        lookup_values(scores, recs[key_col], recs[item_col])
        >= cutoffs[recs[key_col]] - 1e-4
    ).mean()


def test_factors_fit_the_ratings(models):
    for tables, model in models.items():
        ratings, (customers, items) = tables.ratings(), split_factors(model)
        for side, key in (("customer", "cust_id"), ("good", "good_id")):
            counts = collect_sorted_rows(model[model.side == side], "id", "ratings")
            assert counts == sorted(ratings[key].value_counts().items())
        assert to_matrix(model.factors).shape[1] == 10
        assert max_loss_ratio(ratings, customers, items, "cust_id", "good_id") < 1.001
        errors = (
            lookup_values(predict_all_scores(model), ratings.cust_id, ratings.good_id)
            - ratings.score
        )
        assert (errors**2).mean() < ratings.score.var(ddof=0)


@pytest.mark.parametrize("ratings_per_task", [20, 1000])
@pytest.mark.parametrize("implicit", [False, True])
def test_ids_split_across_tasks_satisfy_normal_equations(
    spark, odd, implicit, ratings_per_task
):
    settings = AlsSettings(
        iterations=3, implicit=implicit, ratings_per_task=ratings_per_task
    )
    model = FactorModel.fit(
        materialize(build_shop_ratings(Shop(spark, odd.path))), settings
    )
    customers, items = split_factors(model.as_table().toArrow().to_pandas())
    scores = odd.ratings().pivot(index="cust_id", columns="good_id", values="score")
    assert (len(customers), len(items)) == scores.shape

    scores = scores.loc[customers.index, items.index].fillna(0).to_numpy()
    weights, targets = (1 + scores, scores > 0) if implicit else (scores > 0, scores)
    fixed = to_matrix(items)
    for vector, weight, target in zip(customers, weights, targets):
        penalty = 0.01 * np.count_nonzero(target) * np.eye(10)
        expected = np.linalg.solve(
            fixed.T * weight @ fixed + penalty, fixed.T @ (weight * target)
        )
        np.testing.assert_allclose(vector, expected, rtol=1e-3, atol=1e-4)

    def loss(prediction) -> float:
        return (weights * (prediction - targets) ** 2).sum()

    assert loss(to_matrix(customers) @ fixed.T) < 0.6 * loss(
        np.average(targets, weights=weights)
    )


def test_model_is_independent_of_block_count_and_ratings_are_not_reshuffled(
    spark, odd, models, monkeypatch, capsys
):
    original_store = IterationCheckpoint.store
    monkeypatch.setattr(
        IterationCheckpoint,
        "store",
        lambda self, df: df.explain() or original_store(self, df),
    )
    ratings = materialize(build_shop_ratings(Shop(spark, odd.path)))
    assert odd.ratings().cust_id.value_counts().max() > 80
    model = FactorModel.fit(ratings.repartition(5), AlsSettings(ratings_per_task=80))
    for actual, expected in zip(
        split_factors(model.as_table().toArrow().to_pandas()),
        split_factors(models[odd]),
    ):
        np.testing.assert_allclose(
            to_matrix(actual[expected.index]), to_matrix(expected), atol=1e-4
        )

    uncached_plan = re.sub(
        r"InMemoryRelation(.*\n)+?.*FileScan.*", "", capsys.readouterr().out
    )
    assert set(re.findall(r"Exchange \w+\(\w+\((\w+)#", uncached_plan)) == {"receiver"}


def test_new_model_overwrites_saved_model(spark, odd, empty, tmp_path):
    assert not jobs.als_factors(spark, odd.path, tmp_path).isEmpty()
    assert jobs.als_factors(spark, empty.path, tmp_path).isEmpty()


def test_saved_model_serves_without_action_log(spark, odd, empty, tmp_path):
    with pytest.raises(MissingInputError, match="run als_factors"):
        jobs.als_good_audience(spark, empty.path, model_dir=tmp_path)
    model = jobs.als_factors(spark, odd.path, tmp_path).toArrow().to_pandas()
    recs = (
        jobs.als_good_audience(spark, empty.path, model_dir=tmp_path)
        .toArrow()
        .to_pandas()
    )
    assert (
        check_top_k_precision(recs, predict_all_scores(model).T, "good_id", "cust_id")
        == 1
    )


def test_recall_returns_top_scoring_items(results, models):
    for tables, recs in results(jobs.als_recall):
        assert (
            check_top_k_precision(
                recs, predict_all_scores(models[tables]), "cust_id", "good_id"
            )
            == 1
        )


def test_approximate_recall_returns_nearly_all_top_scoring_items(results, models):
    for tables, recs in results(jobs.als_recall_approx):
        assert (
            check_top_k_precision(
                recs, predict_all_scores(models[tables]), "cust_id", "good_id"
            )
            >= 0.97
        )


def test_audience_returns_top_scoring_customers(results, models):
    for tables, recs in results(jobs.als_good_audience):
        assert (
            check_top_k_precision(
                recs, predict_all_scores(models[tables]).T, "good_id", "cust_id"
            )
            == 1
        )


def test_unseen_recall_excludes_rated_items(results, models):
    for tables, recs in results(jobs.als_recall_unseen):
        scores = (
            predict_all_scores(models[tables])
            .rename_axis(index="cust_id", columns="good_id")
            .stack()
        )
        unseen_scores = scores.drop(
            collect_sorted_rows(tables.ratings(), "cust_id", "good_id")
        )
        expected = unseen_scores.groupby("cust_id").nlargest(30)
        recs = recs.sort_values(["cust_id", "rank"])
        assert_ranked(recs, "cust_id", "good_id", "score")
        assert set(collect_sorted_rows(recs, "cust_id", "good_id")) <= set(
            unseen_scores.index
        )
        np.testing.assert_allclose(recs.score, expected, 1e-3, 1e-3)
        products = to_matrix(recs.cust_factors) * to_matrix(recs.good_factors)
        np.testing.assert_allclose(recs.score, products.sum(axis=1), atol=1e-9)


def test_similar_items_have_highest_cosine_similarity(results, models):
    for tables, recs in results(jobs.als_similar_goods):
        items = split_factors(models[tables])[1]
        normed = to_matrix(items) / np.linalg.norm(
            to_matrix(items), axis=1, keepdims=True
        )
        cosines = pd.DataFrame(
            normed @ normed.T - 9 * np.eye(len(normed)), items.index, items.index
        )
        assert (
            check_top_k_precision(recs, cosines, "good_id", "other_id", "similarity")
            >= 0.97
        )


def test_zero_vector_has_zero_similarity(spark):
    vectors = {
        "east": [2.0, 0.0],
        "west": [-1.0, 0.0],
        "zero": [0.0, 0.0],
        "nil": [0.0, 0.0],
    }
    items = spark.createDataFrame(
        vectors.items(), "good_id string, good_factors array<float>"
    )
    recs = FactorModel(items, items, AlsSettings(factors=2)).similar_goods(5).collect()
    assert len(recs) == 12
    for row in recs:
        is_opposite = {row.good_id, row.other_id} == {"east", "west"}
        assert row.similarity == pytest.approx(-1 if is_opposite else 0)


def test_implicit_recall_matches_or_beats_popularity_baseline(results):
    for tables, recs in results(jobs.als_implicit_recall):
        ratings = tables.ratings()
        assert len(recs) == 30 * ratings.cust_id.nunique()
        assert_ranked(recs, "cust_id", "good_id", "score")
        hits = recs.merge(ratings, on=["cust_id", "good_id"])
        assert len(hits) >= ratings.good_id.value_counts().head(30).sum()


def test_fold_in_fits_optimal_customer_factors_for_saved_item_factors(results):
    for tables, model in results(jobs.als_fold_in):
        ratings, (new_customers, items) = tables.ratings(), split_factors(model)
        recent_signups = tables.frame("FROM customs WHERE create_at >= '2024-05-18'")
        is_new = ratings.cust_id.isin(recent_signups.cust_id)
        fold_in_ratings = ratings[is_new & ratings.good_id.isin(items.index)]
        counts = list(ratings[~is_new].good_id.value_counts().items())
        counts += fold_in_ratings.cust_id.value_counts().items()
        assert collect_sorted_rows(model, "id", "ratings") == sorted(counts)
        assert (
            max_loss_ratio(fold_in_ratings, new_customers, items, "cust_id", "good_id")
            < 1.001
        )


def test_fold_in_adds_new_customers_to_saved_model(spark, odd, tmp_path):
    returned = jobs.als_fold_in(spark, odd.path, tmp_path)
    saved = jobs.model_table(Warehouse(spark, tmp_path)).read()
    assert not returned.where("side = 'customer'").isEmpty()
    assert returned.exceptAll(saved).isEmpty()
    assert saved.where("side = 'customer'").count() == odd.ratings().cust_id.nunique()


def test_holdout_rmse_matches_row_level_errors(results):
    for tables, rows in results(jobs.als_holdout_rmse):
        rating_cols = ("cust_id", "good_id", "score")
        assert collect_sorted_rows(rows, *rating_cols) == collect_sorted_rows(
            tables.ratings(), *rating_cols
        )
        assert abs(rows.held_out.mean() - 0.2) <= 2 / np.sqrt(len(rows))

        train = rows[~rows.held_out]
        has_factors = rows.cust_id.isin(train.cust_id) & rows.good_id.isin(
            train.good_id
        )
        assert rows.prediction.notna().tolist() == has_factors.tolist()
        assert train.rmse.max() < train.score.std(ddof=0)
        for _, split in rows.groupby("held_out"):
            errors = split.prediction - split.score
            np.testing.assert_allclose(split.rmse, np.sqrt((errors**2).mean()))


def test_tuning_evaluates_all_hyperparameters_on_same_split(results):
    for tables, trials in results(jobs.als_tuning):
        ratings = tables.frame(ALS_RATINGS_SQL)
        held_out = (ratings.uid + ratings.gid) % 5 == 0
        train = ratings[~held_out]
        test = ratings[
            held_out & ratings.uid.isin(train.uid) & ratings.gid.isin(train.gid)
        ]

        assert (
            len(set(collect_sorted_rows(trials, "factor_count", "regularisation")))
            == len(trials)
            == 6
        )
        sizes = set(collect_sorted_rows(trials, "train_ratings", "test_ratings"))
        assert sizes == {(len(train), len(test))}
        baseline = np.sqrt(((test.score - train.score.mean()) ** 2).mean())
        np.testing.assert_allclose(trials.baseline_rmse, baseline)
        assert (trials.train_rmse < train.score.std(ddof=0)).all()
        assert trials.test_rmse[trials.best].tolist() == [trials.test_rmse.min()]
