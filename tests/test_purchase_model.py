"""Test the purchase model against Newton's method and its metrics against brute-force references."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from shelfpick.operators.purchase_model import COUNT_FEATURES, PurchaseModel
from shelfpick.plans import impressions, ranking
from tests.support import collect_sorted_rows


def build_design_matrix(examples: pd.DataFrame) -> np.ndarray:
    counts = examples.filter(impressions.RESPONSE_INPUTS)
    return np.column_stack([np.ones(len(examples)), np.log1p(counts)])


def predict_probabilities(examples: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(build_design_matrix(examples) * weights).sum(axis=1)))


def fit_max_likelihood_weights(examples: pd.DataFrame) -> np.ndarray:
    features = build_design_matrix(examples)
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = predict_probabilities(examples, weights)
        hessian = features.T @ (features * (probs * (1 - probs))[:, None])
        weights += np.linalg.solve(hessian, features.T @ (examples.label - probs))
    return weights


def test_fitted_and_loaded_models_match_maximum_likelihood_fit(results):
    for tables, actual in results(ranking.lr_model_roundtrip):
        examples = tables.frame(ranking.LR_TRAINING_TABLE_SQL)
        joined = actual.merge(examples)
        assert len(joined) == len(actual) == len(examples)
        assert actual.probability.tolist() == actual.loaded_probability.tolist()
        expected = predict_probabilities(joined, fit_max_likelihood_weights(joined))
        np.testing.assert_allclose(joined.probability, expected, atol=1e-6)


@pytest.mark.parametrize(
    ("labels", "expected"), [([0, 0], 0.0), ([1, 1], 1.0), ([], 0.0)]
)
def test_model_is_constant_for_single_class_or_empty_data(
    spark, tmp_path, labels, expected
):
    schema = ", ".join(f"{name} int" for name in (*COUNT_FEATURES, "label"))
    examples = spark.createDataFrame(
        [(*[n] * 6, label) for n, label in enumerate(labels)], schema
    )
    PurchaseModel.fit(examples).save(f"{tmp_path}/m")
    unseen = spark.createDataFrame([(0, 1, 2, 3, 4, 5, 0)], schema)
    assert (
        unseen.select(PurchaseModel.load(f"{tmp_path}/m").probability()).first()[0]
        == expected
    )


def test_backtest_evaluates_both_periods_with_train_period_model(spark, odd):
    actual = ranking.lr_backtest(spark, odd.path).toPandas().set_index("period")
    train = ranking.lr_training_table(spark, odd.path, date(2024, 5, 4)).toPandas()
    weights = fit_max_likelihood_weights(train)
    for period, examples in (
        ("train", train),
        ("test", odd.frame(ranking.LR_TRAINING_TABLE_SQL)),
    ):
        probs = predict_probabilities(examples, weights)
        is_positive = examples.label.to_numpy() == 1
        log_loss = -np.log(np.where(is_positive, probs, 1 - probs)).mean()
        auc = (np.sign(probs[is_positive, None] - probs[~is_positive]).mean() + 1) / 2
        expected = [len(examples), is_positive.sum(), probs.mean(), log_loss, auc]
        assert actual.loc[period].tolist() == pytest.approx(expected, abs=1e-6)


def test_backtest_without_examples_returns_null_metrics(spark, empty):
    assert sorted(map(tuple, ranking.lr_backtest(spark, empty.path).collect())) == [
        ("test", 0, 0, None, None, None),
        ("train", 0, 0, None, None, None),
    ]


def test_response_model_matches_maximum_likelihood_fit_on_training_impressions(results):
    for tables, actual in results(impressions.impression_response_model):
        examples = tables.frame(impressions.RESPONSE_EXAMPLES_SQL)
        assert collect_sorted_rows(actual, *examples) == collect_sorted_rows(
            examples, *examples
        )
        ranks = tables.frame("SELECT imp_id, rank - 1 AS ranked_above FROM impressions")
        actual = actual.merge(ranks)
        expected = predict_probabilities(
            actual, fit_max_likelihood_weights(actual[~actual.held_out])
        )
        np.testing.assert_allclose(actual.probability, expected, atol=1e-6)
