"""Test source mixing against the Poisson distribution and the target source proportions."""

import re
from collections import Counter
from itertools import accumulate, count, product
from math import exp, lgamma, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfpick.llm import jobs
from shelfpick.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpora import (
    assert_columns_untouched,
    documents,
    make_edge_case_rows,
    sample_dir,
    tally,
)


@pytest.fixture
def skewed(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19600 THEN 'books' END AS source"
    )
    return spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS doc_id", "'same text' AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def reference_quantile(mean: float, probability: float) -> int:
        pmf = (exp(k * log(mean) - mean - lgamma(k + 1)) for k in count())
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    means = (1e-9, 0.3, 1.0, 7.5, 199.0, 200.0, 20_000.0)
    draws = (1e-6, 0.2, 0.5, 0.9, 0.999999)
    cases = spark.createDataFrame(product(means, draws), "mean double, draw double")
    for row in cases.withColumn(
        "k", poisson_quantile(cases["mean"], cases["draw"])
    ).collect():
        assert row.k == reference_quantile(row["mean"], row.draw)


def test_mix_matches_weights_with_poisson_counts_in_shuffled_order(spark, skewed):
    weights = {"web": 2, "books": 1, None: 1, "absent": 9}
    mixed = (
        mix_sources(skewed, compute_sampling_rates(skewed, weights, epochs=2))
        .toArrow()
        .to_pydict()
    )
    expected = {"web": 20_000, "books": 10_000, None: 10_000}
    assert Counter(mixed["source"]) == pytest.approx(expected, rel=0.04)

    copies = np.bincount(mixed["doc_id"], minlength=20_000)
    assert [copies[:16_000].mean(), copies[:16_000].var()] == pytest.approx(
        [1.25, 1.25], rel=0.05
    )
    expected_keys = {
        (doc_id, copy) for doc_id, n in enumerate(copies) for copy in range(n)
    }
    assert set(zip(mixed["doc_id"], mixed["copy"])) == expected_keys
    assert mixed["shuffle_key"] == sorted(mixed["shuffle_key"])
    assert abs(np.corrcoef(mixed["doc_id"], range(copies.sum()))[0, 1]) < 0.03


def test_mix_is_balanced_and_independent_of_input_partitioning(spark, settings, skewed):
    baseline = mix_sources(skewed, compute_sampling_rates(skewed)).toArrow()
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    repartitioned = mix_sources(skewed.repartition(7), compute_sampling_rates(skewed))
    repartitioned = repartitioned.withColumn("task", F.spark_partition_id()).toArrow()
    assert repartitioned["doc_id"].to_pylist() == baseline["doc_id"].to_pylist()
    assert np.bincount(repartitioned["task"]).max() < 1.1 * len(repartitioned) / 8
    assert mix_sources(skewed, compute_sampling_rates(skewed), seed=1).count() != len(
        baseline
    )


def test_sampling_rates_scale_with_a_power_of_source_size(spark):
    rows = [("a", 60), ("a", 21), ("b", 9), ("b", None), ("b", -5), ("hollow", None)]
    rates = compute_sampling_rates(
        spark.createDataFrame(rows, "source string, n int"), size_col="n"
    )
    assert sorted(rates.collect()) == [
        ("a", 81, 0.75, pytest.approx(67.5 / 81)),
        ("b", 9, 0.25, 2.5),
        ("hollow", 0, 0, 0),
    ]


def test_upsampling_preserves_edge_case_rows(spark, no_broadcast):
    rows = make_edge_case_rows("repeated")
    docs = documents(spark, rows)
    rates = compute_sampling_rates(docs, epochs=20)
    mixed = mix_sources(docs, rates, annotate=False)
    copies = tally(mixed, "doc_id", "text")
    assert set(copies) == set(rows) and copies[rows[0]] % 2 == 0
    assert_columns_untouched(mixed, docs)
    assert mix_sources(docs, rates).dtypes[-2:] == [
        ("copy", "int"),
        ("shuffle_key", "double"),
    ]


def test_handles_empty_input_and_unmatched_or_negative_weights(spark, skewed):
    empty_df = documents(spark, [])
    assert mix_sources(empty_df, compute_sampling_rates(empty_df)).isEmpty()
    assert mix_sources(skewed, compute_sampling_rates(skewed, {"absent": 1})).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(skewed, {"web": -1})


def test_plan_has_one_shuffle_and_no_python_operators(spark, capsys):
    jobs.source_mix(spark, sample_dir()).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bExchange", plan)) == 1
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
