"""Tests for the generic ranking and join operators on data with many partitions and a hot key."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfpick.operators.catalogue import dense_ids
from shelfpick.operators.joins import (
    HotKeys,
    repartition_with_salting,
    lookup_each,
    lookup_join,
)
from shelfpick.operators.ranking import top_n_overall, with_position
from tests.made_up_shop import EDGE_CASE_IDS
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("count", [0, 3, 2000])
def test_positions_and_running_sums_continue_across_range_partitions(spark, count):
    rng = random.Random(count)
    rows = [(f"k{number}", rng.choice([None, -4, 1, 9])) for number in range(count)]
    df = spark.createDataFrame(rows, "key string, units int").repartition(5)
    result = with_position(df, [F.desc("key")], running={"so_far": "units"})

    rows.sort(reverse=True)
    sums = accumulate(units or 0 for _, units in rows)
    expected = [
        (*row, position, total)
        for position, (row, total) in enumerate(zip(rows, sums), 1)
    ]
    assert [tuple(row) for row in result.orderBy("position").collect()] == expected


def test_dense_ids_are_assigned_in_code_point_order(spark):
    df = spark.createDataFrame([(key,) for key in EDGE_CASE_IDS], "key string")
    expected = {
        key: number for number, key in enumerate(sorted(EDGE_CASE_IDS), start=11)
    }
    assert dict(dense_ids(df, "key", "number", after=10).collect()) == expected


def test_top_n_overall_ranks_in_ascending_order(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("id", "id % 10 AS digit")
    top_n = top_n_overall(df, [-F.col("digit"), "id"], 3)
    assert [tuple(row) for row in top_n.collect()] == [
        (1, 9, 9),
        (2, 19, 9),
        (3, 29, 9),
    ]


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are identical and a sixth have a null key."""
    key = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id END AS key"
    return spark.range(0, 24_000, 1, 48).selectExpr(key, "id % 3 * id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, facts, how):
    dimension = spark.range(0, 24_000, 4).selectExpr("id AS key", "-id AS label")
    salted = lookup_join(facts, dimension, "key", how)
    assert_same_rows(salted.toArrow(), facts.join(dimension, "key", how).toArrow())


def test_salted_lookup_spreads_hot_key_across_partitions(spark, no_broadcast, facts):
    dimension = spark.range(24_000).selectExpr("id AS key", "-id AS label")
    joined = lookup_join(facts, dimension, "key", "left")
    sizes = (
        joined.select(F.spark_partition_id(), "label")
        .toPandas()
        .iloc[:, 0]
        .value_counts()
    )
    assert sizes.sum() == 24_000
    assert sizes.max() < 24_000 / 5


def test_hot_keys_for_multiple_lookups_are_detected_in_one_pass(spark, no_broadcast):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    facts = spark.range(100).selectExpr("id % 2 AS a", "id % 3 AS b")
    dimensions = {name: spark.range(2).toDF(name) for name in facts.columns}
    joined = lookup_each(facts.mapInArrow(count_rows, facts.schema), **dimensions)
    assert rows_read.value == 100
    assert joined.count() == 67


def test_repeated_joins_match_plain_joins(spark, facts):
    with HotKeys(facts, "key").repeated_joins() as join:
        for step in (1, 4):
            dimension = spark.range(0, 24_000, step).selectExpr(
                "id AS key", f"{step} AS label"
            )
            assert_same_rows(
                join(dimension).toArrow(), facts.join(dimension, "key").toArrow()
            )


def test_salted_repartition_splits_only_hot_key(spark, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "400k")
    df = spark.range(0, 180_000, 1, 12).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "xxhash64(id) AS value"
    )
    salted = (
        repartition_with_salting(df, "key")
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert len(salted) == 180_000
    assert salted.task.value_counts().max() < 180_000 / 4
    assert salted.groupby("key").task.nunique().median() == 1
