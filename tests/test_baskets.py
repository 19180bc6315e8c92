"""Test item co-occurrence against brute-force pair counts, using skewed basket sizes."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shelfpick.operators.baskets import partner_candidates, top_partners
from shelfpick.operators.joins import HotKeys


@pytest.fixture(params=["10m", -1], ids=["broadcast", "shuffled"])
def either_join(request, settings) -> None:
    settings("spark.sql.autoBroadcastJoinThreshold", request.param)


def lines(spark, baskets: list[list[str]]):
    rows = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    edge_case_rows = [(None, "g1"), (None, "g2"), (0, None), *rows[:30]]
    return spark.createDataFrame(rows + edge_case_rows, "ord_id bigint, good_id string")


def test_cooccurrence_counts_are_exact_for_all_basket_size_tiers(spark):
    rng = random.Random(5)
    items = [f"g{number}" for number in range(400)]
    sizes = [390, 300, 260, 60, 50, 40, *[9] * 12, 5, *[4, 3, 2, 1] * 50]
    baskets = [rng.sample(items[: max(size + 10, 120)], size) for size in sizes]

    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected, ranks = set(), Counter()
    for (item, other), count in sorted(
        pair_counts.items(), key=lambda kv: (-kv[1], kv[0])
    ):
        ranks[item] += 1
        if ranks[item] <= 6:
            expected.add((item, ranks[item], other, count))

    actual = top_partners(lines(spark, baskets), size=6, plain_size=4).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_full_catalogue_baskets_are_not_exploded_into_pairs(spark):
    """These two baskets contain five billion pairs, too many to enumerate in a test run."""
    items = spark.range(100_000).selectExpr(
        "id % 2 AS ord_id", "string(10000 + id DIV 2) AS good_id"
    )
    partners = top_partners(items, size=2).toPandas()
    assert len(partners) == 100_000
    assert set(partners.shared_orders) == {2}
    assert set(partners.other_id) == {"10000", "10001", "10002"}


def test_candidate_scores_aggregate_correctly_within_and_across_tasks(
    spark, no_broadcast
):
    rng = random.Random(6)
    items = [f"g{number}" for number in range(40)]
    partners = [
        (a, b, rng.randint(1, 4)) for a in items[:30] for b in rng.sample(items, 6)
    ]
    owned = [
        (f"c{count}", item)
        for count in range(1, 25)
        for item in rng.sample(items, count)
    ]

    scores, expected, ranks = Counter(), [], Counter()
    for customer, item in owned:
        scores.update({(customer, b): n for a, b, n in partners if a == item})
    for (customer, item), score in sorted(
        scores.items(), key=lambda kv: (-kv[1], kv[0])
    ):
        if (customer, item) not in owned and ranks[customer] < 4:
            ranks[customer] += 1
            expected.append((customer, ranks[customer], item, score))

    actual = partner_candidates(
        spark.createDataFrame(
            partners, "good_id string, other_id string, shared_orders bigint"
        ),
        spark.createDataFrame(owned, "cust_id string, good_id string"),
        size=4,
        owned_per_task=15,
    )
    assert sorted(actual.collect()) == sorted(expected)


def test_partner_join_balances_skewed_keys_across_partitions(
    spark, either_join, monkeypatch
):
    original_join, partition_sizes = HotKeys.join, []

    def join_spy(*args):
        joined = original_join(*args)
        partition_counts = joined.groupBy(F.spark_partition_id()).agg(F.count("others"))
        partition_sizes.extend(count for _, count in partition_counts.collect())
        return joined

    monkeypatch.setattr(HotKeys, "join", join_spy)
    # One hot key has 20% of the rows. Another has only 4%, still four times the per-task target.
    item_expr = "CASE WHEN id % 5 = 0 THEN 0 WHEN id % 25 = 1 THEN 1 ELSE id END"
    ids = spark.range(20_000)
    owned = ids.selectExpr(
        "string(id DIV 5) AS cust_id", f"string({item_expr}) AS good_id"
    )
    partners = ids.selectExpr(
        "string(id) AS good_id", "'tea' AS other_id", "1L AS shared_orders"
    )
    actual = partner_candidates(partners, owned, size=2, owned_per_task=200)
    assert sorted(actual.collect()) == sorted(
        (str(n), 1, "tea", 5) for n in range(4000)
    )
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 2 * 200


def test_partner_candidates_handles_null_ids_duplicates_and_empty_inputs(
    spark, either_join
):
    partners = spark.createDataFrame(
        [
            ("tea", "cup", 2),
            ("tea", "pot", 1),
            ("tea", None, 3),
            ("", "tea", 4),
            (None, "jam", 9),
        ],
        "good_id string, other_id string, shared_orders bigint",
    )
    owned = spark.createDataFrame(
        [("ann", "tea"), ("ann", "tea"), ("ann", "pot"), ("bo", None), (None, "")],
        "cust_id string, good_id string",
    )
    assert Counter(
        partner_candidates(partners, owned, size=3, owned_per_task=2).collect()
    ) == {
        ("ann", 1, None, 6): 1,
        ("ann", 2, "cup", 4): 1,
        (None, 1, "tea", 4): 1,
    }
    assert partner_candidates(partners.limit(0), owned, size=3).isEmpty()
    assert partner_candidates(partners, owned.limit(0), size=3).isEmpty()
