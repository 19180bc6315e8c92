"""Tests for attributing views and purchases to impressions. All data is synthetic."""

from datetime import datetime, timedelta

import pytest

from shelfpick.plans import impressions as jobs
from shelfpick.sources.shop import Shop
from tests.made_up_shop import make_log_rows, write_shop
from tests.support import Tables, assert_same_rows, with_row_counter


def make_single_customer_shop(
    data_dir, shown: list[tuple], views: list[tuple], bought: list[tuple]
) -> Tables:
    """Write a shop dataset with a single customer.

    ``shown`` holds (item, rank, time) tuples; ``views`` and ``bought`` hold (item, time) tuples.
    """
    path = write_shop(
        data_dir,
        customs=[("ann", 1)],
        impressions=[
            (n, "ann", item, "hot", *rest) for n, (item, *rest) in enumerate(shown)
        ],
        action_log=make_log_rows(
            [f"BROWSE {time:%FT%T} ann {item} app" for item, time in views]
        ),
        shop_orders=[(n, "ann", time) for n, (_, time) in enumerate(bought)],
        order_items=[(n, item, 1) for n, (item, _) in enumerate(bought)],
    )
    return Tables(path)


def test_action_log_is_scanned_once(spark, sample, monkeypatch):
    shop = Shop(spark, sample.path)
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        jobs, "Shop", lambda *_: shop.replace(log=with_row_counter(shop.log, rows_read))
    )
    actual = jobs.recall_click_through(spark, sample.path).toArrow()
    assert_same_rows(actual, sample.sql(jobs.CLICK_THROUGH_SQL))
    assert rows_read.value == shop.log.count()


@pytest.mark.parametrize("busy", ["shown", "views", "bought"])
def test_attribution_spans_midnight_with_nulls_duplicates_and_hot_key(
    spark, tmp_path, busy
):
    start = datetime(2024, 5, 1, 23, 45)
    rows = {"shown": [], "views": [], "bought": []}
    for day in range(8):
        # Rank 1 responses land exactly at the end of the attribution window; rank 2, a second late.
        for rank in (1, 2):
            item, time = f"g{day}-{rank}", start + timedelta(days=day)
            rows["shown"] += [(item, rank, time)] * 2
            rows["views"] += [
                (item, time + timedelta(minutes=30, seconds=rank - 1))
            ] * 2
            rows["bought"] += [(item, time + timedelta(hours=24, seconds=rank - 1))] * 2
    rows["shown"] += [
        ("tea", 3, start),
        (None, 1, start),
        ("tea", None, start),
        ("tea", 1, None),
    ]
    rows["views"] += [("tea", start + timedelta(minutes=20))]
    rows["bought"] += [
        ("tea", start + timedelta(hours=9)),
        (None, start),
        ("tea", None),
    ]
    times = (start + timedelta(hours=hour) for hour in range(300))
    rows[busy] += [
        ("tea", 3, time) if busy == "shown" else ("tea", time) for time in times
    ]

    tables = make_single_customer_shop(tmp_path, **rows)
    actual = jobs.recall_click_through(spark, tables.path).toArrow()
    assert_same_rows(actual, tables.sql(jobs.CLICK_THROUGH_SQL))
    by_rank = actual.sort_by("rank")
    assert (
        by_rank["viewed"].to_pylist()[:2]
        == by_rank["bought"].to_pylist()[:2]
        == [16, 0]
    )
