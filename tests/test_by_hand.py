"""Test jobs on small synthetic datasets against hand-computed results."""

from datetime import date, datetime
from math import log

import pytest

from shelfpick.plans.audits import purchase_log_audit
from shelfpick.plans.customers import feature_drift
from shelfpick.plans.impressions import impression_response_model, recall_click_through
from shelfpick.plans.logs import action_funnel
from shelfpick.plans.sequences import repurchase_recall, viewed_next
from shelfpick.streaming.activity import stream_recent_goods
from shelfpick.streaming.popular import stream_trending_goods
from tests.made_up_shop import make_log_rows, write_shop

GOODS = [("tea", None, 1), ("cup", None, 1), ("pot", None, 1), ("delisted", None, 0)]
CUSTOMERS = [("ann", 1), ("bo", 1), ("closed", 0)]


@pytest.fixture
def answer(spark, tmp_path):
    def run_job(job, options=None, actions=(), bought=(), **tables) -> list[tuple]:
        """Run ``job`` on the given data and return its sorted rows.

        ``actions`` use the format "ACT DDTHH:MM customer item" and fall in May 2024.
        Each entry in ``bought`` becomes one order.
        """
        lines = [
            "{} 2024-05-{}:00 {} {} app".format(*action.split()) for action in actions
        ]
        default_tables = {
            "goods": GOODS,
            "customs": CUSTOMERS,
            "action_log": make_log_rows(lines),
            "shop_orders": [
                (n, buyer, time) for n, (buyer, time, _, _) in enumerate(bought)
            ],
            "order_items": [
                (n, item, units) for n, (_, _, item, units) in enumerate(bought)
            ],
        }
        result_df = job(
            spark, write_shop(tmp_path, **default_tables | tables), **options or {}
        )
        return sorted(map(tuple, result_df.collect()))

    return run_job


def may_datetime(
    day: int, hour: int = 0, minute: int = 0, microsecond: int = 0
) -> datetime:
    return datetime(2024, 5, day, hour, minute, 0, microsecond)


def test_audit_counts_purchases_missing_from_ratings(answer):
    bought = [
        ("ann", may_datetime(1), "tea", 1),
        ("ann", may_datetime(1), "cup", 1),
        ("ann", may_datetime(1), "delisted", 1),
        (None, may_datetime(1), "tea", 1),
        ("deleted", may_datetime(1), "tea", 1),
        ("bo", may_datetime(1), "tea", 2),
        ("bo", may_datetime(1), "cup", -1),
        ("bo", may_datetime(3), "pot", 0),
    ]
    actions = [
        "BUY 01T10:00 ann tea",
        "BUY 01T10:00 ann tea",
        "BUY 99T99:99 ann cup",
        "BUY 01T10:00 ann delisted",
        "BUY 01T10:00 - tea",
        "BUY 01T10:00 deleted tea",
        "BROWSE 01T10:00 bo tea",
        "BUY 02T10:00 bo pot",
    ]
    assert answer(purchase_log_audit, actions=actions, bought=bought) == [
        (date(2024, 5, 1), 2, 3, 1, 0, 2 / 6),
        (date(2024, 5, 2), 0, 0, 0, 1, None),
    ]


def test_repurchase_reminders_require_valid_repeat_purchases_and_expire(answer):
    pairs = [("ann", "tea"), ("ann", "delisted"), (None, "tea"), ("closed", "tea")]
    bought = [
        (buyer, may_datetime(day), item, 1)
        for buyer, item in pairs
        for day in (1, 1, 10, 20)
    ]
    bought += [
        ("ann", may_datetime(day), "cup", units)
        for day, units in ((1, 1), (5, 1), (9, -1), (10, 0))
    ]
    bought += [("bo", datetime(2024, 1, day), "tea", 1) for day in (1, 2, 3)]
    bought += [("bo", may_datetime(day), "pot", 1) for day in (1, 15, 30)] + [
        ("ann", None, "cup", 1)
    ]
    assert answer(repurchase_recall, bought=bought) == [
        ("ann", 1, "tea", 3, 10, date(2024, 5, 30))
    ]
    lenient = answer(
        repurchase_recall, {"least_order_days": 2, "expiry_days": 365}, bought=bought
    )
    assert [row[:3] for row in lenient] == [
        ("ann", 1, "tea"),
        ("ann", 2, "cup"),
        ("bo", 1, "tea"),
    ]


def test_viewed_next_counts_same_session_transitions_once_per_customer(answer):
    views = {
        "ann": ["10:00 tea", "10:01 cup", "10:02 tea", "10:03 cup", "10:34 pot"],
        "bo": ["10:00 tea", "10:30 cup", "10:31 delisted", "10:32 pot"],
        "-": ["10:00 tea", "10:01 pot"],
    }
    actions = [
        f"BROWSE 01T{view[:5]} {cust} {view[6:]}"
        for cust in views
        for view in views[cust]
    ]
    assert answer(viewed_next, actions=actions) == [
        ("cup", 1, "tea", 1),
        ("delisted", 1, "pot", 1),
        ("tea", 1, "cup", 2),
    ]


def test_funnel_step_counts_only_after_previous_step(answer):
    steps = {
        "ann tea": "BROWSE BUYCAR BUY",
        "bo tea": "BROWSE BUY BUYCAR",
        "closed tea": "BUYCAR BROWSE BUY",
        "- tea": "BROWSE BUYCAR BUY",
        "ann cup": "BUYCAR BUY",
    }
    actions = [
        f"{act} 01T10:0{n} {pair}"
        for pair in steps
        for n, act in enumerate(steps[pair].split())
    ]
    assert answer(action_funnel, actions=actions) == [("tea", 3, 2, 1)]


def test_drift_is_detected_in_shifted_feature(answer):
    baseline = [(f"old{n}", 1, None, 10 * n, n) for n in range(2)]
    recent = [
        (f"new{n}", 1, None, 20 * n, n, None, None, may_datetime(1)) for n in range(2)
    ]
    drift = {
        name: metrics
        for name, *metrics in answer(feature_drift, customs=baseline + recent)
    }
    assert drift["province_id"] == pytest.approx(
        [0.5, 2 * (0.5 - 1e-4) * log(0.5 / 1e-4)]
    )
    assert drift["city_id"] == [0, 0]


LIVE_ACTIONS = [
    "BROWSE 01T05:59 ann tea",
    "COLLECT 01T06:00 ann cup",
    "COLLECT 01T06:00 ann cup",
    "BROWSE 01T05:00 ann pot",
    "BUY 01T07:00 ann delisted",
    "BUY 99T99:99 ann pot",
    "BUYCAR 01T05:00 - tea",
    "BROWSE 01T05:30 bo tea",
]


def test_recent_items_are_ordered_by_event_time(answer):
    assert answer(stream_recent_goods, {"size": 2}, LIVE_ACTIONS) == [
        ("ann", 1, "cup", may_datetime(1, 6)),
        ("ann", 2, "tea", may_datetime(1, 5, 59)),
        ("bo", 1, "tea", may_datetime(1, 5, 30)),
    ]


def test_item_trends_in_all_four_sliding_windows_containing_its_actions(answer):
    starts = [datetime(2024, 4, 30, hour) for hour in (6, 12, 18)] + [may_datetime(1)]
    expected = [(start, 1, "tea", 5) for start in starts] + [
        (may_datetime(1, 6), 1, "cup", 4)
    ]
    assert answer(stream_trending_goods, {"size": 1}, LIVE_ACTIONS) == expected


def test_attribution_has_microsecond_precision_and_features_are_point_in_time(answer):
    times = [
        may_datetime(1, 9, 29, 999),
        may_datetime(1, 9, 30),
        may_datetime(1, 10),
        may_datetime(1, 10, 0, 1),
        may_datetime(3),
    ]
    impressions = [
        (n, "ann", "tea", "hot", n + 1, time) for n, time in enumerate(times)
    ]
    impressions += [
        (7, "ann", "tea", "hot", 0, may_datetime(1, 10)),
        (8, None, "tea", "hot", 1, may_datetime(1, 10)),
    ]
    bought = [
        ("ann", may_datetime(2, 10), "tea", 1),
        ("ann", may_datetime(3), "tea", -1),
        (None, may_datetime(1), "tea", 1),
    ]
    inputs = {
        "impressions": impressions,
        "actions": ["BROWSE 01T10:00 ann tea"] * 2,
        "bought": bought,
    }
    counts_by_rank = [row[1:5] for row in answer(recall_click_through, **inputs)]
    assert counts_by_rank == [
        (1, 1, 0, 0),
        (2, 1, 1, 0),
        (3, 1, 1, 1),
        (4, 1, 0, 1),
        (5, 1, 0, 0),
    ]
    assert answer(
        impression_response_model, {"cutoff": date(2024, 1, 1)}, **inputs
    ) == [
        (0, 0, 0, 0, 0, 1, 0, 0, True, None),
        (1, 0, 0, 0, 0, 1, 0, 1, True, None),
        (2, 0, 0, 0, 0, 1, 0, 1, True, None),
        (3, 2, 0, 0, 0, 1, 0, 1, True, None),
        (4, 2, 0, 0, 0, 2, 1, 0, True, None),
    ]
