"""Tests for point-in-time counts at each impression, for both regular and hot keys."""

from shelfpick.operators import impressions
from shelfpick.operators.purchase_model import COUNT_FEATURES


def test_only_hot_keys_are_globally_sorted_and_all_counts_are_correct(
    spark, monkeypatch
):
    original_with_position = impressions.with_position
    globally_sorted_keys = []

    def with_position_spy(df, *args):
        globally_sorted_keys.extend(
            df.select("cust_id", "good_id").distinct().collect()
        )
        return original_with_position(df, *args)

    monkeypatch.setattr(impressions, "with_position", with_position_spy)
    events = spark.range(400).selectExpr(
        "id AS ord_id",
        "if(id < 200, 'busy', string(id % 100)) AS cust_id",
        "if(id < 200, 'busy', string(id % 100)) AS good_id",
        "TIMESTAMP_NTZ '2024-05-01 00:00:00' + id * INTERVAL 1 MINUTE AS time",
    )
    actual = impressions.point_in_time_counts(
        events.toDF("imp_id", "cust_id", "good_id", "shown_at"),
        events.selectExpr(
            "cust_id", "good_id", "time", *(f"1L AS {n}" for n in COUNT_FEATURES[:4])
        ),
        events.selectExpr("ord_id", "cust_id", "time AS ord_time"),
        events.select("ord_id", "good_id"),
    )
    prior_counts = [*range(200), *[0] * 100, *[1] * 100]
    assert sorted(actual.collect()) == [
        (imp_id, *[n] * 6) for imp_id, n in enumerate(prior_counts)
    ]
    assert set(globally_sorted_keys) == {
        ("busy", "busy"),
        ("busy", None),
        (None, "busy"),
    }
