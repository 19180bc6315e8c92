"""Tests for identifying rejected log lines, which do not contribute to any rating."""

from shelfpick.operators import actions


def test_only_potentially_invalid_lines_are_joined(spark, no_broadcast, monkeypatch):
    # These log lines are synthetic.
    pairs = ["c0 g0"] * 500 + ["g0 g0", "c0 c0", "c0 g1", "c0 g1", "c0 g2"]
    lines = [(f"BUY 2024-05-01T10:00:00 {pair} app",) for pair in pairs] + [
        ("BUY 1 c0 g0",)
    ]
    original_lookup = actions.lookup_each
    join_input_counts = []

    def lookup_spy(facts, how, **dimensions):
        join_input_counts.append(facts.count())
        return original_lookup(facts, how, **dimensions)

    monkeypatch.setattr(actions, "lookup_each", lookup_spy)
    rejected = actions.find_rejected_lines(
        spark.createDataFrame(lines, "line string"),
        spark.createDataFrame([("c0",)], "cust_id string"),
        spark.createDataFrame(
            [("g0", 1), ("g1", 0), ("g2", None)], "good_id string, is_sale int"
        ),
    )
    reasons = ["not_sellable"] * 3 + ["short_line", "unknown_customer", "unknown_good"]
    assert sorted(row.reason for row in rejected.collect()) == reasons
    assert join_input_counts == [6]
