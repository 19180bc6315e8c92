"""Test column expressions against hand-computed values. ID numbers and log lines are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfpick.functions import profile
from shelfpick.functions.actions import act_weight, parse_timestamp
from shelfpick.operators.actions import (
    parse_actions,
    compute_scores_and_malformed_lines,
    short_lines,
)


def evaluate_expression(spark, data_type: str, values, expression) -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


@pytest.mark.parametrize(
    ("limits", "expected"),
    [
        (
            profile.MEMBERSHIP_LIMITS,
            {None: None, -5: 1, 99: 1, 100: 2, 500: 3, 999: 3, 1000: 4},
        ),
        (profile.BONUS_POINT_LIMITS, {99: 1, 100: 2, 499: 2, 500: 3}),
        (profile.LOGIN_LIMITS, {499: 1, 500: 2}),
        (
            profile.AGE_LIMITS,
            {-3: 1, 9: 1, 10: 2, 18: 3, 23: 4, 35: 5, 50: 6, 69: 6, 70: 7},
        ),
    ],
)
def test_bucketize_assigns_boundary_values_to_upper_bucket(spark, limits, expected):
    assert (
        evaluate_expression(spark, "int", expected, profile.bucketize("value", limits))
        == expected
    )


def test_age_counts_completed_years(spark):
    expected = {
        "00010120060601001X": 18,
        "00010120060602001X": 17,
        "00010120060531": 18,
        "000101199013450010": 33,
        "000101202406020010": -1,
        "0001012006060": None,
        "000101+9900601001X": None,
        "000101１９９００６０１001X": None,
        None: None,
    }
    age = profile.age_in_years(date(2024, 6, 1), "value")
    assert evaluate_expression(spark, "string", expected, age) == expected


def test_unknown_actions_default_to_purchase_weight(spark):
    expected = {
        "BROWSE": 1,
        "COLLECT": 2,
        "BUYCAR": 3,
        "BUY": 8,
        "browse": 8,
        "": 8,
        None: 8,
    }
    assert (
        evaluate_expression(spark, "string", expected, act_weight("value")) == expected
    )


def test_timestamp_parsing_is_strict(spark):
    expected = {
        "2024-02-29T23:59:59": "2024-02-29 23:59:59",
        "2024-03-10T02:30:00": "2024-03-10 02:30:00",
        "2023-02-29T00:00:00": None,
        "2024-05-01T24:00:00": None,
        "2024-05-01T10:00": None,
        "2024-05-01T10:00:00\u0085": None,
        "1713607475000": None,
    }
    assert (
        evaluate_expression(
            spark, "string", expected, parse_timestamp("value").cast("string")
        )
        == expected
    )


def test_every_line_is_either_parsed_or_reported_as_malformed(spark):
    malformed = ["", "    ", "a b c d", "a b c d   ", "a\tb\tc\td\te"]
    actions = {
        "a b c d e f g": ("a", "b", "c", "d", "e"),
        "a b c d e  ": ("a", "b", "c", "d", "e"),
        " b  d e": ("", "b", "", "d", "e"),
        "a b c d  f": ("a", "b", "c", "d", ""),
    }
    lines = spark.range(1).select(
        F.explode(F.lit([*malformed, *actions])).alias("line")
    )
    assert [tuple(row) for row in parse_actions(lines).collect()] == list(
        actions.values()
    )
    assert [row.line for row in short_lines(lines).collect()] == malformed


def test_single_pass_returns_scores_and_malformed_lines_including_duplicates(spark):
    malformed = ["", "", "BUY t c g", "BUY t c g"]
    actions = ["BUY t c g app", "BUY t c g app", "BROWSE t c g app", "BROWSE t c h app"]
    lines = spark.createDataFrame(zip(malformed + actions), "line string")
    scores, rejects = compute_scores_and_malformed_lines(lines)
    assert sorted(map(tuple, scores.collect())) == [("c", "g", 17), ("c", "h", 1)]
    assert sorted(row.line for row in rejects.collect()) == malformed
