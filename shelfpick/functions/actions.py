"""Action log parsing and interest weights for each action type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log line fields, in order, delimited by single spaces.
ACTION_FIELDS = ("act", "act_time", "cust_id", "good_id", "browse")

# Interest weights for view, bookmark and add-to-cart; any other action counts as a purchase.
ACT_WEIGHTS = {"BROWSE": 1, "COLLECT": 2, "BUYCAR": 3}
OTHER_ACT_WEIGHT = 8

# Placeholder customer id logged for visitors without an account.
GUEST_ID = "-"

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def tokenize_line(line_col: str = "line") -> Column:
    """Right-trim a line and split it on spaces, leaving text after the expected fields unsplit."""
    return F.split(F.rtrim(line_col), " ", len(ACTION_FIELDS) + 1)


def act_weight(action_col: str = "act") -> Column:
    """Return an action's interest weight. Matching is case-sensitive; null counts as unknown."""
    weight = F.lit(OTHER_ACT_WEIGHT)
    for name, value in ACT_WEIGHTS.items():
        weight = F.when(F.col(action_col) == name, value).otherwise(weight)
    return weight


def parse_timestamp(text_col: str = "act_time") -> Column:
    """Parse ``text_col`` strictly as ``yyyy-MM-ddTHH:mm:ss``, returning null if invalid."""
    return F.when(
        F.col(text_col).rlike(_TIMESTAMP_PATTERN),
        F.col(text_col).try_cast("timestamp_ntz"),
    )


def act_counts(action_col: str = "act") -> list[Column]:
    """Return aggregates that count views, bookmarks, cart additions and all other actions."""
    return [
        F.count_if(F.col(action_col) == "BROWSE").alias("browses"),
        F.count_if(F.col(action_col) == "COLLECT").alias("collects"),
        F.count_if(F.col(action_col) == "BUYCAR").alias("carts"),
        F.count_if(~F.col(action_col).isin(*ACT_WEIGHTS)).alias("other_acts"),
    ]
