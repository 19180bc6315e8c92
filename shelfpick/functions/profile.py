"""Column expressions for customer profile features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket boundaries; each is the inclusive lower bound of the next bucket.
MEMBERSHIP_LIMITS = (100, 500, 1000)
AGE_LIMITS = (10, 18, 23, 35, 50, 70)
BONUS_POINT_LIMITS = (100, 500)
LOGIN_LIMITS = (500,)


def bucketize(value_col: str, boundaries: Sequence[int]) -> Column:
    """Return the bucket number: 1 plus the number of ``boundaries`` reached, or null for null."""
    return F.expr(
        " + ".join(["1", *(f"int(`{value_col}` >= {bound})" for bound in boundaries)])
    )


def extract_birth_date_number(idno_col: str = "idno") -> Column:
    """Parse characters 7 to 14 of a national ID as a yyyymmdd integer; null unless all digits."""
    digits = F.substring(idno_col, 7, 8)
    return F.when(digits.rlike("^[0-9]{8}"), digits.try_cast("int"))


def age_in_years(as_of: date, idno_col: str = "idno") -> Column:
    """Return the age in completed years on ``as_of``, counting a birthday on that date.

    Both dates are compared as yyyymmdd integers, so an invalid month or day still yields an age.
    """
    return F.floor(
        (int(as_of.strftime("%Y%m%d")) - extract_birth_date_number(idno_col)) / 10000
    )


def day_number(time: str) -> Column:
    """Convert a timestamp column to days since 1970-01-01."""
    return F.unix_date(F.col(time).cast("date"))
