"""Filter eligible products and customers, and assign their integer ids for the factor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.operators.ranking import with_position


def filter_sellable(goods: DataFrame) -> DataFrame:
    """Keep products currently for sale, excluding delisted, unreleased and unknown-status ones."""
    return goods.filter("is_sale = 1")


def active(customers: DataFrame) -> DataFrame:
    """Keep customers with an active account, excluding those whose status is null."""
    return customers.filter("active != 0")


def dense_ids(rows: DataFrame, key: str, name: str, after: int = 0) -> DataFrame:
    """Assign consecutive ids from ``after`` + 1, in ascending order of the unique ``key``."""
    indexed = with_position(rows.select(key), [key])
    return indexed.select(key, (F.col("position") + after).cast("int").alias(name))


def assign_new_ids(
    existing_ids: DataFrame, rows: DataFrame, key: str, name: str
) -> DataFrame:
    """Assign ids to keys missing from ``existing_ids``, continuing after its maximum id."""
    max_id = existing_ids.agg(F.max(name)).first()[0] or 0
    return dense_ids(rows.join(existing_ids, key, "left_anti"), key, name, after=max_id)
