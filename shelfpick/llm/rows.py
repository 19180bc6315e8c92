"""Schema-agnostic helpers for sanitizing, identifying and sampling documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.sources.scratch import materialize


def sanitize_text(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated.

    A null text gets a null hash, so the key's type is unchanged by materialization. A join with a
    materialized copy then needs no cast, which would invalidate the existing partitioning.
    """
    text_hash = F.when(text.isNotNull(), F.xxhash64(text))
    return F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` column and materialize the result so that the ids stay stable."""
    return materialize(df.withColumn("row_id", F.monotonically_increasing_id()))
