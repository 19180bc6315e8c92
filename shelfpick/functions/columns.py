"""General-purpose column expressions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def midnight(day: date) -> Column:
    """Return the start of ``day`` in the shop's local time, regardless of the session time zone."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def null_or_before(time_col: str, day: date) -> Column:
    """Check whether a row existed before ``day``; a null timestamp means it always existed."""
    return F.col(time_col).isNull() | (F.col(time_col) < midnight(day))


def to_ordinal_seconds(time_col: str) -> Column:
    """Convert a timestamp in the shop's local time to seconds since 0001-01-01."""
    return F.timestamp_diff("SECOND", midnight(date.min), F.col(time_col))


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however many downstream filters and columns use it.

    The optimizer inlines a plain expression into every filter it pushes down. It cannot push a
    filter through a generator, and exploding a single-element array has negligible cost.
    """
    return F.explode(F.array(expr))


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)


def doubles(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal in a single call."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single call."""
    return F.expr(f"array({', '.join(f'{int(value)}L' for value in values)})")
