"""Top-N selection and global row numbering without shuffling a table into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpick.functions.columns import long_array_literal, row_index_in_partition
from shelfpick.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark limits each partition to ``n`` rows per group before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def top_n_overall(rows: DataFrame, sort_keys: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order of ``sort_keys``, with a 1-based ``rank``."""
    entry = F.struct(
        F.struct(*sort_keys).alias("order"), F.struct(*rows.columns).alias("row")
    )
    return (
        rows.orderBy(*sort_keys)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("place", "entry"))
        .select((F.col("place") + 1).alias("rank"), "entry.row.*")
    )


def with_position(
    rows: DataFrame, order: SortOrder, running: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a 1-based global row number, ``position``. ``order`` must not have ties.

    ``running`` maps output column names to integer input columns. Each output is a running total
    that includes the current row and treats nulls as 0. Rows are range-partitioned, sorted and
    materialized; only one row of totals per partition is collected, to compute partition offsets.
    """
    running = running or {}
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_place": row_index_in_partition()}
        )
    )
    sums = [F.sum(F.zeroifnull(column)).alias(name) for name, column in running.items()]
    totals = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("position"), *sums)
        .collect()
    )

    def partition_offset(name: str) -> Column:
        by_partition = {total["_range"]: total[name] for total in totals}
        subtotals = (
            by_partition.get(index, 0) for index in range(max(by_partition, default=0))
        )
        return long_array_literal(accumulate(subtotals, initial=0))[F.col("_range")]

    partition_window = Window.partitionBy("_range").orderBy("_place")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = {"position": partition_offset("position") + F.col("_place") + 1}
    for name, column in running.items():
        columns[name] = partition_offset(name) + F.sum(F.zeroifnull(column)).over(
            running_window
        )
    return partitioned.withColumns(columns).drop("_range", "_place")
