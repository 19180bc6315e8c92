"""DataFrame size estimation for choosing join strategies and partition counts."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_TASK = 16 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: close for stored tables, too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame) -> int:
    """Return a partition count for ``df`` that fills every task slot and keeps tasks small."""
    spark = df.sparkSession
    max_bytes = get_shuffle_partitions(spark) * _MIN_BYTES_PER_TASK
    num_partitions = ceil(min(estimated_bytes(df), max_bytes) / _MIN_BYTES_PER_TASK)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def estimate_partitions_for_rows(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a partition count that fills every task slot and scales up to avoid spills."""
    return max(ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small DataFrame across all task slots before fan-out or costly per-row work.

    A DataFrame that is already large enough to fill the slots is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) >= parallelism * _MIN_BYTES_PER_TASK:
        return df
    return df.repartition(parallelism, *partition_cols)
