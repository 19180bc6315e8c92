"""Utilities for configuring Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Streaming state is never evicted, so it must be stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Defaults tuned for large datasets. Settings passed to ``spark-submit`` take precedence.
DEFAULT_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STATE_STORE_SETTINGS,
}
# Without this, shuffle files remain until the next driver GC and accumulate in iterative jobs.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(app_name: str = "shelfpick") -> SparkSession:
    """Build a session for the CLI. Master, memory and directories come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", False)
        # Capturing the Python call site of every column makes wide plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .getOrCreate()
    )
    apply_default_settings(spark, DEFAULT_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` to the session without overriding values that are already set."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, leaving concurrent jobs unaffected."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from an Arrow table, which unlike a list needs no Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), struct_type.fieldNames()), struct_type
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` concurrently and return their results in order.

    Iterative training leaves most of a cluster idle at every stage boundary; another job can use
    those task slots. All jobs finish before the first error is raised, so none is left writing.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
