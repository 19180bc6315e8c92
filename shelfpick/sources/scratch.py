"""Working files in the folder that the cluster shares, ``spark.checkpoint.dir``.

A result that is read several times, or that ends an iteration, is written there as Parquet. Unlike
a cache it outlives any executor, and it tells the planner its true size.
"""

import gc
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfpick.sources import files

_active_scratch_folder: ContextVar[str | None] = ContextVar("open_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root. Only local sessions fall back to a temporary directory if unset."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfpick-"))
        scratch_root = sc.getCheckpointDir()
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    parent = _active_scratch_folder.get() or get_scratch_root(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back in ``spark`` or the original session."""
    spark = spark or rows.sparkSession
    return _stored(rows, spark, new_scratch_path(spark, "table"))


class IterationCheckpoint:
    """Checkpoints loop state to a scratch table. Each new checkpoint deletes the previous one."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_path = self._folder
        self._folder = new_scratch_path(spark, "state")
        checkpoint_df = _stored(rows, spark, self._folder)
        if previous_path:
            _delete_folder(spark, previous_path)
        return checkpoint_df


@contextmanager
def working_files(spark: SparkSession) -> Iterator[None]:
    """Place scratch files created inside the block in a new directory, and delete it on exit.

    Any result needed after the block must be published inside it.
    """
    scratch_dir = new_scratch_path(spark, "work")
    token = _active_scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _active_scratch_folder.reset(token)
        _delete_folder(spark, scratch_dir)


def run_sequentially(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run large ``jobs`` sequentially, so the driver holds only one job's plans at a time.

    Spark frees a finished job's broadcasts and shuffle files only on driver garbage collection,
    so a collection is triggered after each job.
    """
    results = []
    for job in jobs:
        results.append(job())
        gc.collect()
        spark._jvm.System.gc()
    return results


def _stored(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _delete_folder(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)
