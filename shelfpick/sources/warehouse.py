"""Output storage, with one directory per published dataset."""

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfpick.sources import files
from shelfpick.sources.scratch import new_scratch_path
from shelfpick.sources.versioned import UNPARTITIONED, VersionedTable

# Completed writes are detected by the _SUCCESS marker, which some clusters disable by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Warehouse:
    """Named datasets under ``root``, which defaults to a new scratch directory.

    Each dataset is written to ``_staging`` and replaces the published version only once complete.
    The previous version is kept under ``_replaced`` for rollback.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def section(self, name: str) -> "Warehouse":
        """Return a nested warehouse rooted at the subdirectory ``name``."""
        return Warehouse(self.spark, self.path(name))

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: str = UNPARTITIONED,
    ) -> VersionedTable:
        """Return a versioned table, which is updated through commits rather than replaced."""
        return VersionedTable(self.spark, self.path(name), schema, key, partition_by)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet dataset with ``df`` and read it back."""
        self.swap_in(name, df.write.options(**SUCCESS_MARKER_OPTIONS).parquet)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish_text(self, name: str, lines: DataFrame) -> DataFrame:
        """Overwrite a UTF-8 text dataset with the ``line`` column and read it back."""
        self.swap_in(name, lines.select("line").write.text)
        return self.spark.read.text(self.path(name)).toDF("line")

    def swap_in(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path and, on success, publish its output as ``name``."""
        staging_path = self.path(f"_staging/{name}-{uuid.uuid4().hex}")
        target = self.path(name)
        write_fn(staging_path)
        if files.exists(self.spark, target):
            files.make_folder(self.spark, self.path(f"_replaced/{name}"))
            files.rename(
                self.spark, target, self.path(f"_replaced/{name}/{time.time_ns()}")
            )
        try:
            files.rename(self.spark, staging_path, target)
        finally:
            if (current_path := self._current(name)) != target:
                files.rename(self.spark, current_path, target)

    def holds(self, name: str) -> bool:
        """Return whether the dataset was fully written, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self._current(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._current(name))

    def _current(self, name: str) -> str:
        """Return the published path, or the latest backup if a swap is between its two renames."""
        if files.exists(self.spark, target := self.path(name)):
            return target
        return max(
            files.glob_paths(self.spark, self.path(f"_replaced/{name}/*")),
            default=target,
        )
