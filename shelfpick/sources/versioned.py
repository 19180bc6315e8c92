"""Atomic, idempotent upserts into a plain Parquet directory."""

import json
import uuid
from collections.abc import Iterable, Sequence
from contextlib import suppress
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpick.session import create_empty_df
from shelfpick.sources import files

BUCKETS_SETTING = "spark.shelfpick.table.buckets"
UNPARTITIONED = "0"
_CHANGES, _MERGED = "changes", "merged"


def partition_by_week(time_col: str) -> str:
    """Return a weekly partition expression. A live batch touches the latest one or two weeks."""
    return f"unix_date(date({time_col})) div 7"


def partition_by_hash(spark: SparkSession, key: str) -> str:
    """Return a hash partition expression.

    The bucket count comes from ``spark.shelfpick.table.buckets`` and is fixed at table creation.
    """
    return f"pmod(xxhash64({key}), {int(spark.conf.get(BUCKETS_SETTING, '8'))})"


def partition_by_id_range(spark: SparkSession, key: str) -> str:
    """Return a partition expression that co-locates ranges of sequential IDs."""
    return partition_by_hash(spark, f"shiftright({key}, 20)")


class _Commit(NamedTuple):
    """A table snapshot. ``pieces`` maps each partition to its segments (data subdirectories)."""

    version: int
    partition_by: str
    pieces: dict[str, list[str]]
    note: Any = None


class VersionedTable:
    """A merge-on-read table that stores each partition as a compacted segment plus later deltas.

    A version becomes visible only once its commit file exists, so interrupted writes have no
    effect. A committed version is never rewritten, so replaying a micro-batch is a no-op. An
    upsert writes only the changed rows, and compacts only the partitions that then have more than
    ``merge_after`` segments. Cleanup of obsolete segments is left to the storage retention policy.

    ``key`` lists the upsert key columns. A key may cover several rows, such as a customer's list.
    Without a key, upserts are append-only. ``partition_by`` is an integer SQL expression over
    the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: str = UNPARTITIONED,
        merge_after: int = 24,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.merge_after = merge_after
        self._unwritten = _Commit(-1, partition_by, {})
        self._stored = StructType.fromDDL(
            f"{schema}, _version bigint, _deleted boolean"
        )
        self.columns = self._stored.fieldNames()[:-2]

    def next_version(self) -> int:
        return self._latest().version + 1

    def has(self, version: int) -> bool:
        return version < self.next_version()

    def note(self) -> Any:
        """Return the metadata recorded with the latest commit, or None."""
        return self._latest().note

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``keys_df`` on all of its columns.

        ``keys_df`` contains key columns, including those used for partitioning, and should be
        cheap to evaluate. Other partitions are pruned, and only matching rows are merged.
        """
        latest = self._latest()
        segments = latest.pieces
        if keys_df is not None and len(segments) > 1:
            partitions = (
                keys_df.selectExpr(_partition_expr(latest)).distinct().collect()
            )
            segments = {
                part: segments[part] for (part,) in partitions if part in segments
            }
        return self._rows(segments, keys_df)

    def replace(
        self,
        version: int,
        df: DataFrame,
        note: Any = None,
        only: Iterable[int] | None = None,
    ) -> None:
        """Overwrite the whole table, or just the partitions listed in ``only``, with ``df``."""
        if latest := self._before(version):
            dropped = latest.pieces if only is None else set(map(str, only))
            retained = {
                part: names
                for part, names in latest.pieces.items()
                if part not in dropped
            }
            commit = _Commit(version, latest.partition_by, retained, note)
            self._commit(self._with_piece(commit, self._live(df), _MERGED), latest)

    def upsert(
        self,
        version: int,
        df: DataFrame,
        delete: DataFrame | None = None,
        note: Any = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows for its keys, and drop the keys in ``delete``.

        If a key appears in both, the upsert takes precedence.
        """
        if latest := self._before(version):
            delta = self._live(df)
            if delete is not None:
                tombstones = delete.select(*self.key, F.lit(True).alias("_deleted"))
                delta = delta.unionByName(tombstones, allowMissingColumns=True)
            commit = self._with_piece(
                latest._replace(version=version, note=note), delta, _CHANGES
            )
            self._commit(self._compacted(commit), latest)

    def _compacted(self, commit: _Commit) -> _Commit:
        """Compact partitions with too many segments. Rows without a key are compacted only once."""
        to_compact, retained = {}, dict(commit.pieces)
        for part, names in commit.pieces.items():
            eligible = [name for name in names if self.key or name.endswith(_CHANGES)]
            if len(eligible) > self.merge_after:
                to_compact[part], retained[part] = eligible, [
                    n for n in names if n not in eligible
                ]
        if not to_compact:
            return commit
        compacted_df = self._live(self._rows(to_compact))
        return self._with_piece(commit._replace(pieces=retained), compacted_df, _MERGED)

    def _rows(
        self, segments: dict[str, list[str]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        paths = [
            f"{self.path}/{name}/part={part}"
            for part in segments
            for name in segments[part]
        ]
        if not paths:
            return create_empty_df(self.spark, self._stored).select(self.columns)
        df = self.spark.read.schema(self._stored).parquet(*paths)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if self.key and max(map(len, segments.values())) > 1:
            version_window = Window.partitionBy(self.key).orderBy(F.desc("_version"))
            df = df.withColumn("_age", F.rank().over(version_window)).filter("_age = 1")
        return df.filter("NOT _deleted").select(self.columns)

    def _live(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, F.lit(False).alias("_deleted"))

    def _with_piece(self, commit: _Commit, df: DataFrame, segment_type: str) -> _Commit:
        """Write ``df`` as a new segment and register it with each partition it has rows for."""
        name = f"{commit.version:010d}-{uuid.uuid4().hex[:8]}.{segment_type}"
        output_df = df.withColumn("_version", F.lit(commit.version)).to(self._stored)
        segment_path = f"{self.path}/{name}"
        if commit.partition_by == UNPARTITIONED:
            # Avoid partitionBy, which sorts each task's rows even if the value is constant.
            output_df.write.parquet(
                partition_path := f"{segment_path}/part={UNPARTITIONED}"
            )
            is_empty = (
                self.spark.read.schema(self._stored).parquet(partition_path).isEmpty()
            )
            written_partitions = [] if is_empty else [UNPARTITIONED]
        else:
            output_df = output_df.withColumn(
                "part", F.expr(_partition_expr(commit))
            ).hint("rebalance", "part")
            output_df.write.partitionBy("part").parquet(segment_path)
            written_partitions = files.list_partition_values(
                self.spark, segment_path, "part"
            )
        segments = dict(commit.pieces)
        for part in written_partitions:
            segments[part] = [*segments.get(part, []), name]
        return commit._replace(pieces=segments)

    def _before(self, version: int) -> _Commit | None:
        """Return the parent commit for ``version``, or None if it replays the latest version."""
        latest = self._latest()
        if version < latest.version:
            raise ValueError(
                f"Cannot commit version {version} to {self.path}, which is at version "
                f"{latest.version}; has the stream lost its checkpoint?"
            )
        return latest if version > latest.version else None

    def _commit(self, commit: _Commit, parent: _Commit) -> None:
        files.write_json(
            self.spark, f"{self.path}/_latest.json", [commit.version, parent.version]
        )
        files.create_json_atomically(
            self.spark, self._commit_path(commit.version), commit._asdict()
        )

    def _latest(self) -> _Commit:
        for path in self._newest_commit_paths():
            if files.exists(self.spark, path):
                return _Commit(**files.read_json(self.spark, path))
        return self._unwritten

    def _newest_commit_paths(self) -> list[str]:
        """Return candidate paths for the latest commit, newest first.

        A hint file written before each commit avoids a listing, unless it is missing or corrupt.
        """
        if files.exists(self.spark, hint := f"{self.path}/_latest.json"):
            with suppress(json.JSONDecodeError):
                return [
                    self._commit_path(version)
                    for version in files.read_json(self.spark, hint)
                ]
        return files.glob_paths(self.spark, f"{self.path}/commits/*.json")[-1:]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


def _partition_expr(commit: _Commit) -> str:
    return f"string(coalesce(bigint({commit.partition_by}), 0))"
