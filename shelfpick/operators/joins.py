"""Joins and shuffles that keep partitions balanced under key skew."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.columns import long_array_literal
from shelfpick.sizing import (
    fits_broadcast,
    get_shuffle_partitions,
    estimate_partitions,
    estimate_partitions_for_rows,
)
from shelfpick.sources.scratch import materialize

_MAX_HOT_KEYS = 1000
_MAX_COLD_KEY_SHARE = 0.05
_SALTS_PER_PARTITION = 16
_SKETCH_MERGE_TASKS = 64
_FILTER_WORDS = 1 << 19


class _HotKeyDetector:
    """Lazily detects the hot values of several keys in a single pass over a DataFrame."""

    def __init__(self, df: DataFrame, keys: Sequence[tuple[str, ...]]):
        self._rows = df
        self._keys = keys

    @cached_property
    def _summaries(self) -> pa.Table:
        hashes = self._rows.select(
            F.array(*(F.xxhash64(*key) for key in self._keys)).alias("of")
        )
        sketches = (
            f"approx_top_k(of[{i}], {_MAX_HOT_KEYS})" for i in range(len(self._keys))
        )
        return (
            hashes.coalesce(get_shuffle_partitions(self._rows.sparkSession))
            .groupBy(F.spark_partition_id() % _SKETCH_MERGE_TASKS)
            .agg(
                F.count("*").alias("rows"),
                F.expr(f"array({', '.join(sketches)}) AS tops"),
            )
            .toArrow()
        )

    @property
    def total(self) -> int:
        return sum(self._summaries["rows"].to_pylist())

    @cached_property
    def lanes(self) -> dict[tuple[str, ...], dict[int, int]]:
        """Salt counts by key and value hash, for values that would fill over half a partition."""
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        min_hot_share = min(
            max(0.5 / num_partitions, 1 / _MAX_HOT_KEYS), _MAX_COLD_KEY_SHARE
        )
        total_rows = self.total
        salt_counts = {key: {} for key in self._keys}
        for key, sketches in zip(self._keys, zip(*self._summaries["tops"].to_pylist())):
            counts = Counter()
            for sketch in sketches:
                counts.update({entry["item"]: entry["count"] for entry in sketch})
            salt_counts[key] = {
                key_hash: ceil(
                    _SALTS_PER_PARTITION * num_partitions * count / total_rows
                )
                for key_hash, count in counts.items()
                if count > min_hot_share * total_rows
            }
        return salt_counts


class HotKeys:
    """Detects keys in ``df`` with too many rows for one task, and salts them in joins.

    Detection runs lazily, as a single approximate top-k pass over the key columns, so ``df`` should
    be cheap to read. The detected keys are reused by all later joins.
    """

    def __init__(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        detector: _HotKeyDetector | None = None,
    ):
        self._rows = df
        self._keys = [on] if isinstance(on, str) else list(on)
        self._census = detector or _HotKeyDetector(df, [tuple(self._keys)])

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to ``dimension`` many-to-one (inner, left, semi or anti).

        Spark broadcasts the dimension if it is within the session's broadcast threshold. Otherwise
        each hot key's facts are split into salt buckets (``_lane``), each a fraction of a
        partition, and only the dimension rows of hot keys are replicated across those buckets.
        """
        if fits_broadcast(dimension):
            return facts.join(dimension, self._keys, how)
        joined = self._dealt(facts).join(
            self._copied(dimension), self._dealt_keys(), how
        )
        return joined.drop("_lane")

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return (
            F.xxhash64(*self._keys).isin(list(self._lanes))
            if self._lanes
            else F.lit(False)
        )

    def row_count(self) -> int:
        """Return the input row count, as computed during hot key detection."""
        return self._census.total

    @contextmanager
    def repeated_joins(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Shuffle the input once and yield a function that joins it to any narrow dimension.

        The shuffled rows are cached until the context exits. A shuffle hash join avoids sorting
        them for every join.
        """
        num_partitions = estimate_partitions(self._rows)
        join_keys = self._dealt_keys()
        partitioned_facts = (
            self._dealt(self._rows).repartition(num_partitions, *join_keys).persist()
        )

        def join(dimension: DataFrame) -> DataFrame:
            partitioned_dim = self._copied(dimension).repartition(
                num_partitions, *join_keys
            )
            return partitioned_facts.join(
                partitioned_dim.hint("shuffle_hash"), join_keys
            ).drop("_lane")

        try:
            yield join
        finally:
            partitioned_facts.unpersist()

    def _dealt(self, facts: DataFrame) -> DataFrame:
        if not self._lanes:
            return facts
        # Salting by partition ID spreads duplicate rows and, unlike rand(), is stable on retry.
        hashable_cols = (name for name, dtype in facts.dtypes if "map<" not in dtype)
        row_hash = F.hash(F.spark_partition_id(), *hashable_cols)
        return facts.withColumn("_lane", F.pmod(row_hash, self._lane_count()))

    def _copied(self, dimension: DataFrame) -> DataFrame:
        if not self._lanes:
            return dimension
        salts = F.sequence(F.lit(0), self._lane_count() - 1)
        return dimension.withColumn("_lane", F.explode(salts))

    def _dealt_keys(self) -> list[str]:
        return [*self._keys, "_lane"] if self._lanes else self._keys

    def _lane_count(self) -> Column:
        key_hash = F.xxhash64(*self._keys)
        salt_counts = self._lanes
        salt_count_map = F.map_from_arrays(
            long_array_literal(salt_counts), long_array_literal(salt_counts.values())
        )
        # Map lookups are linear scans, so rule out the many cold keys with a set lookup first.
        return F.when(
            key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
        ).otherwise(1)

    @property
    def _lanes(self) -> dict[int, int]:
        return self._census.lanes[tuple(self._keys)]


class WideLookup(HotKeys):
    """Joins to a wide dimension, limiting each task's output to about ``rows_per_task`` rows.

    Adaptive query execution sizes join tasks by input bytes. This class instead derives a shuffle
    join's number of ``partitions`` from the row count of ``df``.
    """

    def __init__(self, df: DataFrame, on: str | Sequence[str], rows_per_task: int):
        super().__init__(df, on)
        self._total = df.count()
        self.partitions = estimate_partitions_for_rows(
            df.sparkSession, self._total, rows_per_task
        )

    def _dealt(self, facts: DataFrame) -> DataFrame:
        return super()._dealt(facts).repartition(self.partitions, *self._dealt_keys())

    def _copied(self, dimension: DataFrame) -> DataFrame:
        return (
            super()._copied(dimension).repartition(self.partitions, *self._dealt_keys())
        )

    @cached_property
    def _lanes(self) -> dict[int, int]:
        rows_per_task = self._total / max(
            self.partitions, get_shuffle_partitions(self._rows.sparkSession)
        )
        # Use exact counts: a key can fill a task this small yet be too rare for the sketch.
        counts = self._rows.groupBy(F.xxhash64(*self._keys)).count()
        hot_keys = counts.filter(F.col("count") > rows_per_task / 2).orderBy(
            F.desc("count")
        )
        return {
            key_hash: ceil(_SALTS_PER_PARTITION * count / rows_per_task)
            for key_hash, count in hot_keys.take(_MAX_HOT_KEYS)
        }


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with one row per key, handling skew in ``facts``."""
    return HotKeys(facts, on).join(facts, dimension, how)


def lookup_each(
    facts: DataFrame, how: str = "inner", **dimensions: DataFrame
) -> DataFrame:
    """Apply a ``lookup_join`` for each dimension in turn, using its keyword as the join key.

    A single pass over ``facts`` detects the hot keys for all joins.
    """
    joined = facts
    detector = _HotKeyDetector(facts, [(key,) for key in dimensions])
    for key, dimension in dimensions.items():
        joined = HotKeys(facts, key, detector).join(joined, dimension, how)
    return joined


def probe_bloom_filter(
    df: DataFrame, hashes: DataFrame, *keys: Column
) -> tuple[DataFrame, Column]:
    """Return ``df`` with helper columns, and a predicate for any of ``keys`` being in ``hashes``.

    False positives are possible, so an exact join must follow. The hashes are aggregated into a
    bitset of bounded size, which is broadcast so that ``df`` is not shuffled.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 6), F.lit(_FILTER_WORDS))

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.expr("1L"), value.bitwiseAND(63).cast("int")
        )

    bitset = hashes.groupBy(word_index(hashes[0])).agg(F.bit_or(bit_mask(hashes[0])))
    bitset = materialize(bitset.toDF("word", "bits"))
    might_contain = F.lit(False)
    for i, key in enumerate(keys):
        word_col, bits_col = f"_word{i}", f"_bits{i}"
        df = df.join(
            F.broadcast(bitset.toDF(word_col, bits_col)),
            F.col(word_col) == word_index(key),
            "left",
        )
        might_contain |= F.zeroifnull(bits_col).bitwiseAND(bit_mask(key)) != 0
    return df, might_contain


def repartition_with_salting(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, allowing hot keys to be split across several tasks.

    Rebalancing on a hash of the key stops the planner from relying on the output partitioning,
    which would prevent the split.
    """
    return (
        df.withColumn("_hash", F.xxhash64(key)).hint("rebalance", "_hash").drop("_hash")
    )
