"""Alternating least squares (ALS) training of customer and product factor vectors.

Ratings are shuffled into fixed blocks once per side. An id with too many ratings for one block is
split across several. After that, only vectors are shuffled, once to each block that needs them;
blocks that need mostly the same vectors read a single materialized copy. Vectors are initialized
from a hash of the id, so the number of blocks affects only floating-point rounding in the model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpick import defaults
from shelfpick.functions.als_blocks import (
    BLOCK_SCHEMA,
    MESSAGE_SCHEMA,
    BlockSolver,
    NormalEquations,
)
from shelfpick.functions.vectors import to_list_array, to_matrix
from shelfpick.operators.catalogue import dense_ids
from shelfpick.operators.joins import repartition_with_salting
from shelfpick.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    create_empty_df,
    run_concurrently,
    clone_session,
)
from shelfpick.sizing import get_shuffle_partitions
from shelfpick.sources.scratch import IterationCheckpoint, materialize

_MIN_RATINGS_PER_BLOCK = 50_000
_MIN_SHARING_BLOCKS = 6
_MAX_BLOCKS_PER_TASK = 8
_MAX_SHARED_BYTES = 256 << 20
_STABLE_PLAN_CONF = {
    # Every stage has a known shape, so adaptive replanning would only add overhead.
    "spark.sql.adaptive.enabled": "false",
    # Each reader of the materialized vectors must remain a separate task.
    "spark.sql.unionOutputPartitioning": "false",
    # Message rows are large, so limit how many a task holds in memory at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    **SHUFFLE_CLEANUP_SETTINGS,
}


@dataclass(frozen=True)
class Side:
    """Column names for the customer or product side of the model."""

    name: str
    id: str
    number: str
    factors: str


CUSTOMER = Side("customer", "cust_id", "uid", "cust_factors")
GOOD = Side("good", "good_id", "gid", "good_factors")
SIDES = (CUSTOMER, GOOD)


@dataclass(frozen=True)
class AlsSettings:
    """ALS settings. With ``implicit``, scores are confidence weights, not explicit ratings."""

    factors: int = defaults.ALS_FACTORS
    iterations: int = defaults.ALS_ITERATIONS
    regularisation: float = defaults.ALS_REGULARISATION
    implicit: bool = False
    seed: int = defaults.SEED
    checkpoint_interval: int = 5
    ratings_per_task: int = 2_000_000

    @property
    def equations(self) -> NormalEquations:
        return NormalEquations(self.factors, self.regularisation, self.implicit)


@dataclass(frozen=True)
class Numbering:
    """Mappings from string ids to the dense integer ids ``uid`` and ``gid`` used in training."""

    customers: DataFrame
    goods: DataFrame

    @classmethod
    def of(cls, customers: DataFrame, goods: DataFrame) -> "Numbering":
        uids, gids = run_concurrently(
            customers.sparkSession,
            partial(dense_ids, customers, CUSTOMER.id, CUSTOMER.number),
            partial(dense_ids, goods, GOOD.id, GOOD.number),
        )
        return cls(uids, gids)

    def ratings(self, scores: DataFrame) -> DataFrame:
        """Add ``uid`` and ``gid`` to ``scores``, dropping rows with an unmapped id.

        Both joins use plain shuffles whose partitioning is not reused downstream, so adaptive query
        execution (AQE) can split a hot key without a second pass over the log to detect it.
        """
        pairs = scores.select(CUSTOMER.id, GOOD.id, "score")
        return pairs.join(self.goods, GOOD.id).join(self.customers, CUSTOMER.id)


@dataclass(frozen=True)
class _Layout:
    """Per-side counts of ``blocks``, vector ``receivers``, and ``readers`` per receiver."""

    blocks: int
    receivers: int
    readers: int

    @classmethod
    def of(
        cls, num_ratings: int, num_ids: int, slots: int, settings: AlsSettings
    ) -> "_Layout":
        """Choose a layout from the rating count, the larger side's id count and task ``slots``.

        When ids have more ratings than there are tasks, every task needs most vectors, so all tasks
        read one materialized copy and avoid a shuffle. If ratings are sparser, or the vectors are
        too large for one task, each block receives only the vectors it needs.
        """
        active_slots = min(slots, ceil(num_ratings / _MIN_RATINGS_PER_BLOCK))
        num_blocks = max(active_slots, ceil(num_ratings / settings.ratings_per_task))
        num_tasks = min(
            num_blocks, slots * ceil(num_blocks / (slots * _MAX_BLOCKS_PER_TASK))
        )
        fits_in_memory = (
            num_ids * settings.factors * np.float32().itemsize <= _MAX_SHARED_BYTES
        )
        if (
            num_blocks < _MIN_SHARING_BLOCKS
            or num_ratings < num_ids * num_tasks
            or not fits_in_memory
        ):
            return cls(num_blocks, num_blocks, 1)
        return cls(num_blocks, 1, num_tasks)

    @property
    def is_shared(self) -> bool:
        return self.receivers < self.blocks


def fit_vectors(ratings: DataFrame, settings: AlsSettings) -> list[DataFrame]:
    """Train ALS and return customer and product DataFrames of ids, rating counts and factors.

    ``ratings`` must include ``uid`` and ``gid``, and is scanned several times.
    """
    if settings.iterations < 1:
        raise ValueError("The factor model needs at least one iteration")
    spark = ratings.sparkSession
    num_ratings = ratings.count()
    if not num_ratings:
        layout = "{0.id} string, ratings bigint, {0.factors} array<float>"
        return [create_empty_df(spark, layout.format(side)) for side in SIDES]

    def count_ratings(side: Side) -> DataFrame:
        return materialize(
            ratings.groupBy(side.id, side.number).agg(F.count("*").alias("ratings"))
        )

    rating_counts = dict(
        zip(
            SIDES,
            run_concurrently(spark, *(partial(count_ratings, side) for side in SIDES)),
        )
    )
    slots = spark.sparkContext.defaultParallelism
    layout = _Layout.of(
        num_ratings, max(df.count() for df in rating_counts.values()), slots, settings
    )
    num_blocks = layout.blocks
    num_receivers = layout.receivers
    num_readers = layout.readers
    solver = BlockSolver(settings.equations, num_receivers)
    # The planner does not treat two single-partition inputs as co-partitioned.
    num_partitions = max(
        min(num_receivers, max(slots, get_shuffle_partitions(spark))), 2
    )
    training_session = clone_session(spark, _STABLE_PLAN_CONF)
    with_blocks = _assign_blocks(
        ratings, rating_counts, num_ratings, num_blocks, settings.ratings_per_task
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield from solver.pack(chain([first], batches)).to_batches()

    def build_blocks(side: Side, other: Side) -> list[DataFrame]:
        """Build a side's blocks, one DataFrame per reader. Only customers need a random seed."""
        seed_expr = (
            f"xxhash64({settings.seed}, {side.id})" if side is CUSTOMER else "0L"
        )
        df = with_blocks.selectExpr(
            f"{side.name}_block AS block",
            f"{other.name}_block % {num_receivers} AS partner_block",
            f"{side.name}_lanes > 1 AS is_split",
            f"{side.number} AS own",
            f"{other.number} AS partner",
            f"{seed_expr} AS draw",
            "double(score) AS score",
        )
        # Spark sorts on a single numeric key much faster than on two.
        sort_key = F.expr("shiftleft(bigint(own), 32) + partner")
        df = df.repartitionById(num_blocks, "block").sortWithinPartitions(sort_key)
        df = df.mapInArrow(pack_batches, BLOCK_SCHEMA).selectExpr(
            "*",
            f"block % {num_receivers} AS home",
            f"block DIV {num_receivers} % {num_readers} AS reader",
        )
        blocks = materialize(df, training_session)
        shards = (
            blocks.filter(F.col("reader") == i).drop("reader")
            for i in range(num_readers)
        )
        if layout.is_shared:
            return [shard.coalesce(1).persist() for shard in shards]
        return [
            shard.repartitionById(num_partitions, "home").persist() for shard in shards
        ]

    def init_factors(shard: DataFrame) -> DataFrame:
        return shard.groupBy("home").applyInArrow(
            lambda blocks: solver.start(blocks), MESSAGE_SCHEMA
        )

    def solve_cogroup(blocks: pa.Table, messages: pa.Table) -> pa.Table:
        return solver.step(blocks, messages)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from solver.read(batches).to_batches()

    def update_factors(shards: list[DataFrame], messages: DataFrame) -> DataFrame:
        if layout.is_shared:
            inputs = (
                shard.unionByName(messages, allowMissingColumns=True)
                for shard in shards
            )
            results = (
                df.coalesce(1).mapInArrow(solve_partition, MESSAGE_SCHEMA)
                for df in inputs
            )
            return reduce(DataFrame.union, results)
        grouped_messages = messages.repartitionById(num_partitions, "receiver").groupBy(
            "receiver"
        )
        return (
            shards[0]
            .groupBy("home")
            .cogroup(grouped_messages)
            .applyInArrow(solve_cogroup, MESSAGE_SCHEMA)
        )

    def unpack_factors(side: Side, messages: DataFrame) -> DataFrame:
        # All copies of a complete vector share one sender; every receiver gets all partial sums.
        origin = F.when(F.isnull("vectors"), num_blocks).otherwise(F.col("sender"))
        vectors = (
            messages.filter("vectors IS NOT NULL OR receiver = 0")
            .withColumn("origin", origin)
            .repartitionById(num_blocks + 1, "origin")
            .groupBy("origin")
            .applyInArrow(
                lambda group: solver.unpack(group), "number int, factors array<float>"
            )
        )
        vectors = materialize(vectors, spark).toDF(side.number, side.factors)
        return materialize(
            rating_counts[side].join(vectors, side.number).drop(side.number)
        )

    customer_shards, product_shards = run_concurrently(
        spark,
        partial(build_blocks, CUSTOMER, GOOD),
        partial(build_blocks, GOOD, CUSTOMER),
    )
    try:
        checkpoint = IterationCheckpoint()
        checkpoint_if_shared = (
            IterationCheckpoint().store
            if layout.is_shared
            else lambda messages: messages
        )
        customer_messages = checkpoint_if_shared(
            reduce(DataFrame.union, map(init_factors, customer_shards))
        )
        for remaining in reversed(range(settings.iterations)):
            product_messages = update_factors(product_shards, customer_messages)
            if layout.is_shared or remaining % settings.checkpoint_interval == 0:
                product_messages = checkpoint.store(product_messages)
            customer_messages = checkpoint_if_shared(
                update_factors(customer_shards, product_messages)
            )
        return run_concurrently(
            spark,
            partial(unpack_factors, CUSTOMER, customer_messages),
            partial(unpack_factors, GOOD, product_messages),
        )
    finally:
        for shard in (*customer_shards, *product_shards):
            shard.unpersist()


def _assign_blocks(
    ratings: DataFrame,
    rating_counts: dict[Side, DataFrame],
    num_ratings: int,
    num_blocks: int,
    ratings_per_task: int,
) -> DataFrame:
    """For each side, add each rating's block and the number of salt buckets for its id."""
    df = ratings
    for side, other in (SIDES, SIDES[::-1]):
        num_salts = F.lit(1)
        if num_ratings > ratings_per_task:
            # Safe to broadcast: each hot key fills a block, so there are fewer of them than blocks.
            counts = rating_counts[side].select(
                side.number, F.col("ratings").alias("count")
            )
            hot_keys = counts.filter(F.col("count") > ratings_per_task)
            df = df.join(F.broadcast(materialize(hot_keys)), side.number, "left")
            num_salts = F.ceil(F.coalesce("count", num_salts) / ratings_per_task)
        block = F.pmod(
            F.hash(side.number) + F.pmod(F.xxhash64(other.number), num_salts),
            F.lit(num_blocks),
        )
        columns = {
            f"{side.name}_lanes": num_salts,
            f"{side.name}_block": block.cast("int"),
        }
        df = df.withColumns(columns).drop("count")
    return df


def solve_least_squares(
    ratings: DataFrame,
    side: Side,
    other: Side,
    fixed_factors: DataFrame,
    settings: AlsSettings,
) -> DataFrame:
    """Solve regularised least squares for ``side``, given the other side's ``fixed_factors``.

    ``ratings`` must already be joined to ``fixed_factors``. The normal equations are sums over
    ratings, so a hot key can be partially aggregated across tasks and reach the solver as one row.
    Ratings are repartitioned by id first because a row of sums is several times larger than a rating.
    """
    equations = settings.equations
    dims = range(settings.factors)
    y = F.col(other.factors).cast("array<double>").alias("y")
    weight, target = ("score", "(1 + score)") if settings.implicit else ("1", "score")

    def sum_terms(terms: list[str]) -> Column:
        return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")

    gram = np.zeros((len(dims), len(dims)))
    if settings.implicit:
        gram_terms = [f"y[{row}] * y[{column}]" for row in dims for column in dims]
        gram.flat = np.array(
            fixed_factors.select(y).agg(sum_terms(gram_terms)).first()[0], float
        )

    @F.arrow_udf("array<float>")
    def solve(sums: pa.Array) -> pa.Array:
        return to_list_array(equations.solve(to_matrix(sums), gram))

    upper_triangle = [
        f"{weight} * y[{row}] * y[{column}]" for row in dims for column in dims[row:]
    ]
    sums = sum_terms(["1D", *upper_triangle, *(f"{target} * y[{dim}]" for dim in dims)])
    return (
        repartition_with_salting(
            ratings.select(side.id, "score", other.factors), side.id
        )
        .select(side.id, "score", y)
        .groupBy(side.id)
        .agg(F.count("*").alias("ratings"), sums.alias("sums"))
        .select(side.id, "ratings", solve("sums").alias(side.factors))
    )
