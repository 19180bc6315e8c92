"""Co-partition query vectors with the target blocks they probe, and merge the results.

A query's results are held in a single row, as a ``matches`` array sorted best first.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfpick.session import create_small_df, create_empty_df
from shelfpick.sizing import estimate_partitions_for_rows

# Takes a block's targets and returns a function that scores a batch of probes against them.
BlockScorerFactory = Callable[
    [pa.Table], Callable[[pa.Table], Iterator[pa.RecordBatch]]
]

_MIN_PROBES_PER_SHARD = 2048
_MAX_PROBES_PER_SHARD = 1 << 19
_LISTS_PER_TASK = 1 << 15


def build_match_list_schema(queries: DataFrame, targets: DataFrame) -> StructType:
    """Extend the query schema with ``matches``: targets with a ``score`` in place of the vector."""
    match_type = targets.drop("vector").schema.toNullable().add("score", "double")
    return queries.schema.toNullable().add("matches", ArrayType(match_type))


def top_k_score_threshold(size: int) -> Column:
    """Return the lowest score in a full ``matches`` list, or -inf if it has fewer than ``size``."""
    return F.coalesce(F.get("matches.score", size - 1), F.lit(float("-inf")))


def visit_blocks(
    visits: DataFrame,
    members: DataFrame,
    block: Sequence[str],
    host: BlockScorerFactory,
    schema: StructType,
) -> DataFrame:
    """Score probes (``visits``) against the targets (``members``) with the same ``block`` key.

    ``host`` builds each block's scorer. A hot block is replicated across several shards, which
    split its probes. Each task holds its shard's block in memory and streams the probes through
    the scorer. ``visits`` is read twice.
    """
    spark = visits.sparkSession
    probe_counts = visits.groupBy(*block).count().collect()
    if not probe_counts:
        return create_empty_df(spark, schema)
    probes_per_core = ceil(
        sum(row[-1] for row in probe_counts) / spark.sparkContext.defaultParallelism
    )
    probes_per_shard = min(
        max(probes_per_core, _MIN_PROBES_PER_SHARD), _MAX_PROBES_PER_SHARD
    )
    shard_counts = [ceil(row[-1] / probes_per_shard) for row in probe_counts]
    spans = zip(probe_counts, accumulate(shard_counts, initial=0), shard_counts)
    shard_schema = ", ".join(f"{name} int" for name in (*block, "_first", "_lanes"))
    shard_lookup = F.broadcast(
        create_small_df(
            spark, [(*row[:-1], *span) for row, *span in spans], shard_schema
        )
    )

    def assign_shards(df: DataFrame, struct_name: str, shard_id: Column) -> DataFrame:
        row_struct = F.struct(*df.columns).alias(struct_name)
        return df.join(shard_lookup, list(block)).select(
            shard_id.alias("lane"), row_struct
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_buffer, scorer = [], None
        for batch in batches:
            probe_offset = batch["is_visit"].false_count
            targets = pa.Table.from_struct_array(batch["member"][:probe_offset])
            probes = pa.Table.from_struct_array(batch["visit"][probe_offset:])
            if scorer is None:
                target_buffer.append(targets)
            if len(probes):
                if scorer is None:
                    scorer = host(pa.concat_tables(target_buffer))
                    target_buffer = []
                yield from scorer(probes)

    probe_shard = F.col("_first") + F.pmod(
        F.xxhash64(visits.columns[0]), "_lanes"
    ).cast("int")
    replica_shards = F.expr("explode(sequence(_first, _first + _lanes - 1))")
    return (
        assign_shards(visits, "visit", probe_shard)
        .unionByName(
            assign_shards(members, "member", replica_shards), allowMissingColumns=True
        )
        .repartitionById(sum(shard_counts), "lane")
        .sortWithinPartitions(F.isnull("member"))
        .select(
            F.isnull("member").alias("is_visit"),
            F.coalesce("member", _placeholder_struct(members)).alias("member"),
            F.coalesce("visit", _placeholder_struct(visits)).alias("visit"),
        )
        .mapInArrow(score_partition, schema)
    )


def _placeholder_struct(df: DataFrame) -> Column:
    """Build a struct with the schema of ``df``, with array fields empty and all others null.

    Transferring consecutive null arrays to Python takes time quadratic in their number.
    """

    def default_value(field: StructField) -> Column:
        value = F.array() if isinstance(field.dataType, ArrayType) else F.lit(None)
        return value.cast(field.dataType).alias(field.name)

    return F.struct(*map(default_value, df.schema.toNullable()))


def merged_lists(first: DataFrame, further: DataFrame, size: int) -> DataFrame:
    """Merge each query's match lists from ``first`` and ``further``, keeping the top ``size``.

    Ties are broken by target id. ``first`` should be materialized.
    """
    if not (count := first.count()):
        return first
    query_id, *passthrough_cols = first.drop("matches").columns
    candidates_expr = "transform(flatten(collect_list(matches)), entry -> struct(-entry.score, entry))"
    return (
        first.unionByName(
            further.filter(F.size("matches") > 0), allowMissingColumns=True
        )
        .repartition(
            estimate_partitions_for_rows(first.sparkSession, count, _LISTS_PER_TASK),
            query_id,
        )
        .groupBy(query_id)
        .agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in passthrough_cols),
            F.expr(f"slice(sort_array({candidates_expr}).entry, 1, {size}) AS matches"),
        )
    )


def explode_matches(match_lists: DataFrame) -> DataFrame:
    """Explode ``matches`` into one row per query and match, with a 1-based ``rank``."""
    passthrough_cols = match_lists.drop("matches").columns
    exploded = match_lists.select(
        *passthrough_cols, F.posexplode("matches").alias("_place", "_entry")
    )
    return exploded.select(
        *passthrough_cols, "_entry.*", (F.col("_place") + 1).alias("rank")
    )
