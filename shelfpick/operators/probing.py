"""Approximate inverted file (IVF) vector search, probing a fixed number of cells at any scale.

The n targets are partitioned into O(sqrt(n)) cells, and each query is scored only against the cells
with the best-scoring centres. The work per query is therefore also O(sqrt(n)).

Cells that are probed together are stored in the same block, so each query is routed to few blocks.
The block with its best cell is searched first, and the others return only matches that can still
enter its top k.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.cell_search import CellBlock
from shelfpick.functions.cells import Cells, VoronoiCells
from shelfpick.functions.vectors import to_matrix
from shelfpick.operators.visits import (
    build_match_list_schema,
    merged_lists,
    explode_matches,
    top_k_score_threshold,
    visit_blocks,
)
from shelfpick.session import create_empty_df
from shelfpick.sizing import spread
from shelfpick.sources.scratch import materialize

NUM_PROBES = 80
_CELLS_PER_SQRT_TARGETS = 8
_MAX_CELLS = 1 << 14
_SAMPLE_PER_CELL = 16
# Minimum number of targets scored per requested result, even when the probed cells are small.
_TARGETS_PER_RESULT = 10
_SCORES_PER_BATCH = 1 << 18
_ROUTING_BATCH_SIZE = 2048


def find_approximate_matches(
    queries: DataFrame,
    targets: DataFrame,
    size: int,
    metric: type[Cells],
    num_probes: int = NUM_PROBES,
    others_only: bool = False,
    block_rows: int = 1 << 18,
) -> DataFrame:
    """Like ``find_top_k_matches``, but search only each query's best ``num_probes`` cells.

    ``metric`` defines the score, and ``others_only`` excludes matches with the query's own ID.
    Centres are fitted on a hash-based sample of 16 targets per cell, for at most 16,384 cells, and
    every target is assigned to one cell. The result does not depend on ``block_rows``, row order
    or partitioning.
    """
    query_id = queries.columns[0]
    target_id = targets.columns[0]
    passthrough_cols = queries.drop("vector").columns
    if not (num_targets := targets.count()):
        schema = build_match_list_schema(queries.select(passthrough_cols), targets)
        return explode_matches(create_empty_df(queries.sparkSession, schema))
    cells = _learn_cells(targets, num_targets)

    @F.arrow_udf("bigint")
    def assign_cell(vector: pa.Array) -> pa.Array:
        return pa.array(cells.assign(to_matrix(vector)))

    assigned = materialize(
        spread(targets, target_id).withColumn("cell", assign_cell("vector"))
    )
    cell_counts = assigned.groupBy("cell").count().toArrow()
    cell_sizes = np.bincount(
        cell_counts["cell"], cell_counts["count"], len(cells.centres)
    ).astype(np.int64)
    layout = _CellLayout(cells.centres, cell_sizes, metric, block_rows)
    block = F.col("_first_block") + F.pmod(F.xxhash64(target_id), "_span").cast("int")
    block_lookup = F.broadcast(queries.sparkSession.createDataFrame(layout.places()))
    indexed_targets = assigned.join(block_lookup, "cell").select(
        *assigned.columns, block.alias("block")
    )

    @F.arrow_udf("array<struct<block: int, cells: array<smallint>>>")
    def route_queries(vector: pa.Array) -> pa.Array:
        return layout.routes(to_matrix(vector), num_probes, _TARGETS_PER_RESULT * size)

    def search_blocks(block_queries: DataFrame, keep_cols: list[str]) -> DataFrame:
        def build_searcher(block_targets: pa.Table) -> Callable:
            cell_block = CellBlock(block_targets.drop_columns("block"), metric)
            return lambda query_batch: cell_block.matches(
                query_batch, size, keep_cols, others_only
            )

        schema = build_match_list_schema(block_queries.select(keep_cols), targets)
        return visit_blocks(
            block_queries, indexed_targets, ["block"], build_searcher, schema
        )

    routed = materialize(
        spread(queries, query_id).withColumn("route", route_queries("vector"))
    ).select(
        *queries.columns,
        *(F.col("route")[0][name].alias(name) for name in ("block", "cells")),
        F.lit(-np.inf).alias("floor"),
        F.slice("route", 2, F.size("route")).alias("onward"),
    )
    if num_targets <= block_rows:
        return explode_matches(search_blocks(routed.drop("onward"), passthrough_cols))
    # Each search replicates the blocks across its salt buckets, so all queries share a first pass.
    first_pass = materialize(search_blocks(routed, [*queries.columns, "onward"]))
    with_threshold = first_pass.withColumn("floor", top_k_score_threshold(size))
    second_pass = search_blocks(
        with_threshold.select(query_id, "vector", "floor", F.inline("onward")),
        [query_id],
    )
    is_complete = F.size("onward") == 0
    completed, pending = (
        first_pass.filter(condition).select(*passthrough_cols, "matches")
        for condition in (is_complete, ~is_complete)
    )
    return explode_matches(
        completed.unionByName(merged_lists(pending, second_pass, size))
    )


def _learn_cells(targets: DataFrame, count: int) -> VoronoiCells:
    num_cells = min(ceil(_CELLS_PER_SQRT_TARGETS * sqrt(count)), _MAX_CELLS)
    uniform = F.xxhash64(targets.columns[0]) / 2.0**64 + 0.5
    sample = targets.filter(uniform * count <= num_cells * _SAMPLE_PER_CELL)
    sorted_sample = (
        sample.select(uniform.alias("draw"), "vector").toArrow().sort_by("draw")
    )
    return VoronoiCells(to_matrix(sorted_sample["vector"]), num_cells)


@dataclass
class _CellLayout:
    """Orders cells and partitions them into contiguous blocks. Large cells span several blocks."""

    centres: np.ndarray
    sizes: np.ndarray
    measure: type[Cells]
    block_rows: int

    def __post_init__(self) -> None:
        total_rows = self.sizes.sum()
        num_blocks = ceil(total_rows / self.block_rows)
        order = self.measure.layout(self.centres, self.sizes, num_blocks)
        offsets = np.empty_like(self.sizes)
        offsets[order] = np.cumsum(self.sizes[order]) - self.sizes[order]
        self.first_block = (offsets * num_blocks // total_rows).astype(np.int32)
        self.spans = (-(-self.sizes // self.block_rows)).astype(np.int32)

    def places(self) -> pa.Table:
        cell_ids = np.arange(len(self.sizes))
        return pa.table(
            {"cell": cell_ids, "_first_block": self.first_block, "_span": self.spans}
        )

    def routes(
        self, queries: np.ndarray, num_probes: int, min_targets: int
    ) -> pa.Array:
        """List each ``block`` and its ``cells`` to probe per query, the best cell's block first."""
        batches = np.array_split(queries, ceil(len(queries) / _ROUTING_BATCH_SIZE))
        return pa.concat_arrays(
            [
                self._by_block(list(self._probed(batch, num_probes, min_targets)))
                for batch in batches
            ]
        )

    def _probed(
        self, queries: np.ndarray, num_probes: int, min_targets: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's best ``num_probes`` non-empty cells, more to reach ``min_targets``."""
        non_empty = np.flatnonzero(self.sizes)
        centres = self.centres[non_empty]
        sizes = self.sizes[non_empty]
        kth = min(num_probes, len(non_empty)) - 1
        for batch in np.array_split(
            queries, ceil(len(queries) * len(non_empty) / _SCORES_PER_BATCH)
        ):
            batch_costs = -self.measure.scores(batch, centres).astype(np.float32)
            for costs, threshold in zip(
                batch_costs, np.partition(batch_costs, kth, axis=1)[:, kth]
            ):
                candidates = np.flatnonzero(costs <= threshold)
                if sizes[candidates].sum() < min_targets:
                    candidates = np.arange(len(non_empty))
                candidates = candidates[np.argsort(costs[candidates], kind="stable")]
                cutoff_idx = sizes[candidates].cumsum().searchsorted(min_targets)
                yield non_empty[candidates[: max(cutoff_idx + 1, num_probes)]]

    def _by_block(self, probed_cells: list[np.ndarray]) -> pa.ListArray:
        lengths = [len(cell_ids) for cell_ids in probed_cells]
        cells = np.concatenate(probed_cells)
        query_idx = np.repeat(np.arange(len(probed_cells)), lengths)
        spans = self.spans[cells]
        query_idx = np.repeat(query_idx, spans)
        cells = np.repeat(cells, spans)
        block_offsets = np.arange(len(cells)) - np.repeat(spans.cumsum() - spans, spans)
        blocks = (self.first_block[cells] + block_offsets).astype(np.int32)
        primary_blocks = self.first_block[[cell_ids[0] for cell_ids in probed_cells]]
        order = np.lexsort((blocks, blocks != primary_blocks[query_idx], query_idx))
        cells = cells[order].astype(np.int16)
        blocks = blocks[order]
        starts = np.flatnonzero(
            np.diff(query_idx, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        cell_lists = pa.ListArray.from_arrays(
            np.append(starts, len(cells)).astype(np.int32), cells
        )
        route_entries = pa.StructArray.from_arrays(
            [blocks[starts], cell_lists], ["block", "cells"]
        )
        query_offsets = (
            query_idx[starts]
            .searchsorted(np.arange(len(probed_cells) + 1))
            .astype(np.int32)
        )
        return pa.ListArray.from_arrays(query_offsets, route_entries)
