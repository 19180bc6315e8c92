"""Exact top-k vector search that avoids scoring every query-target pair."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shelfpick.functions.block_search import Block
from shelfpick.functions.cells import CellFactory, Cells
from shelfpick.functions.vectors import to_matrix
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.visits import (
    build_match_list_schema,
    merged_lists,
    explode_matches,
    top_k_score_threshold,
    visit_blocks,
)
from shelfpick.sizing import spread
from shelfpick.sources.scratch import materialize

BLOCK_ROWS = 1 << 17
_MAX_CELLS = 4096
_SAMPLE_PER_CELL = 64
_ROUTING_BATCH_SIZE = 512
_BLOCK_KEY = ["cell", "part"]


def find_top_k_matches(
    queries: DataFrame,
    targets: DataFrame,
    size: int,
    cell_factory: CellFactory,
    barred: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``size`` targets, one row per match, with ``score`` and ``rank``.

    Both inputs need an id as their first column and a ``vector``; all columns except the vectors
    are passed through. ``cell_factory`` (see ``functions.cells``) defines the scoring metric.
    ``barred`` holds the id pairs to exclude. Both search strategies are exact.

    Up to ``block_rows`` targets are broadcast, so queries need no routing. Larger target sets are
    partitioned into cells and blocks of that size. Each query probes its most promising block
    first, then only the blocks that could still improve its matches.
    """
    return explode_matches(
        find_top_k_lists(queries, targets, size, cell_factory, barred, block_rows)
    )


def find_top_k_lists(
    queries: DataFrame,
    targets: DataFrame,
    size: int,
    cell_factory: CellFactory,
    barred: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Like ``find_top_k_matches``, but return one ``matches`` array per query, best first."""
    search = _TopKSearch(queries, targets, size, cell_factory, barred, block_rows)
    count = targets.count()
    return search.by_broadcast() if count <= block_rows else search.by_cells(count)


@dataclass
class _QueryRouter:
    """Routes queries to non-empty (``filled``) cells. ``split`` lists the multi-block cells."""

    cells: Cells
    filled: np.ndarray
    split: list[int]
    size: int

    def best_cell(self, vector: pa.Array) -> pa.Array:
        best_indices = [bounds.argmax(axis=1) for _, bounds in self._ceilings(vector)]
        return pa.array(self.filled[np.concatenate(best_indices)])

    def open_cells(self, results: pa.RecordBatch) -> pa.Array:
        """Return cells whose unscored targets could beat a query's ``matches`` from ``home``."""
        matches = results["matches"]
        thresholds = np.full(len(results), -np.inf)
        is_full = matches.value_lengths().to_numpy() == self.size
        last_indices = matches.offsets.to_numpy()[1:][is_full] - 1
        thresholds[is_full] = matches.values.field("score").to_numpy()[last_indices]
        initial_cells = results["home"].to_numpy()
        is_split = np.isin(self.filled, self.split)
        counts, cell_ids = [[0]], []
        for row_slice, bounds in self._ceilings(results["vector"]):
            has_unscored = is_split | (self.filled != initial_cells[row_slice, None])
            is_candidate = has_unscored & (bounds > thresholds[row_slice, None])
            counts.append(is_candidate.sum(axis=1))
            cell_ids.append(self.filled[np.nonzero(is_candidate)[1]])
        offsets = np.concatenate(counts).cumsum(dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(cell_ids))

    def _ceilings(self, vector: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        queries = to_matrix(vector)
        for start in range(0, len(queries), _ROUTING_BATCH_SIZE):
            row_slice = slice(start, start + _ROUTING_BATCH_SIZE)
            yield row_slice, self.cells.ceilings(queries[row_slice])[:, self.filled]


@dataclass
class _TopKSearch:
    queries: DataFrame
    targets: DataFrame
    size: int
    make_cells: CellFactory
    barred: DataFrame | None
    block_rows: int

    def __post_init__(self) -> None:
        self.query_id, self.target_id = self.queries.columns[0], self.targets.columns[0]
        self.carried = [name for name in self.queries.columns if name != "vector"]

    def by_broadcast(self) -> DataFrame:
        size = self.size
        passthrough_cols = self.carried
        targets = self.targets.toArrow()
        blocks = [Block(targets, self.make_cells)] if len(targets) else []

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks:
                    yield from block.matches(pa.table(batch), size, passthrough_cols)

        probes = spread(self.queries, self.query_id).withColumn("floor", F.lit(-np.inf))
        schema = build_match_list_schema(
            self.queries.select(passthrough_cols), self.targets
        )
        return self._with_barred(probes, self.barred).mapInArrow(
            search_partition, schema
        )

    def by_cells(self, count: int) -> DataFrame:
        cells = self._learn_cells(count)

        @F.arrow_udf("int")
        def assign_cell(vector: pa.Array) -> pa.Array:
            return pa.array(cells.assign(to_matrix(vector)), pa.int32())

        assigned_targets = materialize(
            self.targets.withColumn("cell", assign_cell("vector"))
        )
        # Split oversized cells (e.g. from duplicate vectors) into parts of about one block each.
        part_counts = assigned_targets.groupBy("cell").agg(
            F.ceil(F.count("*") / self.block_rows).alias("parts")
        )
        part_counts = F.broadcast(materialize(part_counts))
        part = F.pmod(F.xxhash64(self.target_id), "parts")
        blocks = (
            assigned_targets.join(part_counts, "cell")
            .withColumn("part", part)
            .drop("parts")
        )
        parts_by_cell = dict(sorted(part_counts.collect()))
        split_cells = [cell for cell in parts_by_cell if parts_by_cell[cell] > 1]
        router = _QueryRouter(
            cells, np.array(list(parts_by_cell), np.int32), split_cells, self.size
        )

        @F.arrow_udf("int")
        def best_cell(vector: pa.Array) -> pa.Array:
            return router.best_cell(vector)

        barred = self.barred
        if barred is not None:
            block_lookup = blocks.select(self.target_id, *_BLOCK_KEY)
            barred = materialize(lookup_join(barred, block_lookup, self.target_id))
        routed_queries = materialize(
            spread(self.queries, self.query_id).withColumn("home", best_cell("vector"))
        )
        initial_probe_cols = {
            "cell": F.col("home"),
            "part": F.expr("0L"),
            "floor": F.lit(-np.inf),
        }
        first_pass = materialize(
            self._visit(
                routed_queries.withColumns(initial_probe_cols), blocks, barred, router
            )
        )

        # Most match lists are final after one block and are not shuffled again.
        is_final = F.size("open_cells") == 0
        remaining_probes = (
            first_pass.filter(~is_final)
            .withColumn("floor", top_k_score_threshold(self.size))
            .withColumn("cell", F.explode("open_cells"))
            .join(part_counts, "cell")
            .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
            .filter("cell != home OR part > 0")
            .select(self.query_id, "vector", "floor", *_BLOCK_KEY)
        )
        final, pending = (
            first_pass.filter(condition).select(*self.carried, "matches")
            for condition in (is_final, ~is_final)
        )
        second_pass = self._visit(remaining_probes, blocks, barred)
        return final.unionByName(merged_lists(pending, second_pass, self.size))

    def _learn_cells(self, count: int) -> Cells:
        """Fit a bounded number of cells on a sample. Every target still falls into a cell."""
        num_cells = min(ceil(2 * count / self.block_rows), _MAX_CELLS)
        sample_size = num_cells * _SAMPLE_PER_CELL
        sample = self.targets.select("vector").sample(
            min(1.0, sample_size / count), seed=0
        )
        return self.make_cells(
            to_matrix(sample.limit(2 * sample_size).toArrow()[0]), num_cells
        )

    def _visit(
        self,
        probes: DataFrame,
        blocks: DataFrame,
        barred: DataFrame | None,
        router: _QueryRouter | None = None,
    ) -> DataFrame:
        """Search each block with its probes. With ``router``, also add the cells to probe next."""
        size = self.size
        cell_factory = self.make_cells
        target_columns = self.targets.columns
        passthrough_cols = (
            [*self.queries.columns, "home"] if router else [self.query_id]
        )
        schema = build_match_list_schema(probes.select(passthrough_cols), self.targets)
        if router:
            schema.add("open_cells", ArrayType(IntegerType()))

        def build_scorer(block_targets: pa.Table) -> Callable:
            block = Block(block_targets.select(target_columns), cell_factory)

            def score_batch(probe_batch: pa.Table) -> Iterator[pa.RecordBatch]:
                for results in block.matches(probe_batch, size, passthrough_cols):
                    if router:
                        results = results.append_column(
                            "open_cells", router.open_cells(results)
                        )
                    yield results

            return score_batch

        probes_with_exclusions = self._with_barred(probes, barred).select(
            *probes.columns, "barred"
        )
        if barred is not None:
            probes_with_exclusions = materialize(probes_with_exclusions)
        return visit_blocks(
            probes_with_exclusions, blocks, _BLOCK_KEY, build_scorer, schema
        )

    def _with_barred(self, probes: DataFrame, barred: DataFrame | None) -> DataFrame:
        """Add each probe's excluded target ids as a ``barred`` array, bounded by the block size."""
        # Empty arrays transfer to Python much faster than null arrays.
        empty_array = F.array().cast(ArrayType(self.targets.schema[0].dataType))
        if barred is None:
            return probes.withColumn("barred", empty_array)
        join_keys = [name for name in barred.columns if name != self.target_id]
        exclusions = barred.groupBy(join_keys).agg(
            F.collect_list(self.target_id).alias("barred")
        )
        return probes.join(exclusions, join_keys, "left").withColumn(
            "barred", F.coalesce("barred", empty_array)
        )
