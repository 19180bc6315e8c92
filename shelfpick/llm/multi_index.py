"""Approximate maximum inner product search using an inverted multi-index.

Based on Babenko and Lempitsky (2012): the two halves of a vector are quantised separately, and each
pair of centroids defines a cell. A query probes cells in order of summed distance, here the negated
inner product, and the entries of the probed cells are reranked on the original vectors.

Cells are packed into tiles of bounded size, and oversized cells are split across tiles. A query is
routed only to the tiles of its cells, and hot tiles are replicated across several tasks.
"""

import heapq
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpick.functions.vectors import to_matrix, nearest_centre, squared_distances
from shelfpick.llm.rows import deterministic_uniform
from shelfpick.llm.texts import group_into_lists
from shelfpick.operators.joins import lookup_join
from shelfpick.operators.ranking import top_n_per_group
from shelfpick.session import create_empty_df
from shelfpick.sizing import spread
from shelfpick.sources.scratch import materialize

_log = logging.getLogger(__name__)

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 12
_SCORES_PER_BATCH = 1 << 21
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        rows = nearest_centre(left, self.first)[0]
        columns = nearest_centre(right, self.second)[0]
        return rows * len(self.second) + columns

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each half of a query to the centroids of that half."""
        left, right = np.split(-query, [self.first.shape[1]])
        return self.first @ left, self.second @ right

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells, nearest first, using the heap-based multi-sequence algorithm."""
        distances = self.distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, col_dists = (np.sort(half).tolist() for half in distances)
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))


class MultiIndex:
    """An index of vectors materialized with their cell ids. Only cell sizes are kept in memory."""

    def __init__(self, vectors: DataFrame, sample_size: int = 32_768, seed: int = 0):
        """Index the materialized, non-empty output of ``prepare_vectors``.

        The codebooks are trained on up to ``sample_size`` vectors.
        """
        count = vectors.count()
        sample = to_matrix(_sample(vectors, count, sample_size, seed)["vector"])
        n_centroids = min(ceil(sqrt(count / _ENTRIES_PER_CELL)), _MAX_CENTROIDS)
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        self.codebooks = codebooks = Codebooks(
            *(_kmeans(half, n_centroids) for half in halves)
        )

        @F.arrow_udf("long")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(to_matrix(batch)))

        self.entries = materialize(vectors.withColumn("cell", assign_cell("vector")))
        sizes = self.entries.groupBy("cell").count().toArrow()
        self.sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        self.sizes[sizes["cell"].to_numpy()] = sizes["count"].to_numpy()

    def probes_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_size: int = 256,
        seed: int = 0,
    ) -> int:
        """Estimate how many non-empty cells a query must probe to reach ``recall``.

        About ``sample_size`` of the ``queries`` are scored against every entry by brute force. The
        result is the ``recall`` quantile of the probes needed to reach their true neighbours.
        """
        sample = _sample(queries, queries.count(), sample_size, seed)
        ground_truth = find_exact_neighbours(self.entries, sample, k).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        nonempty_cells = np.flatnonzero(self.sizes)
        ranks = [np.zeros(0, np.int64)]
        for query_id, query in zip(
            sample["vec_id"].to_numpy(), to_matrix(sample["vector"])
        ):
            dists = np.add.outer(*self.codebooks.distances(query)).ravel()
            neighbour_dists = dists[cells[query_ids == query_id]]
            ranks.append(
                np.searchsorted(
                    np.sort(dists[nonempty_cells]), neighbour_dists, side="right"
                )
            )
        ranks = np.concatenate(ranks)
        probes = int(np.quantile(ranks, recall, method="higher")) if len(ranks) else 1
        _log.info(
            "%d of %d cells hold %d of %d sampled true neighbours",
            *(probes, len(nonempty_cells), (ranks <= probes).sum(), len(ranks)),
        )
        return probes

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        tile_size: int = 8192,
        queries_per_task: int = 1024,
    ) -> DataFrame:
        """Return each query's top ``k`` entries from its nearest ``probes`` non-empty cells.

        Self-matches are excluded, and probing continues until more than ``k`` entries are covered.
        ``tile_size`` and ``queries_per_task`` bound the data per task without affecting the result.
        """
        tiling = _Tiling(self.sizes, tile_size)
        route = partial(_route_queries, self.codebooks, self.sizes, tiling, probes, k)
        routes = materialize(
            spread(queries.select("vec_id", "vector"), "vec_id").mapInArrow(
                route, "vec_id long, vector array<double>, tile long, cells array<int>"
            )
        )
        salt_counts = materialize(
            routes.groupBy("tile").agg(
                F.ceil(F.count("*") / queries_per_task).alias("lanes")
            )
        )

        @F.arrow_udf("long")
        def assign_tile(cells: pa.Array, salts: pa.Array) -> pa.Array:
            return pa.array(tiling.tile_of(cells.to_numpy(), salts.to_numpy()))

        salted_queries = lookup_join(routes, salt_counts, "tile").withColumn(
            "lane", F.pmod(F.xxhash64("vec_id"), "lanes")
        )
        replicated_entries = (
            self.entries.withColumn("tile", assign_tile("cell", F.xxhash64("vec_id")))
            .join(salt_counts.toDF("tile", "copies"), "tile")
            .withColumn("lane", F.explode(F.expr("sequence(0L, copies - 1)")))
        )
        scored_pairs = (
            salted_queries.groupBy("tile", "lane")
            .cogroup(replicated_entries.groupBy("tile", "lane"))
            .applyInArrow(lambda left, right: _rerank(left, right, k), _PAIRS_SCHEMA)
        )
        return _top_k_per_query(scored_pairs, k).select(
            "query_id", "rank", "vec_id", "score"
        )


def find_nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1. The score is the exact inner product in double precision, ties go to the
    smaller id, and a query never matches its own id. The probe count is tuned to reach ``recall``
    on sampled queries: it is low for clustered vectors and high for uniformly distributed ones.

    See ``prepare_vectors`` for invalid and duplicate rows. With ``k`` candidates or fewer, all are
    returned. If either input is empty, the result is empty. Other columns are not read.
    """
    lengths = [df.select(F.size(df[vector_col])) for df in (candidates, queries)]
    dim = max(lengths[0].union(lengths[1]).groupBy().max().first()[0] or 0, 2)
    candidates, queries = (
        materialize(prepare_vectors(df, dim, id_col, vector_col))
        for df in (candidates, queries)
    )
    if candidates.isEmpty() or queries.isEmpty():
        return create_empty_df(
            queries.sparkSession, "query_id long, rank int, vec_id long, score double"
        )
    index = MultiIndex(candidates)
    return index.search(queries, k, index.probes_for(queries, k, recall))


def prepare_vectors(
    df: DataFrame, dim: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return one ``vector`` of doubles per ``vec_id``, zero-padded to length ``dim``.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite component. Ids are deduplicated by keeping the lexicographically smallest vector.
    """
    return (
        df.select(
            df[id_col].cast("long").alias("vec_id"),
            df[vector_col].cast("array<double>").alias("vector"),
        )
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('infinity'))")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn(
            "vector", F.expr(f"vector || array_repeat(0D, {dim:d} - size(vector))")
        )
    )


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the ``k`` nearest ``vectors`` by brute force for each of a few collected ``queries``."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = to_matrix(queries["vector"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            candidates = to_matrix(batch["vector"])
            rows, columns, scores = _select_top_k(
                query_matrix @ candidates.T, query_ids, query_matrix, ids, candidates, k
            )
            matches = batch.drop_columns("vector").take(columns)
            yield matches.append_column("query_id", query_ids[rows]).append_column(
                "score", scores
            )

    schema = f"{vectors.drop('vector').schema.toDDL()}, query_id long, score double"
    return _top_k_per_query(vectors.mapInArrow(score_batches, schema), k)


class _Tiling:
    """Mapping from each cell to ``count`` consecutive tiles, starting at tile ``first``."""

    def __init__(self, sizes: np.ndarray, tile_size: int):
        self.count = np.maximum(-(-sizes // tile_size), 1)
        self.first = (np.cumsum(sizes) - sizes) // tile_size

    def tile_of(self, cells: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return self.first[cells] + salts % self.count[cells]


def _sample(vectors: DataFrame, n_rows: int, sample_size: int, seed: int) -> pa.Table:
    """Collect the first ``sample_size`` rows by random key, prefiltering to reduce sorting."""
    random_key = deterministic_uniform(seed, "vec_id")
    prefiltered = vectors.filter(random_key * n_rows < 1.25 * sample_size + 64)
    return (
        prefiltered.orderBy(random_key, "vec_id")
        .limit(sample_size)
        .select("vec_id", "vector")
        .toArrow()
    )


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first distinct points of the pre-shuffled input."""
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:n_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        chunks = np.array_split(
            points, ceil(len(points) * len(centroids) / _SCORES_PER_BATCH)
        )
        labels = np.concatenate(
            [squared_distances(chunk, centroids).argmin(1) for chunk in chunks]
        )
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _route_queries(
    codebooks: Codebooks,
    sizes: np.ndarray,
    tiling: _Tiling,
    probes: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and target tile, listing the cells to probe in that tile."""
    cell_sizes = sizes.tolist()
    for batch in batches:
        for row, query in enumerate(to_matrix(batch["vector"])):
            cells, n_candidates = [], 0
            for cell in filter(cell_sizes.__getitem__, codebooks.walk(query)):
                cells.append(cell)
                n_candidates += cell_sizes[cell]
                if len(cells) >= probes and n_candidates > k:
                    break
            cells = np.repeat(np.array(cells, np.int32), tiling.count[cells])
            tiles = tiling.tile_of(cells, np.arange(len(cells)))
            order = np.argsort(tiles, kind="stable")
            tiles, tile_idx = np.unique(tiles[order], return_inverse=True)
            routed = batch.take(np.full(len(tiles), row)).append_column("tile", tiles)
            yield routed.append_column(
                "cells", group_into_lists(pa.array(cells[order]), tile_idx, len(tiles))
            )


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Score each query against the entries of its probed cells in a tile and keep the top ``k``."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(entries):
        entries = entries.sort_by("cell")
        ids = entries["vec_id"].to_numpy()
        candidates = to_matrix(entries["vector"])
        for batch in queries.combine_chunks().to_batches(
            ceil(_SCORES_PER_BATCH / len(ids))
        ):
            query_ids = batch["vec_id"].to_numpy()
            query_matrix = to_matrix(batch["vector"])
            scores = _score_probed_cells(
                query_matrix, batch["cells"], candidates, entries["cell"].to_numpy()
            )
            rows, columns, exact_scores = _select_top_k(
                scores, query_ids, query_matrix, ids, candidates, k
            )
            results.append((query_ids[rows], ids[columns], exact_scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _score_probed_cells(
    queries: np.ndarray,
    probe_lists: pa.ListArray,
    candidates: np.ndarray,
    candidate_cells: np.ndarray,
) -> np.ndarray:
    """Compute scores with one matrix product per probed cell. Unprobed pairs score ``-inf``."""
    scores = np.full((len(queries), len(candidates)), -np.inf)
    probed_cells = probe_lists.flatten().to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    cells, offsets = np.unique(probed_cells[order], return_index=True)
    query_rows = np.split(
        probe_lists.value_parent_indices().to_numpy()[order], offsets[1:]
    )
    for rows, start, end in zip(
        query_rows, *np.searchsorted(candidate_cells, [cells, cells + 1])
    ):
        scores[rows, start:end] = queries[rows] @ candidates[start:end].T
    return scores


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, columns and exact scores of each query's top ``k``, excluding self-matches.

    Rounding in a matrix product depends on its shape. Scores in or near the top ``k`` are therefore
    recomputed component by component, so that equal vectors tie exactly.
    """
    scores[query_ids[:, None] == ids] = -np.inf
    kth_score = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(candidates).max()
    rows, columns = np.nonzero(scores > (kth_score - tolerance)[:, None])
    exact_scores = np.zeros(len(rows))
    for query_coords, candidate_coords in zip(queries.T, candidates.T):
        exact_scores += query_coords[rows] * candidate_coords[columns]
    order = np.lexsort((ids[columns], -exact_scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k], exact_scores[top_k]


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(pairs, ["query_id"], [F.desc("score"), "vec_id"], k)
