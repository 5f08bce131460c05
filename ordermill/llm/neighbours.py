"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Entries from consecutive cells are packed into blocks of bounded size, and an oversized cell
spans several blocks. Each query probes cells nearest first and is routed to their blocks, where
only the entries in the probed cells are reranked by exact score. The search budget is calibrated
against brute force, so the target recall holds on both easy and hard datasets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    enumerate_lists,
    mix64,
    sizes_to_parent_indices,
    run_starts,
)
from ordermill.llm.documents import sample_by_hash, materialise, materialise_counted
from ordermill.llm.multi_index import Codebooks
from ordermill.sources.small_tables import create_small_dataframe

MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 32
_QUERIES_PER_BATCH = 256
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index.

    ``entries`` has columns ``vec_id``, ``embedding`` and ``cell``; ``sizes`` holds the entry count per cell.
    """

    entries: DataFrame
    dimension: int
    codebooks: Codebooks
    sizes: np.ndarray


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector without nulls."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def build_index(vectors: DataFrame, max_sample: int = 32_768) -> MultiIndex:
    """Index all valid vectors of the most common dimension, fitting codebooks on at most ``max_sample`` of them.

    Rows that share an id are deduplicated by keeping the lexicographically smallest vector.
    """
    valid_vectors = filter_valid_vectors(vectors)
    most_common = (
        valid_vectors.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimension = most_common["size"] if most_common else 1
    deduped, num_vectors = materialise_counted(_dedup_by_id(valid_vectors, dimension))
    sample = _to_matrix(
        sample_by_hash(deduped, "vec_id", max_sample, num_vectors).toArrow()[
            "embedding"
        ],
        dimension,
    )
    num_centroids = min(math.isqrt(num_vectors // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    codebooks = Codebooks.fit(
        sample if num_vectors else np.zeros((1, dimension)), num_centroids
    )

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(codebooks.cells_of(_to_matrix(batch["embedding"], dimension))),
            )

    entries = materialise(
        deduped.mapInArrow(
            assign_cells, deduped.withColumn("cell", F.lit(None).cast("long")).schema
        )
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cells, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, dimension, codebooks, cell_sizes)


def calibrate_search_budget(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    max_queries: int = 200,
) -> int:
    """Estimate how many entries a query must scan to reach ``recall``.

    The ground truth is computed by brute force for a sample of up to ``max_queries`` queries.
    """
    dimension = index.dimension
    queries = _dedup_by_id(filter_valid_vectors(queries), dimension)
    sample = sample_by_hash(
        queries, "vec_id", max_queries, among=queries.count()
    ).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample["embedding"], dimension)

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _CellEntries(batch, dimension, k)
            yield entries.best(
                query_ids, query_vectors, query_vectors @ entries.vectors.T, k
            )

    ground_truth = _select_top_k(
        index.entries.mapInArrow(search_brute_force, _CANDIDATES_SCHEMA), k
    ).toArrow()
    truth_query_ids = ground_truth["query_id"].to_numpy()
    truth_cells = ground_truth["cell"].to_numpy()
    cell_sizes = index.sizes.tolist()
    required_budgets = []
    for query_id, vector in zip(query_ids, query_vectors):
        probe_order = index.codebooks.traverse(vector, cell_sizes, math.inf)
        scanned_before = np.zeros(len(cell_sizes), np.int64)
        scanned_before[probe_order] = sizes_to_offsets(index.sizes[probe_order])[:-1]
        required_budgets.extend(
            scanned_before[truth_cells[truth_query_ids == query_id]] + 1
        )
    return int(np.quantile(required_budgets or [0], recall, method="higher"))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    budget: int,
    block_entries: int = 16_384,
    block_queries: int = 2048,
) -> DataFrame:
    """Return the top k neighbours of each query, scanning at least ``budget`` entries per query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Queries have the same
    schema as the indexed vectors. Invalid queries return no rows, and a query never matches its own id.
    If there are fewer than k other entries, all are returned. Scores are double-precision inner products,
    summed in component order, with ties broken by the smaller id. Each task holds at most roughly
    ``block_entries`` entries and ``block_queries`` queries.
    """
    queries = _dedup_by_id(filter_valid_vectors(queries), index.dimension)
    num_groups = math.ceil(queries.count() / block_queries)
    if not num_groups or not index.sizes.any():
        return _select_top_k(
            create_small_dataframe(queries.sparkSession, [], _CANDIDATES_SCHEMA), k
        ).drop("cell")
    layout = _BlockLayout(index.sizes, block_entries)

    route = partial(
        _route_queries, index.codebooks, layout, index.dimension, max(budget, k + 1)
    )
    routed_schema = queries.selectExpr(
        "*", "bigint(NULL) AS block", "CAST(NULL AS array<int>) AS cells"
    ).schema
    routed = queries.mapInArrow(lambda batches: route(batches), routed_schema)
    routed = routed.withColumn("group", F.pmod(F.hash("vec_id"), F.lit(num_groups)))

    def assign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = layout.of(batch["cell"].to_numpy(), batch["vec_id"].to_numpy())
            yield batch.append_column("block", pa.array(block_ids))

    entries = index.entries.mapInArrow(
        assign_blocks, index.entries.selectExpr("*", "bigint(NULL) AS block").schema
    )
    entries = entries.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )
    rerank = partial(_rerank, index.dimension, k)
    cogrouped = entries.groupBy("block", "group").cogroup(
        routed.groupBy("block", "group")
    )
    return _select_top_k(
        cogrouped.applyInArrow(
            lambda block, query_table: rerank(block, query_table), _CANDIDATES_SCHEMA
        ),
        k,
    ).drop("cell")


class _BlockLayout:
    """Partitions entries, ordered by cell, into blocks. An entry's position within its cell is a hash of its id."""

    def __init__(self, cell_sizes: np.ndarray, block_entries: int) -> None:
        self.sizes = cell_sizes
        self._starts = sizes_to_offsets(cell_sizes)
        self._length = block_entries

    def of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return (
            self._starts[cells]
            + mix64(ids.view(np.uint64)).view(np.int64) % self.sizes[cells]
        ) // self._length

    def holding(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of cell and block ids, pairing each given cell with every block it spans."""
        first_block = self._starts[cells] // self._length
        last_block = (self._starts[cells + 1] - 1) // self._length
        cell_idx, block_offsets = enumerate_lists(last_block - first_block + 1)
        return cells[cell_idx], first_block[cell_idx] + block_offsets


class _CellEntries:
    """Index entries sorted by cell.

    Among identical vectors only the k + 1 smallest ids are kept, since no others can be in any query's top k.
    """

    def __init__(self, rows: pa.Table | pa.RecordBatch, dimension: int, k: int) -> None:
        ids = rows["vec_id"].to_numpy()
        cells = rows["cell"].to_numpy()
        vectors = _to_matrix(rows["embedding"], dimension)
        _, vector_groups = np.unique(
            vectors.view(f"V{vectors.itemsize * dimension}").ravel(),
            return_inverse=True,
        )
        order = np.lexsort([ids, vector_groups, cells])
        _, duplicate_ranks = enumerate_lists(
            np.diff(np.flatnonzero(run_starts(vector_groups[order])), append=len(order))
        )
        keep_idx = order[duplicate_ranks <= k]
        self.ids = ids[keep_idx]
        self.cells = cells[keep_idx]
        self.vectors = vectors[keep_idx]

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        inner_products: np.ndarray,
        k: int,
    ) -> pa.RecordBatch:
        """Return each query's top k entries by exact score.

        ``inner_products`` is used to shortlist candidates and is -inf for entries that were not scanned.
        """
        inner_products[query_ids[:, None] == self.ids] = -np.inf
        kth = max(len(self.ids) - k, 0)
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(self.vectors).max()
        cutoff = np.maximum(
            np.partition(inner_products, kth, axis=1)[:, kth] - tolerance,
            np.finfo(float).min,
        )
        query_idx, entry_idx = np.nonzero(inner_products >= cutoff[:, None])
        scores = np.zeros(len(entry_idx))
        for query_axis, entry_axis in zip(queries.T, self.vectors.T):
            scores += query_axis[query_idx] * entry_axis[entry_idx]
        columns = {
            "query_id": query_ids[query_idx],
            "vec_id": self.ids[entry_idx],
            "score": scores,
            "cell": self.cells[entry_idx],
        }
        _, ranks = enumerate_lists(np.bincount(query_idx))
        return pa.record_batch(columns).take(
            np.lexsort([self.ids[entry_idx], -scores, query_idx])[ranks < k]
        )


def _route_queries(
    codebooks: Codebooks,
    layout: _BlockLayout,
    dimension: int,
    budget: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replicate each query once per block it probes, with the list of cells to scan in that block."""
    cell_sizes = layout.sizes.tolist()
    for input_batch in batches:
        for start in range(0, len(input_batch), _QUERIES_PER_BATCH):
            batch = input_batch.slice(start, _QUERIES_PER_BATCH)
            probe_orders = (
                codebooks.traverse(query, cell_sizes, budget)
                for query in _to_matrix(batch["embedding"], dimension)
            )
            cell_block_pairs = [
                layout.holding(np.sort(probe_order)) for probe_order in probe_orders
            ]
            cells, block_ids = np.concatenate(cell_block_pairs, axis=1)
            query_idx = sizes_to_parent_indices(
                np.array([len(query_cells) for query_cells, _ in cell_block_pairs])
            )
            group_starts = np.flatnonzero(run_starts(query_idx, block_ids))
            routed = batch.take(query_idx[group_starts]).append_column(
                "block", pa.array(block_ids[group_starts])
            )
            yield routed.append_column(
                "cells",
                to_list_array(
                    cells.astype(np.int32), np.diff(group_starts, append=len(cells))
                ),
            )


def _rerank(dimension: int, k: int, block: pa.Table, query_table: pa.Table) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
            "cell": pa.int64(),
        }
    )
    if not len(block) or not len(query_table):
        return schema.empty_table()
    entries = _CellEntries(block, dimension, k)
    results = []
    for batch in query_table.combine_chunks().to_batches(_QUERIES_PER_BATCH):
        queries = _to_matrix(batch["embedding"], dimension)
        probed_cells = batch["cells"].flatten().to_numpy()
        order = np.argsort(probed_cells, kind="stable")
        cells, group_starts = np.unique(probed_cells[order], return_index=True)
        queries_by_cell = np.split(
            sizes_to_parent_indices(batch["cells"].value_lengths().to_numpy())[order],
            group_starts[1:],
        )
        starts, ends = (
            np.searchsorted(entries.cells, cells, side) for side in ("left", "right")
        )
        inner_products = np.full((len(batch), len(entries.ids)), -np.inf)
        for query_idx, start, end in zip(queries_by_cell, starts, ends):
            inner_products[query_idx, start:end] = (
                queries[query_idx] @ entries.vectors[start:end].T
            )
        results.append(
            entries.best(batch["vec_id"].to_numpy(), queries, inner_products, k)
        )
    return pa.Table.from_batches(results, schema)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).filter(F.col("rank") <= k)


def _dedup_by_id(vectors: DataFrame, dimension: int) -> DataFrame:
    return (
        vectors.filter(F.size("embedding") == dimension)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return (
        pc.list_flatten(embeddings).to_numpy().astype(np.float64).reshape(-1, dimension)
    )
