"""Exact nearest-neighbour joins.

Vector pairs are never materialized as rows. The work is partitioned into tiles of bounded size. A task scores a tile
with one matrix multiplication and emits only each query's top ``k``, and a final top-k merges the results. A skewed
collection, such as one holding a third of the index, is simply split into more tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from docflow.functions import vectors
from docflow.operators.joins import fits_broadcast, salted_join
from docflow.operators.ordering import top_per_group
from docflow.session import (
    BROADCAST_BYTES,
    TILE_ROWS,
    estimated_bytes,
    fits_single_task,
    materialize,
)

METRICS = ("l2", "cosine")

# Cosine similarities are rounded to this many decimals for ranking, so rescaling a vector cannot reorder hits.
_COSINE_DECIMALS = 9
# Maximum elements in a task's intermediate matrix.
_BLOCK_CELLS = 1 << 20
# Maximum elements per side in one batch of pairs being scored.
_MEASURED_CELLS = 1 << 16
# Maximum elements per side of a tile.
_TILE_CELLS = 1 << 23
_AMPLE_SPLITS = 64


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    width: int,
    query_id: str = "query_id",
    candidate_id: str = "chunk_id",
    within: str | None = None,
    metric: str = "l2",
) -> DataFrame:
    """Return each query's ``k`` nearest candidates, optionally restricted to those with the same ``within`` value.

    Both inputs need an ``embedding`` column; rows without ``width`` finite values in it are skipped. All other
    columns are passed through, so keep the inputs narrow and fetch text afterwards. The result adds ``rank``
    (1-based, ties broken by candidate id), plus ``distance`` and ``similarity``, which sum to 1. The ``l2`` metric
    uses squared Euclidean distance and ``cosine`` uses cosine similarity.
    """
    if metric not in METRICS:
        raise ValueError(f"The metric is one of {METRICS}, not {metric!r}.")
    if k < 1:
        raise ValueError("k must be at least 1.")
    search = _KnnSearch(
        k,
        width,
        metric,
        query_id,
        candidate_id,
        _passthrough_fields(queries, within),
        _passthrough_fields(candidates, within),
    )
    hits = (
        _search_groups(search, queries, candidates, within)
        if within
        else _search_all(search, queries, candidates)
    )
    score = col("_value")
    complement = 1 - col("_value")
    distance, similarity = (
        (complement, score) if metric == "cosine" else (score, complement)
    )
    return hits.withColumns({"distance": distance, "similarity": similarity}).drop(
        "_value", "_order"
    )


def _passthrough_fields(df: DataFrame, within: str | None) -> list[StructField]:
    return [
        StructField(f.name, f.dataType)
        for f in df.schema
        if f.name not in ("embedding", within)
    ]


@dataclass(frozen=True)
class _KnnSearch:
    k: int
    width: int
    metric: str
    query_id: str
    candidate_id: str
    query_fields: list[StructField]
    candidate_fields: list[StructField]

    @property
    def schema(self) -> StructType:
        passthrough = StructType([*self.query_fields, *self.candidate_fields])
        return (
            passthrough.add("rank", IntegerType())
            .add("_value", DoubleType())
            .add("_order", DoubleType())
        )

    def usable(self, df: DataFrame) -> DataFrame:
        embedding = col("embedding")
        valid_rows = df.filter(vectors.is_valid_vector(embedding, self.width))
        return (
            valid_rows.filter(~vectors.is_zero(embedding))
            if self.metric == "cosine"
            else valid_rows
        )

    def splits(self, n_rows: Column, tile_rows: int) -> Column:
        """Compute the number of splits for one side of a group.

        The other side is replicated once per split. Once there is enough parallelism for any cluster, splits grow
        in size rather than in number, up to the task memory limit.
        """
        max_tile_rows = max(tile_rows, _TILE_CELLS // self.width)
        return greatest(
            least(ceil(n_rows / tile_rows), lit(_AMPLE_SPLITS)),
            ceil(n_rows / max_tile_rows),
        )

    def merge(self, partial_hits: DataFrame) -> DataFrame:
        return top_per_group(
            partial_hits, [self.query_id], ["_order", self.candidate_id], self.k
        )

    def compare(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's top ``k`` hits within one tile. Runs on an executor."""
        candidates = candidates.sort_by(self.candidate_id)
        query_idx, candidate_idx, ranks, scores, sort_keys = _find_top_k_pairs(
            _to_embedding_matrix(queries, self.width),
            _to_embedding_matrix(candidates, self.width),
            self.k,
            self.metric == "cosine",
        )
        return pa.table(
            {
                **{f.name: queries[f.name].take(query_idx) for f in self.query_fields},
                **{
                    f.name: candidates[f.name].take(candidate_idx)
                    for f in self.candidate_fields
                },
                "rank": ranks.astype(np.int32),
                "_value": scores,
                "_order": sort_keys,
            }
        )


def _search_groups(
    search: _KnnSearch, queries: DataFrame, candidates: DataFrame, within: str
) -> DataFrame:
    """Search each group present in both inputs, using a tile grid sized for that group."""
    if fits_single_task(queries) and fits_single_task(candidates):
        return _search_tiles(search, queries, candidates, [within], lit(1), lit(1))
    tile_rows = TILE_ROWS.value(queries.sparkSession)
    group_keys = queries.select(within, lit(True).alias("asks")).union(
        candidates.select(within, lit(False))
    )
    grids = materialize(
        group_keys.groupBy(within)
        .agg(
            search.splits(count_if("asks"), tile_rows).alias("_rows"),
            search.splits(count_if(~col("asks")), tile_rows).alias("_columns"),
        )
        .filter("_rows > 0 and _columns > 0")
    )
    if fits_broadcast(grids):
        queries, candidates = (
            df.join(broadcast(grids), within) for df in (queries, candidates)
        )
    else:
        queries = salted_join(queries, grids, [within], search.query_id, "inner")
        candidates = salted_join(
            candidates, grids, [within], search.candidate_id, "inner"
        )
    return _search_tiles(
        search, queries, candidates, [within], col("_rows"), col("_columns")
    )


def _search_all(
    search: _KnnSearch, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Broadcast one side if it is small enough and scan the other without shuffling it; otherwise use tiles."""
    spark = queries.sparkSession
    sides = {"queries": queries, "candidates": candidates}
    counts = {}
    for side in sorted(sides, key=lambda name: estimated_bytes(sides[name])):
        counts[side] = sides[side].count()
        if counts[side] * search.width * 8 <= BROADCAST_BYTES.value(spark):
            return _search_broadcast(
                search, queries, candidates, few_queries=side == "queries"
            )
    grid = [
        search.splits(lit(counts[side]), TILE_ROWS.value(spark))
        for side in ("queries", "candidates")
    ]
    return _search_tiles(search, queries, candidates, [], *grid)


def _search_broadcast(
    search: _KnnSearch, queries: DataFrame, candidates: DataFrame, few_queries: bool
) -> DataFrame:
    small, large = (queries, candidates) if few_queries else (candidates, queries)
    broadcast_table = queries.sparkSession.sparkContext.broadcast(
        search.usable(small).toArrow()
    )
    tile_rows = TILE_ROWS.value(queries.sparkSession)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, tile_rows):
            sides = (
                (broadcast_table.value, table)
                if few_queries
                else (table, broadcast_table.value)
            )
            yield from search.compare(*sides).to_batches()

    hits = search.usable(large).mapInArrow(search_partition, search.schema)
    return search.merge(hits) if few_queries else hits


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine small batches into tables of about ``n_rows`` to amortize preprocessing the other side per comparison."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _search_tiles(
    search: _KnnSearch,
    queries: DataFrame,
    candidates: DataFrame,
    group_cols: list[str],
    grid_rows: Column,
    grid_cols: Column,
) -> DataFrame:
    """Hash each query to a grid row and each candidate to a grid column, so every pair is compared exactly once."""

    def group_by_tile(
        df: DataFrame, row: Column, column: Column, fields: list[StructField]
    ):
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        projection = [
            col(name).alias(name)
            for name in (*group_cols, *[field.name for field in fields], "embedding")
        ]
        tiled = search.usable(df).select(
            *projection, row.alias("_row"), column.alias("_column")
        )
        return tiled.groupBy(*group_cols, "_row", "_column")

    def hash_to_split(n_splits: Column, id_col: str) -> Column:
        return pmod(xxhash64(id_col), n_splits)

    def explode_splits(n_splits: Column) -> Column:
        return explode(sequence(lit(0).cast("long"), n_splits - 1))

    query_tiles = group_by_tile(
        queries,
        hash_to_split(grid_rows, search.query_id),
        explode_splits(grid_cols),
        search.query_fields,
    )
    candidate_tiles = group_by_tile(
        candidates,
        explode_splits(grid_rows),
        hash_to_split(grid_cols, search.candidate_id),
        search.candidate_fields,
    )
    tiles = query_tiles.cogroup(candidate_tiles)
    return search.merge(
        tiles.applyInArrow(
            lambda left, right: search.compare(left, right), search.schema
        )
    )


def _to_embedding_matrix(table: pa.Table, width: int) -> np.ndarray:
    values = pc.list_flatten(table["embedding"]).to_numpy()
    # Keep float32 input as is; it is upcast later, in small batches, during scoring.
    return (
        values if values.dtype == np.float32 else values.astype(np.float64)
    ).reshape(-1, width)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix, axis=1)


def _index_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group of equal keys. The input must be sorted."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _first_k_duplicate_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each distinct row's first ``k`` occurrences. Duplicates tie, so later ones cannot be hits."""
    row_bytes = matrix.view(f"V{matrix.itemsize * matrix.shape[1]}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    is_new_group = np.zeros(len(matrix), bool)
    batch_size = max(1, _MEASURED_CELLS // matrix.shape[1])
    for start in range(1, len(order), batch_size):
        rows = row_bytes[order[start - 1 : start + batch_size]]
        is_new_group[start : start + batch_size] = rows[1:] != rows[:-1]
    return np.sort(order[_index_within_group(np.cumsum(is_new_group)) < k])


def _find_top_k_pairs(
    queries: np.ndarray, candidates: np.ndarray, k: int, use_cosine: bool
) -> list[np.ndarray]:
    """Return the query index, candidate index, rank, score and sort key of each query's top ``k`` candidates.

    Shortlisted pairs are rescored directly in double precision, so a score never depends on the other vectors in
    the tile.
    """
    results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),) * 2]
    if len(queries) and len(candidates):
        eligible_idx = _first_k_duplicate_indices(candidates, k)
        # For unit vectors, the smallest Euclidean distance corresponds to the highest cosine similarity.
        points = [
            m / np.sqrt(_squared_norms(m))[:, None] if use_cosine else m
            for m in (queries, candidates[eligible_idx])
        ]
        for query_idx, candidate_idx in _iter_candidate_pairs(
            *points, min(k, len(eligible_idx))
        ):
            candidate_idx = eligible_idx[candidate_idx]
            scores = _score_pairs(
                queries, candidates, query_idx, candidate_idx, use_cosine
            )
            sort_keys = -np.round(scores, _COSINE_DECIMALS) if use_cosine else scores
            order = np.lexsort((candidate_idx, sort_keys, query_idx))
            ranks = _index_within_group(query_idx[order]) + 1
            top_k = order[ranks <= k]
            results.append(
                (
                    query_idx[top_k],
                    candidate_idx[top_k],
                    ranks[ranks <= k],
                    scores[top_k],
                    sort_keys[top_k],
                )
            )
    return [np.concatenate(parts) for parts in zip(*results)]


def _iter_candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each block of queries, the indices of all pairs that could be in a query's top ``k``.

    Distances are estimated by matrix multiplication, with a tolerance for rounding error. Tries float32 first and
    falls back to float64 if the values are too large, or too close together to prune effectively.
    """
    query_sq_norms = _squared_norms(queries)
    candidate_sq_norms = _squared_norms(candidates)
    dtypes = (
        [np.float32, np.float64]
        if max(query_sq_norms.max(), candidate_sq_norms.max()) < 1e30
        else [np.float64]
    )
    start = 0
    block_size = max(1, _BLOCK_CELLS // len(candidates))
    for dtype in dtypes:
        if start >= len(queries):
            return
        candidate_matrix = candidates.astype(dtype, copy=False)
        offsets = candidate_sq_norms.astype(dtype)
        float_info = np.finfo(dtype)
        while start < len(queries):
            block = slice(start, start + block_size)
            approx_scores = (-2 * queries[block].astype(dtype)) @ candidate_matrix.T
            approx_scores += offsets
            bound = _kth_smallest_upper_bound(approx_scores, k)
            error = (
                float_info.eps * (query_sq_norms[block] + np.abs(bound))
                + float_info.tiny
            )
            shortlist = np.flatnonzero(
                approx_scores
                <= (bound + 8 * (queries.shape[1] + 4) * error).astype(dtype)[:, None]
            )
            if dtype is np.float32 and len(shortlist) > len(approx_scores) * (
                4 * k + len(candidates) // 64
            ):
                break
            query_idx, candidate_idx = np.divmod(shortlist, len(candidates))
            yield query_idx + start, candidate_idx
            start += block_size


def _kth_smallest_upper_bound(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's k-th smallest value: the k-th smallest of its column-group minima."""
    if k == 1:
        return matrix.min(axis=1)
    n_groups = 16 * k
    if (group_size := matrix.shape[1] // n_groups) > 1:
        matrix = (
            matrix[:, : group_size * n_groups]
            .reshape(len(matrix), group_size, n_groups)
            .min(axis=1)
        )
    return np.partition(matrix, k - 1, axis=1)[:, k - 1]


def _score_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    use_cosine: bool,
) -> np.ndarray:
    scores = np.empty(len(query_idx))
    batch_size = max(1, _MEASURED_CELLS // queries.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        left = queries[query_idx[batch]].astype(np.float64)
        right = candidates[candidate_idx[batch]].astype(np.float64)
        if use_cosine:
            scores[batch] = (left * right).sum(axis=1) / (
                _l2_norms(left) * _l2_norms(right)
            )
        else:
            scores[batch] = np.square(left - right).sum(axis=1)
    return scores
