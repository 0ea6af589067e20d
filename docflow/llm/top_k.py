"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are cogrouped into bounded tiles, and the score matrix is never stored. Each pass scores every
tile and aggregates a per-query histogram over the range known to contain the k-th best score. The bin with that score
becomes the next range. At bin width 1 the k-th score is exact, and a final pass emits only scores at or above it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    raise_error,
    sequence,
    shiftleft,
    size,
    transform,
    when,
    xxhash64,
)

from docflow.operators.ordering import top_per_group
from docflow.session import TILE_ROWS, materialize

# Each pass narrows a query's score range by a factor of 2**BITS_PER_PASS.
BITS_PER_PASS = 10
# Block size is capped at roughly ``TILE_ROWS`` vectors of this dimension. Each row is replicated once per block on the
# other side, so lower-dimensional vectors use more rows per block.
_FULL_WIDTH = 512
_SCORES_PER_BATCH = 1 << 21
_LONG = np.iinfo(np.int64)
_OVERFLOW_MESSAGE = (
    "A component or a score does not fit 64 bits. Quantise with a smaller scale."
)


class _Scores(NamedTuple):
    """Scores sorted by query, then by candidate id. ``query`` indexes into the arrays in ``ranges``."""

    ranges: dict[str, np.ndarray]
    query: np.ndarray
    ids: np.ndarray
    value: np.ndarray


def quantise(vector: Column, scale: float) -> Column:
    """Quantise components as ``floor(scale * x)``. Return null if any is null or non-finite; raise on long overflow."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            raise_error(_OVERFLOW_MESSAGE)
        )

    return when(
        forall(vector, lambda x: F.abs(x) < math.inf),
        transform(vector, quantise_component),
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool = False
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs have an integer ``id`` and an integer ``vector``, so scores are exact and identical across passes. Ties
    go to the smaller id. Rows with a null id, vector or component are dropped, and rows are deduplicated by id, keeping
    the greatest vector. Shorter vectors are zero-padded. A score that overflows 64 bits raises an error. The result is
    empty if either input is empty, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, query_blocks, query_norm = _assign_blocks(queries)
    candidates, candidate_blocks, candidate_norm = _assign_blocks(candidates)
    tiled_candidates = candidates.select(
        _explode_block_ids(query_blocks).alias("row"),
        col("block").alias("column"),
        "id",
        "vector",
    )

    def map_tiles(ranges: DataFrame, func: Callable, schema: str) -> DataFrame:
        def process_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            batches = map(
                func, _score_candidates(query_table, candidate_table, k, skip_own_id)
            )
            names = [field.split()[0] for field in schema.split(", ")]
            return pa.table(
                list(np.hstack([np.empty((len(names), 0), np.int64), *batches])), names
            )

        tiled_queries = ranges.select(
            "*",
            col("block").alias("row"),
            _explode_block_ids(candidate_blocks).alias("column"),
        )
        return (
            tiled_queries.groupBy("row", "column")
            .cogroup(tiled_candidates.groupBy("row", "column"))
            .applyInArrow(process_tile, schema)
        )

    # Scores are bounded by the product of the maximum norms (Cauchy-Schwarz), so the initial range covers them all.
    bits = min(64, int(query_norm * candidate_norm * 1.000001 + 1).bit_length() + 1)
    initial_range = {
        "low": -(2 ** (bits - 1)),
        "high": 2 ** (bits - 1) - 1,
        "wanted": k,
    }
    ranges = queries.withColumns(
        {name: lit(value).cast("long") for name, value in initial_range.items()}
    )
    while bits:
        bits = max(0, bits - BITS_PER_PASS)
        counts = map_tiles(
            ranges, _build_histogram_counter(bits), "id long, bin long, count long"
        )
        ranges = materialize(_narrow_ranges(ranges, counts, bits))

    hits = map_tiles(ranges, _select_top_scores, "query_id long, id long, score long")
    return top_per_group(hits, ["query_id"], [desc("score"), "id"], k).select(
        "query_id", "rank", "id", "score"
    )


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _assign_blocks(df: DataFrame) -> tuple[DataFrame, int, float]:
    """Return valid, deduplicated rows with a ``block`` hashed from the id, the block count and the maximum norm."""
    valid_df = df.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    vector = F.max(col("vector").cast("array<long>"))
    deduplicated = materialize(
        valid_df.groupBy(col("id").cast("long").alias("id")).agg(vector.alias("vector"))
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_rows, n_values, max_squared_norm = deduplicated.agg(
        count("*"), F.sum(size("vector") + 1), F.max(squared_norm)
    ).first()
    tile_rows = TILE_ROWS.value(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        (n_values or 0) // (tile_rows * _FULL_WIDTH) + 1,
        min(n_rows // tile_rows + 1, cores),
    )
    block = pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    return (
        deduplicated.withColumn("block", block),
        n_blocks,
        math.sqrt(max_squared_norm or 0),
    )


def _narrow_ranges(ranges: DataFrame, counts: DataFrame, bits: int) -> DataFrame:
    """Narrow each range to the bin with its ``wanted``-th best score, or to its lowest bin if it has fewer scores."""
    descending_window = Window.partitionBy("id").orderBy(desc("bin"))
    histograms = counts.groupBy("id", "bin").agg(F.sum("count").alias("count"))
    selected_bins = (
        histograms.withColumn(
            "above", F.sum("count").over(descending_window) - col("count")
        )
        .join(ranges.select("id", "wanted"), "id")
        .filter("above < wanted")
        .groupBy("id")
        .agg(
            shiftleft(F.min("bin"), bits).alias("low"),
            F.min(col("wanted") - col("above")).alias("wanted"),
        )
    )
    return ranges.select("id", "vector", "block").join(
        selected_bins.withColumn("high", col("low") + (2**bits - 1)), "id"
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector)."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    width = lengths.max() if width is None else width
    matrix = np.zeros((len(lists), width), np.int64)
    column_idx = np.arange(lengths.sum()) - (lengths.cumsum() - lengths).repeat(lengths)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()[
        column_idx < width
    ]
    return matrix


def _build_scorer(
    queries: np.ndarray, candidates: np.ndarray
) -> Callable[[slice], np.ndarray]:
    """Return a function that scores a slice of queries against all candidates, using the cheapest exact dtype."""
    score_bound = (
        np.abs(queries, dtype=float).max(initial=0)
        * np.abs(candidates, dtype=float).sum(axis=1).max()
    )
    exact_dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )
    left = queries.astype(exact_dtype)
    right = candidates.astype(exact_dtype).T

    def score_with_overflow_check(query_slice: slice) -> np.ndarray:
        scores = left[query_slice] @ right
        if scores.min() < _LONG.min or scores.max() > _LONG.max:
            raise OverflowError(_OVERFLOW_MESSAGE)
        return scores.astype(np.int64)

    return (
        score_with_overflow_check
        if exact_dtype is object
        else lambda query_slice: left[query_slice] @ right
    )


def _score_candidates(
    query_table: pa.Table, candidate_table: pa.Table, k: int, skip_own_id: bool
) -> Iterator[_Scores]:
    """Yield a tile's scores in batches of queries, pruning scores known to be below the k-th best."""
    if not query_table.num_rows or not candidate_table.num_rows:
        return
    candidate_table = candidate_table.sort_by("id")
    ids = candidate_table["id"].to_numpy()
    candidates = _to_matrix(candidate_table["vector"])
    score_batch = _build_scorer(
        _to_matrix(query_table["vector"], candidates.shape[1]), candidates
    )
    batch_size = max(1, _SCORES_PER_BATCH // len(ids))
    for start in range(0, query_table.num_rows, batch_size):
        ranges = {
            name: query_table[name].slice(start, batch_size).to_numpy()
            for name in ("id", "low", "high", "wanted")
        }
        scores = score_batch(slice(start, start + batch_size))
        lower_bound = ranges["low"].astype(scores.dtype)
        if len(ids) > k:
            # The smallest of k + 1 segment maxima is a lower bound on the k-th score, as at most one is a self-match.
            maxima = np.maximum.reduceat(
                scores, np.arange(k + 1) * len(ids) // (k + 1), axis=1
            )
            lower_bound = np.maximum(lower_bound, maxima.min(axis=1))
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(scores >= lower_bound[:, None]), len(ids)
        )
        if skip_own_id:
            not_self = ranges["id"][query_idx] != ids[candidate_idx]
            query_idx = query_idx[not_self]
            candidate_idx = candidate_idx[not_self]
        yield _Scores(
            ranges,
            query_idx,
            ids[candidate_idx],
            scores[query_idx, candidate_idx].astype(np.int64),
        )


def _build_histogram_counter(bits: int) -> Callable[[_Scores], np.ndarray]:
    def compute_histogram(scores: _Scores) -> np.ndarray:
        """Return query ids, bins and counts. Omit bins below the tile's top ``wanted`` scores, which cannot qualify."""
        ranges, query_idx, _, values = scores
        first_bin = ranges["low"] >> bits
        n_bins = 2**BITS_PER_PASS
        cells = ((values >> bits) - first_bin[query_idx] + query_idx * n_bins)[
            values <= ranges["high"][query_idx]
        ]
        cells, counts = np.unique(cells, return_counts=True)
        query_idx, bin_offset = np.divmod(cells, n_bins)
        cumulative_counts = counts.cumsum()
        n_above = (
            cumulative_counts[np.searchsorted(query_idx, query_idx, "right") - 1]
            - cumulative_counts
        )
        return np.stack(
            [ranges["id"][query_idx], first_bin[query_idx] + bin_offset, counts]
        )[:, n_above < ranges["wanted"][query_idx]]

    return compute_histogram


def _select_top_scores(scores: _Scores) -> np.ndarray:
    """Return query ids, candidate ids and scores above the k-th score, plus up to ``wanted`` ties per query."""
    ranges, query_idx, ids, values = scores
    selected = values > ranges["low"][query_idx]
    tied = query_idx[~selected]
    selected[~selected] = (
        np.arange(len(tied)) - np.searchsorted(tied, tied) < ranges["wanted"][tied]
    )
    return np.stack(
        [ranges["id"][query_idx[selected]], ids[selected], values[selected]]
    )
