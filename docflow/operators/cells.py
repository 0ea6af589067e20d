"""Inverted file (IVF) index that clusters vectors into cells for approximate nearest-neighbour search.

Cells are built with k-means (Lloyd's algorithm), implemented as nearest-neighbour joins and aggregations. A search
probes only the cells whose centroids are nearest to the query, following Jégou, Douze and Schmid (TPAMI 2011).
"""

from __future__ import annotations

import logging
import math
from functools import reduce
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    desc,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from docflow.functions import vectors
from docflow.operators.joins import adaptive_join
from docflow.operators.neighbours import nearest
from docflow.operators.ordering import number_rows
from docflow.session import materialize, materialize_to_parquet
from docflow.sources.store import Workspace

_log = logging.getLogger(__name__)

MIN_NONEMPTY_CELL_RATIO = 0.8
# A query's probe count grows by this factor until no hit comes from the farthest 1/factor of its probed cells.
PROBE_GROWTH_FACTOR = 3


def cluster_embeddings(
    chunks: DataFrame, width: int, convergence_ratio: float = 0.9
) -> tuple[DataFrame, DataFrame]:
    """Cluster the n valid vectors into about sqrt(n) cells with k-means.

    Returns the members (``chunk_id``, ``embedding``, ``cell``) and the centroids (``cell``, ``embedding``), each the
    mean of its members. Iterates until at least ``convergence_ratio`` of the members are already assigned to their
    nearest centroid. Identical vectors share a cell.

    Each pass compares every vector with the centroids once and materializes the result, since the comparison costs
    far more than writing the vector.
    """
    valid_chunks = chunks.filter(vectors.is_valid_vector(col("embedding"), width))
    points = materialize(
        valid_chunks.select("chunk_id", "embedding", lit(-1).alias("cell"))
    )
    n_points = points.count()
    n_cells = math.isqrt(n_points - 1) + 1 if n_points else 0
    # Hash the vectors into one bucket per cell and take one from each to get distinct initial centroids.
    vector_hash = xxhash64("embedding")
    buckets = points.groupBy(pmod(vector_hash, n_cells).cast("int").alias("cell"))
    members = _assign_to_nearest_centroid(
        points,
        materialize_to_parquet(
            buckets.agg(min_by("embedding", vector_hash).alias("embedding"))
        ),
        width,
    )
    stats = _compute_cell_stats(members)
    while True:
        reassigned = _assign_to_nearest_centroid(members, stats.centres, width)
        new_stats = _compute_cell_stats(reassigned)
        _log.info(
            "%d of %d cells used, %d of %d vectors settled",
            stats.n_used,
            n_cells,
            new_stats.n_stayed,
            n_points,
        )
        outliers = reassigned.filter("distance > 1e-12")
        if stats.n_used < MIN_NONEMPTY_CELL_RATIO * n_cells and not outliers.isEmpty():
            members = _assign_to_nearest_centroid(
                points, _reseed_empty_cells(stats.centres, outliers, n_cells), width
            )
            stats = _compute_cell_stats(members)
        elif new_stats.n_stayed < convergence_ratio * n_points:
            members, stats = reassigned, new_stats
        else:
            return members.select("chunk_id", "embedding", "cell"), stats.centres


def _reseed_empty_cells(
    centroids: DataFrame, outliers: DataFrame, n_cells: int
) -> DataFrame:
    """Add a centroid for each empty cell, using the vectors farthest from their nearest centroid."""
    cells = centroids.sparkSession.range(n_cells).select(
        col("id").cast("int").alias("cell")
    )
    empty_cells = number_rows(
        cells.join(centroids, "cell", "left_anti"), ["cell"], "place"
    )
    candidates = outliers.select("embedding", "distance").distinct()
    farthest = number_rows(candidates, [desc("distance"), "embedding"], "place")
    return materialize_to_parquet(
        centroids.unionByName(
            empty_cells.join(farthest, "place").select("cell", "embedding")
        )
    )


def _assign_to_nearest_centroid(
    members: DataFrame, centroids: DataFrame, width: int
) -> DataFrame:
    """Assign each member to the cell of its nearest centroid, keeping its old cell in ``previous``."""
    points = members.select(
        "chunk_id",
        "embedding",
        col("embedding").alias("point"),
        col("cell").alias("previous"),
    )
    assigned = nearest(
        points, centroids, 1, width=width, query_id="chunk_id", candidate_id="cell"
    )
    return materialize(
        assigned.select(
            "chunk_id", col("point").alias("embedding"), "cell", "previous", "distance"
        )
    )


class _CellStats(NamedTuple):
    centres: DataFrame
    n_used: int
    n_stayed: int


def _compute_cell_stats(members: DataFrame) -> _CellStats:
    """Compute the centroids and count the non-empty cells and the members whose assignment is unchanged."""
    centroid = vector_to_array(Summarizer.mean(array_to_vector("embedding")))
    unchanged_count = count_if(col("cell") == col("previous"))
    cells = materialize_to_parquet(
        members.groupBy("cell").agg(
            centroid.alias("embedding"), unchanged_count.alias("n_stayed")
        )
    )
    n_nonempty, n_unchanged = cells.agg(F.count("*"), F.sum("n_stayed")).first()
    return _CellStats(cells.drop("n_stayed"), n_nonempty, n_unchanged or 0)


class CellIndex:
    """IVF index stored in a workspace's ``centres`` and ``cells`` tables.

    Each cell's rows are co-located, by default in their own partition directory.
    """

    def __init__(
        self, workspace: Workspace, width: int, partition_by_cell: bool = True
    ):
        self.width = width
        self.centres = workspace.table("centres", "cell int, embedding array<double>")
        schema = "chunk_id string, embedding array<float>, distance double, cell int"
        self.members = workspace.table(
            "cells",
            schema,
            key=["cell"],
            partition_by=["cell"] if partition_by_cell else [],
        )

    def is_built_from(self, chunks: DataFrame) -> bool:
        """Return whether the last build completed and used exactly the ids and vectors now in ``chunks``."""
        return self.centres.exists() and self.centres.has(self._build_tag(chunks))

    def build(self, chunks: DataFrame, convergence_ratio: float = 0.9) -> None:
        """Build and overwrite the index. Each member is stored with its squared ``distance`` to its centroid."""
        members, centroids = cluster_embeddings(chunks, self.width, convergence_ratio)
        joined = adaptive_join(
            members,
            centroids.withColumnRenamed("embedding", "centre"),
            ["cell"],
            "chunk_id",
        )
        with_distance = joined.withColumn(
            "distance", vectors.squared_distance(col("embedding"), col("centre"))
        )
        self.members.overwrite(
            with_distance.select(*self.members.schema.names).hint("rebalance", "cell")
        )
        if not self.members.partition_by:
            self.members.rebucket()
        self.centres.overwrite(centroids, self._build_tag(chunks))

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours within its nearest cells, with exact distances.

        Each query probes ``max(n_probes, k)`` cells, so it gets fewer than ``k`` hits only if the index has fewer
        members. While any hit comes from the farthest third of the probed cells, the query is retried with three
        times as many. Its results therefore depend only on the query itself and the index. Each pass reads only the
        buckets of the probed cells.
        """
        centroids = self.centres.read()
        pending = queries.select(
            "query_id", "embedding", col("embedding").alias("point")
        )
        n_cells = centroids.count()
        n_probes, results = max(n_probes, k), []
        while True:
            nearest_cells = nearest(
                pending, centroids, n_probes, width=self.width, candidate_id="cell"
            )
            probes = materialize_to_parquet(
                nearest_cells.selectExpr(
                    "query_id", "cell", "rank as cell_rank", "point as embedding"
                )
            )
            members = self.members.read_for(probes).select(
                "chunk_id", "cell", "embedding"
            )
            hits = materialize_to_parquet(
                nearest(probes, members, k, width=self.width, within="cell")
            )
            retry_ids = hits.filter(
                col("cell_rank") > n_probes - n_probes // PROBE_GROWTH_FACTOR
            ).select("query_id")
            if n_probes >= n_cells or retry_ids.isEmpty():
                return reduce(DataFrame.unionByName, results, hits).drop("cell_rank")
            results.append(hits.join(retry_ids, "query_id", "left_anti"))
            retry_queries = probes.filter("cell_rank = 1").join(
                retry_ids, "query_id", "left_semi"
            )
            pending = retry_queries.selectExpr(
                "query_id", "embedding", "embedding as point"
            )
            n_probes = n_probes * PROBE_GROWTH_FACTOR

    def _build_tag(self, chunks: DataFrame) -> str:
        count, digest = chunks.agg(
            F.count("*"), F.hex(bit_xor(xxhash64("chunk_id", "embedding")))
        ).first()
        return f"cells-{self.members.version()}-{count}-{digest}"
