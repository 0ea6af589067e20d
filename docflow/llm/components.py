"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from docflow.operators.joins import salted_join
from docflow.session import estimated_bytes, materialize_to_parquet

_BYTES_PER_TASK = 4 * 1024 * 1024


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``links`` has the columns ``a`` and ``b``; duplicate edges, self-loops and null endpoints are ignored. The
    large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star, which takes a
    logarithmic number of iterations even for a chain. Minima are partially aggregated before each shuffle, and the
    edges of high-degree nodes are salted.
    """
    edges = links.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize_to_parquet(edges.distinct())
    while not _has_converged(edges):
        # Neither step adds edges, so the current size determines the task and file count for the next iteration.
        n_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            estimated_bytes(edges) // _BYTES_PER_TASK,
        )
        for step in (_small_star, _large_star):
            edges = materialize_to_parquet(step(edges).coalesce(n_partitions))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbours(edges), ["node"], "root", "inner")
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, if that is smaller than the node itself."""
    joined = salted_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "node",
    )
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 and degree > 1").count() == 0
