"""Aggregate object storage usage by folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_count,
    sequence,
    substring_index,
    transform,
    when,
)


def usage_by_folder(inventory: DataFrame) -> DataFrame:
    """Recursively roll up ``n_objects``, ``total_bytes`` and the latest ``last_modified`` per bucket and ``folder``.

    A folder is the empty string or a key prefix ending in a slash; keys are not normalized. Objects are pre-aggregated
    by parent folder, so only one row per folder is exploded to its ancestors.
    """
    key = col("s3_key")
    folder = col("folder")
    slash = lit("/")
    parent_folder = left(key, length(key) - length(substring_index(key, "/", -1)))

    def get_folder_at_depth(depth: Column) -> Column:
        path = call_function("substring_index", folder, slash, depth)
        return when(depth == 0, "").otherwise(concat(path, slash))

    def aggregate_usage(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n_objects", "total_bytes")]
        return df.groupBy("bucket", "folder").agg(
            *sums, F.max("last_modified").alias("last_modified")
        )

    size = col("size_bytes").cast("decimal(38,0)")
    direct_usage = aggregate_usage(
        inventory.withColumns(
            {"folder": parent_folder, "n_objects": lit(1), "total_bytes": size}
        )
    )
    folder_prefixes = transform(
        sequence(lit(0), regexp_count(folder, slash)), get_folder_at_depth
    )
    return aggregate_usage(direct_usage.withColumn("folder", explode(folder_prefixes)))
