"""Compute SHA-256 digests of texts that are split across any number of rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from docflow.session import limit_arrow_batch_size

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def with_running_sha256(
    df: DataFrame,
    key_col: str,
    order_col: str,
    chunk: Column,
    separator: str,
    *extra_cols: str,
) -> DataFrame:
    """Return ``key_col``, ``order_col``, ``extra_cols`` and ``sha256``, the running digest of each key's chunks.

    Chunks up to and including the current row are joined with ``separator``, skipping nulls. SHA-256 is sequential, so
    all rows for a key go through one task, but as a sorted stream that spills to disk and is never held in memory.
    """
    limit_arrow_batch_size()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        hasher = hashlib.sha256()
        prefix = b""
        for batch in batches:
            digests = []
            for row_key, content in zip(
                batch[key_col].to_pylist(), batch["_piece"].to_pylist()
            ):
                if row_key != current_key:
                    current_key = row_key
                    hasher = hashlib.sha256()
                    prefix = b""
                if content is not None:
                    hasher.update(prefix + content)
                    prefix = separator.encode()
                digests.append(hasher.hexdigest())
            yield batch.drop_columns("_piece").append_column(
                "sha256", pa.array(digests, pa.string())
            )

    chunks = df.select(
        key_col, order_col, *extra_cols, chunk.cast("binary").alias("_piece")
    )
    schema = chunks.drop("_piece").withColumn("sha256", lit(None).cast("string")).schema
    return (
        chunks.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInArrow(hash_partition, schema)
    )
