"""Spark data source that lists an object store. It reads no content and only visits directories matching its filters.

Each task lists a bounded number of entries and returns its unvisited directories, which are repartitioned for the next
pass. This spreads a skewed bucket or user directory across many tasks.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
)

from docflow.session import (
    ROWS_PER_TASK,
    get_io_parallelism,
    materialize,
    register_source,
)

INVENTORY_SCHEMA = (
    "bucket string, s3_key string, size_bytes bigint, last_modified timestamp"
)
_ENTRY_TYPE = pa.struct(
    {
        "bucket": pa.string(),
        "s3_key": pa.string(),
        "size_bytes": pa.int64(),
        "last_modified": pa.timestamp("us", "UTC"),
    }
)
_BUCKET_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class BucketConnections:
    """Per-task cache of connections to the buckets at ``<root><bucket>``."""

    def __init__(self, root: str):
        self.root, self._opened = root, {}

    def names(self) -> list[str]:
        """Return the names of all buckets in the store."""
        file_system, root_path = pyarrow.fs.FileSystem.from_uri(self.root)
        entries = file_system.get_file_info(pyarrow.fs.FileSelector(root_path))
        return [
            entry.base_name
            for entry in entries
            if entry.type == pyarrow.fs.FileType.Directory
        ]

    def locate(
        self, bucket: str | None, key: str
    ) -> tuple[pyarrow.fs.FileSystem, str] | None:
        """Return the file system and path of a key (of the bucket if the key is empty), or None if either is invalid."""
        # The bucket and key come from messages, so validate them to prevent path traversal.
        if (
            not _BUCKET_NAME.fullmatch(bucket or "")
            or "\0" in key
            or key
            and {"", ".", ".."} & set(key.split("/"))
        ):
            return None
        if bucket not in self._opened:
            self._opened[bucket] = pyarrow.fs.FileSystem.from_uri(self.root + bucket)
        file_system, bucket_path = self._opened[bucket]
        return file_system, f"{bucket_path}/{key}"

    def entries(self, bucket: str, directory: str) -> list[pyarrow.fs.FileInfo]:
        """List the direct children of ``directory``, which must be an empty string or end in a slash."""
        if not (location := self.locate(bucket, directory[:-1])) or directory == "/":
            return []
        file_system, path = location
        if file_system.get_file_info(path).type != pyarrow.fs.FileType.Directory:
            return []
        return file_system.get_file_info(
            pyarrow.fs.FileSelector(path, allow_not_found=True)
        )


class ObjectListing(DataSource):
    """List the store at option ``root`` as ``INVENTORY_SCHEMA`` rows, pushing down bucket and key prefix filters.

    If ``entries_per_task`` is set, directories that a task has not visited are returned as rows with a null size.
    """

    @classmethod
    def name(cls) -> str:
        return "object_listing"

    def schema(self) -> str:
        return INVENTORY_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ListingReader(
            self.options["root"], float(self.options.get("entries_per_task", math.inf))
        )


class _ListingReader(DataSourceReader):
    def __init__(self, root: str, entries_per_task: float):
        self.root = root
        self.entries_per_task = entries_per_task
        self.buckets: set[str] | None = None
        self.prefix = ""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute == (
                "bucket",
            ):
                bucket_names = (
                    set(condition.value)
                    if isinstance(condition, In)
                    else {condition.value}
                )
                self.buckets = (
                    bucket_names
                    if self.buckets is None
                    else self.buckets & bucket_names
                )
            elif (
                isinstance(condition, StringStartsWith)
                and condition.attribute == ("s3_key",)
                and not self.prefix
            ):
                self.prefix = condition.value
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        bucket_names = (
            BucketConnections(self.root).names()
            if self.buckets is None
            else self.buckets
        )
        return [InputPartition(name) for name in bucket_names] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        start_dir = self.prefix[: self.prefix.rfind("/") + 1]
        return _walk(
            self.root,
            [(partition.value, start_dir)],
            self.prefix,
            self.entries_per_task,
        )


def list_objects(spark: SparkSession, root: str, condition: Column) -> DataFrame:
    """Return ``INVENTORY_SCHEMA`` rows for the objects that match a ``condition`` on bucket and key prefix."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    limit = ROWS_PER_TASK.value(spark)

    def list_pending_dirs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _walk(root, zip(*batch.to_pydict().values()), "", limit)

    source_df = (
        spark.read.format(register_source(spark, ObjectListing))
        .options(root=root, entries_per_task=limit)
        .load()
    )
    listing_df = last_pass_df = materialize(source_df.filter(condition))
    while n_dirs := (
        pending_df := last_pass_df.filter("size_bytes is null").select(
            "bucket", "s3_key"
        )
    ).count():
        # Double the per-task limit on each pass to keep the number of passes small for any store.
        limit *= 2
        repartitioned_df = pending_df.repartition(
            min(n_dirs, get_io_parallelism(spark))
        )
        last_pass_df = materialize(
            repartitioned_df.mapInArrow(list_pending_dirs, INVENTORY_SCHEMA)
        )
        listing_df = listing_df.union(last_pass_df)
    return listing_df.filter("size_bytes is not null")


def to_inventory_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Convert ``INVENTORY_SCHEMA`` tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, _ENTRY_TYPE))


def _walk(
    root: str, directories: Iterable[tuple[str, str]], prefix: str, limit: float
) -> Iterator[pa.RecordBatch]:
    """List directories breadth-first until ``limit`` entries have been seen, then yield the unvisited directories."""
    connections, pending = BucketConnections(root), deque(directories)
    while pending and limit > 0:
        bucket, directory = pending.popleft()
        entries = {
            directory + entry.base_name: entry
            for entry in connections.entries(bucket, directory)
        }
        matches = [
            (key, entry) for key, entry in entries.items() if key.startswith(prefix)
        ]
        pending += [
            (bucket, f"{key}/")
            for key, entry in matches
            if entry.type == pyarrow.fs.FileType.Directory
        ]
        limit -= len(entries)
        if objects := [
            (bucket, key, entry.size, entry.mtime)
            for key, entry in matches
            if entry.is_file
        ]:
            yield to_inventory_batch(objects)
    if pending:
        yield to_inventory_batch([(*directory, None, None) for directory in pending])
