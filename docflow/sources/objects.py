"""Read the content and metadata of uploaded objects, either from a table or directly from the object store.

In both cases content is processed in the task that reads it. Only a table of a few megabytes is repartitioned first.
"""

from __future__ import annotations

import errno
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Protocol, TypeVar

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit

from docflow.models.loading import format_error
from docflow.operators.joins import salted_join, prefilter_for_join, apply_bloom_filter
from docflow.session import get_io_parallelism, fits_single_task, materialize, spread
from docflow.sources.journal import Journal
from docflow.sources.listing import (
    INVENTORY_SCHEMA,
    BucketConnections,
    to_inventory_batch,
    list_objects,
)
from docflow.sources.tables import read_table

OBJECT = ["bucket", "s3_key"]
_FETCH_KEYS = [*OBJECT, "format"]
_BYTES_PER_BATCH = 16 * 1024 * 1024

Result = TypeVar("Result")


class ObjectStore(Protocol):
    """Interface for fetching, looking up and listing objects in bulk."""

    def fetch(
        self, requests_df: DataFrame, result: Column, formats: Sequence[str]
    ) -> DataFrame:
        """Add ``archived``, ``fetch_error`` and ``result`` to each request, dropping requests for missing objects.

        A request has ``file_id``, ``bucket``, ``s3_key`` and a ``format`` from the short list ``formats``.
        ``result`` is computed from the request and ``content``, which is null for archived objects and failed fetches.
        """

    def visit(
        self, wanted: DataFrame, result: Column, formats: Sequence[str]
    ) -> DataFrame:
        """``fetch`` once per object and format, with no shuffle afterwards. May return a few unrequested rows."""

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Return the ``INVENTORY_SCHEMA`` rows needed to join with a materialized ``batch_df`` on bucket and key."""

    def inventory(
        self, spark: SparkSession, buckets: Sequence[str] = (), prefix: str = ""
    ) -> DataFrame:
        """Return ``INVENTORY_SCHEMA`` rows for a key prefix in ``buckets`` (default: all), without reading content."""


def open_store(
    spark: SparkSession, data_dir: str, store: ObjectStore | None
) -> ObjectStore:
    """Return ``store`` if provided, otherwise the object table in ``data_dir``."""
    return store or ObjectTable.read(spark, data_dir)


def fetch_resumably(
    store: ObjectStore,
    requests_df: DataFrame,
    result: Column,
    formats: Sequence[str],
    journal: Journal,
) -> DataFrame:
    """Like ``ObjectStore.fetch``, but journal each task's results immediately and skip those already journaled."""
    fetched_df = journal.once(
        requests_df.select(*_FETCH_KEYS),
        lambda wanted: store.visit(wanted, result, formats),
    )
    return salted_join(requests_df, fetched_df, _FETCH_KEYS, "file_id", "inner")


def _matches_bucket_and_prefix(buckets: Sequence[str], prefix: str) -> Column:
    in_bucket = col("bucket").isin(*buckets) if buckets else lit(True)
    return in_bucket & col("s3_key").startswith(prefix) if prefix else in_bucket


@dataclass(frozen=True)
class ObjectTable:
    """Object store backed by the ``stored_objects`` table, where archived objects have null content.

    A Bloom filter built from the requests prunes objects at scan time. Only their results are joined to the requests.
    """

    objects: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ObjectTable:
        """Read the ``stored_objects`` table from ``data_dir``."""
        return cls(read_table(spark, data_dir, "stored_objects"))

    def fetch(
        self, requests_df: DataFrame, result: Column, formats: Sequence[str]
    ) -> DataFrame:
        if fits_single_task(self.objects):
            return requests_df.join(spread(self.objects), OBJECT).select(
                *requests_df.columns, *self._added(result)
            )
        return salted_join(
            requests_df,
            self.visit(requests_df, result, formats),
            _FETCH_KEYS,
            "file_id",
            "inner",
        )

    def visit(
        self, wanted: DataFrame, result: Column, formats: Sequence[str]
    ) -> DataFrame:
        objects_df = (
            spread(self.objects) if fits_single_task(self.objects) else self.objects
        )
        filtered_df = apply_bloom_filter(
            objects_df.withColumn("format", explode(lit(list(formats)))),
            wanted,
            _FETCH_KEYS,
        )
        return filtered_df.select(*_FETCH_KEYS, *self._added(result))

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        return prefilter_for_join(
            self.inventory(batch_df.sparkSession), batch_df, OBJECT
        )

    def inventory(
        self, spark: SparkSession, buckets: Sequence[str] = (), prefix: str = ""
    ) -> DataFrame:
        return self.objects.filter(_matches_bucket_and_prefix(buckets, prefix)).select(
            *OBJECT, "size_bytes", "last_modified"
        )

    @staticmethod
    def _added(result: Column) -> list[Column]:
        null_error = lit(None).cast("string").alias("fetch_error")
        return [isnull("content").alias("archived"), null_error, result.alias("result")]


@dataclass(frozen=True)
class ObjectFolder:
    """Object store at ``<root><bucket>/<key>``, with a ``root`` such as ``s3://`` or ``file:///mnt/store/``.

    Each task fetches only the requested objects, ``concurrency`` at a time; only ``inventory`` lists the store.
    Failed requests are retried after each backoff delay in ``waits`` (seconds).
    """

    root: str
    concurrency: int = 8
    waits: Sequence[float] = (0.2, 1.0)

    def fetch(
        self, requests_df: DataFrame, result: Column, formats: Sequence[str]
    ) -> DataFrame:
        fetch_columns = {
            "content": lit(None).cast("binary"),
            "fetch_error": lit(None).cast("string"),
        }
        repartitioned_df = requests_df.repartition(
            get_io_parallelism(requests_df.sparkSession), *requests_df.columns
        )
        fetched_df = repartitioned_df.mapInArrow(
            lambda batches: self._download(batches),
            requests_df.withColumns(fetch_columns).schema,
        )
        found_df = fetched_df.filter("content is not null or fetch_error is not null")
        return found_df.select(
            *requests_df.columns,
            lit(False).alias("archived"),
            "fetch_error",
            result.alias("result"),
        )

    def visit(
        self, wanted: DataFrame, result: Column, formats: Sequence[str]
    ) -> DataFrame:
        return self.fetch(wanted.select(*_FETCH_KEYS).distinct(), result, formats)

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Look up object metadata. Persistent errors fail the job, so objects are not misreported as missing."""
        keys_df = (
            batch_df.select(*OBJECT)
            .distinct()
            .repartition(get_io_parallelism(batch_df.sparkSession), *OBJECT)
        )
        return materialize(
            keys_df.mapInArrow(
                lambda batches: self._describe(batches), INVENTORY_SCHEMA
            )
        )

    def inventory(
        self, spark: SparkSession, buckets: Sequence[str] = (), prefix: str = ""
    ) -> DataFrame:
        return list_objects(
            spark, self.root, _matches_bucket_and_prefix(buckets, prefix)
        )

    def _describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_info = partial(
            self._patiently, _get_file_info, BucketConnections(self.root)
        )
        with ThreadPoolExecutor(self.concurrency) as pool:
            for buckets, keys in (batch.to_pydict().values() for batch in batches):
                results = zip(buckets, keys, pool.map(get_info, buckets, keys))
                yield to_inventory_batch(
                    [
                        (bucket, key, entry.size, entry.mtime)
                        for bucket, key, entry in results
                        if entry
                    ]
                )

    def _download(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_object = partial(self._read, BucketConnections(self.root))
        with ThreadPoolExecutor(self.concurrency) as pool:
            for batch in batches:
                while batch.num_rows:
                    results, total_bytes = [], 0
                    while (
                        len(results) < batch.num_rows and total_bytes < _BYTES_PER_BATCH
                    ):
                        chunk = batch.slice(len(results), self.concurrency)
                        results += pool.map(
                            read_object,
                            chunk["bucket"].to_pylist(),
                            chunk["s3_key"].to_pylist(),
                        )
                        total_bytes += sum(
                            len(content or b"")
                            for content, _ in results[-chunk.num_rows :]
                        )
                    contents, errors = zip(*results)
                    output_batch = batch.slice(0, len(results)).append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    yield output_batch.append_column(
                        "fetch_error", pa.array(errors, pa.string())
                    )
                    batch = batch.slice(len(results))

    def _read(
        self, buckets: BucketConnections, bucket: str | None, key: str | None
    ) -> tuple[bytes | None, str | None]:
        """Return ``(content, None)`` on success, ``(None, error)`` on failure, or ``(None, None)`` if not found."""
        try:
            return self._patiently(_content, buckets, bucket, key), None
        except OSError as error:
            return None, format_error(error)

    def _patiently(self, request: Callable[..., Result], *args) -> Result:
        for delay in self.waits:
            try:
                return request(*args)
            except OSError:
                time.sleep(delay)
        return request(*args)


def _get_file_info(
    buckets: BucketConnections, bucket: str | None, key: str | None
) -> pyarrow.fs.FileInfo | None:
    if not key or not (location := buckets.locate(bucket, key)):
        return None
    file_system, path = location
    try:
        entry = file_system.get_file_info(path)
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return None
        raise
    return entry if entry.is_file else None


def _content(
    buckets: BucketConnections, bucket: str | None, key: str | None
) -> bytes | None:
    if not _get_file_info(buckets, bucket, key):
        return None
    file_system, path = buckets.locate(bucket, key)
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()
