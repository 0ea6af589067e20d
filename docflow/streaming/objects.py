"""Streaming jobs that keep the object catalog up to date and record ingestion metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from docflow.operators import event_counts, notifications
from docflow.operators.object_catalog import ObjectCatalog
from docflow.session import materialize_with_counts, spread
from docflow.sources.objects import ObjectStore, open_store
from docflow.sources.store import Workspace
from docflow.sources.tables import stream_table
from docflow.streaming.runner import (
    FILES_PER_BATCH,
    BatchCallback,
    merge_partial_aggregates,
    parse_batch_id,
    run_stream,
)

_log = logging.getLogger(__name__)

WATCHED_PREFIX = "uploads/"
_CATALOG = "object_catalog"


class _LoadResult(NamedTuple):
    unwrapped: DataFrame
    objects: DataFrame
    counts: dict[str, int]


def _load(
    workspace: Workspace,
    store: ObjectStore,
    record_filter: Column,
    batch_df: DataFrame,
    tag: str,
) -> _LoadResult:
    """Load the records matching ``record_filter`` into the catalog. Counts are observed without an extra scan."""
    parsed_df, input_counts = materialize_with_counts(
        notifications.parse_notifications(spread(batch_df)),
        **event_counts.build_notification_aggregates(record_filter),
    )
    created_df = notifications.get_valid_records(parsed_df).filter(record_filter)
    malformed_df = notifications.get_malformed_records(parsed_df)
    catalog = ObjectCatalog(workspace, _CATALOG)
    return _LoadResult(
        parsed_df,
        *catalog.load(
            created_df,
            malformed_df,
            store,
            tag,
            batch_id=parse_batch_id(tag),
            **input_counts,
        ),
    )


def stream_object_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefix: str = WATCHED_PREFIX,
    suffix: str = "",
    store: ObjectStore | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Update the object catalog for multiple buckets from queue and topic object-created notifications.

    Writes ``object_catalog``, ``object_catalog_quarantine``, and each batch's counts to ``object_catalog_loads``.
    """
    workspace = Workspace(spark, out_dir)
    record_filter = notifications.is_creation(prefix, suffix)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Reopen the object table for every batch, so that it includes the objects the notifications refer to.
        _load(
            workspace, open_store(spark, data_dir, store), record_filter, batch_df, tag
        )

    run_stream(
        stream_table(spark, data_dir, "notifications", files_per_batch),
        process_batch,
        workspace,
        _CATALOG,
        follow,
    )
    return ObjectCatalog(workspace, _CATALOG).read()


def log_batch(figures: dict) -> None:
    """Log a batch's metrics."""
    _log.info("Object events: %s", figures)


def count_object_stream(
    stream_df: DataFrame,
    store_factory: Callable[[], ObjectStore],
    workspace: Workspace,
    prefix: str = WATCHED_PREFIX,
    suffix: str = "",
    on_batch: BatchCallback = log_batch,
    follow: bool = False,
) -> DataFrame:
    """Update the workspace's object catalog from a notification stream, and return hourly event counts.

    Each batch's counts are written once, and the totals are updated from those stored counts. This keeps the two
    consistent even if the batch is replayed after a restart and the object store has since changed.
    """
    batch_table = workspace.table("object_stream_batches")
    hourly_table = workspace.table(
        "hourly_object_events", event_counts.HOURLY_SCHEMA, key=event_counts.HOURLY_KEYS
    )
    record_filter = notifications.is_creation(prefix, suffix)

    def process_batch(batch_df: DataFrame, tag: str) -> dict[str, int]:
        load_result = _load(workspace, store_factory(), record_filter, batch_df, tag)
        counts_df = event_counts.aggregate_hourly_counts(
            load_result.unwrapped, record_filter, load_result.objects
        )
        stored_df = batch_table.append(
            counts_df.withColumn("batch_id", lit(parse_batch_id(tag))), tag
        ).read_tagged(tag)
        merge_partial_aggregates(
            hourly_table,
            stored_df.drop("batch_id"),
            tag,
            **dict.fromkeys(event_counts.COUNT_COLUMNS, F.sum),
        )
        return load_result.counts

    run_stream(
        stream_df, process_batch, workspace, "object_monitor", follow, on_batch=on_batch
    )
    return hourly_table.read()


def monitor_object_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefix: str = WATCHED_PREFIX,
    suffix: str = "",
    store: ObjectStore | None = None,
    on_batch: BatchCallback = log_batch,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Run the object catalog stream, and count received, filtered, missing and written records per channel and hour.

    Writes ``object_catalog``, ``object_catalog_loads``, ``object_catalog_quarantine``, ``object_stream_batches`` and
    their totals in ``hourly_object_events``. Calls ``on_batch`` with the counts and duration of each completed batch.
    """
    stream_df = stream_table(spark, data_dir, "notifications", files_per_batch)
    workspace = Workspace(spark, out_dir)
    store_factory = partial(open_store, spark, data_dir, store)
    return count_object_stream(
        stream_df, store_factory, workspace, prefix, suffix, on_batch, follow
    )
