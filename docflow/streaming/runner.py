"""Shared streaming utilities: exactly-once micro-batch processing and incremental aggregation."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from docflow.functions.json import allow_duplicate_keys
from docflow.session import materialize, ensure_checkpoint_dir
from docflow.sources.store import Table, Workspace

FILES_PER_BATCH = 1000
# Called with each micro-batch's metrics after the batch is committed.
BatchCallback = Callable[[dict], None]

_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_LAST_EVENT_TIMEOUT_SECONDS = 30
_query_start_lock = threading.Lock()


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], Mapping[str, int] | None],
    workspace: Workspace,
    name: str,
    follow: bool = False,
    output_mode: str = "append",
    feed: Callable[[], None] = lambda: None,
    feed_seconds: float = 60,
    on_batch: BatchCallback | None = None,
) -> None:
    """Call ``batch_handler(batch_df, tag)`` per micro-batch until the input is exhausted, or forever with ``follow``.

    Progress is checkpointed under ``checkpoints/<name>`` only after the handler returns, so no batch is lost. A batch
    replayed after a restart has the same tag, so tagged writes are idempotent. With ``follow``, ``feed`` is called
    every ``feed_seconds`` for sources that need polling. ``on_batch`` receives the counts returned by the handler,
    plus ``batch_id``, ``seconds`` and ``state_rows`` from Spark's progress event.
    """
    spark = stream_df.sparkSession
    monitor = _ProgressMonitor(f"{name}-{uuid.uuid4().hex}", on_batch)
    # Configure the session first: micro-batches run in a clone created when the query starts.
    allow_duplicate_keys(spark)
    ensure_checkpoint_dir(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        counts = batch_handler(batch_df, f"{name}-{query_id}-{batch_id}")
        if on_batch:
            monitor.unreported[batch_id] = counts or {}

    writer = (
        stream_df.writeStream.queryName(monitor.name)
        .foreachBatch(process_batch)
        .outputMode(output_mode)
    )
    writer = writer.option("checkpointLocation", workspace.path(f"checkpoints/{name}"))
    with ExitStack() as cleanup:
        if on_batch:
            spark.streams.addListener(monitor)
            cleanup.callback(spark.streams.removeListener, monitor)
            cleanup.callback(monitor.wait_for_last_event)
        query = _start_query(
            spark, writer if follow else writer.trigger(availableNow=True)
        )
        cleanup.callback(query.stop)
        while not query.awaitTermination(feed_seconds):
            if follow:
                feed()


def parse_batch_id(tag: str) -> int:
    """Extract the zero-based micro-batch ID from a batch tag."""
    return int(tag.rpartition("-")[2])


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with no-data batches disabled, as processing-time state timeouts would trigger them forever."""
    with _query_start_lock:
        previous_value = spark.conf.get(_NO_DATA_BATCHES_CONF)
        spark.conf.set(_NO_DATA_BATCHES_CONF, "false")
        try:
            return writer.start()
        finally:
            spark.conf.set(_NO_DATA_BATCHES_CONF, previous_value)


class _ProgressMonitor(StreamingQueryListener):
    """Combines a query's progress events with its handler's counts. Events arrive asynchronously after each batch."""

    def __init__(self, name: str, on_batch: BatchCallback | None):
        self.name = name
        self.report = on_batch
        self.run = None
        self.unreported: dict[int, Mapping[str, int]] = {}
        self._ended = threading.Event()

    def wait_for_last_event(self) -> None:
        if self.run:
            self._ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if (
            progress.runId == self.run
            and (counts := self.unreported.pop(progress.batchId, None)) is not None
        ):
            state_rows = sum(
                operator.numRowsTotal for operator in progress.stateOperators
            )
            metrics = {
                "batch_id": progress.batchId,
                "seconds": progress.batchDuration / 1000,
                "state_rows": state_rows,
            }
            self.report(metrics | dict(counts))

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self._ended.set()


def merge_partial_aggregates(
    table: Table, partials_df: DataFrame, tag: str, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Merge a batch's partial aggregates into the running totals, reading and writing only the affected buckets.

    Each keyword maps a column to the aggregate function that merges its values, such as ``F.sum``. Returns the updated
    rows for the batch's keys so callers need not re-read the table. As with a key lookup, null keys are excluded.
    """
    existing_df = table.read_for(partials_df).join(partials_df, table.key, "left_semi")
    if table.has(tag):
        return existing_df
    grouped = partials_df.unionByName(existing_df).groupBy(*table.key)
    agg_exprs = [
        agg_func(name).cast(table.schema[name].dataType).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    totals_df = materialize(grouped.agg(*agg_exprs))
    table.upsert(totals_df, tag, materialized=True)
    return totals_df.dropna(subset=table.key)
