"""Streaming jobs that update the upload catalog and detect stalled uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docflow.functions import json
from docflow.models.language import LanguageModel
from docflow.operators import job_queue, lifecycle
from docflow.operators.extraction import Decoders
from docflow.operators.stalls import STALL_TIMEOUT_SECONDS, StallMonitor
from docflow.operators.upload_catalog import UploadCatalog
from docflow.operators.worker import outcomes_table
from docflow.plans.processing import FILES_PER_COMMIT, create_worker
from docflow.session import materialize, spread
from docflow.sources.journal import Journal
from docflow.sources.objects import ObjectStore
from docflow.sources.store import Workspace
from docflow.sources.tables import read_table, stream_table
from docflow.streaming.active_files import (
    IDLE_TIMEOUT_SECONDS,
    filter_state_changing_events,
)
from docflow.streaming.runner import (
    FILES_PER_BATCH,
    BatchCallback,
    merge_partial_aggregates,
    run_stream,
)

_EVENT_LOG_TABLE = "upload_events"


def apply_event_stream(
    snapshot_df: DataFrame,
    events_df: DataFrame,
    workspace: Workspace,
    idle_seconds: float = IDLE_TIMEOUT_SECONDS,
    on_batch: BatchCallback | None = None,
    follow: bool = False,
) -> DataFrame:
    """Apply a stream of post-snapshot events to the workspace's catalog and return the updated catalog.

    Streaming state is held only for active files. Every file's event summary is persisted in ``upload_summaries``, so
    events apply in event-time order regardless of arrival order, and late events are never dropped. The snapshot is
    read once, and each batch reads and writes only the buckets containing its files.
    """
    catalog = UploadCatalog(workspace, snapshot_df)
    state_changes_df = filter_state_changing_events(events_df, idle_seconds)
    summaries = workspace.table(
        "upload_summaries",
        lifecycle.summarize_events(state_changes_df).schema.toNullable(),
        key=["file_id"],
    )
    agg_funcs = {
        field: lifecycle.get_summary_aggregator(field)
        for field in lifecycle.EVENT_KINDS_BY_SUMMARY_FIELD
    }

    def merge_batch(batch_df: DataFrame, tag: str) -> None:
        # Streaming state is saved as a side effect of evaluating the batch, so evaluate it even if already written.
        partials_df = materialize(lifecycle.summarize_events(batch_df))
        merged_df = merge_partial_aggregates(summaries, partials_df, tag, **agg_funcs)
        current_df = catalog.current_rows(partials_df)
        catalog.merge(
            lifecycle.compute_changes(catalog.snapshot_files(current_df), merged_df),
            tag,
            current_df,
        )

    run_stream(
        state_changes_df,
        merge_batch,
        workspace,
        "upload_catalog",
        follow,
        output_mode="update",
        on_batch=on_batch,
    )
    return catalog.read()


def stream_upload_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    idle_seconds: float = IDLE_TIMEOUT_SECONDS,
    on_batch: BatchCallback | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Update each upload's state from a stream that may contain late, duplicate and out-of-order events.

    Writes ``uploads``, ``deleted_uploads`` and ``upload_summaries``. A file is evicted from streaming state after
    ``idle_seconds`` without an event. Eviction does not affect the results.
    """
    snapshot_df = read_table(spark, data_dir, "uploads")
    events_df = stream_table(spark, data_dir, _EVENT_LOG_TABLE, files_per_batch)
    return apply_event_stream(
        snapshot_df,
        events_df,
        Workspace(spark, out_dir),
        idle_seconds,
        on_batch,
        follow,
    )


def detect_stalled_uploads(
    events_df: DataFrame,
    workspace: Workspace,
    limit_seconds: float = STALL_TIMEOUT_SECONDS,
    on_batch: BatchCallback | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update the workspace's stalled uploads table from a stream of upload events and return its rows."""
    monitor = StallMonitor(workspace, limit_seconds)
    run_stream(
        events_df,
        monitor.advance,
        workspace,
        "stalled_uploads",
        follow,
        on_batch=on_batch,
    )
    return monitor.stalls.read()


def stream_stalled_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limit_seconds: float = STALL_TIMEOUT_SECONDS,
    on_batch: BatchCallback | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Emit an alert for every file that stays queued or in processing for longer than ``limit_seconds``.

    A late event may add, update or retract an alert. Writes ``stalled_uploads``, ``open_waits``, ``upload_steps`` and
    ``log_clock``. Use a new output directory when changing ``limit_seconds``.
    """
    events_df = stream_table(spark, data_dir, _EVENT_LOG_TABLE, files_per_batch)
    return detect_stalled_uploads(
        events_df, Workspace(spark, out_dir), limit_seconds, on_batch, follow
    )


def stream_document_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    decoders: Decoders = Decoders(),
    model: LanguageModel | None = None,
    store: ObjectStore | None = None,
    classifier_dir: str | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Process the job queue as a stream and keep the catalog up to date across restarts.

    Writes ``job_outcomes``, ``skipped_jobs`` and ``uploads``. A batch replayed after a restart reuses the extracted
    text and model responses already saved under ``progress``.
    """
    workspace = Workspace(spark, out_dir)
    catalog = UploadCatalog(workspace, read_table(spark, data_dir, "uploads"))
    outcomes = outcomes_table(workspace)

    def process_deliveries(deliveries_df: DataFrame, tag: str) -> None:
        if not outcomes.has(tag):
            jobs_df = materialize(
                job_queue.resolve_deliveries(spread(deliveries_df), catalog.table)
            )
            workspace.report(
                "skipped_jobs", job_queue.get_skipped_deliveries(jobs_df), tag
            )
            journal = Journal(
                spark, workspace.path(f"progress/job_outcomes/{tag}"), files_per_commit
            )
            # Reopen the object store for each batch so that the objects the batch references are visible.
            worker = create_worker(
                spark, data_dir, decoders, model, store, classifier_dir, journal
            )
            outcomes.append(worker.run(jobs_df.filter("outcome = 'ready'")), tag)
        catalog.record_outcomes(outcomes.read_tagged(tag), tag)

    queue_df = stream_table(spark, data_dir, "job_deliveries", files_per_batch)
    run_stream(queue_df, process_deliveries, workspace, "document_jobs", follow)
    return catalog.table.read().select(
        "file_id",
        "status",
        col("error").isNotNull().alias("has_error"),
        "completed_time",
        json.parse_as(col("extracted_metadata"), "documentType string")[
            "documentType"
        ].alias("document_type"),
        col("last_job.id").alias("last_delivery_id"),
    )
