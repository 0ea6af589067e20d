"""Jobs for the upload catalog and the users table.

Jobs that modify the catalog store it in the ``uploads`` table of their output directory, initialized from the input
snapshot. The input is never modified. Read-only jobs accept such a directory as ``catalog_dir`` and fall back to the
snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from docflow.operators import erasure, lifecycle, uploads, users
from docflow.operators.job_queue import JobTable, build_job_body
from docflow.operators.joins import anti_join, salted_join
from docflow.operators.ordering import number_rows
from docflow.operators.upload_catalog import UploadCatalog, read_catalog
from docflow.schemas import UPLOAD_BUCKET, get_column_names
from docflow.session import materialize
from docflow.sources.database import Database, read_application_tables
from docflow.sources.objects import ObjectStore, open_store
from docflow.sources.store import Workspace
from docflow.sources.tables import read_table


def _read_snapshot_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "upload_events"
    )


def _get_accepted_requests(requests: DataFrame) -> DataFrame:
    return requests.filter("reject_reason is null").select(*get_column_names("uploads"))


def admit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fields, size and type of each upload request independently, adding a ``reject_reason`` column."""
    requests = read_table(spark, data_dir, "upload_events").filter("kind = 'requested'")
    deduplicated = requests.select(
        "event_id", "file_id", *uploads.REQUEST_FIELDS
    ).distinct()
    return deduplicated.withColumn(
        "reject_reason", uploads.reject_reason(struct(*uploads.REQUEST_FIELDS))
    )


def register_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each file's first request and register accepted uploads as pending with a date-based object key.

    Writes ``uploads`` and ``rejected_requests``.
    """
    workspace = Workspace(spark, out_dir)
    snapshot, events = _read_snapshot_and_events(spark, data_dir)
    requests = materialize(uploads.register(events, snapshot))
    UploadCatalog(workspace, snapshot).register(_get_accepted_requests(requests))
    workspace.report("rejected_requests", uploads.get_rejected_requests(requests))
    return requests.select(
        "file_id",
        *uploads.REQUEST_FIELDS,
        "reject_reason",
        "status",
        "upload_time",
        "s3_key",
    )


def enqueue_finished_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bucket: str = UPLOAD_BUCKET,
) -> DataFrame:
    """Enqueue a job message for each completed transfer and mark its file as processing.

    Writes ``jobs``, ``uploads`` and ``unknown_transfers``.
    """
    workspace = Workspace(spark, out_dir)
    snapshot, events = _read_snapshot_and_events(spark, data_dir)
    catalog = UploadCatalog(workspace, snapshot)
    catalog.register(_get_accepted_requests(uploads.register(events, snapshot)))

    queued_events = (
        events.filter("kind = 'queued'")
        .select("event_id", "event_time", "file_id")
        .distinct()
    )
    files = catalog.read().select(
        "file_id", lit("processing").alias("status"), "user_id", "file_type", "s3_key"
    )
    is_registered = col("status").isNotNull()
    joined = salted_join(queued_events, files, ["file_id"], "event_id")
    transfers = materialize(
        joined.withColumn("body", when(is_registered, build_job_body(bucket)))
    )
    job_id = concat_ws("-", lit("transfer"), "event_id")
    JobTable(workspace).send(
        transfers.filter(is_registered).withColumn("job_id", job_id)
    )
    catalog.mark_queued(transfers.filter(is_registered))
    workspace.report(
        "unknown_transfers",
        transfers.filter(~is_registered).select("event_id", "file_id"),
    )
    return transfers.select(
        "event_id",
        "file_id",
        is_registered.alias("known"),
        "status",
        "user_id",
        "file_type",
        "s3_key",
        "body",
    )


def maintain_upload_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the API and worker event log into the catalog and return each file's current state.

    Worker or retry updates that are newer than the log are preserved. Writes ``uploads`` and ``deleted_uploads``.
    """
    catalog = UploadCatalog(Workspace(spark, out_dir))
    catalog.apply_log(*_read_snapshot_and_events(spark, data_dir))
    return catalog.read()


def requeue_failed_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    statuses: Sequence[str] = ("failed",),
    bucket: str = UPLOAD_BUCKET,
) -> DataFrame:
    """Requeue failed uploads and reset their status to pending. Writes ``jobs`` and ``uploads``."""
    workspace = Workspace(spark, out_dir)
    catalog = UploadCatalog(workspace, read_table(spark, data_dir, "uploads"))
    should_retry = col("status").isin(*statuses)
    body = build_job_body(bucket).alias("body")
    retries = (
        catalog.read()
        .filter(should_retry)
        .select("file_id", col("error").alias("previous_error"), body)
    )
    # If a run fails between the two writes, the rerun sees the same catalog version and generates the same job IDs.
    jobs = JobTable(workspace)
    job_id_prefix = f"retry-{catalog.table.version()}-"
    jobs.send(retries.withColumn("job_id", concat(lit(job_id_prefix), "file_id")))
    catalog.reset(jobs.table.read().filter(col("job_id").startswith(job_id_prefix)))
    return (
        catalog.read()
        .join(retries, "file_id")
        .select(
            "file_id",
            "status",
            "error",
            "previous_error",
            "completed_time",
            "extracted_metadata",
            "body",
        )
    )


def delete_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bucket: str = UPLOAD_BUCKET,
) -> DataFrame:
    """Apply delete requests to the catalog and list the corresponding objects for purging.

    Writes ``uploads``, ``deleted_uploads``, ``objects_to_purge`` and ``unknown_deletions``. Files deleted by an earlier
    run still count as found, so their objects stay on the purge list. The objects themselves are not deleted.
    """
    workspace = Workspace(spark, out_dir)
    snapshot, events = _read_snapshot_and_events(spark, data_dir)
    catalog = UploadCatalog(workspace, snapshot)
    deletions = _delete_files(
        uploads.lookup_event_files(events, "deleted", catalog.ever_held()),
        workspace,
        data_dir,
        bucket,
    )
    return deletions.select("file_id", "found", "s3_key", "freed_bytes")


def delete_from_live_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bucket: str = UPLOAD_BUCKET,
) -> DataFrame:
    """Resolve each delete request against the catalog as of that event and permanently remove the matched files.

    Includes files uploaded after the snapshot. Records of other files are unchanged. Writes ``uploads``,
    ``deleted_uploads``, ``objects_to_purge`` and ``unknown_deletions``.
    """
    workspace = Workspace(spark, out_dir)
    snapshot, events = _read_snapshot_and_events(spark, data_dir)
    if not (catalog := UploadCatalog(workspace)).table.exists():
        catalog.apply_log(snapshot, events)
    return _delete_files(
        materialize(lifecycle.resolve_deletions(snapshot, events)),
        workspace,
        data_dir,
        bucket,
    )


def _delete_files(
    requests: DataFrame, workspace: Workspace, data_dir: str, bucket: str
) -> DataFrame:
    """Remove ``found`` files from the catalog, report matched and unmatched requests, and add ``freed_bytes``."""
    with_sizes = uploads.with_stored_size(
        requests, read_table(workspace.spark, data_dir, "stored_objects"), bucket
    )
    deletions = materialize(
        with_sizes.select(*requests.columns, col("stored_size").alias("freed_bytes"))
    )
    objects_to_purge = deletions.filter("s3_key is not null").select(
        lit(bucket).alias("bucket"), "s3_key", "file_id"
    )
    workspace.report("objects_to_purge", objects_to_purge)
    id_columns = [name for name in ("event_id", "file_id") if name in requests.columns]
    workspace.report(
        "unknown_deletions", deletions.filter("not found").select(*id_columns)
    )
    UploadCatalog(workspace).remove(deletions.filter("found"))
    return deletions


def upload_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the catalog's audit trail: each file's status periods, with start time, end time and closing event.

    Includes deleted files. For files in the snapshot, the first period has no start time. Writes ``status_history``.
    """
    periods = lifecycle.build_status_history(
        *_read_snapshot_and_events(spark, data_dir)
    )
    return Workspace(spark, out_dir).save("status_history", periods)


def upload_status(
    spark: SparkSession, data_dir: str, *, catalog_dir: str | None = None
) -> DataFrame:
    """Return the message, last update, error, metadata and download location for each status request."""
    events = read_table(spark, data_dir, "upload_events")
    files = read_catalog(spark, data_dir, catalog_dir)
    return uploads.build_status_report(
        uploads.lookup_event_files(events, "polled", files)
    )


def list_user_uploads(
    spark: SparkSession, data_dir: str, *, catalog_dir: str | None = None
) -> DataFrame:
    """List all uploads for each known user, newest first."""
    listing = uploads.list_by_user(
        read_catalog(spark, data_dir, catalog_dir),
        read_table(spark, data_dir, "app_users"),
    )
    return listing.select("file_id", "user_id", "position", *uploads.LISTED_FIELDS)


def recent_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 50,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Return the most recent uploads, up to ``limit`` per user."""
    listing = uploads.get_recent_uploads(
        read_catalog(spark, data_dir, catalog_dir), limit
    )
    return listing.select("user_id", "position", "file_id", *uploads.LISTED_FIELDS)


def reconcile_uploads_with_store(
    spark: SparkSession, data_dir: str, *, bucket: str = UPLOAD_BUCKET
) -> DataFrame:
    """Reconcile the current catalog with the object store to find missing objects, size mismatches and orphans."""
    current_catalog = lifecycle.build_current_catalog(
        *_read_snapshot_and_events(spark, data_dir)
    )
    files = materialize(
        current_catalog.select("file_id", "status", "file_size", "s3_key")
    )
    return uploads.reconcile_uploads(
        files, read_table(spark, data_dir, "stored_objects"), bucket
    )


def approximate_processing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail upload-to-completion latency and the distinct user count for each file type."""
    return uploads.processing_times(
        lifecycle.build_current_catalog(*_read_snapshot_and_events(spark, data_dir))
    )


def import_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    database: Database | None = None,
    file_id: str | None = None,
    user_id: str | None = None,
    username: str | None = None,
) -> DataFrame:
    """Snapshot the application's uploads joined with their owners, excluding credentials.

    Reads from ``database`` if provided, otherwise from the input tables. Filters on file ID, user ID and username are
    pushed down to the source. Writes ``catalog_snapshot``.
    """
    files, owners = read_application_tables(spark, data_dir, database)
    for column_name, filter_value in (("file_id", file_id), ("user_id", user_id)):
        if filter_value is not None:
            files = files.filter(col(column_name) == filter_value)
    if username is not None:
        owners = owners.filter(col("username") == username)
    joined = salted_join(
        materialize(files) if database else files,
        owners.select("user_id", "username", "role"),
        ["user_id"],
        "file_id",
        "left" if username is None else "inner",
    )
    return Workspace(spark, out_dir).save(
        "catalog_snapshot", joined.select(*files.columns, "username", "role")
    )


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all users, newest first, without credentials."""
    newest_first = [desc_nulls_last("created_at"), "user_id"]
    listing = number_rows(
        read_table(spark, data_dir, "app_users"), newest_first, "position"
    )
    return listing.select(
        "user_id", "position", "username", "role", "created_at", "updated_at"
    )


def apply_user_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply inserts, partial updates and deletes to the users table, enforcing valid roles and unique usernames.

    Writes ``users`` and ``rejected_user_changes``.
    """
    workspace = Workspace(spark, out_dir)
    updated, rejected = users.apply_changes(
        read_table(spark, data_dir, "app_users"),
        read_table(spark, data_dir, "user_changes"),
    )
    workspace.report("rejected_user_changes", rejected)
    return workspace.save("users", updated)


def erase_deleted_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bucket: str = UPLOAD_BUCKET,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Erase the files, objects, prompts, tickets and model replies of deleted users, and return the erased IDs.

    Writes ``erasure_record``, ``erased_objects_to_purge`` and ``deleted_uploads``, then ``uploads``, ``prompts``,
    ``support_tickets`` and ``model_replies`` without the erased rows. Rows to erase are derived from the unmodified
    inputs, so rerunning completes an interrupted run. Objects are only listed for purging, not deleted.
    """
    workspace = Workspace(spark, out_dir)
    read_input = partial(read_table, spark, data_dir)
    snapshot, events = _read_snapshot_and_events(spark, data_dir)
    accounts, prompts, tickets, replies = map(
        read_input, ("app_users", "prompts", "support_tickets", "model_replies")
    )
    current_users, _ = users.apply_changes(accounts, read_input("user_changes"))
    deleted_users = materialize(
        erasure.find_deleted_users(
            current_users, [accounts, snapshot, events, prompts, tickets]
        )
    )

    current_catalog = lifecycle.build_current_catalog(snapshot, events)
    erased_files = materialize(
        erasure.filter_by_owner(
            current_catalog, deleted_users, "user_id", "file_id", "s3_key"
        )
    )
    erased_prompts = materialize(
        erasure.filter_by_owner(prompts, deleted_users, "user_id", "prompt_id")
    )
    file_replies = erasure.filter_by_owner(
        replies, erased_files.drop("s3_key"), "file_id", "reply_id"
    )
    erased_replies = materialize(
        file_replies.union(
            erasure.filter_by_owner(replies, erased_prompts, "prompt_id", "reply_id")
        )
    )
    erasure_record = erasure.record(
        file=(erased_files, "file_id"),
        object=(
            erasure.list_user_objects(
                open_store(spark, data_dir, store), bucket, deleted_users
            ),
            "s3_key",
        ),
        prompt=(erased_prompts, "prompt_id"),
        ticket=(
            erasure.filter_by_owner(tickets, deleted_users, "user_id", "ticket_id"),
            "ticket_id",
        ),
        reply=(erased_replies, "reply_id"),
    )
    erasure_record = workspace.save("erasure_record", erasure_record)
    object_keys = erasure_record.filter("kind = 'object'").select(
        lit(bucket).alias("bucket"), col("id").alias("s3_key")
    )
    workspace.report("erased_objects_to_purge", object_keys.distinct())

    # Record the deletions before applying the log so that a new catalog never contains the erased files.
    catalog = UploadCatalog(workspace)
    catalog.remove(erased_files)
    catalog.apply_log(snapshot, events)
    workspace.save("prompts", anti_join(prompts, deleted_users, ["user_id"]))
    workspace.save("support_tickets", anti_join(tickets, deleted_users, ["user_id"]))
    workspace.save("model_replies", anti_join(replies, erased_replies, ["reply_id"]))
    return erasure_record
