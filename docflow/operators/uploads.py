"""Validate upload requests, and build listings and reports from the upload catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc_nulls_last,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from docflow.functions.keys import build_upload_key
from docflow.operators.joins import salted_join
from docflow.operators.ordering import number_rows, top_per_group
from docflow.schemas import UPLOAD_BUCKET, UPLOAD_TYPES

REQUEST_FIELDS = ("user_id", "file_name", "file_size", "file_type")
# User-facing message for each file status.
STATUS_MESSAGES = {
    "pending": "File uploaded. Awaiting processing.",
    "processing": "File is being processed.",
    "completed": "Processing completed.",
    "failed": "Processing failed.",
}
UNKNOWN_STATUS = "Unknown status"
# Columns included in file listings.
LISTED_FIELDS = ("file_name", "status", "upload_time", "completed_time", "error")


def reject_reason(request: Column) -> Column:
    """Return the rejection reason for a request (a struct of ``REQUEST_FIELDS``), or null if it is valid."""
    is_incomplete = greatest(*[request[name].isNull() for name in REQUEST_FIELDS])
    return (
        when(is_incomplete, "Invalid request")
        .when(request["file_size"] <= 0, "Invalid file size")
        .when(~request["file_type"].isin(*UPLOAD_TYPES), "Unsupported file type")
    )


def register(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate each file's earliest request, returning the catalog columns plus ``event_id`` and ``reject_reason``.

    A valid request becomes a ``pending`` row with a dated object key. A ``file_id`` already in the catalog is rejected.
    """
    requests = events.filter("kind = 'requested'").select(
        "file_id", "event_time", "event_id", *REQUEST_FIELDS
    )
    earliest = top_per_group(requests, ["file_id"], ["event_time", "event_id"], 1)
    existing_ids = catalog.select("file_id", lit("Invalid request").alias("_taken"))
    is_valid = col("reject_reason").isNull()
    key = build_upload_key(
        col("user_id"), col("file_id"), col("file_name"), col("event_time")
    )
    return (
        earliest.join(existing_ids, "file_id", "left")
        .withColumn(
            "reject_reason", coalesce("_taken", reject_reason(struct(*REQUEST_FIELDS)))
        )
        .select(
            "file_id",
            "event_id",
            *REQUEST_FIELDS,
            "reject_reason",
            when(is_valid, "pending").alias("status"),
            when(is_valid, col("event_time")).alias("upload_time"),
            when(is_valid, key).alias("s3_key"),
            lit(None).cast("timestamp").alias("completed_time"),
            lit(None).cast("string").alias("error"),
            lit(None).cast("string").alias("extracted_metadata"),
        )
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests rejected by ``register``, with their rejection reasons."""
    return requests.filter("reject_reason is not null").select(
        "event_id", "file_id", *REQUEST_FIELDS, "reject_reason"
    )


def lookup_event_files(events: DataFrame, kind: str, catalog: DataFrame) -> DataFrame:
    """Look up the catalog row for each distinct file with an event of this ``kind``, adding a ``found`` flag."""
    file_ids = events.filter(col("kind") == kind).select("file_id").distinct()
    return file_ids.join(
        catalog.withColumn("found", lit(True)), "file_id", "left"
    ).fillna(False, ["found"])


def status_message(status: Column) -> Column:
    """Map a status to its user-facing message."""
    return coalesce(
        *[when(status == name, text) for name, text in STATUS_MESSAGES.items()],
        lit(UNKNOWN_STATUS),
    )


def build_status_report(files: DataFrame) -> DataFrame:
    """Build a status response for each row from ``lookup_event_files``. Only completed files get a download key."""
    status = col("status")
    return files.select(
        "file_id",
        "found",
        "status",
        when(col("found"), status_message(status)).alias("message"),
        coalesce("completed_time", "upload_time").alias("last_updated"),
        "error",
        col("extracted_metadata").alias("metadata"),
        when(status == "completed", col("s3_key")).alias("download_key"),
    )


def _newest_first() -> list[Column]:
    return [desc_nulls_last("upload_time"), asc("file_id")]


def list_by_user(catalog: DataFrame, users: DataFrame) -> DataFrame:
    """List all uploads for the given users, with ``position`` starting at 1 for each user's newest upload."""
    user_uploads = catalog.filter("user_id is not null").select(
        "file_id", "user_id", *LISTED_FIELDS
    )
    numbered = number_rows(
        user_uploads, _newest_first(), "position", within=["user_id"]
    )
    return salted_join(
        numbered, users.select("user_id"), ["user_id"], "file_id", "inner"
    )


def get_recent_uploads(catalog: DataFrame, limit: int) -> DataFrame:
    """Return each user's ``limit`` most recent uploads, with ``position`` starting at 1."""
    user_uploads = catalog.filter("user_id is not null").select(
        "file_id", "user_id", *LISTED_FIELDS
    )
    return top_per_group(user_uploads, ["user_id"], _newest_first(), limit, "position")


def with_stored_size(
    files: DataFrame, objects: DataFrame, bucket: str = UPLOAD_BUCKET
) -> DataFrame:
    """Add ``stored_size``, the size of the object at each file's ``s3_key``, or null if there is none."""
    sizes = objects.filter(col("bucket") == bucket).select(
        "s3_key", col("size_bytes").alias("stored_size")
    )
    return salted_join(files, sizes, ["s3_key"], "file_id")


def reconcile_uploads(
    catalog: DataFrame, objects: DataFrame, bucket: str = UPLOAD_BUCKET
) -> DataFrame:
    """Reconcile the catalog with storage, returning one row per missing object, size mismatch or orphan object."""
    stored_size = col("stored_size")
    issue = when(stored_size.isNull(), "missing_object").when(
        col("file_size") != stored_size, "size_mismatch"
    )
    files = with_stored_size(catalog, objects, bucket).select(
        issue.alias("issue"),
        col("file_id").alias("subject"),
        "status",
        col("file_size").alias("declared_size"),
        "stored_size",
    )
    orphans = (
        objects.filter(col("bucket") == bucket)
        .join(catalog.select("s3_key").distinct(), "s3_key", "left_anti")
        .select(
            lit("orphan_object").alias("issue"),
            col("s3_key").alias("subject"),
            col("size_bytes").alias("stored_size"),
        )
    )
    return files.filter("issue is not null").unionByName(
        orphans, allowMissingColumns=True
    )


def processing_times(catalog: DataFrame) -> DataFrame:
    """Compute completed file counts, upload-to-completion latency quantiles and distinct users per file type.

    Latency is in seconds. Quantiles and user counts use mergeable sketches, so only sketches per file type and task
    are shuffled. Quantile rank error is within 0.1%, and the user count has a standard error below 1%.
    """
    latency_seconds = (unix_micros("completed_time") - unix_micros("upload_time")) / 1e6
    completed = catalog.filter(
        (col("status") == "completed") & latency_seconds.isNotNull()
    )
    summary = completed.groupBy(
        coalesce("file_type", lit("unknown")).alias("file_type")
    ).agg(
        count("*").alias("n_files"),
        percentile_approx(latency_seconds, [0.5, 0.95, 0.99], 1000).alias("quantiles"),
        hll_sketch_estimate(hll_sketch_agg("user_id", 14)).alias("n_users"),
    )
    quantiles = [
        col("quantiles")[i].alias(f"p{percentile}_seconds")
        for i, percentile in enumerate((50, 95, 99))
    ]
    return summary.select("file_type", "n_files", *quantiles, "n_users")
