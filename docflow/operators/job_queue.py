"""Serialize, parse and dead-letter messages for the processing queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    current_timestamp,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from docflow.functions import json
from docflow.operators.joins import salted_join, prefilter_for_join
from docflow.operators.ordering import top_per_group
from docflow.schemas import UPLOAD_BUCKET
from docflow.session import materialize
from docflow.sources.store import Table, Workspace

# Fields required to run a job.
JOB_SCHEMA = "fileId string, s3Location struct<bucket:string,key:string>"
MAX_RECEIVES = 3


class JobTable:
    """A workspace's ``jobs`` table, holding messages to be sent to the queue or processed directly without one."""

    def __init__(self, workspace: Workspace):
        schema = "job_id string, file_id string, body string, sent_at timestamp"
        self.table = workspace.table("jobs", schema, key=["job_id"])

    def send(self, jobs: DataFrame) -> None:
        """Append the jobs whose ``job_id`` is new."""
        self.table.insert_new(
            jobs.select(
                "job_id", "file_id", "body", current_timestamp().alias("sent_at")
            )
        )

    def deliveries(self) -> DataFrame:
        """Return one delivery per job, using ``sent_at`` as ``received_at``."""
        return self.table.read().select(
            xxhash64("job_id").alias("delivery_id"),
            col("sent_at").alias("received_at"),
            "body",
        )


def build_job_body(bucket: str = UPLOAD_BUCKET) -> Column:
    """Build the JSON message body for a catalog row."""
    return json.serialize(
        struct(
            col("file_id").alias("fileId"),
            col("user_id").alias("userId"),
            col("file_type").alias("fileType"),
            struct(lit(bucket).alias("bucket"), col("s3_key").alias("key")).alias(
                "s3Location"
            ),
        )
    )


def get_latest_jobs(
    catalog: DataFrame, events: DataFrame, bucket: str = UPLOAD_BUCKET
) -> DataFrame:
    """Return the latest job for each catalog file, with ``waiting`` set while the file's status is ``processing``.

    ``delivery_id`` is the number of times the file was queued or started, so the job is stable across runs until
    the file is sent to the worker again.
    """
    attempt_events = events.filter(col("kind").isin("queued", "started"))
    attempt_counts = attempt_events.groupBy("file_id").agg(
        count_distinct("event_id").alias("delivery_id")
    )
    files = catalog.join(attempt_counts, "file_id", "left").fillna(0, ["delivery_id"])
    return files.select(
        concat_ws("-", lit("attempt"), "delivery_id", "file_id").alias("job_id"),
        "delivery_id",
        "file_id",
        lit(bucket).alias("bucket"),
        "s3_key",
        "file_type",
        build_job_body(bucket).alias("body"),
        col("status").eqNullSafe("processing").alias("waiting"),
        col("status_at.at").alias("waiting_since"),
    )


def resolve_deliveries(deliveries: DataFrame, catalog: DataFrame | Table) -> DataFrame:
    """Classify each delivery as ``malformed``, ``unknown_file`` or ``ready``, and extract its object location.

    The file type comes from the catalog, as the one in the message is not trusted. If the catalog is a stored table,
    only the buckets containing the referenced files are read.
    """
    job = col("_job")
    fields = {
        "file_id": job["fileId"],
        "bucket": job["s3Location"]["bucket"],
        "s3_key": job["s3Location"]["key"],
    }
    has_required_fields = least(*[value.isNotNull() for value in fields.values()])
    job_cols = [
        when(has_required_fields, value).alias(name) for name, value in fields.items()
    ]
    messages = deliveries.withColumn("_job", json.parse_as(col("body"), JOB_SCHEMA))
    parsed = materialize(
        messages.select("delivery_id", "received_at", "body", *job_cols)
    )
    files = (
        catalog.read_for(parsed)
        if isinstance(catalog, Table)
        else prefilter_for_join(catalog, parsed, ["file_id"])
    )
    lookup_df = files.select("file_id", "file_type", lit("ready").alias("outcome"))
    fallback = when(col("file_id").isNull(), "malformed").otherwise("unknown_file")
    return salted_join(parsed, lookup_df, ["file_id"], "delivery_id").withColumn(
        "outcome", coalesce("outcome", fallback)
    )


def get_skipped_deliveries(resolved: DataFrame) -> DataFrame:
    """Return the resolved deliveries that cannot be processed, with the ``reason`` and original ``body``."""
    return resolved.filter("outcome != 'ready'").select(
        "delivery_id", col("outcome").alias("reason"), "body"
    )


def route_messages(
    deliveries: DataFrame, max_receives: int = MAX_RECEIVES
) -> DataFrame:
    """Set each message's ``outcome``: ``done`` if acknowledged, ``dead_letter`` at ``max_receives``, else ``retry``.

    Only a message's first ``max_receives`` deliveries affect its outcome, so later ones are not shuffled.
    """
    received_at = col("received_at")
    first_deliveries = top_per_group(
        deliveries, ["message_id"], ["received_at", "delivery_id"], max_receives
    )
    summaries = first_deliveries.groupBy("message_id").agg(
        F.min(when(col("acknowledged"), received_at)).alias("done_at"),
        F.max(when(col("rank") == max_receives, received_at)).alias("spent_at"),
        min_by("body", "rank").alias("body"),
    )
    counts = deliveries.groupBy("message_id").agg(count("*").alias("n_deliveries"))
    outcome = when(col("done_at").isNotNull(), "done").when(
        col("spent_at").isNotNull(), "dead_letter"
    )
    return summaries.join(counts, "message_id").select(
        "message_id",
        outcome.otherwise("retry").alias("outcome"),
        "n_deliveries",
        coalesce("done_at", "spent_at").alias("decided_at"),
        "body",
    )
