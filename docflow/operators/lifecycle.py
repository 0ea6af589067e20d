"""Derive the state of each upload from a log of API and worker events.

No event depends on the previous status, so events need not be replayed in sequence. Each field takes the value of
the latest event that sets it (last write wins). This is computed with partial aggregation before the shuffle, so a
file stuck in a retry loop costs one row per task, and late, duplicate and out-of-order events give the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
)

from docflow.functions.keys import build_upload_key
from docflow.operators.joins import salted_join
from docflow.operators.ordering import number_rows
from docflow.operators.uploads import REQUEST_FIELDS, register, reject_reason
from docflow.schemas import get_column_names
from docflow.session import materialize
from docflow.sources.store import DELETED

# The file status that results from each event kind.
STATUS_BY_EVENT_KIND = {
    "queued": "processing",
    "started": "processing",
    "succeeded": "completed",
    "failed": "failed",
    "retried": "pending",
}
ERROR_SETTING_KINDS = ("enqueue_failed", "failed")
ERROR_CLEARING_KINDS = ("queued", "succeeded", "retried")
# The event kinds that can set each field of a file's summary.
EVENT_KINDS_BY_SUMMARY_FIELD = {
    "request": ("requested",),
    "last_status": tuple(STATUS_BY_EVENT_KIND),
    "last_error": ERROR_SETTING_KINDS + ERROR_CLEARING_KINDS,
    "last_success": ("succeeded",),
    "last_deletion": ("deleted",),
}


def _event_order_key(time_col: str = "event_time") -> Column:
    """Build the sort key that orders events by time, breaking ties by ``event_id``."""
    return struct(col(time_col).alias("event_time"), "event_id").alias("at")


def _status_for_event(kind: Column) -> Column:
    return coalesce(
        *[when(kind == name, status) for name, status in STATUS_BY_EVENT_KIND.items()]
    )


def get_summary_aggregator(field: str) -> Callable[[Column | str], Column]:
    """Return the aggregate function that computes a summary field from events or merges it across batches."""
    return F.min if field == "request" else F.max


def summarize_events(events: DataFrame) -> DataFrame:
    """Return one row per file with its earliest request and the latest event that sets each field."""
    kind, detail = col("kind"), col("detail")
    values = {
        "last_status": _status_for_event(kind),
        "last_error": when(kind.isin(*ERROR_SETTING_KINDS), detail),
        "last_success": detail,
        "last_deletion": lit(True),
    }
    payloads = {"request": REQUEST_FIELDS} | {
        field: [value.alias("value")] for field, value in values.items()
    }
    aggs = [
        get_summary_aggregator(field)(
            when(kind.isin(*kinds), struct(_event_order_key(), *payloads[field]))
        ).alias(field)
        for field, kinds in EVENT_KINDS_BY_SUMMARY_FIELD.items()
    ]
    return (
        events.filter(kind.isin(*set().union(*EVENT_KINDS_BY_SUMMARY_FIELD.values())))
        .groupBy("file_id")
        .agg(*aggs)
    )


def compute_changes(snapshot: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the current row for each summarized file, flagged ``DELETED`` if it was deleted or never ``existed``.

    ``status_at``, ``error_at`` and ``success_at`` record when an event last set each field, or are null if none did.
    """
    return _apply_summaries(snapshot, summaries, "left")


def replay_event_log(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``compute_changes`` result for the full event log, plus the snapshot files that have no events."""
    return _apply_summaries(snapshot, summarize_events(events), "full")


def build_current_catalog(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Build the current catalog by applying subsequent events to its snapshot."""
    return (
        replay_event_log(snapshot, events)
        .filter(~col(DELETED))
        .select(*get_column_names("uploads"))
    )


def _apply_summaries(snapshot: DataFrame, summaries: DataFrame, how: str) -> DataFrame:
    request = col("request")
    in_snapshot = col("_old").isNotNull()
    requested_at = request["at"]["event_time"]
    initial_values = {
        **{name: request[name] for name in REQUEST_FIELDS},
        "status": lit("pending"),
        "upload_time": requested_at,
        "s3_key": build_upload_key(
            request["user_id"], col("file_id"), request["file_name"], requested_at
        ),
    }

    def get_event_field(event: str, field: str, default: Column) -> Column:
        """Return the event's ``field`` if the file existed when the event occurred, otherwise ``default``."""
        is_applicable = col(event).isNotNull() & (
            in_snapshot | (col(f"{event}.at") > request["at"])
        )
        return when(is_applicable, col(f"{event}.{field}")).otherwise(default)

    time_cols = [
        get_event_field(f"last_{name}", "at", lit(None)).alias(f"{name}_at")
        for name in ("status", "error", "success")
    ]
    return (
        summaries.join(snapshot.withColumn("_old", lit(True)), "file_id", how)
        .withColumn("existed", in_snapshot | reject_reason(request).isNull())
        .withColumns(
            {
                name: when(in_snapshot, col(name)).otherwise(expr)
                for name, expr in initial_values.items()
            }
        )
        .withColumns(
            {
                "status": get_event_field("last_status", "value", col("status")),
                "error": get_event_field("last_error", "value", col("error")),
                "completed_time": get_event_field(
                    "last_success", "at.event_time", col("completed_time")
                ),
                "extracted_metadata": get_event_field(
                    "last_success", "value", col("extracted_metadata")
                ),
                DELETED: get_event_field("last_deletion", "value", lit(False))
                | ~col("existed"),
            }
        )
        .select(
            *get_column_names("uploads"),
            DELETED,
            "existed",
            in_snapshot.alias("in_snapshot"),
            *time_cols,
        )
    )


def _compute_file_lifetimes(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Return the initial state and lifetime of every file that ever existed.

    ``born`` marks creation and is null for snapshot files. ``died`` marks deletion and is null for existing files.
    """
    fields = ("file_id", "user_id", "status", "s3_key")
    accepted_uploads = register(events, snapshot).filter("reject_reason is null")
    new_files = accepted_uploads.select(
        *fields, _event_order_key("upload_time").alias("born")
    )
    files = materialize(
        snapshot.select(*fields).unionByName(new_files, allowMissingColumns=True)
    )
    deletions = _filter_events_within_lifetime(
        events.filter("kind = 'deleted'"), files.withColumn("died", lit(None))
    )
    return materialize(
        files.join(
            deletions.groupBy("file_id").agg(F.min("at").alias("died")),
            "file_id",
            "left",
        )
    )


def _filter_events_within_lifetime(
    events: DataFrame, lifetimes: DataFrame
) -> DataFrame:
    """Return ``file_id``, ``at`` and ``kind`` for events that occurred while their file was in the catalog."""
    keyed_events = events.select("file_id", _event_order_key(), "kind")
    joined_df = salted_join(
        keyed_events,
        lifetimes.select("file_id", "born", "died"),
        ["file_id"],
        "at",
        "inner",
    )
    return joined_df.filter(
        "(born is null or at > born) and (died is null or at < died)"
    ).select(*keyed_events.columns)


def resolve_deletions(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Return each ``deleted`` event with a ``found`` flag and, if the file existed, its state at deletion time."""
    deleted_files = _compute_file_lifetimes(snapshot, events).filter("died is not null")
    updates = _filter_events_within_lifetime(
        events.filter(col("kind").isin(*STATUS_BY_EVENT_KIND)), deleted_files
    )
    latest_df = updates.groupBy("file_id").agg(
        max_by(_status_for_event(col("kind")), "at").alias("last_status")
    )
    applied_deletions = deleted_files.join(latest_df, "file_id", "left").select(
        "died.event_id",
        lit(True).alias("found"),
        col("born").isNotNull().alias("after_snapshot"),
        "user_id",
        coalesce("last_status", "status").alias("status"),
        "s3_key",
    )
    deletion_events = (
        events.filter("kind = 'deleted'").select("event_id", "file_id").distinct()
    )
    return deletion_events.join(applied_deletions, "event_id", "left").fillna(
        False, ["found"]
    )


def build_status_history(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each file's ``status``.

    Each ``period`` is one row with ``valid_from``, ``valid_to`` and ``ended_by``. Consecutive events are self-joined
    on row number instead of using a window, so a file stuck in a retry loop is spread across many tasks.
    """
    lifetimes = _compute_file_lifetimes(snapshot, events)
    kind = col("kind")
    updates = _filter_events_within_lifetime(
        events.filter(kind.isin(*STATUS_BY_EVENT_KIND)), lifetimes
    ).withColumn("status", _status_for_event(kind))
    creations = lifetimes.select("file_id", "born", lit("requested"), "status")
    deletions = lifetimes.filter("died is not null").select(
        "file_id", "died", lit("deleted"), lit(None)
    )

    def add_row_number(df: DataFrame, output_col: str) -> DataFrame:
        return materialize(
            number_rows(
                materialize(df), [asc_nulls_first("at")], output_col, within=["file_id"]
            )
        )

    steps = add_row_number(updates.union(creations).union(deletions), "step")
    previous_steps = steps.select(
        "file_id", (col("step") + 1).alias("step"), col("status").alias("before")
    )
    is_transition = kind.isin("requested", "deleted") | ~col("status").eqNullSafe(
        col("before")
    )
    changes = add_row_number(
        steps.join(previous_steps, ["file_id", "step"], "left").filter(is_transition),
        "period",
    )
    period_ends = changes.selectExpr(
        "file_id",
        "period - 1 as period",
        "at.event_time as valid_to",
        "kind as ended_by",
    )
    periods = changes.filter(kind != "deleted").selectExpr(
        "file_id", "period", "status", "at.event_time as valid_from"
    )
    return periods.join(period_ends, ["file_id", "period"], "left")
