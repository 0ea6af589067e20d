"""Detect uploads that stall in the queue or during processing.

Each event that starts a wait has a deadline. The wait is a stall if the file's next event occurs after the deadline, or
if there is no next event yet and the log clock (the maximum event time seen) has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from docflow.operators.joins import adaptive_join
from docflow.operators.ordering import number_rows
from docflow.session import materialize, materialize_with_counts
from docflow.sources.store import DELETED, Workspace

STALL_TIMEOUT_SECONDS = 70.0
WAIT_START_KINDS = ("queued", "retried", "started")
WAIT_END_KINDS = (*WAIT_START_KINDS, "succeeded", "failed", "deleted")

_EVENT_SCHEMA = "event_id bigint, file_id string, kind string, event_time timestamp"
_STALL_SCHEMA = "event_id bigint, file_id string, kind string, deadline timestamp, ended_at timestamp, ended_by string"
_EVENT_ORDER = ["event_time", "event_id"]


class StallMonitor:
    """Maintains a workspace's ``stalled_uploads`` table, regardless of event arrival order or batch boundaries.

    The only active state is ``open_waits``: waits that have neither ended nor timed out. Every batch checks it against
    ``log_clock``, so a file with no new events still raises an alert and is then evicted. The full history is kept in
    ``upload_steps`` so that late events can correct a stall, and is read only for the files in the batch.
    """

    def __init__(
        self, workspace: Workspace, timeout_seconds: float = STALL_TIMEOUT_SECONDS
    ):
        self.limit_micros = round(timeout_seconds * 1_000_000)
        self.stalls = workspace.table(
            "stalled_uploads", _STALL_SCHEMA, key=["event_id"]
        )
        self.open_waits = workspace.table("open_waits", _EVENT_SCHEMA)
        self.steps = workspace.table("upload_steps", _EVENT_SCHEMA, key=["file_id"])
        self.clock = workspace.table("log_clock", "micros bigint")

    def advance(self, events: DataFrame, tag: str) -> dict[str, int]:
        """Apply a batch of events. Replaying a fully or partially applied batch with the same ``tag`` is idempotent.

        Returns ``n_stalls``, the number of stalls detected or confirmed, and ``n_open``, the number of waits left open.
        """
        events = materialize(events.select(*self.steps.schema.names))
        event_times = events.select(unix_micros("event_time").alias("micros")).union(
            self.clock.read()
        )
        [max_event_micros] = (
            self.clock.overwrite(event_times.agg(F.max("micros").alias("micros")), tag)
            .read()
            .first()
        )
        max_event_time = timestamp_micros(lit(max_event_micros).cast("long"))
        steps = events.filter(col("kind").isin(*WAIT_END_KINDS))
        self.steps.extend(steps, tag)

        affected_files = materialize(
            steps.groupBy("file_id").agg(F.min("event_time").alias("since"))
        )
        idle_waits = self.open_waits.read().join(affected_files, "file_id", "left_anti")
        waits = self._waits_since(affected_files).unionByName(
            idle_waits, allowMissingColumns=True
        )
        waits = waits.withColumn(
            "deadline", timestamp_micros(unix_micros("event_time") + self.limit_micros)
        )
        is_stall = coalesce("ended_at", max_event_time) > col("deadline")
        is_open = isnull("ended_at") & ~is_stall
        waits, counts = materialize_with_counts(
            waits, n_stalls=count_if(is_stall), n_open=count_if(is_open)
        )

        on_time_waits = waits.filter(~is_stall & ~is_open)
        retracted_stalls = on_time_waits.join(
            self.stalls.read_for(on_time_waits), "event_id", "left_semi"
        )
        changes = (
            waits.filter(is_stall)
            .unionByName(retracted_stalls)
            .withColumn(DELETED, ~is_stall)
        )
        self.stalls.upsert(changes.select(*self.stalls.schema.names, DELETED), tag)
        # Write this last so that a batch replayed after a failure still finds the waits it needs to close.
        self.open_waits.overwrite(
            waits.filter(is_open)
            .select(*self.open_waits.schema.names)
            .hint("rebalance"),
            tag,
        )
        return counts

    def _waits_since(self, affected_files: DataFrame) -> DataFrame:
        """Return the waits that new steps may have changed, with ``ended_at`` and ``ended_by`` from the next step.

        Covers each file's waits from its earliest new step onward, plus the one just before. Consecutive steps are
        paired by a self-join on row number instead of a window, so a file in a retry loop is spread across tasks.
        """
        columns = self.steps.schema.names
        is_new = col("event_time") >= col("since")
        history = adaptive_join(
            self.steps.read_for(affected_files),
            affected_files,
            ["file_id"],
            "event_id",
            "inner",
        )
        previous_steps = (
            history.filter(~is_new)
            .groupBy("file_id")
            .agg(F.max(struct(*_EVENT_ORDER, "kind")).alias("last"))
        )
        timeline = (
            history.filter(is_new)
            .select(*columns)
            .distinct()
            .unionByName(previous_steps.select("file_id", "last.*"))
        )
        numbered = materialize(
            number_rows(materialize(timeline), _EVENT_ORDER, "step", within=["file_id"])
        )
        next_steps = numbered.selectExpr(
            "file_id", "step - 1 as step", "event_time as ended_at", "kind as ended_by"
        )
        waits = numbered.filter(col("kind").isin(*WAIT_START_KINDS))
        return waits.join(next_steps, ["file_id", "step"], "left").drop("step")
