"""Stateful filtering of duplicate and stale events for active files.

Queues deliver at least once and out of order, so many events are no-ops: a later event has already set the same fields.
For each file, the state stores the sort key of the event that determines each summary field, and only events that
supersede one are emitted. Idle files are evicted. An evicted file's next event passes through unfiltered and is
compared with the file's stored summary instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    col,
    explode,
    from_json,
    inline,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from docflow.operators.lifecycle import EVENT_KINDS_BY_SUMMARY_FIELD
from docflow.operators.uploads import REQUEST_FIELDS

IDLE_TIMEOUT_SECONDS = 600.0
_EVENT_ORDER = ["micros", "number"]
_STATE_SCHEMA = "parts array<string>, micros array<long>, numbers array<long>"


def filter_state_changing_events(
    events_df: DataFrame, idle_seconds: float = IDLE_TIMEOUT_SECONDS
) -> DataFrame:
    """Filter a stream of upload events to those that may change their file's ``lifecycle.summarize_events`` result.

    There is no cutoff for late events. A file's state is evicted by the first batch that runs after the file has
    had no events for ``idle_seconds``.
    """

    def update_file_state(
        _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        fields, *sort_key_arrays = state.get if state.exists else ([], [], [])
        max_sort_keys = dict(zip(fields, zip(*sort_key_arrays)))
        updates = {}
        for chunk in chunks:
            for field, event, *sort_key in zip(
                *(chunk[name].tolist() for name in ("part", "event", *_EVENT_ORDER))
            ):
                if field not in max_sort_keys or tuple(sort_key) > max_sort_keys[field]:
                    max_sort_keys[field], updates[field] = tuple(sort_key), event
        state.update((list(max_sort_keys), *map(list, zip(*max_sort_keys.values()))))
        state.setTimeoutDuration(max(1, math.ceil(idle_seconds * 1000)))
        if updates:
            yield pd.DataFrame({"event": list(set(updates.values()))})

    projected_df = events_df.select(
        "file_id",
        "event_id",
        unix_micros("event_time").alias("micros"),
        "kind",
        "detail",
        *REQUEST_FIELDS,
    )
    candidates_df = _explode_summary_candidates(projected_df)
    # Pre-aggregate each Arrow batch to a few rows per file, so that a file in a retry loop does not cause skew.
    top_candidates_df = candidates_df.mapInPandas(
        lambda batches: map(_select_top_candidates, batches), candidates_df.schema
    )
    updates_df = top_candidates_df.groupBy("file_id").applyInPandasWithState(
        update_file_state,
        "event string",
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    parsed_df = updates_df.select(
        inline(array(from_json("event", projected_df.schema)))
    )
    return parsed_df.withColumn("event_time", timestamp_micros("micros")).drop("micros")


def _explode_summary_candidates(events_df: DataFrame) -> DataFrame:
    """Return one row per ``event`` and summary field (``part``) it can set. The highest sort key takes precedence."""
    field_exprs = [
        when(col("kind").isin(*kinds), field)
        for field, kinds in EVENT_KINDS_BY_SUMMARY_FIELD.items()
    ]
    fields = array_compact(array(*field_exprs))
    candidates_df = events_df.select(
        "*", to_json(struct("*")).alias("event"), explode(fields).alias("part")
    )
    # The earliest request takes precedence, so invert the sort key for requests.
    sort_columns = [
        when(col("part") == "request", bitwise_not(source))
        .otherwise(col(source))
        .alias(name)
        for name, source in zip(_EVENT_ORDER, ("micros", "event_id"))
    ]
    return candidates_df.select("file_id", "part", "event", *sort_columns)


def _select_top_candidates(claims: pd.DataFrame) -> pd.DataFrame:
    return claims.sort_values(_EVENT_ORDER).drop_duplicates(
        ["file_id", "part"], keep="last"
    )
