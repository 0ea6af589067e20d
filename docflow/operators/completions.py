"""Single-pass bulk prompt completion that can be interrupted and resumed without paying for duplicate calls.

The tasks that call the model also write the journal, which records every call, including failures. Each request's
retry limit therefore holds across restarts, and a task retried after executor loss resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from docflow.models.calling import Caller, CallPolicy, Request
from docflow.models.language import NOT_RECORDED, LanguageModel
from docflow.session import materialize
from docflow.sources.journal import Journal

PROMPTS_PER_COMMIT = 1000
_CALL_SCHEMA = pa.schema(
    [
        ("request_id", pa.string()),
        ("number", pa.int32()),
        ("reply", pa.string()),
        ("error", pa.string()),
    ]
)


def complete_with_retries(
    requests: DataFrame,
    model: LanguageModel,
    subject_col: str,
    journal: Journal,
    policy: CallPolicy | None = None,
    resend: bool = False,
) -> DataFrame:
    """Call the model for each ``task`` and ``prompt`` until it replies or retries are exhausted.

    Adds ``n_calls``, ``reply``, the ``errors`` of failed calls in order, and ``outcome``: ``done``, ``dead_letter``,
    or ``pending`` if the next call cannot be made yet. Null prompts are not sent, and calls are deduplicated by
    subject, task and prompt. ``policy`` defaults to the model's policy. With ``resend``, dead-lettered requests get a
    new retry budget.
    """
    policy = policy or model.policy
    n_calls = col("n_calls")
    request_id = sha2(to_json(struct(subject_col, "task", "prompt")), 256)
    keyed = materialize(requests.withColumn("request_id", request_id))

    n_allowed = (
        floor(n_calls / policy.max_calls) + 1 if resend else lit(1)
    ) * policy.max_calls
    unique_requests = (
        keyed.where("prompt is not null")
        .select("request_id", subject_col, "task", "prompt")
        .distinct()
    )
    pending = (
        _with_call_history(unique_requests, journal)
        .withColumn("n_allowed", n_allowed)
        .where("reply is null and n_calls < n_allowed")
    )
    partitioned, open_caller = model.deal(
        pending.withColumn("prompt", make_valid_utf8("prompt")), subject_col, policy
    )
    journal.record(
        partitioned.select("request_id", "_message", "n_calls", "n_allowed"),
        partial(_make_calls, open_caller),
    )

    outcome = (
        when(isnotnull("reply"), "done")
        .when(n_calls >= policy.max_calls, "dead_letter")
        .otherwise("pending")
    )
    return _with_call_history(keyed, journal).select(
        *requests.columns, outcome.alias("outcome"), "n_calls", "reply", "errors"
    )


def complete_resumably(
    requests: DataFrame,
    model: LanguageModel,
    task: str,
    subject_col: str,
    journal: Journal,
    resend: bool = False,
) -> DataFrame:
    """Complete prompts like ``LanguageModel.complete``, but resumably via ``complete_with_retries``.

    ``model_error`` holds the error from the last call.
    """
    results = complete_with_retries(
        requests.withColumn("task", lit(task)),
        model,
        subject_col,
        journal,
        resend=resend,
    )
    last_error = coalesce(try_element_at("errors", lit(-1)), lit(NOT_RECORDED))
    error = when(isnotnull("prompt") & isnull("reply"), last_error).alias("model_error")
    return results.select(
        *requests.columns, (col("n_calls") > 0).alias("called"), "reply", error
    )


def _with_call_history(requests: DataFrame, journal: Journal) -> DataFrame:
    """Add each request's ``n_calls``, ``reply`` and ``errors`` from the journal."""
    failed = isnull("reply")
    calls = (
        journal.read(from_arrow_schema(_CALL_SCHEMA))
        .groupBy("request_id")
        .agg(
            F.min(when(~failed, struct("number", "reply")))["reply"].alias("reply"),
            sort_array(collect_set(when(failed, struct("number", "error"))))[
                "error"
            ].alias("errors"),
        )
    )
    with_history = requests.join(calls, "request_id", "left").withColumn(
        "errors", coalesce("errors", array())
    )
    return with_history.withColumn("n_calls", size("errors") + (~failed).cast("int"))


def _make_calls(
    open_caller: Callable[[], Caller],
    batches: Iterator[pa.RecordBatch],
    earlier: Iterator[pa.Table],
) -> Iterator[pa.RecordBatch]:
    call_counts, completed_ids = {}, set()
    for call in (call for table in earlier for call in table.to_pylist()):
        call_counts[call["request_id"]] = max(
            call["number"], call_counts.get(call["request_id"], 0)
        )
        if call["reply"] is not None:
            completed_ids.add(call["request_id"])

    def get_pending_requests(batch: pa.RecordBatch) -> list[Request]:
        return [
            Request(
                request_id, message, call_counts.get(request_id, n_calls), n_allowed
            )
            for request_id, message, n_calls, n_allowed in zip(
                *batch.to_pydict().values()
            )
            if request_id not in completed_ids
        ]

    # Avoid loading the model for an empty partition.
    if (first_batch := next(batches, None)) is not None:
        for call_results in open_caller().waves(
            map(get_pending_requests, chain([first_batch], batches))
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array(map(tuple, call_results), pa.struct(_CALL_SCHEMA))
            )
