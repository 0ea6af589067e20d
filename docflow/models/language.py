"""Language model inference on DataFrames, using a user-supplied live model or a log of recorded replies."""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from docflow.models.calling import Caller, CallPolicy, Request
from docflow.models.loading import (
    format_error,
    cache_per_worker,
    replace_lone_surrogates,
)
from docflow.operators.ordering import top_per_group
from docflow.session import get_io_parallelism, materialize
from docflow.sources.tables import read_table

NOT_RECORDED = "no reply was recorded"


class LanguageModel(Protocol):
    """Interface for models that complete a DataFrame of prompts."""

    policy: CallPolicy

    def complete(
        self, requests: DataFrame, task: str, key_col: str, attempt: int = 1
    ) -> DataFrame:
        """Add ``called``, ``reply`` and ``model_error`` to ``requests``, which must have a ``prompt`` column.

        No call is made for a null prompt. A failed call produces a null reply and an error. ``task`` is the request
        type, ``key_col`` names the column that identifies the subject of each request, and ``attempt`` is the 1-based
        attempt number.
        """

    def deal(
        self, requests: DataFrame, key_col: str, policy: CallPolicy
    ) -> tuple[DataFrame, Callable[[], Caller]]:
        """Repartition requests that have ``task`` and ``prompt`` columns, and add the ``_message`` payload to send.

        Also return a factory that creates the ``Caller`` for each Spark task.
        """


class LiveModel:
    """Wraps a user-supplied model. ``load`` runs once per worker and returns a function from prompt to reply.

    Prompts are partitioned evenly across ``tasks`` tasks (by default at least one per core), each with up to
    ``concurrency`` calls in flight. ``policy`` controls retries and rate limiting.
    Replies are materialized to shared storage before they are read, so reusing the result or later losing an executor
    does not repeat any calls.
    """

    def __init__(
        self,
        load: Callable[[], Callable[[str], str]],
        concurrency: int = 1,
        tasks: int | None = None,
        policy: CallPolicy = CallPolicy(),
    ):
        self.load = cache_per_worker(load)
        self.tasks = tasks
        self.concurrency = concurrency
        self.policy = policy

    def complete(
        self, requests: DataFrame, task: str, key_col: str, attempt: int = 1
    ) -> DataFrame:
        partitioned_df, create_caller = self.deal(requests, key_col, self.policy)

        @pandas_udf("called boolean, reply string, model_error string")
        def call_model(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            caller = create_caller()
            for prompts in batches:
                results, max_calls = [(False, None, None)] * len(
                    prompts
                ), caller.policy.max_calls
                batch_requests = [
                    Request(index, prompt, 0, max_calls)
                    for index, prompt in enumerate(prompts)
                    if prompt is not None
                ]
                for call in (
                    call for calls in caller.waves([batch_requests]) for call in calls
                ):
                    results[call.key] = (True, call.reply, call.error)
                yield pd.DataFrame(results, columns=["called", "reply", "model_error"])

        completed_df = partitioned_df.withColumn(
            "_call", call_model.asNondeterministic()("prompt")
        )
        return materialize(completed_df.select(*requests.columns, "_call.*"))

    def deal(
        self, requests: DataFrame, key_col: str, policy: CallPolicy
    ) -> tuple[DataFrame, Callable[[], Caller]]:
        spark = requests.sparkSession
        load = self.load
        concurrency = self.concurrency
        # Default to one task per core when rate limited, since a queued task would leave its share of the limit unused.
        default_tasks = (
            spark.sparkContext.defaultParallelism
            if policy.calls_per_second
            else get_io_parallelism(spark)
        )
        n_tasks = self.tasks or default_tasks
        partitioned_df = requests.repartition(n_tasks, key_col).withColumn(
            "_message", col("prompt")
        )
        return partitioned_df, lambda: Caller(
            partial(_call, load()), policy, concurrency, n_tasks
        )


def _call(
    model: Callable[[str], str], prompt: str, number: int
) -> tuple[str | None, str | None]:
    try:
        reply = model(prompt)
    except Exception as error:
        return None, format_error(error)
    return (
        (replace_lone_surrogates(reply), None)
        if isinstance(reply, str)
        else (None, "the model returned no text")
    )


def _replay(recorded: list[dict], number: int) -> tuple[str | None, str | None] | None:
    return (
        (recorded[number - 1]["reply"], recorded[number - 1]["error"])
        if number <= len(recorded)
        else None
    )


class RecordedModel:
    """Replays a ``model_replies`` log: the n-th attempt for a key returns the n-th reply recorded for that key."""

    policy = CallPolicy(max_calls=1, first_wait=0.0)

    def __init__(self, replies: DataFrame):
        self.replies = replies

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RecordedModel":
        """Create a model from the replies recorded in ``data_dir``."""
        return cls(read_table(spark, data_dir, "model_replies"))

    def nth_replies(self, task: str, key_col: str, attempt: int = 1) -> DataFrame:
        """Return the n-th ``reply`` and ``error`` for each key that has one. Duplicate rows count once."""
        log = self.replies.where((col("task") == task) & col(key_col).isNotNull())
        log = log.select(key_col, "reply_id", "reply", "error")
        ranked = top_per_group(
            log.distinct() if attempt > 1 else log, [key_col], ["reply_id"], attempt
        )
        return ranked.where(col("rank") == attempt).select(key_col, "reply", "error")

    def complete(
        self, requests: DataFrame, task: str, key_col: str, attempt: int = 1
    ) -> DataFrame:
        recorded = self.nth_replies(task, key_col, attempt).select(
            key_col, struct("reply", "error").alias("_call")
        )
        has_prompt = col("prompt").isNotNull()
        call = col("_call")
        error_message = coalesce(call["error"], lit(NOT_RECORDED))
        return requests.join(recorded, key_col, "left").select(
            *requests.columns,
            (has_prompt & call.isNotNull()).alias("called"),
            when(has_prompt, call["reply"]).alias("reply"),
            when(has_prompt & call["reply"].isNull(), error_message).alias(
                "model_error"
            ),
        )

    def deal(
        self, requests: DataFrame, key_col: str, policy: CallPolicy
    ) -> tuple[DataFrame, Callable[[], Caller]]:
        join_keys = ["task", key_col]
        n_tasks = requests.sparkSession.sparkContext.defaultParallelism
        log = (
            self.replies.where(col(key_col).isNotNull())
            .select(*join_keys, "reply_id", "reply", "error")
            .distinct()
        )
        sorted_replies = sort_array(
            collect_list(struct("rank", "reply", "error"))
        ).alias("_message")
        recorded = (
            top_per_group(log, join_keys, ["reply_id"], policy.max_calls)
            .groupBy(*join_keys)
            .agg(sorted_replies)
        )
        partitioned_df = requests.join(recorded, join_keys).repartition(
            n_tasks, key_col
        )
        return partitioned_df, lambda: Caller(
            _replay, replace(policy, probe=None), 1, n_tasks
        )
