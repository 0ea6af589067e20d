"""Streaming job that sanitizes incoming prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from docflow.functions.times import utc_hour
from docflow.operators.assistants import sanitize_prompts
from docflow.session import materialize, spread
from docflow.sources.store import Workspace
from docflow.sources.tables import stream_table
from docflow.streaming.runner import (
    FILES_PER_BATCH,
    merge_partial_aggregates,
    run_stream,
)

_HOURLY_SCHEMA = (
    "hour_start timestamp, n_passed bigint, n_repaired bigint, n_rejected bigint"
)


def stream_sanitize_prompts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Sanitize incoming prompts and maintain hourly outcome counts. Late prompts still update their hour's counts.

    Writes ``accepted_prompts``, ``rejected_prompts`` and ``hourly_prompt_outcomes``.
    """
    workspace = Workspace(spark, out_dir)
    hourly_table = workspace.table(
        "hourly_prompt_outcomes", _HOURLY_SCHEMA, key=["hour_start"]
    )

    def process_batch(prompts_df: DataFrame, tag: str) -> None:
        sanitized_df = materialize(sanitize_prompts(spread(prompts_df)))
        outcome = col("outcome")
        accepted_df = sanitized_df.filter(outcome != "rejected").select(
            "prompt_id", "user_id", "sent_at", "app", "clean_text"
        )
        workspace.table("accepted_prompts").append(accepted_df, tag)
        rejected_df = sanitized_df.filter(outcome == "rejected").select(
            "prompt_id", "text", "reason"
        )
        workspace.report("rejected_prompts", rejected_df, tag)
        counts_df = sanitized_df.groupBy(
            utc_hour(col("sent_at")).alias("hour_start")
        ).agg(
            *[
                count_if(outcome == name).alias(f"n_{name}")
                for name in ("passed", "repaired", "rejected")
            ]
        )
        merge_partial_aggregates(
            hourly_table,
            counts_df,
            tag,
            n_passed=F.sum,
            n_repaired=F.sum,
            n_rejected=F.sum,
        )

    run_stream(
        stream_table(spark, data_dir, "prompts", files_per_batch),
        process_batch,
        workspace,
        "sanitize_prompts",
        follow,
    )
    return hourly_table.read()
