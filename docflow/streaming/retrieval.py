"""Streaming jobs that index files and answer questions as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, size, struct

from docflow.models.encoders import DEFAULT_ENCODER, Encoder
from docflow.models.language import LanguageModel, RecordedModel
from docflow.operators import answers
from docflow.operators.extraction import Decoders
from docflow.operators.file_index import FileIndex
from docflow.operators.stored_index import open_index
from docflow.session import spread
from docflow.sources.files import Folder
from docflow.sources.store import Workspace
from docflow.sources.tables import has_table, stream_table
from docflow.streaming.runner import (
    FILES_PER_BATCH,
    merge_partial_aggregates,
    run_stream,
)

# Sum confidence scores as decimals, so that the total does not depend on how questions are split into batches.
_DECIMAL_TYPE = "decimal(38,20)"
_SESSION_SCHEMA = (
    f"session_id bigint, n_turns bigint, n_without_hits bigint, confidence_sum {_DECIMAL_TYPE}, "
    "last_turn struct<asked_at:timestamp,query_id:bigint,answer:string>"
)


def stream_index_files(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    encoder: Encoder = DEFAULT_ENCODER,
    decoders: Decoders = Decoders(),
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
    poll_seconds: float = 60,
) -> DataFrame:
    """Watch a directory tree or a ``corpus_files`` table, and index each file as it arrives.

    Writes ``index`` and ``index_report``, and returns each file's indexing status. With ``follow``, the directory tree
    is polled every ``poll_seconds``; files should be renamed to their final name only once fully written.
    """
    workspace = Workspace(spark, out_dir)
    index = FileIndex(workspace, encoder=encoder, decoders=decoders)
    index.require_own_encoder()
    if has_table(spark, source, "corpus_files"):
        stream_df, load_files, feed_options = (
            stream_table(spark, source, "corpus_files", files_per_batch),
            spread,
            {},
        )
    else:
        folder = Folder(spark, source)
        manifest_path = workspace.path("checkpoints/announced_files")
        feed_options = {
            "feed": lambda: folder.announce(manifest_path, files_per_batch),
            "feed_seconds": poll_seconds,
        }
        feed_options["feed"]()
        stream_df, load_files = folder.arrivals(manifest_path), folder.read
    run_stream(
        stream_df,
        lambda files_df, tag: index.append(load_files(files_df), tag),
        workspace,
        "index_files",
        follow,
        **feed_options,
    )
    file_stats_df = (
        index.read()
        .groupBy("path")
        .agg(count("*").alias("n_chunks"), F.sum(length("text")).alias("n_chars"))
    )
    return (
        index.report.read()
        .drop("reason")
        .join(file_stats_df, "path", "left")
        .fillna(0, ["n_chunks", "n_chars"])
    )


def stream_answer_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    index_dir: str | None = None,
    encoder: Encoder | None = None,
    model: LanguageModel | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Answer incoming questions and maintain running aggregates per session. Writes ``history`` and ``sessions``."""
    workspace = Workspace(spark, out_dir)
    history_table = workspace.table("history", answers.HISTORY_SCHEMA)
    sessions_table = workspace.table("sessions", _SESSION_SCHEMA, key=["session_id"])

    def process_batch(questions_df: DataFrame, tag: str) -> None:
        if not history_table.has(tag):
            chunks_df, search_options = open_index(spark, data_dir, index_dir, encoder)
            language_model = model or RecordedModel.read(spark, data_dir)
            answers_df = answers.answer_with_sources(
                questions_df, chunks_df, language_model, **search_options
            )
            history_table.append(answers.to_history_rows(answers_df), tag)
        turns_df = history_table.read_tagged(tag).filter("session_id is not null")
        partial_aggs_df = turns_df.groupBy("session_id").agg(
            count("*").alias("n_turns"),
            count_if(size("sources") == 0).alias("n_without_hits"),
            F.sum(col("confidence").cast(_DECIMAL_TYPE)).alias("confidence_sum"),
            F.max(struct("asked_at", "query_id", "answer")).alias("last_turn"),
        )
        merge_partial_aggregates(
            sessions_table,
            partial_aggs_df,
            tag,
            n_turns=F.sum,
            n_without_hits=F.sum,
            confidence_sum=F.sum,
            last_turn=F.max,
        )

    stream_df = stream_table(spark, data_dir, "questions", files_per_batch)
    run_stream(stream_df, process_batch, workspace, "answer_sessions", follow)
    return sessions_table.read().select(
        "session_id",
        "n_turns",
        "n_without_hits",
        (col("confidence_sum").cast("double") / col("n_turns")).alias(
            "mean_confidence"
        ),
        col("last_turn.query_id").alias("last_query_id"),
        col("last_turn.answer").alias("last_answer"),
    )
