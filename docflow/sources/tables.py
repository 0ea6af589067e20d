"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow.functions.json import allow_duplicate_keys
from docflow.schemas import TABLES
from docflow.session import spread
from docflow.sources import paths


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return paths.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, and configure the session to allow duplicate JSON keys."""
    allow_duplicate_keys(spark)
    return spark.read.schema(TABLES[name]).parquet(
        paths.literal(table_path(data_dir, name))
    )


def read_replies(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Return the distinct ``reply_id`` and ``reply`` pairs recorded for a task's model calls."""
    replies_df = read_table(spark, data_dir, "model_replies")
    return spread(
        replies_df.filter(replies_df["task"] == task)
        .select("reply_id", "reply")
        .distinct()
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    glob = paths.literal(path)
    return reader.parquet(
        glob if paths.is_folder(spark, path) else f"{glob[:-1]}[{glob[-1]}]"
    )
