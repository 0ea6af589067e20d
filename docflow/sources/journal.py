"""A sink that commits task output incrementally, so that it survives a failed or interrupted job.

Spark's built-in writers expose no output until the whole job commits, so an interruption would discard every model call
and decoded file. Here each task commits one Parquet file per small batch and returns a commit message at the end. A job
therefore reads its inputs once, however often it saves progress, and a resumed job skips the rows already committed.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)

from docflow.session import empty_frame, register_source
from docflow.sources import paths

# Maps a task's input batches to output batches. Also receives the output committed by previous attempts of the task.
BatchProcessor = Callable[
    [Iterator[pa.RecordBatch], Iterator[pa.Table]], Iterator[pa.RecordBatch]
]


@dataclass(frozen=True)
class Journal:
    """A directory of results, one file per batch of up to ``rows_per_commit`` rows. Task retries may duplicate rows."""

    spark: SparkSession
    path: str
    rows_per_commit: int

    def __post_init__(self):
        if self.rows_per_commit < 1:
            raise ValueError("A commit takes at least one row.")

    def section(self, name: str) -> Journal:
        """Return a separate journal in a subdirectory, for one step of a job."""
        return replace(self, path=f"{self.path}/{name}")

    def read(self, schema: StructType) -> DataFrame:
        """Read the ``schema`` columns of all rows committed so far, by both completed and interrupted runs."""
        if not paths.exists(self.spark, self.path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            paths.literal(self.path), recursiveFileLookup=True
        )

    def record(
        self,
        df: DataFrame,
        processor: BatchProcessor = lambda batches, previous_results: batches,
    ) -> None:
        """Write ``df``, optionally through ``processor``. Each batch is committed before the next is requested."""
        run_dir = f"{self.path}/run-{uuid.uuid4().hex}"
        format_name = f"journal_{threading.get_ident()}"
        journal_writer = _JournalWriter(
            paths.as_uri(self.spark, run_dir), self.rows_per_commit, processor
        )

        # Write options can only be strings, so the sink class captures the processor in a closure. Registering it
        # replaces this thread's previous sink, so that a long-running stream does not accumulate registrations.
        class Sink(DataSource):
            @classmethod
            def name(cls) -> str:
                return format_name

            def writer(
                self, schema: StructType, overwrite: bool
            ) -> DataSourceArrowWriter:
                return journal_writer

        df.write.format(register_source(df.sparkSession, Sink)).mode("append").save()

    def once(
        self, keys_df: DataFrame, compute: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``compute(keys_df)``, reusing committed results. ``compute`` must return at most one row per key."""
        results_df = compute(
            keys_df.join(self.read(keys_df.schema), keys_df.columns, "left_anti")
        )
        self.record(results_df)
        return self.read(results_df.schema).dropDuplicates(keys_df.columns)


@dataclass
class _JournalCommitMessage(WriterCommitMessage):
    task: int
    n_files: int = 0
    n_rows: int = 0


class _JournalWriter(DataSourceArrowWriter):
    def __init__(self, uri: str, rows_per_commit: int, processor: BatchProcessor):
        self.uri = uri
        self.rows_per_commit = rows_per_commit
        self.work = processor

    def write(self, batches: Iterator[pa.RecordBatch]) -> _JournalCommitMessage:
        task_context = TaskContext.get()
        batch_size = self.rows_per_commit
        file_system, task_dir = pyarrow.fs.FileSystem.from_uri(
            f"{self.uri}/task-{task_context.partitionId()}"
        )
        existing_files = file_system.get_file_info(
            pyarrow.fs.FileSelector(task_dir, allow_not_found=True)
        )
        committed_paths = [
            entry.path for entry in existing_files if entry.extension == "parquet"
        ]
        previous_results = (
            pq.ParquetFile(path, filesystem=file_system).read()
            for path in committed_paths
        )
        input_batches = (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, batch.num_rows, batch_size)
        )

        message = _JournalCommitMessage(task_context.partitionId())
        for output_batch in filter(len, self.work(input_batches, previous_results)):
            file_name = f"{task_context.taskAttemptId()}-{message.n_files}"
            file_system.create_dir(task_dir)
            # Write to a hidden file, then rename it. Readers skip dot-prefixed names, so they never see a partial file.
            pq.write_table(
                pa.table(output_batch),
                f"{task_dir}/.{file_name}",
                filesystem=file_system,
            )
            file_system.move(
                f"{task_dir}/.{file_name}", f"{task_dir}/{file_name}.parquet"
            )
            message.n_files += 1
            message.n_rows += output_batch.num_rows
        return message

    def commit(self, messages: list[_JournalCommitMessage | None]) -> None:
        self._close("_SUCCESS", messages)

    def abort(self, messages: list[_JournalCommitMessage | None]) -> None:
        self._close("_STOPPED", messages)

    def _close(self, marker: str, messages: list[_JournalCommitMessage | None]) -> None:
        file_system, run_dir = pyarrow.fs.FileSystem.from_uri(self.uri)
        file_system.create_dir(run_dir)
        with file_system.open_output_stream(f"{run_dir}/{marker}") as stream:
            stream.write(
                json.dumps(
                    [asdict(message) for message in messages if message]
                ).encode()
            )
