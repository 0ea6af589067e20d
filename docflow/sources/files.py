"""Read knowledge base files from a directory tree or a table of file contents. Both use the ``corpus_files`` schema.

Spark's file source skips empty files and names that start with ``.`` or ``_``. To return a row for every file,
directories are listed on the executors, one level at a time, and files are read by path.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from docflow.session import materialize, spread
from docflow.sources import paths
from docflow.sources.tables import has_table, read_table

_LISTING_SCHEMA = "relative string, modified_at timestamp, size bigint"
_BYTES_PER_TASK = 32 * 1024 * 1024
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 64 * 1024


def read_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``corpus_files`` table in ``source_dir`` if it exists, otherwise the files under that directory."""
    if has_table(spark, source_dir, "corpus_files"):
        return spread(read_table(spark, source_dir, "corpus_files"))
    return read_folder(spark, source_dir)


def read_folder(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Return one row per file in ``root``, including subdirectories if ``recursive`` is set."""
    folder = Folder(spark, root)
    return folder.read(folder.listing(recursive))


class Folder:
    """A directory tree that executors access through a PyArrow file system: local, HDFS, S3, GCS or Azure."""

    def __init__(self, spark: SparkSession, root: str):
        if not paths.exists(spark, root):
            raise FileNotFoundError(f"There is no folder {root}.")
        self.spark = spark
        self.uri = paths.as_uri(spark, root)
        self.name = paths.qualify_path(spark, root).rpartition("/")[2]

    def listing(self, recursive: bool = True) -> DataFrame:
        """List the ``relative`` path, ``modified_at`` and ``size`` of every file."""
        uri = self.uri
        schema = StructType.fromDDL(f"{_LISTING_SCHEMA}, is_folder boolean")
        arrow_schema = to_arrow_schema(schema)

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
            for prefix in (
                prefix for batch in batches for prefix in batch["prefix"].to_pylist()
            ):
                entries = file_system.get_file_info(
                    pyarrow.fs.FileSelector(f"{root}/{prefix}")
                )
                rows = [
                    (prefix + e.base_name, e.mtime, e.size, e.type == e.type.Directory)
                    for e in entries
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(arrow_schema))
                )

        folders_df = self.spark.range(1, numPartitions=1).select(
            lit("").alias("prefix")
        )
        level_dfs = []
        while True:
            level_dfs.append(materialize(folders_df.mapInArrow(list_folders, schema)))
            folders_df = (
                level_dfs[-1]
                .where("is_folder")
                .select(concat("relative", lit("/")).alias("prefix"))
            )
            if not recursive or not (n_folders := folders_df.count()):
                return (
                    reduce(DataFrame.unionByName, level_dfs)
                    .where("not is_folder")
                    .drop("is_folder")
                )
            folders_df = folders_df.repartition(
                min(n_folders, self.spark.sparkContext.defaultParallelism)
            )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed files lazily, opening a file only if its ``content`` column is used.

        ``content`` is null if the file is missing or access is denied. A file's collection is its top-level directory.
        Files directly under the root have the path ``./name`` and belong to a collection named after the root.
        """
        uri, relative_path = self.uri, col("relative")

        @arrow_udf("binary")
        def read_contents(file_paths: pa.Array) -> pa.Array:
            file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
            return pa.array(
                [
                    _read(file_system, f"{root}/{path}")
                    for path in file_paths.to_pylist()
                ],
                pa.binary(),
            )

        n_files, cost_bytes = listing_df.agg(
            count("*"), F.sum(col("size") + _OPEN_COST_BYTES)
        ).first()
        n_partitions = max(
            min(n_files, self.spark.sparkContext.defaultParallelism),
            (cost_bytes or 0) // _BYTES_PER_TASK + 1,
        )
        is_nested = relative_path.contains("/")
        return listing_df.repartition(n_partitions, "relative").select(
            when(is_nested, relative_path)
            .otherwise(concat(lit("./"), relative_path))
            .alias("path"),
            when(is_nested, substring_index(relative_path, "/", 1))
            .otherwise(self.name)
            .alias("collection"),
            "modified_at",
            read_contents(relative_path).alias("content"),
        )

    def announce(self, manifest_dir: str, files_per_batch: int) -> None:
        """Append newly discovered files to the Parquet manifest in ``manifest_dir``, one part file per batch."""
        new_files_df = self.listing()
        is_first_run = not paths.exists(self.spark, manifest_dir)
        if not is_first_run:
            manifest_df = self.spark.read.schema(_LISTING_SCHEMA).parquet(
                paths.literal(manifest_dir)
            )
            new_files_df = materialize(
                new_files_df.join(manifest_df, "relative", "left_anti")
            )
        if is_first_run or not new_files_df.isEmpty():
            new_files_df.hint("rebalance").write.option(
                "maxRecordsPerFile", files_per_batch
            ).parquet(manifest_dir, mode="append")

    def arrivals(self, manifest_dir: str) -> DataFrame:
        """Read the manifest in ``manifest_dir`` as a stream of file listings."""
        return (
            self.spark.readStream.schema(_LISTING_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(paths.literal(manifest_dir))
        )


def _read(file_system: pyarrow.fs.FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except (FileNotFoundError, PermissionError):
        return None
