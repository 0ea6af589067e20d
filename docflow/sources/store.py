"""Output tables, stored as plain Parquet with one new directory per commit.

Each write goes to ``<table>/commit=<number>-<kind>-<buckets>[-<tag>]`` and is committed once ``_SUCCESS`` exists. Files
are never modified or deleted, so an interrupted write leaves the previous version readable. Large tables that are
updated by key are hash-partitioned on that key, and a batch reads and rewrites only the buckets containing its keys.
Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from docflow.operators.joins import anti_join, prefilter_for_join
from docflow.session import (
    BUCKET_BYTES,
    empty_frame,
    estimated_bytes,
    new_output_dir,
    fits_single_task,
    materialize,
)
from docflow.sources import paths

_log = logging.getLogger(__name__)

# Tombstone flag: upserting a row with this set deletes its key.
DELETED = "_deleted"
MAX_FOLDERS_PER_BUCKET = 16
_BUCKET_COLUMN = "key_bucket"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Embedding values rarely repeat, so dictionary encoding only slows the write.
    "parquet.enable.dictionary#embedding.list.element": "false",
}


class _Commit(NamedTuple):
    number: int
    kind: str
    n_buckets: int
    tag: str
    folder: str


class Table:
    """A versioned Parquet table. ``key`` names the columns used for lookups, upserts and deletes.

    Writes take an optional ``tag`` and are skipped if a completed commit already has that tag, which makes
    micro-batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partition_by = list(partition_by)

    def version(self) -> int:
        """Return the latest completed commit number, or 0 if the table has never been written."""
        return next((commit.number for commit in self._finished()), 0)

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self.version() > 0

    def has(self, tag: str) -> bool:
        """Return whether a completed commit has this tag."""
        return bool(tag and self._tagged(tag))

    def read(self) -> DataFrame:
        """Return a snapshot that later writes do not affect. An unwritten table with a known schema reads as empty."""
        return self._scan(self._folders(range(self._n_buckets())))

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows needed to join with a materialized ``batch_df`` on the key, scanning only its buckets."""
        return prefilter_for_join(
            self._scan(self._folders(self._buckets_of(batch_df))), batch_df, self.key
        )

    def read_tagged(self, tag: str) -> DataFrame:
        """Return the rows that were appended with this tag."""
        return self._scan(self._tagged(tag))

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.exists():
            return df
        existing_keys_df = self._scan(self._folders(self._buckets_of(df))).select(
            *self.key
        )
        return df.join(existing_keys_df, self.key, "left_anti").select(*df.columns)

    def overwrite(self, df: DataFrame, tag: str = "") -> Table:
        """Replace all rows."""
        return self._write(df, "full", 1, tag)

    def append(self, df: DataFrame, tag: str = "") -> Table:
        """Append rows to the table."""
        return self._write(df, "append", self._n_buckets(), tag)

    def insert_new(self, df: DataFrame) -> Table:
        """Insert the rows whose key is not yet in the table."""
        return self.extend(self.unknown(df))

    def extend(self, df: DataFrame, tag: str = "") -> Table:
        """Append to a keyed table, compacting the affected buckets if they span too many directories."""
        buckets = self.rebucket()._buckets_of(df)
        if len(directories := self._folders(buckets)) <= MAX_FOLDERS_PER_BUCKET * len(
            buckets
        ):
            return self.append(df, tag)
        combined_df = self._scan(directories).unionByName(df, allowMissingColumns=True)
        return self._write(combined_df, "upsert", self._n_buckets(), tag, buckets)

    def upsert(
        self, df: DataFrame, tag: str = "", *, materialized: bool = False
    ) -> Table:
        """Replace all stored rows for each key in ``df``. Rows flagged ``DELETED`` are tombstones and are not written.

        ``df`` is used several times, so it is materialized here unless ``materialized`` indicates it already is.
        """
        if self.has(tag):
            return self
        df = df if materialized else materialize(df)
        upserts_df = (
            df.filter(f"{DELETED} is not true").drop(DELETED)
            if DELETED in df.columns
            else df
        )
        if not self.exists():
            return self.overwrite(upserts_df, tag)
        buckets = self.rebucket()._buckets_of(df)
        unchanged_df = anti_join(self._scan(self._folders(buckets)), df, self.key)
        return self._write(
            unchanged_df.unionByName(upserts_df, allowMissingColumns=True),
            "upsert",
            self._n_buckets(),
            tag,
            buckets,
        )

    def delete(self, keys_df: DataFrame, tag: str = "") -> Table:
        """Delete the rows with these keys."""
        return self.upsert(keys_df.select(*self.key, lit(True).alias(DELETED)), tag)

    def compact(self, n_buckets: int | None = None) -> Table:
        """Rewrite the current snapshot as well-sized files, so that readers can skip all older commits."""
        return self._write(
            self.read().hint("rebalance"), "full", n_buckets or self._n_buckets(), ""
        )

    def rebucket(self) -> Table:
        """Repartition into more buckets if a sample of the first few averages at least twice the target size."""
        n_buckets = self._n_buckets()
        target_bytes = BUCKET_BYTES.value(self.spark)
        sample = range(min(n_buckets, 4))
        if not self.exists() or estimated_bytes(
            self._scan(self._folders(sample))
        ) < 2 * target_bytes * len(sample):
            return self
        n_target_buckets = estimated_bytes(self.read()) // target_bytes
        return (
            self.compact(n_target_buckets)
            if n_target_buckets >= 2 * n_buckets
            else self
        )

    def _commits(self, name: str = "*") -> Iterator[_Commit]:
        """Yield commits newest first, including incomplete ones."""
        for commit_dir in reversed(
            paths.GlobMatches(self.spark, f"{paths.literal(self.path)}/commit={name}")
        ):
            number, kind, n_buckets, *tag = commit_dir.rpartition("/commit=")[2].split(
                "-", 3
            )
            yield _Commit(int(number), kind, int(n_buckets), "".join(tag), commit_dir)

    def _finished(self, name: str = "*") -> Iterator[_Commit]:
        return (
            commit
            for commit in self._commits(name)
            if paths.exists(self.spark, f"{commit.folder}/_SUCCESS")
        )

    def _tagged(self, tag: str) -> list[str]:
        return [
            commit.folder for commit in self._finished(f"*-{tag}") if commit.tag == tag
        ]

    def _n_buckets(self) -> int:
        return next((commit.n_buckets for commit in self._finished()), 1)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(
            xxhash64(
                *[col(name).cast(self.schema[name].dataType) for name in self.key]
            ),
            n_buckets,
        )

    def _buckets_of(self, df: DataFrame) -> list[int]:
        n_buckets = self._n_buckets()
        return (
            [row[0] for row in df.select(self._bucket(n_buckets)).distinct().collect()]
            if n_buckets > 1
            else [0]
        )

    def _bucket_folders(self, folder: str, n_buckets: int) -> dict[int, str]:
        matches = (
            paths.GlobMatches(self.spark, f"{paths.literal(folder)}/{_BUCKET_COLUMN}=*")
            if n_buckets > 1
            else None
        )
        return (
            {0: folder}
            if matches is None
            else {int(path.rpartition("=")[2]): path for path in matches}
        )

    def _folders(self, buckets: Collection[int]) -> list[str]:
        """Return the directories of each bucket's latest full rewrite and any subsequent appends."""
        pending_buckets, directories = set(buckets), []
        for commit in self._finished():
            bucket_dirs = self._bucket_folders(commit.folder, commit.n_buckets)
            directories += [
                directory
                for bucket, directory in bucket_dirs.items()
                if bucket in pending_buckets
            ]
            pending_buckets -= set() if commit.kind == "append" else bucket_dirs.keys()
            if commit.kind == "full" or not pending_buckets:
                break
        return directories

    def _scan(self, directories: list[str]) -> DataFrame:
        if self.schema is None:
            if not directories:
                raise FileNotFoundError(f"No table has been written to {self.path}.")
            self.schema = (
                self.spark.read.parquet(paths.literal(directories[0]))
                .drop(_BUCKET_COLUMN)
                .schema
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = (
            reader.parquet(*map(paths.literal, directories))
            if directories
            else empty_frame(self.spark, self.schema)
        )
        return df.select(*self.schema.names)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        n_buckets: int,
        tag: str,
        replaced: Collection[int] = (),
    ) -> Table:
        if self.schema is None and (kind == "full" or not self.exists()):
            self.schema = df.schema
        if self.has(tag):
            _log.info("%s has the write %s already", self.path, tag)
            return self
        # Include incomplete commits, so that a retry never writes into the partial output of an interrupted one.
        commit_number = next((commit.number for commit in self._commits()), 0) + 1
        commit_dir = (
            f"{self.path}/commit={commit_number:09d}-{kind}-{n_buckets}-{tag}".rstrip(
                "-"
            )
        )
        partition_by = self.partition_by
        if n_buckets > 1:
            df = df.withColumn(_BUCKET_COLUMN, self._bucket(n_buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            partition_by = [_BUCKET_COLUMN, *partition_by]
        df.write.options(**_WRITE_OPTIONS).parquet(
            commit_dir, partitionBy=partition_by or None
        )
        # An emptied bucket still needs a directory, or readers would fall back to its previous version.
        for bucket in (
            set(replaced) - self._bucket_folders(commit_dir, n_buckets).keys()
        ):
            paths.touch(self.spark, f"{commit_dir}/{_BUCKET_COLUMN}={bucket}/_EMPTY")
        paths.touch(self.spark, f"{commit_dir}/_SUCCESS")
        _log.info("Wrote %s", commit_dir)
        return self


class Workspace:
    """The root directory for a job's tables. Rerunning a job with the same directory resumes it."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_output_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of a table, model or checkpoint."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType | str | None = None, **layout: Sequence[str]
    ) -> Table:
        """Open a table, which need not exist yet. ``layout`` accepts ``key`` and ``partition_by``."""
        return Table(self.spark, self.path(name), schema, **layout)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        return self.table(name).overwrite(df).read()

    def report(self, name: str, df: DataFrame, tag: str = "") -> None:
        """Write a sparse side output, such as a quarantine table, rebalancing it to avoid one small file per task.

        Without a tag, the table is overwritten. With a tag, ``df`` is treated as a micro-batch and appended.
        """
        table = self.table(name)
        output_df = df if fits_single_task(df) else df.hint("rebalance")
        (table.append if tag else table.overwrite)(output_df, tag)
