"""Path utilities for any file system supported by the cluster's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def literal(path: str) -> str:
    """Escape glob characters in a path. Spark's readers treat every path as a glob; its writers do not."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a directory that this application just created for deletion when the application exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    file_system.deleteOnExit(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a percent-encoded URI that PyArrow can open in a task."""
    return quote(qualify_path(spark, path), safe="/:@")


class GlobMatches(Sequence[str]):
    """The paths that match a glob, in ascending order. Each path is fetched lazily from the JVM."""

    def __init__(self, spark: SparkSession, glob: str):
        file_system, hadoop_path = _resolve_hadoop_path(spark, glob)
        self._found = file_system.globStatus(hadoop_path) or []

    def __len__(self) -> int:
        return len(self._found)

    def __getitem__(self, place: int) -> str:
        return self._found[place].getPath().toString()
