"""Checkpoint stage outputs so that an interrupted run can resume after the last completed stage."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from docflow.sources import paths

_log = logging.getLogger(__name__)


def fingerprint_input_files(tables: Sequence[DataFrame]) -> str:
    """Hash the path, size and modification time of every file that contributes rows. Reads no data columns."""
    scans = [
        table.select(table.metadataColumn("_metadata").alias("file"))
        for table in tables
    ]
    files = reduce(DataFrame.union, scans).select(
        "file.file_path", "file.file_size", "file.file_modification_time"
    )
    digest = files.distinct().agg(bit_xor(xxhash64(*files.columns))).first()[0] or 0
    return f"{digest % 2**64:016x}"


def load_or_compute(
    spark: SparkSession, prefix: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed Parquet checkpoint for ``prefix``, computing and writing it first if none exists.

    Each attempt writes to its own directory, so partial output from an interrupted one is ignored and needs no cleanup.
    """
    if success_markers := paths.GlobMatches(
        spark, f"{paths.literal(prefix)}-*/_SUCCESS"
    ):
        checkpoint_dir = success_markers[0].removesuffix("/_SUCCESS")
        _log.info("Reusing %s", checkpoint_dir)
    else:
        checkpoint_dir = f"{prefix}-{uuid.uuid4().hex}"
        compute().write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(checkpoint_dir)
        _log.info("Wrote %s", checkpoint_dir)
    return spark.read.parquet(paths.literal(checkpoint_dir))
