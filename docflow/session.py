"""Spark session setup, library settings and the checkpoint directory shared by all executors."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.datasource import DataSource

from docflow.sources import paths


class Setting(NamedTuple):
    """An integer setting that can be overridden in the session configuration."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed and split across multiple tasks.
ROWS_PER_TASK = Setting("spark.docflow.rowsPerTask", 50_000)
# Data is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = Setting("spark.docflow.broadcastBytes", 32 * 1024 * 1024)
# Tile size for exact search: each tile compares about this many queries with this many candidates.
TILE_ROWS = Setting("spark.docflow.tileRows", 8192)
# Target bucket size for tables that are updated by key.
BUCKET_BYTES = Setting("spark.docflow.bucketBytes", 64 * 1024 * 1024)

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording call sites costs several JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches repeat their plans, so the generated classes should be compiled only once. This requires
    # more than the default 100 cache entries and a class loader shared by all sessions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state holds one row per active file, which can exhaust the heap after a backlog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
_NARROW_ROW_BYTES = 64
_MIN_BYTES_PER_TASK = 128 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session with the library's defaults. ``conf`` overrides any of them."""
    builder = SparkSession.builder.appName("docflow").config(
        map={**_STARTUP_DEFAULTS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def register_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source or sink for use from the calling thread, and return its format name."""
    spark.dataSource.register(source)
    # Spark resolves the name through the thread's active session, which is set only on the thread that created it.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    return source.name()


def get_io_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for I/O-bound work on small rows, such as downloads and model calls."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make it the session's checkpoint folder.

    Only a local session may leave it unset. It then gets a temporary folder that goes when the process ends.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="docflow-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for runs without an explicit output directory."""
    return f"{ensure_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .filter("false")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is not recomputed on reuse or after executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_counts(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and collect count and sum metrics in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, {name: observation.get.get(name) or 0 for name in metrics}


def materialize_to_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` as Parquet to restore accurate size statistics between loop iterations.

    A checkpoint inherits its plan's size estimate, which would compound with every join in every iteration. The output
    directory is deleted when the application exits.
    """
    output_dir = new_output_dir(df.sparkSession)
    df.write.parquet(output_dir, partitionBy=list(partition_by) or None)
    paths.delete_on_exit(df.sparkSession, output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(paths.literal(output_dir))


def limit_arrow_batch_size() -> None:
    """Cap the Arrow batch size, unless already configured, so Python workers can expand batches of full texts."""
    spark, (key, value) = SparkSession.active(), _ARROW_BATCH_BYTES
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate for ``df`` without running a job. It is very large if unknown."""
    statistics = df._jdf.queryExecution().optimizedPlan().stats()
    try:
        return statistics.sizeInBytes()
    except ValueError:
        # Each join multiplies the estimate, so it can exceed Python's digit limit for integer string conversion.
        return sys.maxsize


def fits_single_task(df: DataFrame) -> bool:
    """Return whether ``df`` is estimated to fit in a single task, in which case skew is negligible."""
    return (
        estimated_bytes(df) <= ROWS_PER_TASK.value(df.sparkSession) * _NARROW_ROW_BYTES
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to use the cluster. Large and tiny scans are returned unchanged.

    Call it on a plain scan before expensive per-row work: a Parquet row group is never split, so a small table
    would otherwise be processed by one task.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(scan)
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    too_few_splits = (
        n_partitions > 1
        and size_bytes < n_cores * _ROW_GROUP_BYTES
        and len(scan.inputFiles()) < n_partitions
    )
    return scan.repartition(n_partitions) if too_few_splits else scan
