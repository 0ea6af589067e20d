"""The persistent upload catalog, updated by the API jobs, the event log and the worker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, struct, when

from docflow.functions.evaluation import block_filter_pushdown
from docflow.operators import lifecycle
from docflow.schemas import TABLES, get_column_names
from docflow.session import materialize
from docflow.sources.store import DELETED, Workspace
from docflow.sources.tables import read_table

# Besides its public columns, each row has version columns recording when its mutable fields were last set. Every writer
# sets them and preserves newer values, so late or duplicate messages cannot revert any writer's update.
_VERSION_TYPE = "struct<at:timestamp,id:bigint>"
_COLUMNS_BY_VERSION_FIELD = {
    "status_at": ("status",),
    "error_at": ("error",),
    "success_at": ("completed_time", "extracted_metadata"),
    "last_job": (),
}
_STORED_SCHEMA = ", ".join(
    [
        TABLES["uploads"],
        "in_snapshot boolean",
        *(f"{name} {_VERSION_TYPE}" for name in _COLUMNS_BY_VERSION_FIELD),
    ]
)


def _build_version(timestamp_column: str, sequence_id: str | Column) -> Column:
    return struct(timestamp_column, sequence_id).cast(_VERSION_TYPE)


def _status_update_columns(status: str, version: Column) -> list[Column]:
    """Build the columns for an update that sets the status and clears the error."""
    null_error = lit(None).cast("string").alias("error")
    return [
        lit(status).alias("status"),
        version.alias("status_at"),
        null_error,
        version.alias("error_at"),
    ]


def _cast_version_columns(changes: DataFrame) -> DataFrame:
    return changes.withColumns(
        {
            name: col(name).cast(_VERSION_TYPE)
            for name in _COLUMNS_BY_VERSION_FIELD
            if name in changes.columns
        }
    )


class UploadCatalog:
    """Manages a workspace's ``uploads`` and ``deleted_uploads`` tables.

    ``uploads`` is initialized from ``snapshot``. ``deleted_uploads`` holds a tombstone (id and object key) for every
    deleted file, so that replayed requests or events cannot recreate it.
    """

    def __init__(self, workspace: Workspace, snapshot: DataFrame | None = None):
        self.table = workspace.table("uploads", _STORED_SCHEMA, key=["file_id"])
        self.deleted = workspace.table(
            "deleted_uploads", "file_id string, s3_key string", key=["file_id"]
        )
        if snapshot is not None and not self.table.exists():
            self.table.overwrite(
                self.deleted.unknown(snapshot).withColumn("in_snapshot", lit(True))
            )

    def read(self) -> DataFrame:
        """Read the catalog with the public ``uploads`` schema."""
        return self.table.read().select(*get_column_names("uploads"))

    def current_rows(self, batch: DataFrame) -> DataFrame:
        """Return the stored rows and versions for a materialized batch's files, materialized to avoid further reads."""
        return materialize(
            self.table.read_for(batch).join(batch, "file_id", "left_semi")
        )

    @staticmethod
    def snapshot_files(current: DataFrame) -> DataFrame:
        """Filter ``current_rows`` to files from the snapshot, with the public ``uploads`` schema."""
        return current.filter("in_snapshot").select(*get_column_names("uploads"))

    def ever_held(self) -> DataFrame:
        """Return the ``file_id`` and ``s3_key`` of all current and deleted files."""
        return (
            self.read()
            .select("file_id", "s3_key")
            .union(self.deleted.read())
            .distinct()
        )

    def register(self, files: DataFrame) -> None:
        """Insert new files, skipping any that already exist or were deleted."""
        self.table.insert_new(self.deleted.unknown(files))

    def remove(self, files: DataFrame) -> None:
        """Permanently delete files. Expects one row per file, with ``file_id`` and ``s3_key``."""
        self._remember(files)
        if self.table.exists():
            self.table.delete(files)

    def apply_log(self, snapshot: DataFrame, events: DataFrame) -> None:
        """Update the catalog from the full log of events since its snapshot."""
        if self.table.exists():
            self.merge(
                lifecycle.compute_changes(snapshot, lifecycle.summarize_events(events))
            )
        else:
            files = materialize(
                _cast_version_columns(
                    self.deleted.unknown(lifecycle.replay_event_log(snapshot, events))
                )
            )
            self._remember(files.filter(f"existed and {DELETED}"))
            self.table.overwrite(files.filter(~col(DELETED)).drop(DELETED, "existed"))

    def merge(
        self, changes: DataFrame, tag: str = "", current: DataFrame | None = None
    ) -> None:
        """Merge ``lifecycle.compute_changes`` output per field, preserving values from a later job, retry or transfer.

        A late-arriving request may be a file's earliest. It then replaces the file's request fields, or deletes the
        file if it is rejected. Pass these files' ``current_rows`` as ``current`` to avoid a table read.
        """
        changes = materialize(_cast_version_columns(changes))
        tombstones = self.deleted.read_for(changes).select(
            "file_id", lit(True).alias("removed")
        )
        self._remember(changes.filter(f"existed and {DELETED}"))
        updates = changes.join(tombstones, "file_id", "left").withColumn(
            DELETED, coalesce("removed", DELETED)
        )
        self._update(
            updates,
            self.table.read_for(changes) if current is None else current,
            tag,
            how="left",
        )

    def mark_queued(self, events: DataFrame) -> None:
        """Set files with ``queued`` events to ``processing`` and clear their errors, unless newer values are stored."""
        latest = events.groupBy("file_id").agg(
            F.max(_build_version("event_time", "event_id")).alias("mark")
        )
        self._update(
            latest.select(
                "file_id", *_status_update_columns("processing", col("mark"))
            ),
            self.table.read_for(events),
        )

    def reset(self, jobs: DataFrame) -> None:
        """Reset files to ``pending`` and clear their errors, versioned just before each new job's ``sent_at``.

        Previous results are retained until overwritten.
        """
        reset_version = _build_version("sent_at", lit(-(2**63)))
        updates = jobs.select(
            "file_id", *_status_update_columns("pending", reset_version)
        )
        self._update(updates, self.table.read_for(jobs), force=True)

    def record_outcomes(self, outcomes: DataFrame, tag: str = "") -> None:
        """Apply job outcomes in ``received_at`` and ``delivery_id`` order, regardless of batching or arrival order.

        The latest job sets the status and error. The latest completed job sets the completion time and metadata.
        """
        version = _build_version("received_at", "delivery_id").alias("mark")
        latest = outcomes.groupBy("file_id").agg(
            F.max(struct(version, "status", "error")).alias("job"),
            F.max(
                when(col("status") == "completed", struct(version, "metadata"))
            ).alias("success"),
        )
        updates = latest.selectExpr(
            "file_id",
            "job.status",
            "job.error",
            *[f"job.mark as {name}" for name in ("status_at", "error_at", "last_job")],
            "success.mark as success_at",
            "success.mark.at as completed_time",
            "success.metadata as extracted_metadata",
        )
        self._update(updates, self.table.read_for(outcomes), tag)

    def _update(
        self,
        updates: DataFrame,
        current: DataFrame,
        tag: str = "",
        how: str = "inner",
        force: bool = False,
    ) -> None:
        """Merge ``updates`` (one row per file) into the table. ``current`` must include these files' stored rows.

        Versioned fields change only if the incoming version is newer than the stored one, or if ``force`` is set.
        With ``how`` set to ``left``, new files are inserted.
        """
        stored = col("stored")
        columns = self.table.schema.names
        values = {
            name: col(name) if name in updates.columns else stored[name]
            for name in columns
        }
        for version_field in _COLUMNS_BY_VERSION_FIELD.keys() & set(updates.columns):
            should_update = (
                lit(force)
                | stored.isNull()
                | coalesce(
                    col(version_field) > stored[version_field], isnotnull(version_field)
                )
            )
            values |= {
                name: when(should_update, col(name)).otherwise(stored[name])
                for name in _COLUMNS_BY_VERSION_FIELD[version_field]
            }
            values[version_field] = greatest(version_field, stored[version_field])
        is_deleted = col(DELETED) if DELETED in updates.columns else lit(False)
        merged_columns = [value.alias(name) for name, value in values.items()]
        has_changed = (
            when(is_deleted, stored.isNotNull())
            .otherwise(~stored.eqNullSafe(struct(*merged_columns)))
            .alias("differs")
        )
        existing = current.select("file_id", struct(*columns).alias("stored"))
        merged = updates.join(existing, "file_id", how).select(
            *merged_columns, is_deleted.alias(DELETED), has_changed
        )
        # Pushing the filter below this projection would make Spark infer a constraint for every subset of its columns.
        self.table.upsert(
            block_filter_pushdown(merged, "differs").filter("differs").drop("differs"),
            tag,
        )

    def _remember(self, files: DataFrame) -> None:
        # Call this before deleting, so that a failure in between cannot leave a deleted file without a tombstone.
        self.deleted.insert_new(files.select("file_id", "s3_key"))


def read_catalog(
    spark: SparkSession, data_dir: str, catalog_dir: str | None
) -> DataFrame:
    """Read the catalog from ``catalog_dir``, or the snapshot from ``data_dir`` if ``catalog_dir`` is None."""
    if catalog_dir is None:
        return read_table(spark, data_dir, "uploads")
    catalog = UploadCatalog(Workspace(spark, catalog_dir))
    if not catalog.table.exists():
        raise FileNotFoundError(f"No catalog has been written to {catalog_dir}.")
    return catalog.read()
