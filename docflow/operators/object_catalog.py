"""Maintain object catalogs from notifications that may be late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from docflow.functions.keys import extension
from docflow.operators import notifications
from docflow.operators.joins import adaptive_join, salted_join
from docflow.operators.notifications import ARRIVAL_ORDER
from docflow.operators.ordering import latest_per_key
from docflow.session import materialize, materialize_with_counts
from docflow.sources.objects import OBJECT, ObjectStore
from docflow.sources.store import Table, Workspace

CATALOG_SCHEMA = (
    "bucket string, s3_key string, file_size bigint, last_modified timestamp, received_at timestamp, "
    "invocation_id bigint, message_index int, record_index int"
)


def _to_catalog_columns(inventory: DataFrame) -> DataFrame:
    return inventory.withColumnRenamed("size_bytes", "file_size")


def with_object_metadata(events: DataFrame, store: ObjectStore) -> DataFrame:
    """Add ``file_size`` and ``last_modified`` to materialized ``events``. Both are null if the object is missing."""
    return salted_join(
        events, _to_catalog_columns(store.look_up(events)), OBJECT, "invocation_id"
    )


def upsert_latest(
    table: Table, df: DataFrame, order_by: Sequence[str], tag: str = ""
) -> None:
    """Idempotently upsert the latest row per key by ``order_by``. Stored rows are only replaced by newer ones."""
    latest = latest_per_key(df, table.key, order_by)
    if not table.exists():
        table.overwrite(latest, tag)
        return
    stored_versions = table.read_for(df).select(
        *table.key, struct(*order_by).alias("_stored")
    )
    is_newer = col("_stored").isNull() | (struct(*order_by) > col("_stored"))
    updates = latest.join(stored_versions, table.key, "left").filter(is_newer)
    table.upsert(updates.select(*df.columns), tag)


class ObjectCatalog:
    """Manages the workspace table ``name`` (one row per ``key``), plus ``<name>_quarantine`` and ``<name>_loads``."""

    def __init__(self, workspace: Workspace, name: str, key: Sequence[str] = OBJECT):
        self.workspace = workspace
        self.name = name
        self.table = workspace.table(name, CATALOG_SCHEMA, key=key)

    def read(self, no_extension: Column | str = "") -> DataFrame:
        """Read the catalog, using ``no_extension`` as the extension for keys without a dot."""
        return self.table.read().select(
            *OBJECT,
            "file_size",
            "last_modified",
            col("received_at").alias("processed_at"),
            extension(col("s3_key"), no_extension).alias("extension"),
        )

    def load(
        self,
        events: DataFrame,
        malformed: DataFrame,
        store: ObjectStore,
        tag: str = "",
        **metrics: int,
    ) -> tuple[DataFrame, dict[str, int]]:
        """Upsert the records whose object exists, and quarantine the rest along with the ``malformed`` input.

        Records are deduplicated to the latest per object before the lookup join, so a hot key costs one row per task.
        A tagged load is a micro-batch and appends to the quarantine and loads tables; an untagged one overwrites them.
        Returns the matched objects and the load report: the caller's ``metrics``, ``n_written`` and ``n_objects``.
        """
        latest_arrival = F.max(struct(*ARRIVAL_ORDER)).alias("_last")
        object_exists = isnotnull("file_size")
        per_object = events.groupBy(*OBJECT).agg(
            latest_arrival, F.count("*").alias("n_records")
        )
        inventory = _to_catalog_columns(store.look_up(events))
        enriched, counts = materialize_with_counts(
            per_object.select(*OBJECT, "_last.*", "n_records").join(
                inventory, OBJECT, "left"
            ),
            n_written=F.sum(when(object_exists, col("n_records"))),
            n_objects=count_if(object_exists),
        )
        missing = enriched.filter(~object_exists).select(
            *ARRIVAL_ORDER,
            lit("the object does not exist").alias("reason"),
            concat_ws("/", *OBJECT).alias("raw"),
        )
        metric_columns = [
            lit(count).cast("long").alias(name)
            for name, count in (metrics | counts).items()
        ]
        self.upsert(enriched.filter(object_exists), tag)
        self.workspace.report(
            f"{self.name}_quarantine", malformed.unionByName(missing), tag
        )
        self.workspace.report(
            f"{self.name}_loads",
            self.workspace.spark.range(1, numPartitions=1).select(*metric_columns),
            tag,
        )
        return enriched.filter(object_exists), metrics | counts

    def upsert(self, records: DataFrame, tag: str = "") -> None:
        """Upsert records that already have object metadata, keeping the latest per key by arrival order."""
        upsert_latest(
            self.table, records.select(*self.table.schema.names), ARRIVAL_ORDER, tag
        )


def simulate_fail_fast_handler(parsed: DataFrame, store: ObjectStore) -> DataFrame:
    """Simulate a handler that reads only each message's first record and stops at the first error.

    Returns one row per message, without decoding keys. ``failed_at`` is the index of the invocation's first message
    that is malformed or refers to a missing object. ``counted`` is true for messages processed before any failure.
    """
    first_records = notifications.get_first_records(parsed)
    keyed = materialize(
        first_records.select(
            *ARRIVAL_ORDER, "bucket", col("raw_key").alias("s3_key"), "problem"
        )
    )
    problem = coalesce(
        "problem", when(col("file_size").isNull(), "the object does not exist")
    )
    # An invocation's messages all come from one payload, so each window partition is bounded by the size of a row.
    failed_at = F.min(when(problem.isNotNull(), col("message_index"))).over(
        Window.partitionBy("invocation_id")
    )
    validated = with_object_metadata(keyed, store).withColumns(
        {"problem": problem, "failed_at": failed_at}
    )
    return validated.withColumn(
        "counted", col("failed_at").isNull() | (col("message_index") < col("failed_at"))
    )


def count_per_invocation(parsed: DataFrame, store: ObjectStore) -> DataFrame:
    """Count messages received, records read and records written per invocation. Only the queue handler decodes keys."""
    is_valid = col("problem").isNull()
    key = when(col("channel") == "queue", col("s3_key")).otherwise(col("raw_key"))
    keyed = materialize(
        parsed.select(
            "invocation_id",
            "channel",
            "n_messages",
            "bucket",
            when(is_valid, key).alias("s3_key"),
        )
    )
    return (
        with_object_metadata(keyed, store)
        .groupBy("invocation_id", "channel", "n_messages")
        .agg(
            F.count("s3_key").cast("int").alias("n_records"),
            F.count("file_size").cast("int").alias("n_written"),
        )
    )


def find_unnotified_objects(
    store: ObjectStore, events: DataFrame, prefix: str
) -> DataFrame:
    """Return catalog records for objects under ``prefix`` that have no creation event.

    Only buckets that appear in ``events`` are checked, since other buckets may not send notifications at all.
    """
    has_creation_event = bool_or(
        col("event_name").startswith(notifications.CREATION_PREFIX)
    )
    notified = materialize(
        events.groupBy(*OBJECT).agg(has_creation_event.alias("created"))
    )
    candidates = _to_catalog_columns(
        store.inventory(events.sparkSession, prefix=prefix)
    )
    monitored = adaptive_join(
        candidates, notified.select("bucket").distinct(), ["bucket"], "s3_key", "inner"
    )
    unnotified = monitored.join(notified.filter("created"), OBJECT, "left_anti")
    return unnotified.withColumn("extension", extension(col("s3_key")))
