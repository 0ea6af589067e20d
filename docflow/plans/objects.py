"""Jobs that list an object store and build object catalogs from its event notifications.

Object sizes and timestamps come from ``store`` if provided, otherwise from ``stored_objects``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from docflow.operators import notifications, object_catalog
from docflow.operators.object_catalog import ObjectCatalog
from docflow.operators.storage_usage import usage_by_folder
from docflow.session import materialize, spread
from docflow.sources.objects import OBJECT, ObjectStore, open_store
from docflow.sources.store import Workspace
from docflow.sources.tables import read_table

_CATALOG_COLUMNS = ("s3_key", "bucket", "file_size", "last_modified", "processed_at")


def _load_notifications(
    spark: SparkSession,
    data_dir: str,
    channel: str | None = None,
    bare_events: bool = False,
) -> DataFrame:
    raw_notifications = read_table(spark, data_dir, "notifications")
    if channel:
        raw_notifications = raw_notifications.filter(col("channel") == channel)
    return notifications.parse_notifications(spread(raw_notifications), bare_events)


def inventory_object_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: Sequence[str] = (),
    prefix: str = "",
    store: ObjectStore | None = None,
) -> DataFrame:
    """List an object store without fetching content and report storage usage per folder.

    Lists only keys under ``prefix`` in the given ``buckets`` (all buckets by default). Writes ``object_inventory``.
    """
    inventory = (
        open_store(spark, data_dir, store).inventory(spark, buckets, prefix).distinct()
    )
    return usage_by_folder(
        Workspace(spark, out_dir).save("object_inventory", inventory)
    )


def decode_object_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse queue and topic notifications into one row per object event. Writes ``quarantined_notifications``."""
    parsed = materialize(_load_notifications(spark, data_dir))
    Workspace(spark, out_dir).report(
        "quarantined_notifications", notifications.get_malformed_records(parsed)
    )
    return notifications.get_valid_records(parsed)


def parse_queue_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse queue messages as the fail-fast handler does, returning each message's first record or its error."""
    first_records = notifications.get_first_records(
        _load_notifications(spark, data_dir, "queue", bare_events=True)
    )
    return first_records.select(
        "invocation_id", "message_index", "received_at", "bucket", "raw_key", "problem"
    )


def parse_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic messages as the topic handler does, returning every valid record with its raw, undecoded key."""
    return notifications.get_valid_records(
        _load_notifications(spark, data_dir, "topic")
    ).drop("channel", "s3_key")


def filter_object_events(
    spark: SparkSession, data_dir: str, *, prefix: str = "uploads/", suffix: str = ""
) -> DataFrame:
    """Return the object-created events that match a subscription's key prefix and suffix filters."""
    return notifications.get_valid_records(_load_notifications(spark, data_dir)).filter(
        notifications.is_creation(prefix, suffix)
    )


def enrich_object_events(
    spark: SparkSession, data_dir: str, *, store: ObjectStore | None = None
) -> DataFrame:
    """Enrich each event with its object's current size and modification time, or nulls if it no longer exists."""
    events = materialize(
        notifications.get_valid_records(_load_notifications(spark, data_dir))
    )
    return object_catalog.with_object_metadata(
        events, open_store(spark, data_dir, store)
    ).select(
        "invocation_id",
        "message_index",
        "record_index",
        *OBJECT,
        "event_size",
        "file_size",
        "last_modified",
    )


def _catalog_channel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    store: ObjectStore | None,
    channel: str,
    key_column: str,
) -> DataFrame:
    catalog = ObjectCatalog(
        Workspace(spark, out_dir), f"{channel}_catalog", key=["s3_key"]
    )
    parsed = materialize(_load_notifications(spark, data_dir, channel))
    events = notifications.get_valid_records(parsed).withColumn(
        "s3_key", col(key_column)
    )
    catalog.load(
        events,
        notifications.get_malformed_records(parsed),
        open_store(spark, data_dir, store),
    )
    return catalog.read()


def catalog_queue_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Build a catalog from queue notifications with one record per decoded key, regardless of bucket.

    Writes ``queue_catalog``, ``queue_catalog_loads`` and ``queue_catalog_quarantine``.
    """
    return _catalog_channel(spark, data_dir, out_dir, store, "queue", "s3_key").select(
        *_CATALOG_COLUMNS
    )


def catalog_topic_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Build a catalog from topic notifications with one record per raw key, including its file extension.

    Writes ``topic_catalog``, ``topic_catalog_loads`` and ``topic_catalog_quarantine``.
    """
    return _catalog_channel(spark, data_dir, out_dir, store, "topic", "raw_key").select(
        *_CATALOG_COLUMNS, "extension"
    )


def catalog_first_queue_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Run the fail-fast queue handler: catalog each message's first record, failing on the first invalid message.

    Writes ``first_record_catalog`` and ``failed_invocations``, which keeps each failed invocation's payload for redelivery.
    """
    workspace = Workspace(spark, out_dir)
    store = open_store(spark, data_dir, store)
    messages = materialize(
        object_catalog.simulate_fail_fast_handler(
            _load_notifications(spark, data_dir, "queue", bare_events=True), store
        )
    )
    catalog = ObjectCatalog(workspace, "first_record_catalog", key=["s3_key"])
    catalog.upsert(messages.filter("counted"))
    failures = messages.filter("message_index = failed_at").select(
        "invocation_id", "failed_at", col("problem").alias("reason")
    )
    workspace.report(
        "failed_invocations",
        read_table(spark, data_dir, "notifications").join(failures, "invocation_id"),
    )
    return catalog.read(no_extension=col("s3_key")).select(
        *_CATALOG_COLUMNS, "extension"
    )


def count_processed_events(
    spark: SparkSession, data_dir: str, *, store: ObjectStore | None = None
) -> DataFrame:
    """Count the messages received and the records written per handler invocation."""
    return object_catalog.count_per_invocation(
        _load_notifications(spark, data_dir), open_store(spark, data_dir, store)
    )


def upsert_object_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: datetime = datetime(2025, 3, 16, tzinfo=UTC),
) -> DataFrame:
    """Upsert notifications received at or after ``since`` into a table of the latest event per object.

    Writes ``latest_object_events``, initializing it from the earlier notifications if it does not exist.
    The ``change`` column marks each row as inserted, updated or unchanged.
    """
    table = Workspace(spark, out_dir).table("latest_object_events", key=OBJECT)
    order_by = ["event_time", "invocation_id", "message_index", "record_index"]
    events = notifications.get_valid_records(_load_notifications(spark, data_dir))
    events = materialize(
        events.select(*OBJECT, *order_by, "event_name", "event_size", "received_at")
    )
    is_new = col("received_at") >= since
    if not table.exists():
        object_catalog.upsert_latest(table, events.filter(~is_new), order_by)
    previous_state = table.read().select(*OBJECT, struct(*order_by).alias("before"))
    object_catalog.upsert_latest(table, events.filter(is_new), order_by)

    change_type = when(col("before").isNull(), "inserted").when(
        struct(*order_by) > col("before"), "updated"
    )
    merged = (
        table.read()
        .join(previous_state, OBJECT, "left")
        .withColumn("change", change_type.otherwise("unchanged"))
    )
    return merged.select(*OBJECT, "event_name", "event_time", "event_size", "change")


def backfill_unnotified_objects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefix: str = "uploads/",
    store: ObjectStore | None = None,
) -> DataFrame:
    """Backfill catalog records for stored objects with no creation notification. Writes ``backfilled_objects``."""
    events = notifications.get_valid_records(_load_notifications(spark, data_dir))
    unnotified_objects = object_catalog.find_unnotified_objects(
        open_store(spark, data_dir, store), events, prefix
    )
    return Workspace(spark, out_dir).save("backfilled_objects", unnotified_objects)
