"""Parse object store notifications, where a payload contains messages and each message's text contains records.

Both levels are parsed as strict JSON with explicit schemas, in the JVM and without a shuffle. All functions support
both streaming and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, posexplode_outer, when
from pyspark.sql.types import StructType

from docflow.functions import json
from docflow.functions.evaluation import block_filter_pushdown
from docflow.functions.keys import decode_key

PAYLOAD_SCHEMA = "Records array<variant>"
MESSAGE_SCHEMA = "body string, Sns struct<Message:string>"
EVENT_SCHEMA = (
    "Event string, Records array<struct<eventName:string,eventTime:timestamp,"
    "s3:struct<bucket:struct<name:string>,object:struct<key:string,size:bigint>>>>"
)
TEST_EVENT = "s3:TestEvent"
CREATION_PREFIX = "ObjectCreated:"

# Sort columns that reproduce the order in which a handler receives records.
ARRIVAL_ORDER = ("received_at", "invocation_id", "message_index", "record_index")

_TEST_EVENT_REASON = "test event"


def parse_notifications(
    notifications: DataFrame, bare_events: bool = False
) -> DataFrame:
    """Flatten notifications to one row per record, plus one per payload or message without records.

    ``problem`` is null for a record with a bucket and a key. Otherwise it describes the error, and ``raw`` holds
    the invalid text. With ``bare_events``, a message without a body is parsed as the event itself.
    """
    event, record = col("event"), col("record")
    events = _explode_messages(notifications, bare_events).withColumn(
        "event", json.parse_as(col("text"), EVENT_SCHEMA)
    )
    is_test = event["Event"].eqNullSafe(TEST_EVENT)
    message_problem = (
        when(is_test, _TEST_EVENT_REASON)
        .when(array_size(event["Records"]) > 0, None)
        .when(event.isNotNull(), "the message has no record")
        .when(col("text") != "", "the message is not a JSON object")
        .when(col("message_index").isNotNull(), "the message has no text")
        .otherwise("the payload is not JSON with a list of messages")
    )
    bucket = record["s3"]["bucket"]["name"]
    key = record["s3"]["object"]["key"]
    is_incomplete = ~((bucket != "") & (key != "")).eqNullSafe(True)
    parsed = (
        block_filter_pushdown(events, "event")
        .withColumn("problem", message_problem)
        .withColumn(
            "raw", when(col("problem").isNotNull(), coalesce("text", "empty_payload"))
        )
        .withColumn("records", when(~is_test, event["Records"]))
        .select("*", posexplode_outer("records").alias("record_index", "record"))
        .select(
            "invocation_id",
            "message_index",
            "record_index",
            "channel",
            "received_at",
            bucket.alias("bucket"),
            key.alias("raw_key"),
            decode_key(key).alias("s3_key"),
            record["eventName"].alias("event_name"),
            record["eventTime"].alias("event_time"),
            record["s3"]["object"]["size"].alias("event_size"),
            "n_messages",
            coalesce(
                "problem", when(is_incomplete, "the record lacks a bucket or key")
            ).alias("problem"),
            coalesce("raw", when(is_incomplete, json.serialize(record))).alias("raw"),
        )
    )
    return block_filter_pushdown(parsed, "problem", "s3_key")


def _explode_messages(notifications: DataFrame, bare_events: bool) -> DataFrame:
    """Explode payloads to one row per message, extracting ``text`` from the channel-specific field."""
    channel = col("channel")
    message = col("message")
    payloads = notifications.withColumn(
        "listed", json.parse_as(col("payload"), PAYLOAD_SCHEMA)["Records"]
    )
    fields = json.read_as(message, StructType.fromDDL(MESSAGE_SCHEMA))
    text = when(channel == "queue", fields["body"]).when(
        channel == "topic", fields["Sns"]["Message"]
    )
    if bare_events:
        has_body = json.get_field(message, "body").try_cast("string") != ""
        text = when(has_body, text).otherwise(json.serialize(message))
    # Compute these before the explode, which would otherwise copy the whole payload to every message.
    with_counts = payloads.withColumn(
        "n_messages", coalesce(array_size("listed"), lit(0))
    )
    with_counts = with_counts.withColumn(
        "empty_payload", when(col("n_messages") == 0, col("payload"))
    )
    messages = with_counts.select(
        "*", posexplode_outer("listed").alias("message_index", "message")
    )
    return messages.withColumn("text", text).drop("payload", "listed", "message")


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from parsed notifications."""
    return parsed.filter("problem is null").drop("n_messages", "problem", "raw")


def get_first_records(parsed: DataFrame) -> DataFrame:
    """Return each message's first record, or a row describing its ``problem``. Test events are excluded."""
    first_records = parsed.filter(
        "message_index is not null and coalesce(record_index, 0) = 0"
    )
    return first_records.filter(~col("problem").eqNullSafe(_TEST_EVENT_REASON))


def get_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the rows to quarantine, each with a ``reason``. Test events are expected, so they are excluded."""
    return parsed.filter(col("problem") != _TEST_EVENT_REASON).select(
        *ARRIVAL_ORDER, col("problem").alias("reason"), "raw"
    )


def is_creation(prefix: str = "", suffix: str = "") -> Column:
    """Check whether a record is an object creation event whose decoded key matches ``prefix`` and ``suffix``."""
    key = col("s3_key")
    return (
        col("event_name").startswith(CREATION_PREFIX)
        & key.startswith(prefix)
        & key.endswith(suffix)
    )
