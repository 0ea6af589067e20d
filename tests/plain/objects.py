"""Expected results of the S3 event notification jobs, computed by processing invocations sequentially."""

from datetime import UTC, datetime
from urllib.parse import unquote_plus

from tests.plain import (
    get_nested,
    reference_job,
    group_by,
    select_fields,
    parse_strict_json,
)
from tests.plain.uploads import objects, whole
from tests.support import ANY_TEXT, march_timestamp

RECORD_POSITION_COLUMNS = "invocation_id message_index record_index"


def iter_invocations(tables):
    for invocation in sorted(
        tables["notifications"],
        key=lambda row: (row["received_at"], row["invocation_id"]),
    ):
        yield invocation, get_nested(
            parse_strict_json(invocation["payload"]), "Records", kind=list
        ) or []


def parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def get_s3_location(record):
    return get_nested(record, "s3", "bucket", "name", kind=str), get_nested(
        record, "s3", "object", "key", kind=str
    )


def extension(key):
    return key.rpartition(".")[2] if "." in key else ""


def is_object_created(record):
    return (record["event_name"] or "").startswith("ObjectCreated:")


def make_catalog_entry(s3_object, **extra_fields):
    return select_fields(s3_object, "bucket s3_key last_modified") | {
        "file_size": s3_object["size_bytes"],
        **extra_fields,
    }


@reference_job(RECORD_POSITION_COLUMNS)
def decode_object_events(tables):
    body_paths = {"queue": ["body"], "topic": ["Sns", "Message"]}
    for invocation, messages in iter_invocations(tables):
        for i, message in enumerate(
            messages if invocation["channel"] in body_paths else []
        ):
            event = parse_strict_json(
                get_nested(message, *body_paths[invocation["channel"]], kind=str)
            )
            for j, record in enumerate(get_nested(event, "Records", kind=list) or []):
                (bucket, key), size = get_s3_location(record), get_nested(
                    record, "s3", "object", "size"
                )
                if bucket and key and get_nested(event, "Event") != "s3:TestEvent":
                    yield select_fields(
                        invocation, "invocation_id channel received_at"
                    ) | {
                        "message_index": i,
                        "record_index": j,
                        "bucket": bucket,
                        "raw_key": key,
                        "s3_key": unquote_plus(key),
                        "event_name": get_nested(record, "eventName", kind=str),
                        "event_time": parse_timestamp(record.get("eventTime")),
                        "event_size": whole(size, bits=63),
                    }


@reference_job(RECORD_POSITION_COLUMNS)
def parse_topic_events(tables):
    fields = f"{RECORD_POSITION_COLUMNS} received_at bucket raw_key event_name event_time event_size"
    return (
        select_fields(record, fields)
        for record in decode_object_events(tables)
        if record["channel"] == "topic"
    )


@reference_job(RECORD_POSITION_COLUMNS)
def filter_object_events(tables):
    return (
        row
        for row in decode_object_events(tables)
        if is_object_created(row) and row["s3_key"].startswith("uploads/")
    )


@reference_job(RECORD_POSITION_COLUMNS)
def enrich_object_events(tables):
    for record in decode_object_events(tables):
        s3_object = objects(tables).get((record["bucket"], record["s3_key"]))
        metadata = {
            "file_size": get_nested(s3_object, "size_bytes"),
            "last_modified": get_nested(s3_object, "last_modified"),
        }
        yield select_fields(
            record, f"{RECORD_POSITION_COLUMNS} bucket s3_key event_size"
        ) | metadata


def lookup_stored_object(tables, record):
    return objects(tables).get(
        (
            record["bucket"],
            record["s3_key" if record["channel"] == "queue" else "raw_key"],
        )
    )


def build_catalog(tables, channel):
    catalog = {}
    for record in decode_object_events(tables):
        if record["channel"] == channel and (
            s3_object := lookup_stored_object(tables, record)
        ):
            catalog[s3_object["s3_key"]] = make_catalog_entry(
                s3_object, processed_at=record["received_at"]
            )
    return catalog.values()


@reference_job("s3_key")
def catalog_queue_events(tables):
    return build_catalog(tables, "queue")


@reference_job("s3_key")
def catalog_topic_events(tables):
    return (
        row | {"extension": extension(row["s3_key"])}
        for row in build_catalog(tables, "topic")
    )


@reference_job("invocation_id message_index")
def parse_queue_events(tables):
    for invocation, messages in iter_invocations(tables):
        for i, message in enumerate(
            messages if invocation["channel"] == "queue" else []
        ):
            event = (
                message
                if get_nested(message, "body") in (None, "")
                else parse_strict_json(message["body"])
            )
            if get_nested(event, "Event") != "s3:TestEvent":
                bucket, key = get_s3_location(
                    (get_nested(event, "Records", kind=list) or [None])[0]
                )
                first_record = {
                    "bucket": bucket,
                    "raw_key": key,
                    "problem": None if bucket and key else ANY_TEXT,
                }
                yield select_fields(invocation, "invocation_id received_at") | {
                    "message_index": i
                } | first_record


@reference_job("s3_key")
def catalog_first_queue_records(tables):
    catalog, failed_invocations = {}, set()
    for message in parse_queue_events(tables):
        key = message["raw_key"]
        if not (s3_object := objects(tables).get((message["bucket"], key))):
            failed_invocations.add(message["invocation_id"])
        elif message["invocation_id"] not in failed_invocations:
            catalog[key] = make_catalog_entry(
                s3_object,
                processed_at=message["received_at"],
                extension=key.rpartition(".")[2],
            )
    return catalog.values()


@reference_job("invocation_id")
def count_processed_events(tables):
    records_by_invocation = group_by(
        decode_object_events(tables), lambda record: record["invocation_id"]
    )
    for invocation, messages in iter_invocations(tables):
        written_flags = [
            bool(lookup_stored_object(tables, record))
            for record in records_by_invocation[invocation["invocation_id"]]
        ]
        counts = {
            "n_messages": len(messages),
            "n_records": len(written_flags),
            "n_written": sum(written_flags),
        }
        yield select_fields(invocation, "invocation_id channel") | counts


@reference_job("bucket s3_key")
def upsert_object_events(tables):
    def recency_key(record):
        return (
            record["event_time"] or datetime.min.replace(tzinfo=UTC),
            *select_fields(record, RECORD_POSITION_COLUMNS).values(),
        )

    for records in group_by(
        decode_object_events(tables),
        lambda record: (record["bucket"], record["s3_key"]),
    ).values():
        latest = max(records, key=recency_key)
        existed = any(record["received_at"] < march_timestamp(16) for record in records)
        change = (
            "inserted"
            if not existed
            else (
                "unchanged"
                if latest["received_at"] < march_timestamp(16)
                else "updated"
            )
        )
        yield select_fields(
            latest, "bucket s3_key event_name event_time event_size"
        ) | {"change": change}


@reference_job("bucket s3_key")
def backfill_unnotified_objects(tables):
    monitored_buckets = {record["bucket"] for record in decode_object_events(tables)}
    notified_objects = {
        (record["bucket"], record["s3_key"]) for record in filter_object_events(tables)
    }
    for (bucket, key), s3_object in objects(tables).items():
        if (
            bucket in monitored_buckets
            and key.startswith("uploads/")
            and (bucket, key) not in notified_objects
        ):
            yield make_catalog_entry(s3_object, extension=extension(key))


@reference_job("bucket s3_key")
def stream_object_catalog(tables):
    last_received_at = {
        (record["bucket"], record["s3_key"]): record["received_at"]
        for record in filter_object_events(tables)
    }
    for location in last_received_at.keys() & objects(tables).keys():
        yield make_catalog_entry(
            objects(tables)[location],
            processed_at=last_received_at[location],
            extension=extension(location[1]),
        )
