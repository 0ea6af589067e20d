"""Tests for side outputs such as quarantine tables and reports.

All messages, replies and corrupt files here are synthetic.
"""

import json

from docflow.plans import assistants, catalog, indexing, metadata, objects, processing
from docflow.schemas import PDF, UPLOAD_BUCKET
from tests.plain import index_by
from tests.support import march_timestamp, pdf, stored, write_files, write_table


def get_column_by_key(rows, key_column, value_column):
    return {row[key_column]: row[value_column] for row in rows}


def write_notifications(data_dir):
    def make_s3_event(key):
        return json.dumps(
            {"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key}}}]}
        )

    test_event = '{"Event": "s3:TestEvent"}'
    batches = [
        [make_s3_event("here"), make_s3_event("here")],
        [make_s3_event("gone")],
        ["{cut"],
        [test_event],
        [make_s3_event("")],
        [""],
    ]
    payloads = [
        json.dumps({"Records": [{"body": body} for body in batch]}) for batch in batches
    ] + ["not JSON"]
    invocations = [
        {"invocation_id": i, "payload": payload} for i, payload in enumerate(payloads)
    ]
    write_table(
        data_dir,
        "notifications",
        [
            row | {"channel": "queue", "received_at": march_timestamp(1)}
            for row in invocations
        ],
    )
    write_table(
        data_dir, "stored_objects", [{"bucket": "b", "s3_key": "here", "size_bytes": 1}]
    )
    return payloads


def test_invalid_notifications_are_quarantined_with_reason(spark, tmp_path):
    write_notifications(tmp_path)
    objects.catalog_queue_events(spark, tmp_path, tmp_path)
    quarantine = stored(spark, tmp_path, "queue_catalog_quarantine")
    assert get_column_by_key(quarantine, "invocation_id", "reason") == {
        1: "the object does not exist",
        2: "the message is not a JSON object",
        4: "the record lacks a bucket or key",
        5: "the message has no text",
        6: "the payload is not JSON with a list of messages",
    }
    assert {"b/gone", "{cut", "not JSON"} <= index_by(quarantine, "raw").keys()
    assert stored(spark, tmp_path, "queue_catalog_loads") == [
        {"n_written": 2, "n_objects": 1}
    ]


def test_failed_invocations_keep_their_payload_for_redelivery(spark, tmp_path):
    payloads = write_notifications(tmp_path)
    objects.catalog_first_queue_records(spark, tmp_path, tmp_path)
    failed_payloads = get_column_by_key(
        stored(spark, tmp_path, "failed_invocations"), "invocation_id", "payload"
    )
    assert failed_payloads == {i: payloads[i] for i in (1, 2, 4, 5)}


def test_routed_messages_are_partitioned_by_outcome(spark, tmp_path):
    attempts = [("done", True), ("retry", False), *[("dead_letter", False)] * 3]
    deliveries = [
        {
            "delivery_id": i,
            "message_id": message_id,
            "body": message_id,
            "received_at": march_timestamp(i + 1),
            "acknowledged": acknowledged,
        }
        for i, (message_id, acknowledged) in enumerate(attempts)
    ]
    write_table(tmp_path, "job_deliveries", deliveries)
    processing.route_dead_letters(spark, tmp_path, tmp_path)
    for outcome in ("done", "retry", "dead_letter"):
        [partition_dir] = tmp_path.glob(f"routed_messages/*/outcome={outcome}")
        assert [
            row.body for row in spark.read.parquet(str(partition_dir)).collect()
        ] == [outcome]


def test_register_uploads_rejects_invalid_requests_and_is_idempotent(spark, tmp_path):
    request = {
        "kind": "requested",
        "event_time": march_timestamp(1),
        "user_id": "u",
        "file_name": "a.pdf",
        "file_type": PDF,
    }
    write_table(tmp_path, "uploads", [{"file_id": "old"}])
    write_table(
        tmp_path,
        "upload_events",
        [request | {"file_id": str(size), "file_size": size} for size in (0, 1)],
    )
    for _ in range(2):
        catalog.register_uploads(spark, tmp_path, tmp_path)
    assert sorted(
        row["file_id"] for row in stored(spark, tmp_path, "uploads", ["file_id"])
    ) == ["1", "old"]
    rejected = stored(spark, tmp_path, "rejected_requests")
    assert get_column_by_key(rejected, "file_id", "reject_reason") == {
        "0": "Invalid file size"
    }


def test_index_report_includes_every_file(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a/good.txt": b"text", "a/bad.txt": b"\xff", "a/notes.md": b"text"},
    )
    indexing.build_corpus_index(spark, input_dir, tmp_path)
    assert {
        row["path"]: (row["outcome"], row["reason"])
        for row in stored(spark, tmp_path, "index_report")
    } == {
        "a/good.txt": ("indexed", None),
        "a/bad.txt": ("failed", "not valid UTF-8"),
        "a/notes.md": ("unsupported", "unknown suffix"),
    }


def test_upload_index_is_redacted_and_sorted_by_user_id(spark, tmp_path):
    contents = {
        "c": pdf(["Mail c@b.example"]),
        "a": pdf(["Call 2025550143"]),
        "b": b"%PDF-cut",
    }
    files = [
        {"file_id": name, "user_id": name, "s3_key": name, "file_type": PDF}
        for name in contents
    ]
    write_table(tmp_path, "uploads", files)
    write_table(
        tmp_path,
        "stored_objects",
        [
            {"bucket": UPLOAD_BUCKET, "s3_key": name, "content": content}
            for name, content in contents.items()
        ],
    )
    indexing.index_redacted_uploads(spark, tmp_path, tmp_path)
    assert [row["text"] for row in stored(spark, tmp_path, "upload_index")] == [
        "Call <PHONE_NUMBER>",
        "Mail <EMAIL_ADDRESS>",
    ]
    assert [
        row["file_id"] for row in stored(spark, tmp_path, "unreadable_uploads")
    ] == ["b"]


def test_parsed_replies_preserve_numbers_not_representable_as_double(spark, tmp_path):
    text = f'{{"huge": 1e400, "long": {"1234567890" * 5}}}'
    write_table(
        tmp_path,
        "model_replies",
        [{"reply_id": 1, "task": "extract", "reply": f"```json\n{text}\n```"}],
    )
    assert metadata.parse_model_json(spark, tmp_path).first().metadata == text


def write_conversation(data_dir, app, exchanges):
    prompts = [
        {"prompt_id": i, "app": app, "text": text}
        for i, (text, _) in enumerate(exchanges)
    ]
    replies = [
        {"reply_id": i, "prompt_id": i, "task": app, "reply": reply}
        for i, (_, reply) in enumerate(exchanges)
    ]
    write_table(data_dir, "prompts", prompts)
    write_table(data_dir, "model_replies", replies)


def test_every_complaint_is_diagnosed_or_quarantined(spark, tmp_path):
    valid_reply = '{"valid_problem": "no"}'
    exchanges = [
        ("a fault", valid_reply),
        ("hello", valid_reply),
        ("a fault", None),
        ("a fault", "{you idiot}"),
        ("a fault", "eh"),
    ]
    write_conversation(tmp_path, "diagnosis", exchanges)
    assistants.guarded_fault_diagnosis(spark, tmp_path, tmp_path)
    assert stored(spark, tmp_path, "diagnoses") == [
        {"prompt_id": 0, "valid_problem": "no", "causes": []}
    ]
    assert get_column_by_key(
        stored(spark, tmp_path, "quarantined_diagnoses"), "prompt_id", "reason"
    ) == {
        1: "is off topic",
        2: "no reply was recorded",
        3: "contains profanity",
        4: "is not a record of the schema",
    }
