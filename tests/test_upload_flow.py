"""Test the upload lifecycle across jobs that share a catalog: requested, queued, failed, retried and completed."""

import json

from docflow.operators.upload_catalog import UploadCatalog
from docflow.plans import catalog, processing
from docflow.schemas import PDF, UPLOAD_BUCKET
from docflow.sources.objects import ObjectFolder
from docflow.sources.store import Workspace
from tests.support import (
    assert_same_rows,
    march_timestamp,
    pdf,
    collect_rows,
    stored,
    write_files,
    write_table,
)


def test_failed_upload_completes_after_retry(spark, tmp_path):
    request = {
        "file_id": "f",
        "user_id": "u",
        "file_name": "bill.pdf",
        "file_size": 99,
        "file_type": PDF,
    }
    event_kinds = enumerate(["requested", "queued", "polled"])
    # Mock model replies.
    replies = enumerate(
        [
            {"task": "classify", "reply": "Invoice"},
            {"task": "extract", "reply": '{"totalAmount": 5}'},
        ]
    )
    write_table(tmp_path, "uploads", [])
    events = [
        request | {"event_id": i, "event_time": march_timestamp(2), "kind": kind}
        for i, kind in event_kinds
    ]
    write_table(tmp_path, "upload_events", events)
    write_table(
        tmp_path,
        "model_replies",
        [reply | {"reply_id": i, "file_id": "f"} for i, reply in replies],
    )
    work_dir = tmp_path / "work"
    s3_key = "uploads/u/2025/03/02/f.pdf"

    def process_jobs_and_get_status():
        store = ObjectFolder(f"{tmp_path.as_uri()}/")
        processing.process_document_jobs(
            spark, tmp_path, work_dir, own_jobs=True, store=store
        )
        return catalog.upload_status(spark, tmp_path, catalog_dir=work_dir).first()

    assert (
        catalog.enqueue_finished_uploads(spark, tmp_path, work_dir).first().s3_key
        == s3_key
    )
    status = process_jobs_and_get_status()
    assert (status.message, status.download_key) == (
        "Processing failed.",
        None,
    ) and "missing" in status.error

    write_files(tmp_path / UPLOAD_BUCKET, {s3_key: pdf(["Total 5"])})
    assert (
        catalog.requeue_failed_uploads(spark, tmp_path, work_dir).first().status
        == "pending"
    )
    status = process_jobs_and_get_status()
    assert (status.message, status.download_key, status.error) == (
        "Processing completed.",
        s3_key,
        None,
    )
    assert json.loads(status.metadata)["llmMetadata"] == {
        "documentType": "Invoice",
        "totalAmount": 5,
        "pageCount": 1,
    }


def test_jobs_sharing_catalog_preserve_results_and_deletions(spark, tmp_path):
    request = {
        "user_id": "u",
        "file_name": "a.pdf",
        "file_size": 99,
        "file_type": PDF,
        "event_time": march_timestamp(2),
    }
    event_specs = enumerate(
        (file_id, kind)
        for file_id in "fg"
        for kind in ("requested", "queued", "started")
    )
    events = [
        request | {"event_id": i, "file_id": file_id, "kind": kind}
        for i, (file_id, kind) in event_specs
    ]
    objects = [
        {"bucket": UPLOAD_BUCKET, "s3_key": f"uploads/u/2025/03/02/{file_id}.pdf"}
        for file_id in "fg"
    ]
    write_table(tmp_path, "uploads", [])
    write_table(tmp_path, "model_replies", [])
    write_table(tmp_path, "upload_events", events)
    write_table(
        tmp_path,
        "stored_objects",
        [row | {"content": pdf(["Text"]), "size_bytes": 7} for row in objects],
    )
    work_dir = tmp_path / "work"
    upload_catalog = UploadCatalog(Workspace(spark, work_dir))

    def read_catalog_state():
        return {
            row.file_id: (row.status, row.extracted_metadata)
            for row in upload_catalog.read().collect()
        }

    catalog.register_uploads(spark, tmp_path, work_dir)
    catalog.enqueue_finished_uploads(spark, tmp_path, work_dir)
    processing.process_document_jobs(spark, tmp_path, work_dir, own_jobs=True)
    processed_state = read_catalog_state()
    assert all(
        status == "completed" and metadata
        for status, metadata in processed_state.values()
    )
    catalog.maintain_upload_catalog(spark, tmp_path, work_dir)
    assert read_catalog_state() == processed_state

    delete_event = {
        "event_id": 10,
        "file_id": "f",
        "kind": "deleted",
        "event_time": march_timestamp(3),
    }
    write_table(tmp_path, "upload_events", [*events, delete_event])
    for _ in range(2):
        assert catalog.delete_uploads(spark, tmp_path, work_dir).collect() == [
            ("f", True, objects[0]["s3_key"], 7)
        ]
    assert [row["file_id"] for row in stored(spark, work_dir, "objects_to_purge")] == [
        "f"
    ]

    upload_catalog.table.compact()
    far_future_event = {
        "event_id": 11,
        "file_id": "g",
        "kind": "failed",
        "event_time": march_timestamp(100_000),
    }
    write_table(tmp_path, "upload_events", [*events, far_future_event])
    catalog.register_uploads(spark, tmp_path, work_dir)
    catalog.maintain_upload_catalog(spark, tmp_path, work_dir)
    assert read_catalog_state() == {"g": ("failed", processed_state["g"][1])}


def test_stale_transfers_do_not_reset_finished_files_to_processing(
    spark, tables, tmp_path
):
    first_run_rows = collect_rows(
        processing.ingest_uploads_end_to_end(spark, tables.folder, tmp_path)
    )
    catalog.enqueue_finished_uploads(spark, tables.folder, tmp_path)
    rerun_rows = collect_rows(
        processing.ingest_uploads_end_to_end(spark, tables.folder, tmp_path)
    )
    assert "processing" not in {row["status"] for row in rerun_rows}
    assert_same_rows(rerun_rows, first_run_rows, "file_id")


def test_no_file_stuck_in_processing_when_event_time_exceeds_processing_time(
    spark, samples
):
    files_df = processing.ingest_uploads_end_to_end(
        spark, samples / "sf0.001", processed_at=march_timestamp(1)
    )
    assert (
        files_df.filter("status = 'processing'").isEmpty()
        and not files_df.filter("processed").isEmpty()
    )
