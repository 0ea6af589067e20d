"""Jobs produce the same tables when they are rerun, or resumed after a crash between two writes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from docflow.cli import JOBS
from docflow.models.encoders import DEFAULT_ENCODER, ModelEncoder
from docflow.operators.collections import CollectionStore
from docflow.operators.upload_catalog import UploadCatalog
from docflow.schemas import TABLES
from docflow.sources.store import Table, Workspace
from tests.odd_rows import EDGE_CASE_ROWS
from tests.plain import index_by, select_fields
from tests.plain.uploads import enqueue_finished_uploads
from tests.support import (
    Tables,
    assert_same_rows,
    make_logging_model,
    march_timestamp,
    read_logged_prompts,
    collect_rows,
    stored,
    write_files,
    write_table,
)
from tests.test_exact_results import get_expected_rows


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_after(table_name: str, n_writes: int):
    """Simulate a crash right after the n-th write to a table and assert that the job fails with it."""
    original_write, written_tables = Table._write, []

    def write_then_crash(table, *args):
        original_write(table, *args)
        written_tables.append(table.path.rpartition("/")[2])
        if written_tables.count(table_name) == n_writes:
            raise SimulatedCrash("stopped on purpose")
        return table

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="on purpose"
    ):
        patch.setattr(Table, "_write", write_then_crash)
        yield


@pytest.fixture(scope="module")
def small(samples):
    return Tables(samples / "sf0.001")


@pytest.mark.parametrize(
    ("name", "streamed", "stop_at", "appended", "key"),
    [
        ("stream_object_catalog", "notifications", ("object_catalog", 2), None, None),
        ("stream_upload_catalog", "upload_events", ("uploads", 2), None, None),
        ("stream_upload_catalog", "upload_events", ("upload_summaries", 2), None, None),
        ("stream_stalled_uploads", "upload_events", ("stalled_uploads", 2), None, None),
        (
            "monitor_object_stream",
            "notifications",
            ("object_stream_batches", 2),
            "object_catalog_loads",
            "batch_id",
        ),
        (
            "stream_sanitize_prompts",
            "prompts",
            ("hourly_prompt_outcomes", 2),
            "accepted_prompts",
            "prompt_id",
        ),
        ("stream_index_files", "corpus_files", ("index", 1), "index_report", "path"),
        ("stream_answer_sessions", "questions", ("history", 2), "history", "query_id"),
        (
            "stream_document_jobs",
            "job_deliveries",
            ("job_outcomes", 1),
            "job_outcomes",
            "delivery_id",
        ),
    ],
)
def test_stream_handles_out_of_order_batches_and_crash(
    spark, small, tmp_path, name, streamed, stop_at, appended, key
):
    for table in TABLES.keys() - {streamed}:
        write_table(tmp_path, table, small[table])
    shuffled_rows = random.Random(0).sample(small[streamed], len(small[streamed]))
    for part in range(2):
        write_table(tmp_path, streamed, shuffled_rows[part::2], part)

    with stopping_after(*stop_at):
        JOBS[name](spark, tmp_path, tmp_path / "out", files_per_batch=1)
    result_df = JOBS[name](spark, tmp_path, tmp_path / "out", files_per_batch=1)
    assert_same_rows(collect_rows(result_df), *get_expected_rows(small, name))
    if appended:
        rows = stored(spark, tmp_path / "out", appended)
        assert len(rows) == len(index_by(rows, key)) > 0


def test_upload_catalog_applies_late_arriving_requests(spark, tmp_path):
    events = EDGE_CASE_ROWS["upload_events"]
    write_table(tmp_path, "uploads", EDGE_CASE_ROWS["uploads"])
    for part, is_late in enumerate([False, True]):
        write_table(
            tmp_path,
            "upload_events",
            [
                row
                for row in events
                if (row["event_time"] < march_timestamp(2)) == is_late
            ],
            part,
        )
        result_df = JOBS["stream_upload_catalog"](spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        collect_rows(result_df),
        *get_expected_rows(Tables(tmp_path), "stream_upload_catalog"),
    )


def test_file_stream_indexes_only_new_files(spark, tmp_path):
    for path in ("a/first.txt", "b/deep/second.txt"):
        report_df = JOBS["stream_index_files"](
            spark, write_files(tmp_path / "in", {path: b"text"}), tmp_path / "out"
        )
    assert {row.path: row.n_chunks for row in report_df.collect()} == {
        "a/first.txt": 1,
        "b/deep/second.txt": 1,
    }


def test_follow_mode_indexes_files_until_stream_is_stopped(spark, tmp_path):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 300
        while not (
            tmp_path / f"out/checkpoints/index_files/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    input_dir = write_files(
        tmp_path / "in", {"a/first.txt": b"text", "a/.unfinished": b"text"}
    )
    follow_options = {"follow": True, "poll_seconds": 0.5}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_index_files"],
            spark,
            input_dir,
            tmp_path / "out",
            **follow_options,
        )
        try:
            wait_for_batch(0)
            (input_dir / "a/second.txt").hardlink_to(input_dir / "a/.unfinished")
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().filter("outcome = 'indexed'").count() == 2


@pytest.mark.parametrize(
    "name",
    [
        "build_corpus_index",
        "add_to_collections",
        "maintain_upload_catalog",
        "catalog_queue_events",
    ],
)
def test_job_is_idempotent(spark, small, tmp_path, name):
    JOBS[name](spark, small.folder, tmp_path)
    assert_same_rows(
        collect_rows(JOBS[name](spark, small.folder, tmp_path)),
        *get_expected_rows(small, name),
    )


def test_rerun_does_not_recompute_embeddings(spark, small, tmp_path):
    def fail_on_load():
        raise AssertionError("something was embedded again")

    append_job = JOBS["append_files_to_index"]
    reopen_job = JOBS["reopen_or_rebuild_index"]
    append_job(spark, small.folder, tmp_path)
    rerun_df = append_job(
        spark,
        small.folder,
        tmp_path,
        encoder=ModelEncoder(fail_on_load, 384, DEFAULT_ENCODER.name),
    )
    assert_same_rows(
        collect_rows(rerun_df), *get_expected_rows(small, "append_files_to_index")
    )
    reopen_job(spark, small.folder, tmp_path)
    rerun_df = reopen_job(
        spark,
        small.folder,
        tmp_path,
        encoder=ModelEncoder(fail_on_load, 384, DEFAULT_ENCODER.name),
    )
    assert all(row.rows_before == row.rows_after for row in rerun_df.collect())


def test_repeated_upsert_leaves_events_unchanged(spark, small, tmp_path):
    first, second = (
        collect_rows(JOBS["upsert_object_events"](spark, small.folder, tmp_path))
        for _ in range(2)
    )
    assert_same_rows(
        second, [row | {"change": "unchanged"} for row in first], "bucket s3_key"
    )


@pytest.mark.parametrize(
    ("name", "outcomes"),
    [
        ("process_document_jobs", "job_outcomes"),
        ("ingest_uploads_end_to_end", "ingest_outcomes"),
    ],
)
def test_resumed_worker_skips_completed_files(spark, small, tmp_path, name, outcomes):
    with stopping_after(outcomes, 1):
        JOBS[name](spark, small.folder, tmp_path)
    result_df = JOBS[name](
        spark, small.folder, tmp_path, model=make_logging_model(tmp_path / "calls")
    )
    assert_same_rows(collect_rows(result_df), *get_expected_rows(small, name))
    assert read_logged_prompts(tmp_path / "calls") == []


def test_finished_uploads_are_enqueued_exactly_once(spark, small, tmp_path):
    with stopping_after("jobs", 1):
        JOBS["enqueue_finished_uploads"](spark, small.folder, tmp_path)
    JOBS["enqueue_finished_uploads"](spark, small.folder, tmp_path)
    known_uploads = [row for row in enqueue_finished_uploads(small) if row["known"]]
    assert len(stored(spark, tmp_path, "jobs")) == len(known_uploads)
    files = stored(spark, tmp_path, "uploads", ["file_id"])
    assert len(files) == len(index_by(files, "file_id"))
    for row in known_uploads:
        assert select_fields(
            index_by(files, "file_id")[row["file_id"]], "status error"
        ) == {"status": "processing", "error": None}


def test_failed_uploads_are_requeued_exactly_once(spark, small, tmp_path):
    n_failed = sum(row["status"] == "failed" for row in small["uploads"])
    with stopping_after("jobs", 1):
        JOBS["requeue_failed_uploads"](spark, small.folder, tmp_path)
    assert [
        JOBS["requeue_failed_uploads"](spark, small.folder, tmp_path).count()
        for _ in range(2)
    ] == [n_failed, 0]
    assert len(stored(spark, tmp_path, "jobs")) == n_failed > 0


def test_delete_uploads_removes_only_deleted_files(spark, tables, tmp_path):
    JOBS["delete_uploads"](spark, tables.folder, tmp_path)
    deleted_ids = {
        event["file_id"]
        for event in tables["upload_events"]
        if event["kind"] == "deleted"
    }
    remaining_files = [
        file for file in tables["uploads"] if file["file_id"] not in deleted_ids
    ]
    assert_same_rows(
        collect_rows(UploadCatalog(Workspace(spark, tmp_path)).read()),
        remaining_files,
        "file_id",
    )
    purge_keys = {
        file["s3_key"] for file in tables["uploads"] if file["file_id"] in deleted_ids
    } - {None}
    assert (
        index_by(stored(spark, tmp_path, "objects_to_purge"), "s3_key").keys()
        == purge_keys
    )


def test_collections_append_batches_and_open_independently(spark, tmp_path):
    def create_batch_df(values):
        df = spark.sql(
            f"select * from values {values} as t(collection, chunk_id, width)"
        )
        chunk_exprs = [
            "'t' text",
            "'s' source",
            "'f' source_file",
            "1 page",
            "array_repeat(float(1), width) embedding",
        ]
        return df.selectExpr("collection", "chunk_id", *chunk_exprs)

    store = CollectionStore(Workspace(spark, tmp_path))
    store.add(create_batch_df("('a', 'a2', 2), ('A', 'b1', 2)"), ["chunk_id"])
    store.add(
        create_batch_df("('a', 'a1', 2), ('a', 'a2', 2), ('A', 'b2', 3)"), ["chunk_id"]
    )
    assert sorted(
        (row.chunk_id, row.doc_index) for row in store.open("a").collect()
    ) == [("a1", 1), ("a2", 0)]
    assert stored(spark, tmp_path, "refused_batches") == [
        {"collection": "A", "reason": "the vectors differ in width"}
    ]
    assert len(list(tmp_path.glob("collections/commit=000000001*/folder=*"))) == 2
