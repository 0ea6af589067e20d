"""Tests that erasure removes exactly the deleted users' rows, even when interrupted or rerun."""

from collections import Counter

from docflow.plans.catalog import erase_deleted_users, maintain_upload_catalog
from docflow.schemas import TABLES, UPLOAD_BUCKET, get_column_names
from tests.plain import group_by, select_fields
from tests.support import Tables, assert_same_rows, collect_rows, stored, write_table
from tests.test_exact_results import get_expected_rows
from tests.test_restarts import stopping_after


def test_interrupted_erasure_resumes_and_retains_only_unaffected_rows(
    spark, samples, tmp_path
):
    tables = Tables(samples / "sf0.01")
    with stopping_after("deleted_uploads", 1):
        erase_deleted_users(spark, tables.folder, tmp_path)
    erased_rows = collect_rows(erase_deleted_users(spark, tables.folder, tmp_path))
    assert_same_rows(erased_rows, *get_expected_rows(tables, "erase_deleted_users"))
    erased_ids = {
        kind: {row["id"] for row in rows}
        for kind, rows in group_by(erased_rows, lambda row: row["kind"]).items()
    }

    for table_name, kind in (
        ("prompts", "prompt"),
        ("support_tickets", "ticket"),
        ("model_replies", "reply"),
    ):
        expected_counts = Counter(
            tuple(row.values())
            for row in tables[table_name]
            if str(row[f"{kind}_id"]) not in erased_ids[kind]
        )
        assert (
            Counter(tuple(row.values()) for row in stored(spark, tmp_path, table_name))
            == expected_counts
        )
    assert {
        row["s3_key"] for row in stored(spark, tmp_path, "erased_objects_to_purge")
    } == erased_ids["object"]
    expected_files = [
        row
        for row in get_expected_rows(tables, "maintain_upload_catalog")[0]
        if row["file_id"] not in erased_ids["file"]
    ]
    public_columns = " ".join(get_column_names("uploads"))
    all_commit_rows = collect_rows(spark.read.parquet(f"{tmp_path}/uploads"))
    assert_same_rows(
        [select_fields(row, public_columns) for row in all_commit_rows],
        expected_files,
        "file_id",
    )
    assert_same_rows(
        collect_rows(maintain_upload_catalog(spark, tables.folder, tmp_path)),
        expected_files,
        "file_id",
    )


def test_erasure_matches_ids_literally_and_is_idempotent(spark, tmp_path):
    keys = [
        "uploads/a/1",
        "uploads/a/b/2",
        "uploads/a",
        "uploads/ab/3",
        "uploads/A/4",
        "uploads//5",
        "old/a/6",
    ]
    objects = [{"bucket": UPLOAD_BUCKET, "s3_key": key} for key in keys] + [
        {"bucket": "b", "s3_key": "uploads/a/7"}
    ]
    inputs = {
        "app_users": [{"user_id": "ab", "username": "stays", "role": "admin"}],
        "uploads": [
            {"file_id": "f", "user_id": "a"},
            {"file_id": "g", "user_id": None},
        ],
        "prompts": [
            {"prompt_id": i, "user_id": user_id}
            for i, user_id in enumerate(["a/b", "", "ab", None])
        ],
        "model_replies": [{"reply_id": 9, "file_id": "f", "prompt_id": 0}] * 2
        + [{"reply_id": 8, "prompt_id": 3}],
        "stored_objects": objects,
    }
    for table_name in TABLES:
        write_table(tmp_path, table_name, inputs.get(table_name, []))
    for _ in range(2):
        assert sorted(
            " ".join(row)
            for row in erase_deleted_users(spark, tmp_path, tmp_path / "out").collect()
        ) == [
            " object uploads//5",
            " prompt 1",
            "a file f",
            "a object uploads/a/1",
            "a object uploads/a/b/2",
            "a reply 9",
            "a/b object uploads/a/b/2",
            "a/b prompt 0",
            "a/b reply 9",
        ]
        assert [
            row["file_id"] for row in stored(spark, tmp_path / "out", "uploads")
        ] == ["g"]
        assert [
            row["reply_id"] for row in stored(spark, tmp_path / "out", "model_replies")
        ] == [8]
