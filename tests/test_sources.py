"""Tests for directory sources, file formats, the object store and the application database."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, expr, lit, posexplode

from docflow.operators.extraction import extract_uploads
from docflow.plans import catalog, indexing, processing
from docflow.schemas import JPEG, PDF, PNG, UPLOAD_BUCKET
from docflow.sources.database import (
    Database,
    enforce_schema,
    build_partition_predicates,
    read_application_tables,
)
from docflow.sources.files import read_folder
from docflow.sources.objects import ObjectFolder
from docflow.sources.tables import read_table
from docflow.streaming.retrieval import stream_index_files
from tests.plain import index_by
from tests.plain.uploads import fetch_job_objects, stored_uploads
from tests.support import (
    assert_same_rows,
    make_docx,
    march_timestamp,
    pdf,
    collect_rows,
    write_files,
)

# The corrupt files are synthetic test data.
FILE_TREE = {
    "top.txt": b"top",
    "notes/a b%20+.txt": b"one\r\ntwo",
    "notes/bad.txt": b"\xff",
    "notes/book.pdf": pdf(["first"], ["second"]),
    "notes/cut.pdf": b"%PDF-1.4",
    "notes/memo.docx": make_docx(["memo"]),
    "notes/old/deep.txt": b"deep",
}


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    root = write_files(tmp_path / "in{a,b} 5%?#", {"a/x.txt": b"text"})
    assert indexing.build_corpus_index(spark, root, tmp_path / "run[1]*").count() == 1
    with pytest.raises(FileNotFoundError):
        read_folder(spark, tmp_path / "in*")


def test_image_extraction_uses_custom_recogniser_and_isolates_corrupt_files(
    spark, tables
):
    eof_markers = (b"\xff\xd9", b"IEND\xaeB`\x82")

    def fake_recogniser(content):
        if not content.endswith(eof_markers):
            raise ValueError("cut")
        return f"{len(content)} " * 2000

    rows = index_by(
        collect_rows(
            processing.extract_image_text(
                spark, tables.folder, recogniser=fake_recogniser
            )
        ),
        "file_id",
    )
    images = [
        file for file in stored_uploads(tables) if file["file_type"] in (JPEG, PNG)
    ]
    assert images and rows.keys() == index_by(images, "file_id").keys()
    for file in images:
        row = rows[file["file_id"]]
        is_intact = file["content"].endswith(eof_markers)
        expected = (
            (False, 1, fake_recogniser(file["content"])[:5000])
            if is_intact
            else (True, None, None)
        )
        assert (row["failed"], row["page_count"], row["text"]) == expected


def test_filesystem_store_matches_object_table_and_isolates_fetch_failures(
    spark, tables, tmp_path
):
    contents = {
        (row["bucket"], row["s3_key"]): row["content"]
        for row in tables["stored_objects"]
    }
    failing_row, *other_rows = sorted(
        fetch_job_objects(tables), key=lambda row: row["outcome"] != "fetched"
    )
    fetched_keys = [
        (row["bucket"], row["s3_key"])
        for row in other_rows
        if row["outcome"] == "fetched"
    ]
    write_files(
        tmp_path,
        {f"{bucket}/{key}": contents[bucket, key] for bucket, key in fetched_keys},
    )
    # The symlink target exists, but reading it from offset 0 raises an I/O error.
    unreadable_path = tmp_path / failing_row["bucket"] / failing_row["s3_key"]
    unreadable_path.parent.mkdir(parents=True, exist_ok=True)
    unreadable_path.symlink_to("/proc/self/mem")

    expected = [
        row | {"outcome": row["outcome"].replace("archived", "missing")}
        for row in other_rows
    ]
    expected.append(
        failing_row | {"outcome": "failed", "n_bytes": None, "sha256": None}
    )
    store = ObjectFolder(f"{tmp_path.as_uri()}/")
    fetched_df = processing.fetch_job_objects(spark, tables.folder, store=store)
    assert_same_rows(collect_rows(fetched_df), expected, "bucket s3_key")
    assert (
        processing.extract_by_mime(spark, tables.folder, store=store)
        .filter("not failed")
        .count()
        > 0
    )


def test_downloads_objects_by_key_and_blocks_path_traversal(spark, tmp_path):
    write_files(
        tmp_path,
        {
            f"store/{UPLOAD_BUCKET}/a/b c.pdf": pdf(["inside"]),
            "store/outside.pdf": pdf(["outside"]),
        },
    )
    keys = array(
        *map(lit, ["a/b c.pdf", "missing.pdf", "../outside.pdf", "a/b c.pdf/x", "a"])
    )
    uploads_df = spark.range(1).select(
        posexplode(keys).alias("file_id", "s3_key"), lit(PDF).alias("file_type")
    )
    store = ObjectFolder(f"{tmp_path.as_uri()}/store/")
    extracted_df = extract_uploads(uploads_df.withColumn("user_id", lit("u")), store)
    assert [row.text for row in extracted_df.collect()] == ["inside"]


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_each_key_matches_exactly_one_partition_predicate(spark, partitions):
    keys_df = spark.sql(
        "select explode(array(null, '', '0', '8000', '7fff-x', 'ffff', 'ZZ', 'é')) as id"
    )
    match_count = sum(
        expr(predicate).eqNullSafe(True).cast("int")
        for predicate in build_partition_predicates("id", partitions)
    )
    assert {row[0] for row in keys_df.select(match_count).collect()} == {1}


def test_database_read_enforces_schema_and_excludes_credentials(spark, tables):
    # The password hash is a dummy value.
    users_df = spark.sql(
        "select 'u' USER_ID, 'name' username, 'made-up' password_hash, 'admin' role, "
        "timestamp_ntz'2025-03-01 12:00:00' created_at, timestamp_ntz'2025-03-02' updated_at"
    )
    uploads_df = read_table(spark, tables.folder, "uploads").withColumn(
        "file_size", lit(1)
    )
    jdbc_calls = []

    def fake_jdbc(url, table, predicates, properties):
        jdbc_calls.append((table, len(predicates), properties["user"]))
        return {"users": users_df, "documents": uploads_df}[table]

    session = SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc))
    files_df, owners_df = read_application_tables(
        session, "", Database("jdbc:made-up", {"user": "reader"}, partitions=4)
    )
    assert jdbc_calls == [("documents", 4, "reader"), ("users", 4, "reader")]
    assert dict(files_df.dtypes)["file_size"] == "bigint"
    assert collect_rows(owners_df) == [
        {
            "user_id": "u",
            "username": "name",
            "role": "admin",
            "created_at": march_timestamp(1.5),
            "updated_at": march_timestamp(2),
        }
    ]
    with pytest.raises(ValueError, match="username is missing; role is int"):
        enforce_schema(
            users_df.drop("username").withColumn("role", lit(1)), "app_users"
        )


def test_import_catalog_filters_by_file_or_user(spark, tables):
    users = index_by(tables["app_users"], "user_id")
    file = next(row for row in tables["uploads"] if row["user_id"] in users)
    n_owned = sum(row["user_id"] == file["user_id"] for row in tables["uploads"])
    assert (
        catalog.import_catalog(spark, tables.folder, file_id=file["file_id"]).count()
        == 1
    )
    assert (
        catalog.import_catalog(spark, tables.folder, user_id=file["user_id"]).count()
        == n_owned
    )
    assert (
        catalog.import_catalog(
            spark, tables.folder, username=users[file["user_id"]]["username"]
        ).count()
        == n_owned
    )
