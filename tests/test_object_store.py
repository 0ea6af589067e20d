"""Test that object store jobs return the same rows from a real folder and from an equivalent table."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.datasource import EqualTo, In, IsNotNull, StringStartsWith

from docflow.cli import JOBS
from docflow.session import ROWS_PER_TASK
from docflow.sources import listing, objects
from docflow.sources.objects import ObjectFolder
from tests.plain import select_fields
from tests.support import (
    Tables,
    assert_same_rows,
    configured,
    collect_rows,
    stored,
    write_files,
    write_table,
)


@pytest.fixture(scope="module")
def mirrored(samples, tmp_path_factory):
    """Return input dirs with and without ``stored_objects``, and a store of sparse files with matching sizes and mtimes."""
    tables, dir_with_table, dir_without_table, root = Tables(samples / "sf0.001"), *map(
        tmp_path_factory.mktemp, "abc"
    )
    rows = [row for row in tables["stored_objects"] if all(row["s3_key"].split("/"))]
    for row in rows:
        path = write_files(root / row["bucket"], {row["s3_key"]: b""}) / row["s3_key"]
        os.truncate(path, row["size_bytes"])
        os.utime(path, ns=(0, round(row["last_modified"].timestamp() * 10**6) * 1000))
    write_table(dir_with_table, "stored_objects", rows)
    for input_dir in (dir_with_table, dir_without_table):
        write_table(input_dir, "notifications", tables["notifications"])
    return dir_with_table, dir_without_table, ObjectFolder(f"{root.as_uri()}/")


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("inventory_object_store", "bucket folder"),
        ("enrich_object_events", "invocation_id message_index record_index"),
        ("catalog_queue_events", "s3_key"),
        ("catalog_topic_events", "s3_key"),
        ("catalog_first_queue_records", "s3_key"),
        ("count_processed_events", "invocation_id"),
        ("backfill_unnotified_objects", "bucket s3_key"),
        ("stream_object_catalog", "bucket s3_key"),
        ("monitor_object_stream", "channel hour_start"),
    ],
)
def test_folder_and_table_sources_return_same_rows(spark, mirrored, name, key):
    dir_with_table, dir_without_table, store = mirrored
    with ThreadPoolExecutor(1) as pool:
        table_rows_future = pool.submit(
            lambda: collect_rows(JOBS[name](spark, dir_with_table))
        )
        folder_rows = collect_rows(JOBS[name](spark, dir_without_table, store=store))
    assert folder_rows
    assert_same_rows(folder_rows, table_rows_future.result(), key)


FILES = {
    "a/.hidden": b"1",
    "a/_empty": b"",
    "a/up/x/1": b"22",
    "a/up/x/y/é +%": b"333",
    "a/upper": b"",
    "b/up/2": b"4",
}


def test_partitioned_listing_includes_empty_and_hidden_files(spark, tmp_path):
    store = ObjectFolder(f"{write_files(tmp_path / 'a store', FILES).as_uri()}/")
    expected = {(*path.split("/", 1), len(content)) for path, content in FILES.items()}
    with configured(spark, {ROWS_PER_TASK.key: "1"}):
        assert sorted(row[:3] for row in store.inventory(spark).collect()) == sorted(
            expected
        )
        assert sorted(
            row.s3_key for row in store.inventory(spark, ["a"], "up").collect()
        ) == [
            "up/x/1",
            "up/x/y/é +%",
            "upper",
        ]
    for buckets, prefix in (
        (["nowhere"], ""),
        (["a"], "../b/"),
        (["a"], "/"),
        (["a"], "upper/"),
        ([".."], ""),
    ):
        assert store.inventory(spark, buckets, prefix).isEmpty()

    usage_df = JOBS["inventory_object_store"](
        spark, tmp_path, tmp_path, buckets=["a", "c"], prefix="up/", store=store
    )
    assert {
        row.folder: (row.n_objects, row.total_bytes) for row in usage_df.collect()
    } == {
        "": (2, 5),
        "up/": (2, 5),
        "up/x/": (2, 5),
        "up/x/y/": (1, 3),
    }
    assert {"s3_key": "up/x/1", "size_bytes": 2} in [
        select_fields(row, "s3_key size_bytes")
        for row in stored(spark, tmp_path, "object_inventory")
    ]


def test_filter_pushdown_prunes_unrelated_folders(spark, tmp_path, monkeypatch, capsys):
    root = f"{write_files(tmp_path, FILES).as_uri()}/"
    ObjectFolder(root).inventory(spark)
    source_df = spark.read.format(listing.ObjectListing.name()).load(root=root)
    source_df.filter("bucket = 'a' and s3_key like 'up/x/y%'").explain()
    assert "up/x/y" not in capsys.readouterr().out
    assert [
        row.s3_key
        for row in source_df.filter("bucket = 'a' and s3_key like 'up/x/y%'").collect()
    ] == ["up/x/y/é +%"]

    original_entries = listing.BucketConnections.entries
    listed_dirs = []
    monkeypatch.setattr(
        listing.BucketConnections,
        "entries",
        lambda self, *args: listed_dirs.append(args) or original_entries(self, *args),
    )
    reader = listing.ObjectListing({"root": root}).reader(source_df.schema)
    unsupported_filter = IsNotNull(("bucket",))
    filters = [
        In(("bucket",), ("a", "b")),
        EqualTo(("bucket",), "a"),
        StringStartsWith(("s3_key",), "up/x/y"),
        unsupported_filter,
    ]
    assert list(reader.pushFilters(filters)) == [unsupported_filter]
    assert (
        sum(
            batch.num_rows
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        == 1
    )
    assert listed_dirs == [("a", "up/x/"), ("a", "up/x/y/")]


def test_retries_transient_read_failures(tmp_path, monkeypatch):
    def flaky_read(*args):
        if next(failures, False):
            raise TimeoutError("no answer in time")
        return original_read(*args)

    store = ObjectFolder(f"{write_files(tmp_path, FILES).as_uri()}/", waits=(0, 0))
    original_read = objects._content
    monkeypatch.setattr(objects, "_content", flaky_read)
    for n_failures, expected in (2, (b"4", None)), (
        3,
        (None, "TimeoutError: no answer in time"),
    ):
        failures = iter([True] * n_failures)
        assert (
            store._read(listing.BucketConnections(store.root), "b", "up/2") == expected
        )
    assert store._read(listing.BucketConnections(store.root), "b", "x" * 5000) == (
        None,
        None,
    )
