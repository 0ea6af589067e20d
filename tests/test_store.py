"""Tests for table storage and the shared checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from docflow.session import BUCKET_BYTES, new_output_dir, ensure_checkpoint_dir
from docflow.sources import paths, store
from docflow.sources.store import Table
from tests.support import configured


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table", "key string, value int", key=["key"])


def create_key_value_df(spark, values):
    return spark.sql(f"select * from values {values} as t(key, value)").coalesce(1)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_write_operations_compose_with_snapshot_isolation(spark, table):
    assert collect_sorted_rows(table.read()) == []
    snapshot_df = table.overwrite(
        create_key_value_df(spark, "('a', 1), ('a', 2), ('b', 1), ('c', 1)")
    ).read()
    table.upsert(create_key_value_df(spark, "('a', 3)")).delete(
        create_key_value_df(spark, "('b', 0)")
    ).insert_new(create_key_value_df(spark, "('b', 4), ('c', 4)"))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 4), ("c", 1)]
    assert collect_sorted_rows(
        Table(spark, table.path, key=["key"]).read()
    ) == collect_sorted_rows(table.read())
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("a", 2), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(Table(spark, table.path).read()) == collect_sorted_rows(
        table.read()
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(create_key_value_df(spark, "('a', 1)"))
    failing_df = spark.range(4).selectExpr(
        "string(id) as key", "if(id = 3, raise_error('stopped'), 0) as value"
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.overwrite(failing_df, tag="batch")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert collect_sorted_rows(
        table.overwrite(create_key_value_df(spark, "('b', 2)"), tag="batch").read()
    ) == [("b", 2)]


def test_tagged_write_is_idempotent(spark, table):
    for tag in ("run-1", "run-1", "1"):
        table.append(create_key_value_df(spark, f"('{tag}', 1)"), tag)
    assert collect_sorted_rows(table.read()) == [("1", 1), ("run-1", 1)]
    assert collect_sorted_rows(table.read_tagged("1")) == [("1", 1)]


def create_range_df(spark, *bounds, value="int(id)"):
    return spark.range(*bounds).selectExpr(
        "md5(string(id)) as key", f"{value} as value"
    )


def get_scanned_buckets(df):
    """Return the (commit number, bucket number) of every directory that a DataFrame scans."""
    matches = [
        re.search(r"commit=(\d+)[^/]*/key_bucket=(\d+)", path)
        for path in df.inputFiles()
    ]
    return {(int(match[1]), int(match[2])) for match in matches}


@pytest.fixture
def bucketed(spark, tmp_path):
    table = Table(spark, tmp_path / "run[1]", "key string, value int", key=["key"])
    return table.overwrite(create_range_df(spark, 2000)).compact(n_buckets=30)


def test_small_batch_reads_and_writes_only_matching_buckets(spark, bucketed):
    batch_df = create_range_df(spark, 1995, 2005, value="-1")
    before = dict(collect_sorted_rows(bucketed.read()))
    batch_buckets = {
        row[0] for row in batch_df.selectExpr("pmod(xxhash64(key), 30)").collect()
    }
    assert (
        get_scanned_buckets(bucketed.read_for(batch_df))
        == get_scanned_buckets(bucketed.unknown(batch_df))
        == {(2, n) for n in batch_buckets}
    )
    assert (
        bucketed.read_for(batch_df).join(batch_df, "key").count()
        == bucketed.unknown(batch_df).count()
        == 5
    )

    # Corrupt the files in all other buckets so that any attempt to read them fails.
    other_files = [
        file
        for file in Path(bucketed.path).glob("*/key_*/*.parquet")
        if int(file.parent.name[11:]) not in batch_buckets
    ]
    contents = {file: file.read_bytes() for file in other_files}
    for file in other_files:
        file.write_bytes(b"not Parquet")
    bucketed.upsert(batch_df)
    for file in other_files:
        file.write_bytes(contents[file])
    assert get_scanned_buckets(bucketed.read()) == {
        (3 if n in batch_buckets else 2, n) for n in range(30)
    }
    assert dict(
        collect_sorted_rows(Table(spark, bucketed.path).read())
    ) == before | dict(collect_sorted_rows(batch_df))


def test_appends_and_deletes_handle_emptied_buckets(spark, bucketed):
    bucketed.insert_new(create_range_df(spark, 1990, 2010, value="-1")).delete(
        create_range_df(spark, 1, 2009)
    )
    assert sorted(row.value for row in bucketed.read().collect()) == [-1, 0]
    assert bucketed.append(create_range_df(spark, 5, 6)).read().count() == 3
    assert {
        version for version, _ in get_scanned_buckets(bucketed.compact().read())
    } == {bucketed.version()}


def test_repeatedly_extended_bucket_is_compacted(spark, bucketed, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS_PER_BUCKET", 2)
    for batch_id in (0, 1, 2, 2):
        bucketed.extend(create_range_df(spark, 1), f"batch-{batch_id}")
    assert (
        len(get_scanned_buckets(bucketed.read_for(create_range_df(spark, 1)))) == 1
        and bucketed.read().count() == 2003
    )


def test_failed_upsert_leaves_all_buckets_unchanged(spark, bucketed, monkeypatch):
    before = collect_sorted_rows(bucketed.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(paths, "touch", lambda *_: 1 / 0)
        bucketed.upsert(create_range_df(spark, 100, value="-1"), tag="batch")
    assert collect_sorted_rows(bucketed.read()) == before
    assert (
        bucketed.upsert(create_range_df(spark, 100, value="-1"), tag="batch")
        .read()
        .filter("value < 0")
        .count()
        == 100
    )


def test_bucket_count_grows_with_table_size(spark, table):
    with configured(spark, {BUCKET_BYTES.key: "20000"}):
        table.upsert(create_range_df(spark, 3000)).upsert(create_range_df(spark, 1))
        n_initial_buckets = len(get_scanned_buckets(table.read()))
        table.upsert(create_range_df(spark, 12_000)).upsert(create_range_df(spark, 1))
        assert 2 <= n_initial_buckets <= len(get_scanned_buckets(table.read())) / 2
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        create_range_df(spark, 12_000)
    )


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "nothing").read()


def make_fake_session(master, conf, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoints_and_default_output_use_configured_dir():
    session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs := []
    )
    assert new_output_dir(session).startswith(
        "hdfs:///shared/run-"
    ) and checkpoint_dirs == ["hdfs:///shared"]


def test_only_local_session_falls_back_to_local_checkpoint_dir():
    assert [
        ensure_checkpoint_dir(make_fake_session("local[2]", {}, checkpoint_dirs := []))
    ] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_fake_session("yarn", {}, []))
