"""Compare every job that has an exact result against its SQL or plain Python reference implementation."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from docflow.cli import JOBS
from docflow.plans import sql
from docflow.schemas import TABLES
from tests.plain import answers, corpus, guards, objects, uploads
from tests.support import assert_same_rows, collect_rows

REFERENCE_JOBS = {
    name: reference_fn
    for module in (answers, corpus, guards, objects, uploads)
    for name, reference_fn in vars(module).items()
    if name in JOBS
}
SQL_KEYS = {
    "add_to_collections": "chunk_id",
    "admit_uploads": "event_id",
    "answer_with_sources": "query_id",
    "audit_index": "collection",
    "delete_uploads": "file_id",
    "import_catalog": "file_id",
    "inventory_object_store": "bucket folder",
    "list_user_uploads": "file_id",
    "list_users": "user_id",
    "monitor_object_stream": "channel hour_start",
    "recent_uploads": "user_id position",
    "register_uploads": "file_id",
    "requeue_failed_uploads": "file_id",
    "retry_failed_model_calls": "prompt_id",
    "route_dead_letters": "message_id",
    "stream_stalled_uploads": "event_id",
    "strip_echoed_prompts": "query_id",
    "upload_status": "file_id",
}


def get_expected_rows(tables, name):
    if name in REFERENCE_JOBS:
        return REFERENCE_JOBS[name](tables), REFERENCE_JOBS[name].key
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{tables.folder}/{table}.parquet").create_view(
                table
            )
        result = connection.sql(sql.get_job_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()], SQL_KEYS[
            name
        ]


def run(spark, name, data_dir, out_dir):
    """Run a job and return its rows, asserting that it wrote exactly the tables listed in its docstring."""
    job = JOBS[name]
    if "out_dir" not in inspect.signature(job).parameters:
        return collect_rows(job(spark, data_dir))
    rows = collect_rows(job(spark, data_dir, out_dir))
    documented_tables = re.findall(
        r"``(\w+)``", re.search(r"(?:Writes|Appends to)[^.]*", job.__doc__)[0]
    )
    assert {marker.parts[-3] for marker in out_dir.glob("*/commit=*/_SUCCESS")} == set(
        documented_tables
    )
    return rows


def started_jobs(request, spark, tables, tmp_path_factory):
    """Submit the test class's selected jobs to a thread pool and yield their futures, keyed by job name.

    Jobs run concurrently because each uses only one or two cores on these tables.
    """
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            run, spark, name, tables.folder, tmp_path_factory.mktemp(name)
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


class TestResults:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, tables, tmp_path_factory):
        yield from started_jobs(request, spark, tables, tmp_path_factory)

    @pytest.mark.parametrize(
        "name", [name for name in JOBS if name in REFERENCE_JOBS or name in SQL_KEYS]
    )
    def test_result_matches_reference(self, results, tables, name):
        expected_rows, key_columns = get_expected_rows(tables, name)
        assert expected_rows
        assert_same_rows(results[name].result(), expected_rows, key_columns)
