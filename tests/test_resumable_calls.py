"""Test that tasks persist model replies and decoded files, follow the retry policy, and never repeat committed work."""

import json
import time
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from docflow.cli import JOBS
from docflow.models.calling import Caller, CallPolicy
from docflow.models.language import LiveModel, RecordedModel
from docflow.operators import completions
from docflow.operators.extraction import Decoders
from docflow.plans.assistants import retry_failed_model_calls
from docflow.sources import journal
from docflow.sources.formats import plain_pdf_pages
from docflow.sources.objects import ObjectTable
from docflow.sources.tables import read_table
from tests.plain import index_by, select_fields
from tests.support import (
    Tables,
    assert_same_rows,
    configured,
    collect_rows,
    stored,
    write_table,
)
from tests.test_exact_results import get_expected_rows


def make_scripted_model(
    log_path: Path, stop_after: int | None = None, tasks: int = 1, **policy
) -> LiveModel:
    """Build a live model that logs timestamped calls. A prompt starting with ``fail n`` fails its first n calls.

    Once ``stop_after`` calls are logged, the next raises ``KeyboardInterrupt`` to simulate a killed task.
    """
    log_path.touch()

    def complete(prompt: str) -> str:
        logged_prompts = [
            json.loads(line)[0] for line in log_path.read_text().split("\n")[:-1]
        ]
        if len(logged_prompts) == stop_after:
            raise KeyboardInterrupt("stopped on purpose")
        with open(log_path, "a", encoding="utf-8") as file:
            file.write(json.dumps([prompt, time.time()]) + "\n")
        if prompt.startswith("fail") and logged_prompts.count(prompt) < int(
            prompt.split()[1]
        ):
            raise TimeoutError(f"call {logged_prompts.count(prompt) + 1}")
        return "Invoice" if "Which kind" in prompt else '{"shortSummary": "fine"}'

    return LiveModel(
        lambda: complete, tasks=tasks, policy=CallPolicy(**{"first_wait": 0} | policy)
    )


def read_logged_calls(log_path: Path) -> list[tuple[str, float]]:
    return [tuple(json.loads(line)) for line in log_path.read_text().splitlines()]


def count_calls_by_prompt(log_path: Path) -> Counter:
    return Counter(prompt for prompt, _ in read_logged_calls(log_path))


def write_prompts(folder, *texts):
    write_table(
        folder,
        "prompts",
        [{"prompt_id": i, "app": "chat", "text": text} for i, text in enumerate(texts)],
    )


def expect_simulated_crash():
    return pytest.raises(Exception, match="stopped on purpose")


@pytest.fixture(scope="module")
def small(samples):
    return Tables(samples / "sf0.001")


def test_retries_only_failed_calls_with_backoff_and_replays_dead_letters(
    spark, tmp_path
):
    write_prompts(tmp_path, "easy", "easy", "fail 2", "fail 4", " ")
    model = make_scripted_model(log_path := tmp_path / "calls")
    rows_by_id = index_by(
        collect_rows(
            retry_failed_model_calls(
                spark, tmp_path, tmp_path, first_wait=0.3, model=model
            )
        ),
        "prompt_id",
    )
    assert {
        i: (row["outcome"], row["n_calls"], len(row["errors"]))
        for i, row in rows_by_id.items()
    } == {
        0: ("done", 1, 0),
        1: ("done", 1, 0),
        2: ("done", 3, 2),
        3: ("dead_letter", 3, 3),
    }
    first_ts, second_ts, third_ts = (
        ts for prompt, ts in read_logged_calls(log_path) if prompt == "fail 2"
    )
    assert second_ts - first_ts >= 0.3 and third_ts - second_ts >= 0.6
    [dead_letter] = stored(spark, tmp_path, "dead_letters")
    expected_errors = [f"TimeoutError: call {attempt}" for attempt in (1, 2, 3)]
    assert list(select_fields(dead_letter, "prompt_id app text errors").values()) == [
        3,
        "chat",
        "fail 4",
        expected_errors,
    ]

    assert (
        index_by(
            collect_rows(
                retry_failed_model_calls(spark, tmp_path, tmp_path, model=model)
            ),
            "prompt_id",
        )
        == rows_by_id
    )
    replayed_df = retry_failed_model_calls(
        spark, tmp_path, tmp_path, resend_dead_letters=True, model=model
    )
    assert (
        replayed_df.filter("prompt_id = 3").first()[1:3] == ("done", 5)
        and stored(spark, tmp_path, "dead_letters") == []
    )
    assert count_calls_by_prompt(log_path) == {"easy": 2, "fail 2": 3, "fail 4": 5}


def test_rate_limit_applies_across_all_tasks(spark, tmp_path):
    write_prompts(tmp_path, *[f"fail 1 of {i}" for i in range(15)])
    model = make_scripted_model(log_path := tmp_path / "calls", tasks=3)
    retry_failed_model_calls(spark, tmp_path, calls_per_second=10, model=model)
    timestamps = sorted(ts for _, ts in read_logged_calls(log_path))
    # Calls never start early, but allow for one delayed call per task on a busy machine.
    assert len(timestamps) == 30 and all(
        end - start >= 1 for start, end in zip(timestamps, timestamps[10 + 3 :])
    )


def test_live_model_retries_transient_failures(spark, tmp_path):
    requests_df = spark.sql(
        "select * from values (1, 'fail 2'), (2, 'fail 3'), (3, null) as t(id, prompt)"
    )
    rows = (
        make_scripted_model(tmp_path / "calls")
        .complete(requests_df, "chat", "id")
        .orderBy("id")
        .collect()
    )
    assert [(row.called, bool(row.reply), row.model_error) for row in rows] == [
        (True, True, None),
        (True, False, "TimeoutError: call 3"),
        (False, False, None),
    ]


@pytest.mark.parametrize("name", ["generate_answers", "retry_failed_model_calls"])
def test_resumed_job_repeats_only_uncommitted_calls(spark, tmp_path, name):
    write_prompts(tmp_path, *map(str, range(60)))
    model = make_scripted_model(tmp_path / "a", stop_after=45)
    with expect_simulated_crash():
        JOBS[name](spark, tmp_path, tmp_path, model=model, prompts_per_commit=20)
    assert list(tmp_path.glob("progress/*/run-*/_STOPPED"))
    assert (
        JOBS[name](
            spark, tmp_path, tmp_path, model=make_scripted_model(tmp_path / "b")
        ).count()
        == 60
    )
    initial_prompts, resumed_prompts = (
        [prompt for prompt, _ in read_logged_calls(tmp_path / log_name)]
        for log_name in "ab"
    )
    assert sorted(map(int, initial_prompts[:40] + resumed_prompts)) == list(range(60))
    [success_marker] = tmp_path.glob("progress/*/run-*/_SUCCESS")
    assert json.loads(success_marker.read_text()) == [
        {"task": 0, "n_files": 1, "n_rows": 20}
    ]


def test_retry_budget_persists_across_restarts(spark, tmp_path):
    write_prompts(tmp_path, "fail 9")
    with expect_simulated_crash():
        retry_failed_model_calls(
            spark,
            tmp_path,
            tmp_path,
            model=make_scripted_model(tmp_path / "calls", stop_after=2),
        )
    row = retry_failed_model_calls(
        spark, tmp_path, tmp_path, model=make_scripted_model(tmp_path / "calls")
    ).first()
    assert (row.outcome, row.n_calls, count_calls_by_prompt(tmp_path / "calls")) == (
        "dead_letter",
        3,
        {"fail 9": 3},
    )


def test_retried_task_resumes_from_last_commit(tmp_path, monkeypatch):
    def run_task_attempt(attempt_id: int, lost_at: str | None) -> list[str]:
        def endpoint(message, _):
            if message == lost_at:
                raise ConnectionError("the executor is gone")
            sent_messages.append(message)
            return "reply", None

        def process_batches(batches, committed):
            return completions._make_calls(
                lambda: Caller(endpoint, CallPolicy(), 1, 1), batches, committed
            )

        context = SimpleNamespace(
            partitionId=lambda: 0, taskAttemptId=lambda: attempt_id
        )
        monkeypatch.setattr(TaskContext, "get", lambda: context)
        request_batch = pa.record_batch(
            {"id": keys, "message": keys, "n_calls": [0] * 5, "n_allowed": [1] * 5}
        )
        return journal._JournalWriter(tmp_path.as_uri(), 2, process_batches).write(
            iter([request_batch])
        )

    keys, sent_messages = list("abcde"), []
    with pytest.raises(ConnectionError):
        run_task_attempt(1, lost_at="d")
    assert run_task_attempt(2, lost_at=None).n_rows == 3 and sent_messages == list(
        "abccde"
    )


@pytest.mark.parametrize("name", ["process_document_jobs", "ingest_uploads_end_to_end"])
def test_resumed_worker_reuses_committed_texts_and_replies(
    spark, small, tmp_path, name
):
    def run(output_name: str, log_name: str, decode_log_path: Path, **model_options):
        def decode_pages(content: bytes) -> list[str]:
            with open(decode_log_path, "a") as file:
                file.write(".")
            return plain_pdf_pages(content)

        options = {
            "model": make_scripted_model(tmp_path / log_name, **model_options),
            "decoders": Decoders(pdf=decode_pages),
        }
        return collect_rows(
            JOBS[name](
                spark,
                small.folder,
                tmp_path / output_name,
                files_per_commit=1,
                **options,
            )
        )

    baseline_rows = run("whole", "all", tmp_path / "decoded")
    with expect_simulated_crash():
        run(
            "parts",
            "some",
            tmp_path / "decoded first",
            stop_after=len(read_logged_calls(tmp_path / "all")) - 1,
        )
    assert_same_rows(
        run("parts", "some", tmp_path / "decoded again"),
        baseline_rows,
        get_expected_rows(small, name)[1],
    )
    assert count_calls_by_prompt(tmp_path / "some") == count_calls_by_prompt(
        tmp_path / "all"
    )
    assert (tmp_path / "decoded first").exists() and not (
        tmp_path / "decoded again"
    ).exists()


def test_worker_crash_during_decoding_preserves_committed_texts(
    spark, tables, tmp_path
):
    def run(log_path: Path, stop_after: int | None = None):
        def decode_pages(content: bytes) -> list[str]:
            with open(log_path, "a") as file:
                if file.tell() == stop_after:
                    while not list(tmp_path.glob("progress/**/*.parquet")):
                        time.sleep(0.1)
                    raise KeyboardInterrupt("stopped on purpose")
                file.write(".")
            return plain_pdf_pages(content)

        return collect_rows(
            JOBS["process_document_jobs"](
                spark, tables.folder, tmp_path, decoders=Decoders(pdf=decode_pages)
            )
        )

    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}
    ), expect_simulated_crash():
        run(tmp_path / "first", stop_after=80)
    n_committed = spark.read.parquet(
        str(tmp_path / "progress"), recursiveFileLookup=True
    ).count()
    assert_same_rows(
        run(tmp_path / "second"), *get_expected_rows(tables, "process_document_jobs")
    )
    texts_df = spark.read.parquet(str(tmp_path / "progress"), recursiveFileLookup=True)
    assert (
        0
        < n_committed
        < texts_df.count()
        == texts_df.select("bucket", "s3_key", "format").distinct().count()
    )


@pytest.mark.parametrize(
    ("name", "size", "fetches"),
    [
        ("process_document_jobs", "files_per_commit", True),
        ("retry_failed_model_calls", "prompts_per_commit", False),
    ],
)
def test_rows_read_do_not_grow_with_the_number_of_commits(
    spark, small, tmp_path, name, size, fetches
):
    def run(rows_per_commit: int) -> tuple[int, int]:
        n_read = spark.sparkContext.accumulator(0)
        output_dir = tmp_path / str(rows_per_commit)
        count_reads_udf = udf(
            lambda: n_read.add(1) is None, "boolean"
        ).asNondeterministic()
        model = RecordedModel(
            read_table(spark, small.folder, "model_replies").filter(count_reads_udf())
        )
        store = ObjectTable(
            read_table(spark, small.folder, "stored_objects").filter(count_reads_udf())
        )
        options = {size: rows_per_commit, "model": model} | (
            {"store": store} if fetches else {}
        )
        assert_same_rows(
            collect_rows(JOBS[name](spark, small.folder, output_dir, **options)),
            *get_expected_rows(small, name),
        )
        return n_read.value, len(list(output_dir.glob("progress/**/*.parquet")))

    (batched_reads, batched_commits), (unbatched_reads, unbatched_commits) = run(
        1000
    ), run(1)
    assert (
        unbatched_reads == batched_reads > 0 and unbatched_commits > 2 * batched_commits
    )


def test_call_policy_validates_limits_and_caps_backoff():
    for invalid_options in (
        {"max_calls": 0},
        {"first_wait": -1},
        {"wait_factor": 0.5},
        {"calls_per_second": 0},
    ):
        with pytest.raises(ValueError):
            CallPolicy(**invalid_options)
    assert [CallPolicy(longest_wait=5).wait_after(n) for n in (1, 2, 3, 4, 5000)] == [
        1,
        2,
        4,
        5,
        5,
    ]
