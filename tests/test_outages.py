"""Test that retry backoff does not block other prompts and model service outages do not consume retry budgets."""

import time
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from docflow.models import calling
from docflow.models.calling import Caller, CallPolicy, Request
from docflow.models.language import LiveModel
from docflow.plans.assistants import retry_failed_model_calls
from tests.support import make_logging_model, read_logged_prompts, stored
from tests.test_resumable_calls import write_prompts

PROBE = "ping"


class FlakyService:
    """Fake service that rejects messages starting with ``bad``. Each ``crashes`` entry triggers one outage of ``seconds``."""

    def __init__(self, crashes=(), seconds: float = 0.25):
        self.sent = []
        self.crashes = list(crashes)
        self.seconds = seconds
        self.back_at = 0.0

    def __call__(self, message: str, number: int) -> tuple:
        self.sent.append(message)
        if message in self.crashes:
            self.crashes.remove(message)
            self.back_at = time.time() + self.seconds
        if time.time() < self.back_at:
            return None, "down"
        return (None, "refused") if message.startswith("bad") else ("reply", None)


@pytest.fixture
def waves(monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )

    def run_batches(
        service: FlakyService,
        batches: list[str],
        concurrency: int = 1,
        **policy_options,
    ):
        policy = CallPolicy(**{"first_wait": 0} | policy_options)
        requests = (
            [Request(prompt, prompt, 0, policy.max_calls) for prompt in batch.split()]
            for batch in batches
        )
        return Caller(service, policy, concurrency, 1).waves(requests)

    return run_batches


def count_outcomes(call_batches) -> Counter:
    return Counter(
        (call.key, call.reply or call.error) for batch in call_batches for call in batch
    )


def test_retry_backoff_does_not_block_new_prompts(waves):
    start = time.time()
    list(
        waves(
            service := FlakyService(),
            ["bad a", "", "b c", "d"],
            first_wait=1.0,
            max_calls=2,
        )
    )
    assert (
        service.sent == ["bad", "a", "b", "c", "d", "bad"]
        and time.time() - start >= 1.0
    )


def test_due_retries_take_priority_over_new_prompts(waves):
    list(waves(service := FlakyService(), ["bad a", "b"]))
    assert service.sent == ["bad", "a", "bad", "bad", "b"]


def test_full_retry_queue_applies_backpressure(waves, monkeypatch):
    monkeypatch.setattr(calling, "MAX_WAITING", 2)
    list(
        waves(
            service := FlakyService(), ["bad1 bad2", "a"], first_wait=0.3, max_calls=2
        )
    )
    assert service.sent == ["bad1", "bad2", "bad1", "bad2", "a"]


@pytest.mark.parametrize("concurrency", [1, 4])
def test_recovers_from_outage_and_only_rejected_prompts_exhaust_retries(
    waves, concurrency
):
    outcomes = count_outcomes(
        waves(FlakyService(["b"]), ["a b bad c", "d e"], concurrency, probe=PROBE)
    )
    assert outcomes == {(prompt, "reply"): 1 for prompt in "abcde"} | {
        ("bad", "refused"): 3
    }


def test_sends_only_prompts_when_no_probe_is_configured(waves):
    outcomes = count_outcomes(
        waves(service := FlakyService(["b"], seconds=60), ["a b c"])
    )
    assert (
        outcomes == {("a", "reply"): 1, ("b", "down"): 3, ("c", "down"): 3}
        and len(service.sent) == 7
    )


def test_poison_prompt_exhausts_retries_without_failing_other_prompts(waves):
    outcomes = count_outcomes(
        waves(FlakyService(["b"] * 9), ["a b c"], probe=PROBE, max_calls=2)
    )
    assert outcomes == {("a", "reply"): 1, ("b", "down"): 2, ("c", "reply"): 1}


def test_job_fails_on_prolonged_outage_and_resumes_without_dead_letters_or_duplicates(
    spark, tmp_path
):
    def complete(prompt: str) -> str:
        with open(tmp_path / "answered", "a") as file:
            if file.tell() == 7:
                raise TimeoutError("no route")
            file.write(prompt)
        return "fine"

    write_prompts(tmp_path, *"0123456789")
    failing_model = LiveModel(
        lambda: complete, tasks=1, policy=CallPolicy(probe=PROBE, longest_outage=0.2)
    )
    with pytest.raises(Exception, match="down for over 0.2 s: TimeoutError: no route"):
        retry_failed_model_calls(
            spark, tmp_path, tmp_path, model=failing_model, prompts_per_commit=5
        )
    rows = retry_failed_model_calls(
        spark, tmp_path, tmp_path, model=make_logging_model(tmp_path / "calls")
    ).collect()
    assert [(row.outcome, row.n_calls) for row in rows] == [("done", 1)] * 10
    assert sorted(
        [*(tmp_path / "answered").read_text(), *read_logged_prompts(tmp_path / "calls")]
    ) == [*"0123456789"]
    assert stored(spark, tmp_path, "dead_letters") == []
