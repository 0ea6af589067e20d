"""Jobs that run assistants with guardrails. Without a ``model``, the replies recorded in ``model_replies`` are used."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode

from docflow.functions.records import RecordSchema
from docflow.functions.text import is_not_blank
from docflow.functions.times import utc_date
from docflow.models.language import LanguageModel, RecordedModel
from docflow.operators import assistants, guards
from docflow.operators.completions import PROMPTS_PER_COMMIT, complete_with_retries
from docflow.session import materialize, spread
from docflow.sources.journal import Journal
from docflow.sources.store import Workspace
from docflow.sources.tables import read_table

APPS = ("diagnosis", "review", "chat")


def _read_app_prompts(spark: SparkSession, data_dir: str, app: str) -> DataFrame:
    prompts = read_table(spark, data_dir, "prompts").filter(col("app") == app)
    return spread(prompts.select("prompt_id", "user_id", "sent_at", "text"))


def diagnose_complaints(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel | None,
    toxicity: guards.Scorer | None = None,
) -> DataFrame:
    """Diagnose every complaint with guardrails applied, for use by downstream jobs."""
    complaints = _read_app_prompts(spark, data_dir, "diagnosis")
    return assistants.diagnose(
        complaints, model or RecordedModel.read(spark, data_dir), toxicity
    )


def guarded_fault_diagnosis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: LanguageModel | None = None,
    toxicity: guards.Scorer | None = None,
) -> DataFrame:
    """Screen each appliance complaint, ask the model for causes and parts, then validate and repair its reply.

    Writes ``diagnoses`` and ``quarantined_diagnoses``.
    """
    workspace = Workspace(spark, out_dir)
    diagnoses = materialize(diagnose_complaints(spark, data_dir, model, toxicity))
    is_accepted = col("outcome").isin("passed", "repaired")
    workspace.table("diagnoses").overwrite(
        diagnoses.filter(is_accepted).select("prompt_id", "valid_problem", "causes")
    )
    workspace.report(
        "quarantined_diagnoses",
        diagnoses.filter(~is_accepted).select(
            "prompt_id", "outcome", "reason", "text", "reply"
        ),
    )
    return diagnoses.select(
        "prompt_id",
        "input_outcome",
        "sent_prompt",
        "outcome",
        "valid_problem",
        "causes",
    )


def parts_demand(
    spark: SparkSession, data_dir: str, *, model: LanguageModel | None = None
) -> DataFrame:
    """Count accepted diagnoses and distinct users per day and required spare part."""
    required_parts = diagnose_complaints(spark, data_dir, model).select(
        utc_date(col("sent_at")).alias("day"),
        explode(assistants.required_parts()).alias("part"),
        "user_id",
    )
    return required_parts.groupBy("day", "part").agg(
        count("*").alias("n_prompts"), count_distinct("user_id").alias("n_users")
    )


def guarded_review_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schema: RecordSchema = assistants.REVIEW_SCHEMA,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Generate structured reviews with the model, and validate each against the record schema.

    Writes ``reviews`` and ``invalid_reviews``.
    """
    workspace = Workspace(spark, out_dir)
    requests = _read_app_prompts(spark, data_dir, "review")
    reviews = assistants.generate_records(
        requests, model or RecordedModel.read(spark, data_dir), schema
    )
    reviews = materialize(reviews.select("prompt_id", "reply", "failure", "record"))
    is_valid = col("failure").isNull()
    workspace.table("reviews").overwrite(
        reviews.filter(is_valid).select("prompt_id", "record.*")
    )
    workspace.report("invalid_reviews", reviews.filter(~is_valid).drop("record"))
    return reviews.select("prompt_id", is_valid.alias("passed"), "failure", "record.*")


def reask_until_valid(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: int = 3,
    schema: RecordSchema = assistants.REVIEW_SCHEMA,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Re-prompt the model for each invalid review until it passes validation or has used ``budget`` calls."""
    requests = _read_app_prompts(spark, data_dir, "review")
    results = assistants.generate_records_with_retries(
        requests, model or RecordedModel.read(spark, data_dir), schema, budget
    )
    return results.select("prompt_id", "outcome", "n_calls", "failures", "record.*")


def guarded_chat_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Generate chat replies, blocking prompt injection before the model call and quarantining profane replies after it.

    Writes ``chat_replies`` and ``quarantined_chats``.
    """
    workspace = Workspace(spark, out_dir)
    replies = assistants.chat(
        _read_app_prompts(spark, data_dir, "chat"),
        model or RecordedModel.read(spark, data_dir),
    )
    replies = materialize(
        replies.select("prompt_id", "outcome", "text", "raw_output", "validated_output")
    )
    is_accepted = col("outcome") == "passed"
    workspace.table("chat_replies").overwrite(
        replies.filter(is_accepted).select("prompt_id", "validated_output")
    )
    workspace.report(
        "quarantined_chats", replies.filter(~is_accepted).drop("validated_output")
    )
    return replies.drop("text")


def retry_failed_model_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_calls: int = 3,
    first_wait: float | None = None,
    calls_per_second: float | None = None,
    resend_dead_letters: bool = False,
    prompts_per_commit: int = PROMPTS_PER_COMMIT,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Send the prompts of all assistants to the model, retry failed calls, and dead-letter prompts that keep failing.

    Each prompt gets up to ``max_calls`` attempts. Backoff starts at ``first_wait`` seconds, and ``calls_per_second`` is
    the rate limit across all tasks; both default to the model's policy. Each task checkpoints its calls under
    ``progress`` after at most ``prompts_per_commit`` prompts, so a resumed run repeats only unfinished work. Writes
    ``prompt_outcomes`` and ``dead_letters``. Dead letters keep the full input row, and ``resend_dead_letters`` resets
    their retry budget.
    """
    workspace = Workspace(spark, out_dir)
    model = model or RecordedModel.read(spark, data_dir)
    overrides = {
        "max_calls": max_calls,
        "first_wait": first_wait,
        "calls_per_second": calls_per_second,
    }
    policy = replace(
        model.policy,
        **{name: value for name, value in overrides.items() if value is not None},
    )
    prompts = read_table(spark, data_dir, "prompts").filter(
        col("app").isin(*APPS) & is_not_blank(col("text"))
    )
    requests = prompts.withColumnsRenamed({"app": "task", "text": "prompt"})
    journal = Journal(
        spark, workspace.path("progress/prompt_outcomes"), prompts_per_commit
    )
    results = materialize(
        complete_with_retries(
            requests, model, "prompt_id", journal, policy, resend_dead_letters
        )
    )

    dead_letters = results.filter("outcome = 'dead_letter'").withColumnsRenamed(
        {"task": "app", "prompt": "text"}
    )
    workspace.report("dead_letters", dead_letters.select(*prompts.columns, "errors"))
    return workspace.save(
        "prompt_outcomes",
        results.select("prompt_id", "outcome", "n_calls", "reply", "errors"),
    )
