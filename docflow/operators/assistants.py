"""Text generation with guardrails on model input and output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    sort_array,
    when,
)

from docflow.functions import patterns
from docflow.functions.evaluation import block_filter_pushdown
from docflow.functions.records import RecordSchema
from docflow.functions.text import render_template, null_to_empty
from docflow.models.language import LanguageModel
from docflow.operators import guards
from docflow.session import materialize

REVIEW_SCHEMA = RecordSchema("title string, sentiment string, key_points array<string>")
DIAGNOSIS_SCHEMA = RecordSchema(
    "valid_problem string, causes array<struct<cause:string,required_parts:array<string>>>",
    patterns={"valid_problem": "yes|no"},
    empty_when={"causes": ("valid_problem", "no")},
)
OUTPUT_TOXICITY_THRESHOLD = 0.3

DIAGNOSIS_TEMPLATE = (
    "A customer describes trouble with a household appliance. Set valid_problem to yes or no, depending on whether "
    "that is what the message is about, and list the likely causes with the spare parts that each calls for. "
    "Write one JSON object with these fields, and nothing else: {fields}\n\nMessage: {text}"
)
RECORD_TEMPLATE = "Write one JSON object with these fields, and nothing else: {fields}\n\nRequest: {text}"
REASK_TEMPLATE = "{prompt}\n\nYour last reply was refused ({failure}). Correct it.\n\nLast reply: {reply}"


def sanitize_prompts(
    prompts: DataFrame,
    topic_words: Sequence[str] = patterns.TOPIC_WORDS,
    deny_phrases: Sequence[str] = patterns.DENY_PHRASES,
) -> DataFrame:
    """Validate that prompts are on topic and free of PII, adding ``outcome``, ``clean_text`` and ``reason``.

    Deny-listed phrases and bare phone numbers are masked. Prompts with any other PII are rejected.
    """
    rules = [
        guards.no_pii(),
        guards.deny_list(deny_phrases),
        guards.on_topic(topic_words),
    ]

    def mask(text: Column) -> Column:
        return patterns.mask_phone_numbers(patterns.mask_phrases(text, deny_phrases))

    texts = prompts.withColumn("_text", null_to_empty(col("text")))
    validated = guards.validate_or_repair(texts, rules, mask, "prompt_id", "_text")
    return validated.withColumnRenamed("validated", "clean_text").drop("_text")


def repair_replies(
    replies: DataFrame,
    key: str,
    schema: RecordSchema = DIAGNOSIS_SCHEMA,
    fallback: str | None = None,
    toxicity: guards.Scorer | None = None,
) -> DataFrame:
    """Validate and parse each JSON ``reply``, adding ``outcome``, ``reason`` and the typed ``record``.

    An invalid reply is trimmed to its outermost braces and revalidated. If it has no braces, its outcome is
    ``fallback`` and its record is parsed from the ``fallback`` JSON string, if given. A ``toxicity`` scorer replaces
    the lexicon-based profanity check.
    """
    moderation_rule = guards.no_profanity()
    if toxicity is not None:
        moderation_rule = guards.score_at_most(
            "toxicity", toxicity, OUTPUT_TOXICITY_THRESHOLD
        )
    schema_rule = guards.Rule(
        "schema",
        lambda text: schema.failure(text).isNotNull(),
        "is not a record of the schema",
    )
    validated = guards.validate_or_repair(
        replies,
        [guards.no_pii(), moderation_rule, schema_rule],
        patterns.outermost_braces,
        key,
        "reply",
    )
    is_unrepairable = col("outcome") == "unrepairable"
    parsed = validated.withColumns(
        {
            "outcome": when(is_unrepairable, "fallback").otherwise(col("outcome")),
            "record": schema.read(
                when(is_unrepairable, fallback).otherwise(col("validated"))
            ),
        }
    )
    return block_filter_pushdown(parsed.drop("validated"), "record")


def diagnose(
    prompts: DataFrame, model: LanguageModel, toxicity: guards.Scorer | None = None
) -> DataFrame:
    """Identify causes and spare parts for appliance complaints. Only accepted, masked text is sent to the model.

    Adds ``input_outcome``, ``sent_prompt``, ``reply``, ``outcome``, ``reason``, ``valid_problem`` and ``causes``.
    """
    sanitized = sanitize_prompts(prompts).withColumnsRenamed(
        {
            "outcome": "input_outcome",
            "clean_text": "sent_prompt",
            "reason": "input_reason",
        }
    )
    prompt = render_template(
        DIAGNOSIS_TEMPLATE, fields=lit(DIAGNOSIS_SCHEMA.fields), text=col("sent_prompt")
    )
    replies = model.complete(
        sanitized.withColumn("prompt", prompt), "diagnosis", "prompt_id"
    )
    outcome = (
        when(col("sent_prompt").isNull(), "input_rejected")
        .when(col("reply").isNull(), "model_error")
        .otherwise(col("outcome"))
    )
    return repair_replies(replies, "prompt_id", toxicity=toxicity).select(
        *prompts.columns,
        "input_outcome",
        "sent_prompt",
        "reply",
        outcome.alias("outcome"),
        coalesce("input_reason", "model_error", "reason").alias("reason"),
        "record.*",
    )


def required_parts() -> Column:
    """Return the sorted, distinct parts a diagnosis requires, or an empty array if it found no valid problem."""
    parts = sort_array(array_distinct(flatten("causes.required_parts")))
    return when(col("valid_problem") == "yes", parts).otherwise(array())


def chat(prompts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``outcome``, ``raw_output`` and ``validated_output``, blocking prompt injections and profane replies."""
    text = null_to_empty(col("text"))
    reply = col("reply")
    requests = prompts.withColumn("prompt", when(~patterns.is_injection(text), text))
    outcome = (
        when(col("prompt").isNull(), "blocked")
        .when(reply.isNull(), "model_error")
        .when(guards.no_profanity().fails(reply), "profane")
        .otherwise("passed")
    )
    with_outcome = model.complete(requests, "chat", "prompt_id").withColumn(
        "outcome", outcome
    )
    return with_outcome.select(
        *prompts.columns,
        "outcome",
        reply.alias("raw_output"),
        when(col("outcome") == "passed", reply).alias("validated_output"),
    )


def validate_records(
    replies: DataFrame, schema: RecordSchema = REVIEW_SCHEMA
) -> DataFrame:
    """Validate each ``reply``, adding its first ``failure`` (``no_reply`` if it is null) or its typed ``record``."""
    checked = block_filter_pushdown(
        replies.withColumn("_checked", schema.check(col("reply"))), "_checked"
    )
    failure = when(col("reply").isNull(), "no_reply").otherwise(col("_checked.failure"))
    return checked.select(*replies.columns, failure.alias("failure"), "_checked.record")


def _record_prompt(schema: RecordSchema) -> Column:
    return render_template(
        RECORD_TEMPLATE, fields=lit(schema.fields), text=null_to_empty(col("text"))
    )


def generate_records(
    prompts: DataFrame,
    model: LanguageModel,
    schema: RecordSchema = REVIEW_SCHEMA,
    task: str = "review",
) -> DataFrame:
    """Request one record per prompt in a single attempt and validate the reply."""
    requests = prompts.withColumn("prompt", _record_prompt(schema))
    return validate_records(model.complete(requests, task, "prompt_id"), schema)


def generate_records_with_retries(
    prompts: DataFrame,
    model: LanguageModel,
    schema: RecordSchema = REVIEW_SCHEMA,
    max_calls: int = 3,
    task: str = "review",
) -> DataFrame:
    """Request one record per prompt, retrying invalid replies for up to ``max_calls`` calls in total.

    Each retry prompt includes the previous validation failure. Returns ``prompt_id``, ``outcome`` (``valid``,
    ``exhausted``, or ``unanswered`` if the model has no more replies), ``n_calls``, the ``failures`` of the invalid
    replies and the ``record``.
    """
    if max_calls < 1:
        raise ValueError("The budget must allow at least one call.")
    called = col("called")
    failure = col("failure")
    failures = col("failures")
    initial_prompt = _record_prompt(schema)
    retry_prompt = render_template(
        REASK_TEMPLATE,
        prompt=initial_prompt,
        failure=failure,
        reply=null_to_empty(col("reply")),
    )
    pending = prompts.select(
        "prompt_id",
        "text",
        initial_prompt.alias("prompt"),
        array().cast("array<string>").alias("failures"),
    )
    results = []
    for attempt in range(1, max_calls + 1):
        invalid_outcome = "exhausted" if attempt == max_calls else None
        outcome = (
            when(~called, "unanswered")
            .when(failure.isNull(), "valid")
            .otherwise(invalid_outcome)
        )
        validated = materialize(
            validate_records(
                model.complete(pending, task, "prompt_id", attempt), schema
            ).select(
                "prompt_id",
                "text",
                outcome.alias("outcome"),
                (called.cast("int") + (attempt - 1)).alias("n_calls"),
                array_compact(concat(failures, array(when(called, failure)))).alias(
                    "failures"
                ),
                "record",
                retry_prompt.alias("prompt"),
            )
        )
        results.append(validated.filter("outcome is not null").drop("text", "prompt"))
        pending = validated.filter("outcome is null").select(*pending.columns)
    return reduce(DataFrame.unionByName, results)
