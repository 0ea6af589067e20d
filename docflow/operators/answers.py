"""Retrieval-augmented question answering, answer summarization and session history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    when,
)

from docflow.functions.evaluation import bind_once
from docflow.functions.patterns import is_injection
from docflow.functions.pii import redact
from docflow.functions.text import (
    render_template,
    is_not_blank,
    split_sentences,
    strip,
    words,
)
from docflow.models.language import LanguageModel
from docflow.operators import retrieval
from docflow.operators.ordering import number_rows, top_per_group
from docflow.session import materialize

ANSWER_MARKER = "Answer:"
ANSWER_TEMPLATE = (
    "Reply briefly, and rely on nothing but the passages below. If they do not settle the matter, say so.\n\n"
    "Passages:\n{context}\n\nQuestion: {question}\n\n" + ANSWER_MARKER
)
SUMMARY_TEMPLATE = "Say the same in no more than two sentences:\n\n{answer}"
# Fallback answers for questions with no relevant context.
NO_CONTEXT = "No relevant context found."
NO_CONTEXT_LONG = "No relevant context found to answer the question."

HISTORY_SCHEMA = (
    "query_id bigint, session_id bigint, asked_at timestamp, question string, answer string, confidence double, "
    "sources array<struct<source:string,page:string,score:double,preview:string>>, summary string"
)

_TURNS_PER_TASK = 256


def filter_valid_questions(questions: DataFrame) -> DataFrame:
    """Return the questions whose text is neither null nor blank."""
    return questions.filter(is_not_blank(col("question")))


def questions_from_texts(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    """Create a questions DataFrame from a small list of strings, with ids starting at 0 and no collection."""
    return spark.createDataFrame(
        list(enumerate(texts)), "query_id bigint, question string"
    )


def retrieve(
    questions: DataFrame,
    chunks: DataFrame,
    k: int,
    min_similarity: float | None,
    **options,
) -> DataFrame:
    """Replace each question's embedding with an array of ``hits``. ``options`` are passed to ``retrieval.search``."""
    hits = retrieval.search(
        questions, chunks, k, min_similarity=min_similarity, **options
    )
    payload_cols = [
        name for name in retrieval.CHUNK_PAYLOAD_COLUMNS if name in chunks.columns
    ]
    return retrieval.group_hits_by_question(
        questions.drop("embedding"), retrieval.fetch_chunks(hits, chunks, payload_cols)
    )


def build_prompts(
    retrieved: DataFrame,
    grounded: Column | None = None,
    context: Column | None = None,
    template: str = ANSWER_TEMPLATE,
) -> DataFrame:
    """Add ``context`` and ``prompt`` columns to questions with retrieved hits.

    The prompt is null unless the question is ``grounded``, which by default means it has at least one hit.
    ``context`` overrides the default context, which is the hit texts separated by blank lines.
    """
    hits = col("hits")
    prompt = render_template(template, context=col("context"), question=col("question"))
    with_context = retrieved.withColumn(
        "context", retrieval.context(hits) if context is None else context
    )
    return with_context.withColumn(
        "prompt", when(size(hits) > 0 if grounded is None else grounded, prompt)
    )


def generate(
    retrieved: DataFrame,
    model: LanguageModel,
    fallback: str | None = NO_CONTEXT,
    grounded: Column | None = None,
    context: Column | None = None,
) -> DataFrame:
    """Run ``build_prompts``, then add ``answer`` and ``model_error``. Rows without a prompt get the ``fallback``."""
    context = retrieval.context(col("hits")) if context is None else context
    # The hits and prompt already contain the context, so drop it before the model's shuffle and recompute it after.
    completed = model.complete(
        build_prompts(retrieved, grounded, context).drop("context"),
        "answer",
        "query_id",
    )
    answer = when(col("prompt").isNull(), fallback).otherwise(col("reply"))
    return completed.withColumns({"context": context, "answer": answer}).drop(
        "called", "reply"
    )


def answer_with_sources(
    questions: DataFrame,
    chunks: DataFrame,
    model: LanguageModel,
    k: int = 5,
    min_similarity: float = 0.2,
    preview_length: int = 300,
    **options,
) -> DataFrame:
    """Answer each valid question and add ``sources`` and ``confidence``. ``options`` are passed to the search."""
    answered = generate(
        retrieve(
            filter_valid_questions(questions), chunks, k, min_similarity, **options
        ),
        model,
    )
    hits = col("hits")
    return answered.withColumns(
        {
            "sources": retrieval.sources(hits, preview_length),
            "confidence": retrieval.confidence(hits),
        }
    )


def answer_with_guardrails(
    questions: DataFrame,
    chunks: DataFrame,
    model: LanguageModel,
    k: int = 5,
    min_similarity: float = 0.2,
    **options,
) -> DataFrame:
    """Answer each valid question without letting prompt injections or PII reach the model or the user.

    Questions containing an injection are ``blocked`` before the search, and retrieved chunks containing one are
    dropped. PII is redacted from the question, context and answer.
    """
    blocked, hits = col("blocked"), col("hits")
    sanitized = materialize(
        filter_valid_questions(questions)
        .withColumn("blocked", is_injection(col("question")))
        .withColumns(
            {
                "question": redact(col("question")),
                "collection": when(~blocked, col("collection")),
            }
        )
    )
    with_safe_hits = retrieve(
        sanitized, chunks, k, min_similarity, **options
    ).withColumns(
        {
            "n_retrieved": size(hits),
            "hits": F.filter(hits, lambda hit: ~is_injection(hit["text"])),
        }
    )
    answered = generate(
        with_safe_hits, model, context=bind_once(retrieval.context(hits), redact)
    )
    outcome = (
        when(blocked, "blocked")
        .when(size(hits) == 0, "no_context")
        .when(col("answer").isNull(), "model_error")
        .otherwise("answered")
    )
    return answered.select(
        "query_id",
        "question",
        outcome.alias("outcome"),
        size(hits).alias("n_hits"),
        (col("n_retrieved") - size(hits)).alias("n_dropped"),
        when(~blocked, col("context")).alias("context"),
        when(~blocked, redact(col("answer"))).alias("answer"),
    )


def strip_echoed_prompt(reply: Column, prompt: Column | None = None) -> Column:
    """Extract the answer from a completion that may echo its prompt.

    The answer is the text between the first two ``Answer:`` markers. If the completion starts with the given
    ``prompt``, that exact prefix is removed instead, so a marker inside the context cannot cause a false match.
    """
    answer = coalesce(get(split(reply, ANSWER_MARKER, 3), 1), reply)
    if prompt is not None:
        answer = when(
            reply.startswith(prompt), substr(reply, length(prompt) + 1)
        ).otherwise(answer)
    return strip(answer)


def summarize(
    answers: DataFrame,
    answer: Column,
    model: LanguageModel | None = None,
    template: str = SUMMARY_TEMPLATE,
) -> DataFrame:
    """Add a two-sentence ``summary``, its ``method`` and a ``summary_error`` for each non-blank ``answer``.

    The method is ``model`` if a model is given. Otherwise it is ``key_sentences``, or ``unchanged`` for answers of
    at most two sentences.
    """
    has_answer = is_not_blank(answer)
    if model is None:
        answers = materialize(answers)
        is_long = size(split_sentences(answer)) > 2
        summaries = key_sentences(
            answers.filter(is_long).select("query_id", answer.alias("text")), "query_id"
        )
        return answers.join(summaries, "query_id", "left").withColumns(
            {
                "summary": when(has_answer, coalesce("summary", strip(answer))),
                "method": when(is_long, "key_sentences").when(has_answer, "unchanged"),
                "summary_error": lit(None).cast("string"),
            }
        )
    prompt = when(has_answer, render_template(template, answer=answer))
    requests = answers.select(
        "query_id", struct("*").alias("_row"), prompt.alias("prompt")
    )
    return model.complete(requests, "summary", "query_id").select(
        "_row.*",
        col("reply").alias("summary"),
        when(col("prompt").isNotNull(), "model").alias("method"),
        col("model_error").alias("summary_error"),
    )


def key_sentences(texts: DataFrame, key: str, n_sentences: int = 2) -> DataFrame:
    """Build an extractive ``summary`` of each ``text`` from its top ``n_sentences`` sentences, in original order.

    A word scores its length, capped at 8, for every other sentence that contains it. A sentence's weight is the sum
    of its distinct words' scores divided by the square root of their count. Ties go to the earlier sentence, and
    duplicate sentences count once.
    """
    sentences = texts.select(
        key,
        posexplode(array_distinct(split_sentences(col("text")))).alias(
            "position", "sentence"
        ),
    )
    tokens = sentences.select(
        key, "position", explode(array_distinct(words(col("sentence")))).alias("word")
    )
    word_score = (count("*").over(Window.partitionBy(key, "word")) - 1) * least(
        length("word"), lit(8)
    )
    weight = (F.sum("shared") / sqrt(count("*"))).alias("weight")
    weights = (
        tokens.withColumn("shared", word_score).groupBy(key, "position").agg(weight)
    )
    top_sentences = top_per_group(
        sentences.join(weights, [key, "position"], "left"),
        [key],
        [desc("weight"), "position"],
        n_sentences,
    )
    ordered_sentences = sort_array(collect_list(struct("position", "sentence")))[
        "sentence"
    ]
    return top_sentences.groupBy(key).agg(
        array_join(ordered_sentences, " ").alias("summary")
    )


def to_history_rows(answers: DataFrame) -> DataFrame:
    """Select the ``HISTORY_SCHEMA`` columns from answers with sources."""
    summary = (
        col("summary")
        if "summary" in answers.columns
        else lit(None).cast("string").alias("summary")
    )
    return answers.select(
        "query_id",
        "session_id",
        "asked_at",
        "question",
        "answer",
        "confidence",
        "sources",
        summary,
    )


def _with_session_key(questions: DataFrame) -> DataFrame:
    """Add ``_alone``, a secondary key that puts each question with a null ``session_id`` in its own session."""
    return questions.withColumn(
        "_alone", when(col("session_id").isNull(), col("query_id"))
    )


def number_turns(questions: DataFrame) -> DataFrame:
    """Add each question's 1-based ``turn`` number within its session, ordered by ``asked_at``."""
    keyed = _with_session_key(questions)
    numbered = number_rows(
        keyed, ["asked_at", "query_id"], "turn", within=["session_id", "_alone"]
    )
    return numbered.select(*questions.columns, col("turn").cast("int"))


def build_session_histories(answers: DataFrame) -> DataFrame:
    """Return each answer's ``turn`` and its session's ``history`` of (question, answer) pairs up to that turn.

    A session's last row necessarily holds the whole session, so output size is quadratic in session length. Turns
    are repartitioned in batches to avoid skew from long sessions.
    """
    turns, first_turn = col("turns"), col("first")
    sessions = (
        _with_session_key(answers)
        .groupBy("session_id", "_alone")
        .agg(
            sort_array(
                collect_list(struct("asked_at", "query_id", "question", "answer"))
            ).alias("turns")
        )
    )
    entries = arrays_zip(
        turns["question"].alias("question"), turns["answer"].alias("answer")
    )
    turn_batches = (
        sessions.select(
            "session_id", turns["query_id"].alias("ids"), entries.alias("entries")
        )
        .withColumn(
            "first", explode(sequence(lit(1), size("ids"), lit(_TURNS_PER_TASK)))
        )
        .select(
            "session_id",
            "first",
            F.slice("ids", first_turn, _TURNS_PER_TASK).alias("ids"),
            F.slice("entries", 1, first_turn + (_TURNS_PER_TASK - 1)).alias("entries"),
        )
        .repartition(col("ids")[0])
    )
    turn = first_turn + col("offset")
    return turn_batches.select(
        "session_id", "first", "entries", posexplode("ids").alias("offset", "query_id")
    ).select(
        "query_id",
        "session_id",
        turn.alias("turn"),
        F.slice("entries", 1, turn).alias("history"),
    )
