"""Jobs that answer a table of questions. Without a ``model``, the replies recorded in ``model_replies`` are used.

Given an ``index_dir``, a job embeds each question's text and searches the index at that path, which can come from any
indexing job. Otherwise it searches ``collection_chunks`` using the questions' stored embeddings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, size, struct, transform, when

from docflow.functions.text import clean, is_not_blank, preview
from docflow.models.encoders import DEFAULT_ENCODER, Encoder
from docflow.models.language import LanguageModel, RecordedModel
from docflow.operators import answers, retrieval
from docflow.operators.chunking import Chunker
from docflow.operators.completions import PROMPTS_PER_COMMIT, complete_resumably
from docflow.operators.embedding import embed, validate_index_encoder
from docflow.operators.extraction import Decoders, decode_files, is_top_level
from docflow.operators.file_index import FileIndex
from docflow.operators.joins import adaptive_join
from docflow.operators.stored_index import open_index, read_index
from docflow.plans.corpus import keep_readable
from docflow.plans.indexing import repair_index
from docflow.schemas import STORED_VECTOR_WIDTH
from docflow.session import materialize, spread
from docflow.sources.files import read_files
from docflow.sources.journal import Journal
from docflow.sources.store import Workspace
from docflow.sources.tables import read_table


def _answer_all_questions(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel | None,
    index_dir: str | None = None,
    encoder: Encoder | None = None,
    **options,
) -> DataFrame:
    chunks, search_options = open_index(spark, data_dir, index_dir, encoder)
    questions = read_table(spark, data_dir, "questions")
    model = model or RecordedModel.read(spark, data_dir)
    return answers.answer_with_sources(
        questions, chunks, model, **options, **search_options
    )


def answer_from_built_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    index_dir: str | None = None,
    ask: Sequence[str] = (),
    k: int = 5,
    threshold: float = 0.2,
    encoder: Encoder = DEFAULT_ENCODER,
    decoders: Decoders = Decoders(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Index folders of PDF, text and DOCX files, then answer questions with file and page citations.

    Files are read from ``folder`` if given, otherwise from ``corpus_files``. Pass ``index_dir`` to search an existing
    index instead of building one. Questions in ``ask`` replace the questions table and search all collections.
    Writes ``index``, ``index_report`` and ``cited_answers``.
    """
    workspace = Workspace(spark, out_dir)
    hits = col("hits")
    if index_dir is None:
        index = FileIndex(workspace, encoder=encoder, decoders=decoders)
        index.build(read_files(spark, folder or data_dir).filter(is_top_level()))
        index_dir = index.chunks.path
    chunks = read_index(spark, index_dir)
    validate_index_encoder(chunks, encoder)

    raw_questions = (
        answers.questions_from_texts(spark, ask)
        if ask
        else spread(read_table(spark, data_dir, "questions"))
    )
    questions = materialize(
        embed(answers.filter_valid_questions(raw_questions), "question", encoder)
    )
    search_options = {
        "metric": "cosine",
        "width": encoder.width,
        "within": None if ask else "collection",
    }
    matches = retrieval.search(
        questions, chunks, k, min_similarity=threshold, **search_options
    )
    matches = retrieval.fetch_chunks(
        matches, chunks, [*retrieval.CHUNK_PAYLOAD_COLUMNS, "chunk_index"]
    )
    answered = answers.generate(
        retrieval.group_hits_by_question(questions, matches),
        model or RecordedModel.read(spark, data_dir),
    )
    cited_answers = answered.select(
        "query_id",
        "embedding",
        retrieval.build_passages(hits, preview_length=120).alias("sources"),
        retrieval.confidence(hits).alias("confidence"),
        retrieval.append_citations(
            col("answer"), retrieval.sources(hits, preview_length=0)
        ).alias("answer"),
    )
    return workspace.save("cited_answers", cited_answers)


def answer_from_repaired_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 3,
    encoder: Encoder = DEFAULT_ENCODER,
    decoders: Decoders = Decoders(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Repair the stored index on startup, then answer each question from its reused or rebuilt collection.

    Reused collections are searched by the question's stored embedding, and rebuilt ones by its text. Questions with no
    hits skip the model call and get no answer. Writes ``collection_chunks``, ``unreadable_files`` and
    ``startup_answers``.
    """
    workspace = Workspace(spark, out_dir)
    hits = col("hits")
    location_columns = ("source", "chunk_index", "page")
    index, repair_plan = repair_index(workspace, data_dir, encoder, decoders)
    chunks, search_options = open_index(spark, data_dir, index.path, encoder)
    questions = answers.filter_valid_questions(read_table(spark, data_dir, "questions"))
    matches = retrieval.search(
        questions, chunks, k, **search_options | {"metric": "l2"}
    )
    matches = retrieval.fetch_chunks(matches, chunks, ["text", *location_columns])

    def build_source(hit: Column) -> Column:
        return struct(
            *[hit[name].alias(name) for name in location_columns],
            hit["distance"].alias("score"),
        )

    with_outcome = adaptive_join(
        questions.drop("embedding"),
        repair_plan.select("collection", "outcome"),
        ["collection"],
        "query_id",
    )
    model = model or RecordedModel.read(spark, data_dir)
    answered = answers.generate(
        retrieval.group_hits_by_question(with_outcome, matches),
        model,
        None,
        context=retrieval.context(hits, "\n"),
    )
    hit_columns = size(hits).alias("n_hits"), transform(hits, build_source).alias(
        "sources"
    )
    return workspace.save(
        "startup_answers",
        answered.select("query_id", "outcome", *hit_columns, "context", "answer"),
    )


def answer_from_text_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    ask: Sequence[str] = (),
    k: int = 3,
    encoder: Encoder = DEFAULT_ENCODER,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Run the RAG pipeline on folders of text files: load, clean, chunk, embed, store, reload, retrieve and answer.

    Files are read from ``folder`` if given, otherwise from ``corpus_files``. Questions in ``ask`` replace the
    questions table and search all collections. Writes ``index`` and ``unreadable_files``.
    """
    workspace = Workspace(spark, out_dir)
    files = read_files(spark, folder or data_dir).filter(is_top_level())
    texts = keep_readable(decode_files(files, ["txt"]), workspace)
    index = FileIndex(workspace, Chunker(size=500, overlap=100), encoder)
    index.chunks.overwrite(
        index.index_rows(texts.withColumn("pages", array(clean(col("pages")[0]))))
    )

    raw_questions = (
        answers.questions_from_texts(spark, ask)
        if ask
        else spread(read_table(spark, data_dir, "questions"))
    )
    questions = embed(
        answers.filter_valid_questions(raw_questions), "question", encoder
    )
    scope = None if ask else "collection"
    retrieved = answers.retrieve(
        questions, index.searchable(), k, None, width=encoder.width, within=scope
    )
    answered = answers.generate(
        retrieved, model or RecordedModel.read(spark, data_dir), grounded=lit(True)
    )
    answer = answers.strip_echoed_prompt(col("answer"), col("prompt"))
    return answered.select(
        "query_id", size("hits").alias("n_hits"), "context", answer.alias("answer")
    )


def answer_questions_simple(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 3,
    index_dir: str | None = None,
    encoder: Encoder | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer every question from its nearest chunks, falling back to a fixed reply when there is no context.

    Writes ``simple_answers``.
    """
    questions = answers.filter_valid_questions(read_table(spark, data_dir, "questions"))
    chunks, search_options = open_index(spark, data_dir, index_dir, encoder)
    answered = answers.generate(
        answers.retrieve(questions, chunks, k, min_similarity=0.0, **search_options),
        model or RecordedModel.read(spark, data_dir),
        fallback=answers.NO_CONTEXT_LONG,
        grounded=col("context") != "",
    )
    result = answered.select(
        "query_id",
        "context",
        "prompt",
        "answer",
        col("answer").isNull().alias("model_failed"),
    )
    return Workspace(spark, out_dir).save("simple_answers", result)


def answer_with_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 5,
    threshold: float = 0.2,
    index_dir: str | None = None,
    encoder: Encoder | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer every question with its sources, a confidence score and the full context. Writes ``answers``."""
    answered = _answer_all_questions(
        spark, data_dir, model, index_dir, encoder, k=k, min_similarity=threshold
    )
    return Workspace(spark, out_dir).save(
        "answers",
        answered.select("query_id", "answer", "sources", "confidence", "context"),
    )


def answer_with_citations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 5,
    threshold: float = 0.2,
    summarize: bool = False,
    index_dir: str | None = None,
    encoder: Encoder | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer the questions of every session with numbered citations, and optionally a summary.

    Appends to ``history``. Questions already in the history are skipped, so reruns are idempotent.
    """
    history = Workspace(spark, out_dir).table(
        "history", answers.HISTORY_SCHEMA, key=["query_id"]
    )
    chunks, search_options = open_index(spark, data_dir, index_dir, encoder)
    answered = answers.answer_with_sources(
        history.unknown(read_table(spark, data_dir, "questions")),
        chunks,
        model or RecordedModel.read(spark, data_dir),
        k,
        threshold,
        preview_length=120,
        **search_options,
    )
    if summarize:
        answered = answers.summarize(
            answered, when(size("hits") > 0, col("answer")), model
        )
    history.append(answers.to_history_rows(answered))

    cited_answer = retrieval.append_citations(col("answer"), col("sources"))
    return answers.number_turns(history.read()).select(
        "query_id",
        "session_id",
        "turn",
        cited_answer.alias("answer"),
        "sources",
        *(["summary"] if summarize else []),
    )


def answer_with_hit_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    index_dir: str | None = None,
    encoder: Encoder | None = None,
    k: int = 3,
    width: int = STORED_VECTOR_WIDTH,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer every question and list its top-k chunks with rank, score, page, source and preview.

    Writes ``invalid_questions``.
    """
    questions = read_table(spark, data_dir, "questions")
    blank_questions = questions.filter(~is_not_blank(col("question"))).select(
        "query_id", lit("blank question").alias("reason")
    )
    Workspace(spark, out_dir).report("invalid_questions", blank_questions)
    chunks, search_options = open_index(spark, data_dir, index_dir, encoder, width)

    retrieved = answers.retrieve(
        answers.filter_valid_questions(questions), chunks, k, None, **search_options
    )
    answered = answers.generate(
        retrieved,
        model or RecordedModel.read(spark, data_dir),
        context=retrieval.context(col("hits"), "\n"),
    )
    text, score = col("text"), col("distance")
    return answered.select("query_id", "answer", inline("hits")).select(
        "query_id",
        "rank",
        "chunk_id",
        score.alias("score"),
        "page",
        "source",
        preview(text, 200, always_mark=False).alias("preview"),
        retrieval.format_hit(text, score, col("rank")).alias("labelled_text"),
        "answer",
    )


def guarded_question_answering(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    index_dir: str | None = None,
    encoder: Encoder | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Answer questions with guardrails: block questions and drop chunks that contain prompt injection, and redact PII.

    Writes ``guarded_answers`` and ``blocked_questions``.
    """
    workspace = Workspace(spark, out_dir)
    chunks, search_options = open_index(spark, data_dir, index_dir, encoder)
    questions = spread(read_table(spark, data_dir, "questions"))
    answered = answers.answer_with_guardrails(
        questions,
        chunks,
        model or RecordedModel.read(spark, data_dir),
        **search_options,
    )
    saved_answers = workspace.save("guarded_answers", answered)
    workspace.report(
        "blocked_questions",
        saved_answers.filter("outcome = 'blocked'").select("query_id", "question"),
    )
    return saved_answers.drop("question")


def question_history(
    spark: SparkSession, data_dir: str, *, model: LanguageModel | None = None
) -> DataFrame:
    """Return each answer with its session history, up to and including that answer."""
    return answers.build_session_histories(
        _answer_all_questions(spark, data_dir, model)
    )


def build_answer_prompts(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    threshold: float = 0.0,
    template: str = answers.ANSWER_TEMPLATE,
) -> DataFrame:
    """Build the context and prompt for every question that has hits, for batch submission to a model."""
    questions = answers.filter_valid_questions(read_table(spark, data_dir, "questions"))
    retrieved = answers.retrieve(
        questions, read_table(spark, data_dir, "collection_chunks"), k, threshold
    )
    prompts = answers.build_prompts(retrieved, template=template).filter(
        "prompt is not null"
    )
    return prompts.select("query_id", size("hits").alias("n_hits"), "context", "prompt")


def generate_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retry_failed: bool = False,
    prompts_per_commit: int = PROMPTS_PER_COMMIT,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Send every prompt to a model and store its completion or error.

    Upserts into ``completions``. Each task checkpoints its calls under ``progress`` after at most
    ``prompts_per_commit`` prompts. A rerun sends only unanswered prompts that have attempts remaining, or all
    unanswered prompts if ``retry_failed`` is set.
    """
    workspace = Workspace(spark, out_dir)
    prompt = when(is_not_blank(col("text")), col("text")).alias("prompt")
    prompts = read_table(spark, data_dir, "prompts").select("prompt_id", prompt)
    model = model or RecordedModel(
        read_table(spark, data_dir, "model_replies").withColumn("task", lit("complete"))
    )
    journal = Journal(spark, workspace.path("progress/completions"), prompts_per_commit)
    completed = complete_resumably(
        prompts, model, "complete", "prompt_id", journal, retry_failed
    )
    error = (
        when(col("prompt").isNull(), "the prompt is blank")
        .otherwise(col("model_error"))
        .alias("error")
    )
    completions = workspace.table("completions", key=["prompt_id"])
    return completions.upsert(
        completed.select("prompt_id", col("reply").alias("completion"), error)
    ).read()


def strip_echoed_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer from each question's first completion, removing the prompt if the model echoed it."""
    reply = col("reply")
    is_echoed = reply.contains(answers.ANSWER_MARKER).eqNullSafe(True)
    first_replies = RecordedModel.read(spark, data_dir).nth_replies(
        "answer", "query_id"
    )
    return first_replies.select(
        "query_id",
        answers.strip_echoed_prompt(reply).alias("answer"),
        is_echoed.alias("echoed"),
        "error",
    )


def summarize_answers(
    spark: SparkSession, data_dir: str, *, model: LanguageModel | None = None
) -> DataFrame:
    """Summarize every non-empty recorded answer in two sentences, and report the ``method`` used.

    Without a model, the summary is extractive: every sentence is scored and the two most central are selected.
    """
    summarized = answers.summarize(
        strip_echoed_prompts(spark, data_dir).filter("answer != ''"),
        col("answer"),
        model,
    )
    return summarized.select(
        "query_id", "answer", "summary", "method", col("summary_error").alias("error")
    )
