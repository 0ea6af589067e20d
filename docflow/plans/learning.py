"""Jobs that train a model on labelled rows before ``train_before`` and use it to score all rows.

Each job saves its model under ``models/``, reloads it for scoring, and writes an evaluation report on the later,
held-out rows that includes the model path. Pass that path as ``model_dir`` to score with it and skip training.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, avg, col, count, lit, size, when

from docflow.functions import json
from docflow.functions.evaluation import block_filter_pushdown
from docflow.models.classifiers import (
    SentenceScorer,
    TermVoteClassifier,
    TextClassifier,
)
from docflow.models.language import LanguageModel
from docflow.operators.assistants import required_parts
from docflow.operators.metadata import DOCUMENT_FIELDS, OTHER_TYPE
from docflow.operators.names import NameModel, evaluate_tagging
from docflow.plans.assistants import diagnose_complaints
from docflow.session import materialize, spread
from docflow.sources.store import Workspace
from docflow.sources.tables import read_table

PROMPTS_TRAIN_BEFORE = datetime(2025, 3, 21, tzinfo=UTC)
TICKETS_TRAIN_BEFORE = datetime(2025, 3, 21, tzinfo=UTC)
UPLOADS_TRAIN_BEFORE = datetime(2025, 2, 10, tzinfo=UTC)


def _train(
    workspace: Workspace,
    name: str,
    fit: Callable[[], TextClassifier | TermVoteClassifier],
) -> str:
    path = workspace.path(f"models/{name}-{uuid.uuid4().hex}")
    fit().save(path)
    return path


def _write_evaluation_report(
    workspace: Workspace,
    name: str,
    model_dir: str,
    held_out: DataFrame,
    **metrics: Column,
) -> None:
    """Write one row with the model path, the held-out row count and the mean of each boolean metric, ignoring nulls."""
    aggregations = [
        avg(condition.cast("double")).alias(metric_name)
        for metric_name, condition in metrics.items()
    ]
    report = held_out.agg(
        lit(model_dir).alias("model_dir"), count("*").alias("n_held_out"), *aggregations
    )
    workspace.report(f"{name}_report", report)


def _score_prompts(
    workspace: Workspace,
    data_dir: str,
    name: str,
    threshold: float,
    train_before: datetime,
    model_dir: str | None,
) -> DataFrame:
    """Score prompts with a model trained on the moderator labels in ``<name>_label`` and add the flag ``name``."""
    raw_label = col(f"{name}_label")
    label = col("label")
    is_flagged = col(name)
    prompts = (
        spread(read_table(workspace.spark, data_dir, "prompts"))
        .withColumn("label", when(raw_label.isin(0, 1), raw_label == 1))
        .select(
            "prompt_id",
            "text",
            "label",
            (label.isNotNull() & (col("sent_at") < train_before)).alias("training"),
        )
    )
    train_df = prompts.filter("training")
    model_dir = model_dir or _train(
        workspace, name, lambda: SentenceScorer.fit(train_df, "prompt_id").classifier
    )
    scorer = SentenceScorer(TextClassifier.load(model_dir))
    scored = materialize(
        scorer.score(prompts, "prompt_id").withColumn(name, col("score") > threshold)
    )
    held_out = scored.filter("label is not null and not training")
    _write_evaluation_report(
        workspace,
        name,
        model_dir,
        held_out,
        precision=when(is_flagged, label),
        recall=when(label, is_flagged),
    )
    return scored


def flag_toxic_sentences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = 0.5,
    train_before: datetime = PROMPTS_TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a toxicity classifier on moderator labels and flag prompts with any sentence scoring above ``threshold``.

    Writes ``toxic_report``.
    """
    scored = _score_prompts(
        Workspace(spark, out_dir), data_dir, "toxic", threshold, train_before, model_dir
    )
    return scored.select(
        "prompt_id", "training", "n_sentences", "score", "worst_sentence", "toxic"
    )


def score_jailbreak(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = 0.5,
    train_before: datetime = PROMPTS_TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a classifier to detect jailbreak attempts, including those fixed patterns miss, and score every prompt.

    Writes ``jailbreak_report``.
    """
    scored = _score_prompts(
        Workspace(spark, out_dir),
        data_dir,
        "jailbreak",
        threshold,
        train_before,
        model_dir,
    )
    return scored.select("prompt_id", "training", "score", "jailbreak")


def learn_document_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: datetime = UPLOADS_TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a document type classifier on the previews of processed uploads, so that new files need no LLM call.

    Writes ``document_type_report``.
    """
    workspace = Workspace(spark, out_dir)
    label = col("label")
    metadata = json.parse_as(
        col("extracted_metadata"), "documentType string, textPreview string"
    )
    uploads = spread(read_table(spark, data_dir, "uploads")).select(
        "file_id", "upload_time", metadata.alias("stored")
    )
    document_type = col("stored.documentType")
    previews = materialize(
        block_filter_pushdown(uploads, "stored")
        .filter("stored.textPreview != ''")
        .withColumn(
            "label",
            when(document_type.isin(*DOCUMENT_FIELDS, OTHER_TYPE), document_type),
        )
        .select(
            "file_id",
            "label",
            (label.isNotNull() & (col("upload_time") < train_before))
            .eqNullSafe(True)
            .alias("training"),
            col("stored.textPreview").alias("text"),
        )
    )
    train_df = previews.filter("training").withColumn("weight", lit(1.0))
    model_dir = model_dir or _train(
        workspace,
        "document_type",
        lambda: TextClassifier.fit(train_df, {OTHER_TYPE: 0.5}),
    )
    predictions = TextClassifier.load(model_dir).predict(previews)
    predictions = materialize(
        predictions.select("file_id", "label", "training", "predicted")
    )
    held_out = predictions.filter("label is not null and not training")
    _write_evaluation_report(
        workspace,
        "document_type",
        model_dir,
        held_out,
        accuracy=col("predicted") == label,
    )
    return predictions


def predict_required_parts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: datetime = PROMPTS_TRAIN_BEFORE,
    model_dir: str | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Train a classifier on accepted diagnoses and predict the most likely spare part for each complaint.

    Writes ``required_part_report``. With no training data or ``model_dir``, predictions are null and nothing is written.
    """
    workspace = Workspace(spark, out_dir)
    known_parts = col("known_parts")
    complaints = materialize(
        diagnose_complaints(spark, data_dir, model)
        .filter("sent_prompt is not null")
        .withColumn("known_parts", required_parts())
        .select(
            "prompt_id",
            ((size(known_parts) > 0) & (col("sent_at") < train_before)).alias(
                "training"
            ),
            "known_parts",
            col("sent_prompt").alias("text"),
        )
    )
    train_df = complaints.filter("training").select("text", known_parts.alias("labels"))
    if model_dir is None and train_df.isEmpty():
        return complaints.drop("text").withColumn(
            "predicted_part", lit(None).cast("string")
        )
    model_dir = model_dir or _train(
        workspace, "required_part", lambda: TermVoteClassifier.fit(train_df)
    )
    predictions = (
        TermVoteClassifier.load(spark, model_dir)
        .predict(complaints, "prompt_id")
        .drop("text")
    )
    predictions = materialize(
        predictions.withColumnRenamed("predicted", "predicted_part")
    )
    held_out = predictions.filter((size(known_parts) > 0) & ~col("training"))
    _write_evaluation_report(
        workspace,
        "required_part",
        model_dir,
        held_out,
        hit_rate=array_contains(known_parts, col("predicted_part")),
    )
    return predictions


def learn_name_tagger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: datetime = TICKETS_TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a named-entity tagger on known names in context to detect unlisted people and places, and tag all tickets.

    Writes ``name_tagger``, ``ordinary_words`` and ``name_tagger_report``. The output directory can be reused as
    ``model_dir``, also for detection and redaction. Tagging with a saved model needs no name list and writes nothing.
    """
    tickets = spread(read_table(spark, data_dir, "support_tickets"))
    key = "ticket_id"
    workspace = Workspace(spark, model_dir or out_dir)
    model = NameModel(workspace)
    if model_dir:
        if not model.exists():
            raise FileNotFoundError(f"No name tagger has been written to {model_dir}.")
        return model.tag(tickets, key)

    known_names = read_table(spark, data_dir, "known_names")
    is_training = col("sent_at") < train_before
    model.fit(tickets.filter(is_training), key, known_names)
    predictions = materialize(model.tag(tickets, key))
    labels = model.find_listed(tickets, key, known_names)
    train_ids = tickets.filter(is_training).select(key)
    held_out = [df.join(train_ids, key, "left_anti") for df in (predictions, labels)]
    report = evaluate_tagging(*held_out, labels.join(train_ids, key, "left_semi"), key)
    workspace.report(
        "name_tagger_report", report.select(lit(workspace.root).alias("model_dir"), "*")
    )
    return predictions
