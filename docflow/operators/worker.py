"""The document worker: fetch each job's file, extract its text, classify it and extract its metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when
from pyspark.sql.types import StringType

from docflow.functions import json
from docflow.models.classifiers import TextClassifier
from docflow.models.language import LanguageModel, RecordedModel
from docflow.operators import metadata
from docflow.operators.completions import complete_resumably
from docflow.operators.extraction import Decoders, extract_objects
from docflow.operators.joins import salted_join
from docflow.operators.metadata import PromptTemplates
from docflow.sources.journal import Journal
from docflow.sources.objects import ObjectStore
from docflow.sources.store import Table, Workspace

OUTCOME_SCHEMA = (
    "delivery_id bigint, received_at timestamp, file_id string, status string, error string, page_count int, "
    "text_preview string, document_type string, short_summary string, metadata string, model_error string"
)
_TARGET_COLUMNS = ["file_id", "bucket", "s3_key"]


def outcomes_table(workspace: Workspace) -> Table:
    """Return the table that delivery outcomes are appended to."""
    return workspace.table("job_outcomes", OUTCOME_SCHEMA, key=["delivery_id"])


@dataclass(frozen=True)
class Worker:
    """Runs jobs against an object store. A bad file fails only its own job, and model errors never fail a job.

    With a trained ``classifier``, documents are classified without a model call. With a ``journal``, tasks checkpoint
    extracted text and model replies as they go, so a worker restarted with the same journal does not recompute them.
    """

    store: ObjectStore
    model: LanguageModel
    decoders: Decoders = Decoders()
    templates: PromptTemplates = PromptTemplates()
    classifier: TextClassifier | None = None
    journal: Journal | None = None

    def classify(self, documents: DataFrame) -> DataFrame:
        """Classify documents by ``text``, adding ``label`` and ``classify_error``. Empty text skips the model call.

        The label is null unless the document is classified as a supported type.
        """
        text = col("text")
        if self.classifier:
            classified = self.classifier.predict(documents)
            raw_label = when(text != "", col("predicted"))
            error = lit(None).cast("string")
        else:
            requests = documents.withColumn(
                "prompt", when(text != "", self.templates.classify_prompt(text))
            )
            classified = self._ask(requests, "classify")
            raw_label = col("reply")
            error = col("model_error")
        label = metadata.read_label(raw_label)
        return classified.select(
            *documents.columns, label.alias("label"), error.alias("classify_error")
        )

    def enrich(self, documents: DataFrame) -> DataFrame:
        """Classify documents and extract metadata from the labelled ones. Adds ``found`` and ``model_error``."""
        text = col("text")
        label = col("label")
        page_count = col("page_count")
        requests = self.classify(documents).withColumn(
            "prompt", self.templates.extract_prompt(text, label, page_count)
        )
        return self._ask(requests, "extract").select(
            *documents.columns,
            when(
                text.isNotNull(),
                metadata.build_model_metadata(label, col("reply"), text, page_count),
            ).alias("found"),
            coalesce("classify_error", "model_error").alias("model_error"),
        )

    def run(self, jobs: DataFrame) -> DataFrame:
        """Process the jobs and return one outcome row per job, conforming to ``OUTCOME_SCHEMA``.

        ``jobs`` is read more than once, so it should be materialized. Work is deduplicated by file and object, so each
        is decoded and sent to the model once, however many jobs reference it.
        """
        targets = jobs.select(*_TARGET_COLUMNS, "file_type").distinct()
        text_journal = self.journal and self.journal.section("texts")
        extracted = extract_objects(
            targets, self.store, self.decoders, journal=text_journal
        )
        results = self.enrich(
            extracted.select(*_TARGET_COLUMNS, "text", "page_count", "error")
        )
        results = results.withColumn(
            "text_preview", substring("text", 1, metadata.TEXT_PREVIEW_LENGTH)
        ).drop("text")
        model_metadata = col("found")
        is_completed = col("text_preview").isNotNull()
        envelope = metadata.build_metadata_envelope(
            model_metadata, col("text_preview"), col("page_count"), col("received_at")
        )
        return salted_join(
            jobs.select("delivery_id", "received_at", *_TARGET_COLUMNS),
            results,
            _TARGET_COLUMNS,
            "delivery_id",
        ).select(
            "delivery_id",
            "received_at",
            "file_id",
            when(is_completed, "completed").otherwise("failed").alias("status"),
            when(
                ~is_completed,
                coalesce("error", lit("the object is missing or archived")),
            ).alias("error"),
            "page_count",
            "text_preview",
            json.read_as(model_metadata["documentType"], StringType()).alias(
                "document_type"
            ),
            json.read_as(model_metadata["shortSummary"], StringType()).alias(
                "short_summary"
            ),
            when(is_completed, envelope).alias("metadata"),
            "model_error",
        )

    def _ask(self, requests: DataFrame, task: str) -> DataFrame:
        # Recorded replies are already persisted, so they need no checkpointing.
        if self.journal is None or isinstance(self.model, RecordedModel):
            return self.model.complete(requests, task, "file_id")
        return complete_resumably(
            requests, self.model, task, "file_id", self.journal.section(task)
        )
