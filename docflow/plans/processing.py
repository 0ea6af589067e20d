"""Jobs that process uploaded files. Without a ``model``, the replies recorded in ``model_replies`` are used.

Objects are read from the ``store`` passed to a job, or from ``stored_objects`` by default. The worker makes a single
pass over its inputs, and each task commits its texts and replies under ``progress`` after at most ``files_per_commit``
files, so an interrupted run loses only its in-flight commits.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    length,
    lit,
    sha2,
    stack,
    struct,
    when,
)

from docflow.functions import json
from docflow.models.classifiers import TextClassifier
from docflow.models.language import LanguageModel, RecordedModel
from docflow.operators import job_queue, metadata, uploads
from docflow.operators.extraction import Decoders, extract_uploads
from docflow.operators.metadata import PromptTemplates
from docflow.operators.upload_catalog import UploadCatalog
from docflow.operators.worker import OUTCOME_SCHEMA, Worker, outcomes_table
from docflow.schemas import CSV, DOCX, JPEG, PDF, PNG, UPLOAD_BUCKET
from docflow.session import materialize, spread
from docflow.sources.formats import Recogniser
from docflow.sources.journal import Journal
from docflow.sources.objects import ObjectStore, open_store
from docflow.sources.store import Workspace
from docflow.sources.tables import read_table

FILES_PER_COMMIT = 1000


def create_worker(
    spark: SparkSession,
    data_dir: str,
    decoders: Decoders,
    model: LanguageModel | None = None,
    store: ObjectStore | None = None,
    classifier_dir: str | None = None,
    journal: Journal | None = None,
) -> Worker:
    """Create a worker, falling back to the tables in ``data_dir`` if ``store`` or ``model`` is not provided."""
    return Worker(
        open_store(spark, data_dir, store),
        model or RecordedModel.read(spark, data_dir),
        decoders,
        classifier=TextClassifier.load(classifier_dir) if classifier_dir else None,
        journal=journal,
    )


def _extract_stored_uploads(
    spark: SparkSession,
    data_dir: str,
    store: ObjectStore | None,
    decoders: Decoders,
    *mime_types: str,
) -> DataFrame:
    """Decode the stored uploads with the given MIME types, or all uploads if no type is given."""
    uploads_df = read_table(spark, data_dir, "uploads")
    if mime_types:
        uploads_df = uploads_df.filter(col("file_type").isin(*mime_types))
    extracted_df = extract_uploads(
        uploads_df, open_store(spark, data_dir, store), decoders
    )
    return extracted_df.withColumn("failed", col("error").isNotNull())


def _select_text_columns(extracted_df: DataFrame) -> DataFrame:
    return extracted_df.select("file_id", "text", "page_count", "failed", "error")


def extract_by_mime(
    spark: SparkSession,
    data_dir: str,
    *,
    decoders: Decoders = Decoders(),
    store: ObjectStore | None = None,
) -> DataFrame:
    """Extract text and page count from every stored upload, choosing the decoder by its declared MIME type."""
    return _select_text_columns(
        _extract_stored_uploads(spark, data_dir, store, decoders)
    )


def extract_pdf_text(
    spark: SparkSession,
    data_dir: str,
    *,
    decoders: Decoders = Decoders(),
    store: ObjectStore | None = None,
) -> DataFrame:
    """Extract text and page count from every uploaded PDF, without decoding uploads of other types."""
    return _select_text_columns(
        _extract_stored_uploads(spark, data_dir, store, decoders, PDF)
    )


def extract_docx_text(
    spark: SparkSession, data_dir: str, *, store: ObjectStore | None = None
) -> DataFrame:
    """Extract the paragraphs of every uploaded Word document, without decoding uploads of other types."""
    return _select_text_columns(
        _extract_stored_uploads(spark, data_dir, store, Decoders(), DOCX)
    )


def extract_image_text(
    spark: SparkSession,
    data_dir: str,
    *,
    recogniser: Recogniser,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Run OCR on every uploaded JPEG and PNG using ``recogniser``. The library does not include an OCR engine."""
    return _select_text_columns(
        _extract_stored_uploads(
            spark, data_dir, store, Decoders(image=recogniser), JPEG, PNG
        )
    )


def profile_csv_files(
    spark: SparkSession, data_dir: str, *, store: ObjectStore | None = None
) -> DataFrame:
    """Return the column names and first three rows of every uploaded CSV file, using each file's own header."""
    profiles_df = _extract_stored_uploads(spark, data_dir, store, Decoders(), CSV)
    return profiles_df.select("file_id", "column_names", "sample_rows", "failed")


def classify_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier_dir: str | None = None,
    decoders: Decoders = Decoders(),
    model: LanguageModel | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Assign a document type to every readable upload, using the model or the classifier in ``classifier_dir``."""
    readable_df = (
        _extract_stored_uploads(spark, data_dir, store, decoders)
        .filter("not failed")
        .select("file_id", "text")
    )
    classified_df = create_worker(
        spark, data_dir, decoders, model, store, classifier_dir
    ).classify(readable_df)
    document_type = coalesce("label", lit(metadata.OTHER_TYPE)).alias("document_type")
    return classified_df.select(
        "file_id", document_type, col("classify_error").alias("model_error")
    )


def extract_metadata(
    spark: SparkSession,
    data_dir: str,
    *,
    decoders: Decoders = Decoders(),
    model: LanguageModel | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Classify every readable upload and extract its type-specific fields as JSON, without updating the catalog."""
    readable_df = (
        _extract_stored_uploads(spark, data_dir, store, decoders)
        .filter("not failed")
        .select("file_id", "text", "page_count")
    )
    enriched_df = create_worker(spark, data_dir, decoders, model, store).enrich(
        readable_df
    )
    return enriched_df.select(
        "file_id", json.serialize(col("found")).alias("metadata"), "model_error"
    )


def build_document_prompts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    templates: PromptTemplates = PromptTemplates(),
    decoders: Decoders = Decoders(),
    store: ObjectStore | None = None,
) -> DataFrame:
    """Build the prompts for every readable upload for batch submission to a model. Writes ``document_prompts``.

    Every file gets a classification prompt. Files whose recorded classification is a supported type also get the
    extraction prompt for that type.
    """
    text, label = col("text"), col("label")
    readable_df = (
        _extract_stored_uploads(spark, data_dir, store, decoders)
        .filter(text != "")
        .select("file_id", "text", "page_count")
    )
    classified_df = create_worker(spark, data_dir, decoders, store=store).classify(
        readable_df
    )
    stacked_prompts = stack(
        lit(2),
        *(
            lit("classify"),
            lit(None),
            metadata.classifier_excerpt(text),
            templates.classify_prompt(text),
        ),
        *(
            lit("extract"),
            label,
            text,
            templates.extract_prompt(text, label, col("page_count")),
        ),
    )
    prompts_df = classified_df.select(
        "file_id", stacked_prompts.alias("task", "label", "excerpt", "prompt")
    ).filter("prompt is not null")
    return Workspace(spark, out_dir).save("document_prompts", prompts_df)


def resolve_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match job messages to catalog rows, flagging malformed messages and unknown files."""
    deliveries_df = spread(read_table(spark, data_dir, "job_deliveries"))
    jobs_df = job_queue.resolve_deliveries(
        deliveries_df, read_table(spark, data_dir, "uploads")
    )
    return jobs_df.select(
        "delivery_id", "outcome", "file_id", "bucket", "s3_key", "file_type"
    )


def fetch_job_objects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Fetch only the objects referenced by runnable jobs, once each, and return their actual size and SHA-256.

    The outcome is ``fetched``, ``missing``, ``archived``, or ``failed`` if an external store returned an error. Writes
    ``unfetched_objects``.
    """
    deliveries_df = spread(read_table(spark, data_dir, "job_deliveries"))
    content = col("content")
    ready_df = job_queue.resolve_deliveries(
        deliveries_df, read_table(spark, data_dir, "uploads")
    ).filter("outcome = 'ready'")
    object_keys_df = ready_df.groupBy("bucket", "s3_key").agg(
        count("*").alias("n_deliveries"), F.min("file_id").alias("file_id")
    )
    object_keys_df = materialize(object_keys_df.withColumn("format", lit("")))
    size_and_checksum = struct(
        length(content).cast("long").alias("n_bytes"),
        sha2(content, 256).alias("sha256"),
    )
    fetched_df = open_store(spark, data_dir, store).fetch(
        object_keys_df, size_and_checksum, [""]
    )
    outcome = (
        when(isnull("archived"), "missing")
        .when(col("archived"), "archived")
        .when(isnull("fetch_error"), "fetched")
        .otherwise("failed")
    )
    joined_df = object_keys_df.join(
        fetched_df.drop("file_id", "n_deliveries"),
        ["bucket", "s3_key", "format"],
        "left",
    )
    objects_df = joined_df.select(
        "bucket",
        "s3_key",
        "n_deliveries",
        outcome.alias("outcome"),
        "result.*",
        "fetch_error",
    )
    objects_df = materialize(objects_df)
    Workspace(spark, out_dir).report(
        "unfetched_objects",
        objects_df.filter("sha256 is null").drop("n_bytes", "sha256"),
    )
    return objects_df.drop("fetch_error")


def route_dead_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_receives: int = job_queue.MAX_RECEIVES,
) -> DataFrame:
    """Route queue messages to done, retry or dead letter. Writes ``routed_messages``, partitioned by outcome."""
    routed_df = job_queue.route_messages(
        read_table(spark, data_dir, "job_deliveries"), max_receives
    )
    return (
        Workspace(spark, out_dir)
        .table("routed_messages", partition_by=["outcome"])
        .overwrite(routed_df)
        .read()
    )


def process_document_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    own_jobs: bool = False,
    files_per_commit: int = FILES_PER_COMMIT,
    decoders: Decoders = Decoders(),
    model: LanguageModel | None = None,
    store: ObjectStore | None = None,
    classifier_dir: str | None = None,
) -> DataFrame:
    """Process the job queue: fetch each file, extract its text, classify it and extract its metadata.

    Writes ``job_outcomes``, ``skipped_jobs`` and ``uploads``. Deliveries that have an outcome are not reprocessed.
    With ``own_jobs``, reads the jobs enqueued and requeued in ``out_dir`` instead of ``job_deliveries``.
    """
    workspace = Workspace(spark, out_dir)
    catalog = UploadCatalog(workspace, read_table(spark, data_dir, "uploads"))
    outcomes = outcomes_table(workspace)
    deliveries_df = (
        job_queue.JobTable(workspace).deliveries()
        if own_jobs
        else read_table(spark, data_dir, "job_deliveries")
    )
    jobs_df = materialize(
        job_queue.resolve_deliveries(
            outcomes.unknown(spread(deliveries_df)), catalog.table
        )
    )
    workspace.report("skipped_jobs", job_queue.get_skipped_deliveries(jobs_df))
    # The version does not change until the outcomes are committed, so only a resumed run reuses this journal.
    run_tag = f"after-{outcomes.version()}"
    journal = Journal(
        spark, workspace.path(f"progress/job_outcomes/{run_tag}"), files_per_commit
    )
    worker = create_worker(
        spark, data_dir, decoders, model, store, classifier_dir, journal
    )
    outcomes.append(worker.run(jobs_df.filter("outcome = 'ready'")), run_tag)
    unrecorded_df = (
        outcomes.read_tagged(run_tag) if catalog.table.has(run_tag) else outcomes.read()
    )
    catalog.record_outcomes(unrecorded_df, f"after-{outcomes.version()}")
    return outcomes.read().drop("received_at", "model_error")


def ingest_uploads_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bucket: str = UPLOAD_BUCKET,
    processed_at: datetime | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
    decoders: Decoders = Decoders(),
    model: LanguageModel | None = None,
    store: ObjectStore | None = None,
    classifier_dir: str | None = None,
) -> DataFrame:
    """Run the full upload pipeline: apply the event log, process pending files and return each file's status.

    Writes ``rejected_requests``, ``jobs``, ``ingest_outcomes``, ``uploads`` and ``deleted_uploads``. A restarted run
    processes only the files without an outcome. ``processed_at`` (default: now) is used as their completion time,
    unless the log shows that they were queued later.
    """
    workspace = Workspace(spark, out_dir)
    snapshot_df = read_table(spark, data_dir, "uploads")
    events_df = read_table(spark, data_dir, "upload_events")
    workspace.report(
        "rejected_requests",
        uploads.get_rejected_requests(uploads.register(events_df, snapshot_df)),
    )
    catalog = UploadCatalog(workspace)
    catalog.apply_log(snapshot_df, events_df)

    jobs_df = materialize(
        job_queue.get_latest_jobs(catalog.table.read(), events_df, bucket)
    )
    job_queue.JobTable(workspace).send(jobs_df.filter("waiting"))
    outcomes = workspace.table(
        "ingest_outcomes", OUTCOME_SCHEMA, key=["file_id", "delivery_id"]
    )
    received_at = greatest(
        lit(processed_at or datetime.now(UTC)),
        col("waiting_since") + timedelta(microseconds=1),
    )
    pending_df = materialize(
        outcomes.unknown(jobs_df.filter("waiting")).withColumn(
            "received_at", received_at
        )
    )
    journal = Journal(
        spark,
        workspace.path(f"progress/ingest_outcomes/after-{outcomes.version()}"),
        files_per_commit,
    )
    outcomes.append(
        create_worker(
            spark, data_dir, decoders, model, store, classifier_dir, journal
        ).run(pending_df)
    )
    finished_df = outcomes.read().join(jobs_df, outcomes.key, "left_semi")
    catalog.record_outcomes(finished_df)

    results_df = finished_df.select(
        "file_id",
        lit(True).alias("processed"),
        "document_type",
        "page_count",
        "text_preview",
    )
    message = uploads.status_message(col("status")).alias("message")
    files_df = catalog.read().select("file_id", "user_id", "status", message)
    return files_df.join(results_df, "file_id", "left").fillna(False, ["processed"])
