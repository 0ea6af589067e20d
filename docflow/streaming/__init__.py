"""Resumable Structured Streaming jobs. Each processes the available data and stops, or keeps running with ``follow``."""

from docflow.streaming import objects, prompts, retrieval, uploads

JOBS = (
    objects.stream_object_catalog,
    objects.monitor_object_stream,
    prompts.stream_sanitize_prompts,
    retrieval.stream_index_files,
    retrieval.stream_answer_sessions,
    uploads.stream_upload_catalog,
    uploads.stream_stalled_uploads,
    uploads.stream_document_jobs,
)
