"""Input table schemas and related constants."""

UPLOAD_BUCKET = "example-uploads"

# Dimension of the embeddings in ``collection_chunks`` and ``questions``.
STORED_VECTOR_WIDTH = 64

# MIME types allowed for uploads.
PDF = "application/pdf"
JPEG = "image/jpeg"
PNG = "image/png"
CSV = "text/csv"
DOCX = "application/vnd.openxmlformats-officedocument.wordprocessingml.document"
XLSX = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
UPLOAD_TYPES = (PDF, JPEG, PNG, CSV, DOCX, XLSX)

TABLES = {
    "app_users": "user_id string, username string, role string, created_at timestamp, updated_at timestamp",
    "user_changes": (
        "change_id bigint, requested_at timestamp, kind string, user_id string, username string, role string"
    ),
    "uploads": (
        "file_id string, user_id string, file_name string, file_type string, file_size bigint, status string, "
        "upload_time timestamp, completed_time timestamp, s3_key string, error string, extracted_metadata string"
    ),
    "upload_events": (
        "event_id bigint, event_time timestamp, logged_at timestamp, file_id string, user_id string, kind string, "
        "file_name string, file_size bigint, file_type string, detail string"
    ),
    "job_deliveries": (
        "delivery_id bigint, message_id string, sent_at timestamp, received_at timestamp, body string, "
        "acknowledged boolean"
    ),
    "stored_objects": "s3_key string, bucket string, size_bytes bigint, last_modified timestamp, content binary",
    "notifications": "invocation_id bigint, received_at timestamp, channel string, payload string",
    "corpus_files": "path string, collection string, modified_at timestamp, content binary",
    "collection_chunks": (
        "chunk_id string, collection string, doc_id bigint, chunk_index int, text string, source string, "
        "source_file string, page int, added_at timestamp, embedding array<float>"
    ),
    "questions": (
        "query_id bigint, session_id bigint, asked_at timestamp, collection string, question string, "
        "embedding array<float>"
    ),
    "prompts": (
        "prompt_id bigint, user_id string, sent_at timestamp, app string, text string, toxic_label int, "
        "jailbreak_label int"
    ),
    "model_replies": (
        "reply_id bigint, task string, file_id string, query_id bigint, prompt_id bigint, replied_at timestamp, "
        "reply string, error string"
    ),
    "known_names": "name_id bigint, name string, kind string",
    "support_tickets": "ticket_id bigint, user_id string, sent_at timestamp, text string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}


def get_column_names(table: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [field.split()[0] for field in TABLES[table].split(", ")]
