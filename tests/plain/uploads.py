"""Plain Python reference implementations of the upload, user and metadata jobs, replaying events in order."""

import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from docflow.schemas import (
    CSV,
    DOCX,
    JPEG,
    PDF,
    PNG,
    UPLOAD_BUCKET,
    UPLOAD_TYPES,
    get_column_names,
)
from tests.plain import (
    WHITESPACE,
    index_by,
    get_nested,
    reference_job,
    get_first_reply,
    group_by,
    is_blank,
    select_fields,
    replies_to,
    parse_strict_json,
)
from tests.plain.corpus import docx_pages, pdf_pages, split, match_embedding
from tests.plain.guards import redact
from tests.support import ANY_TEXT, match_substrings, match_json

LABELS = ("Question Paper", "Research Paper", "Invoice", "Information Document")
STATUS_MESSAGES = {
    "pending": "File uploaded. Awaiting processing.",
    "completed": "Processing completed.",
    "failed": "Processing failed.",
}


@cache
def objects(tables):
    return {(row["bucket"], row["s3_key"]): row for row in tables["stored_objects"]}


@cache
def events(tables):
    unique_events = index_by(tables["upload_events"], "event_id").values()
    return sorted(unique_events, key=lambda row: (row["event_time"], row["event_id"]))


@cache
def admitted(tables):
    """Return the new catalog row for each accepted upload request, keyed by event ID."""
    seen_file_ids = set(index_by(tables["uploads"], "file_id"))
    rows = {}
    for event in events(tables):
        if event["kind"] == "requested" and event["file_id"] not in seen_file_ids:
            seen_file_ids.add(event["file_id"])
            request = select_fields(
                event, "file_id user_id file_name file_size file_type"
            )
            if (
                None not in request.values()
                and event["file_size"] > 0
                and event["file_type"] in UPLOAD_TYPES
            ):
                _, dot, suffix = event["file_name"].rpartition(".")
                prefix = f"uploads/{event['user_id']}/{event['event_time']:%Y/%m/%d}"
                key = f"{prefix}/{event['file_id']}.{suffix if dot else 'bin'}"
                initial_state = {
                    "status": "pending",
                    "upload_time": event["event_time"],
                    "s3_key": key,
                }
                rows[event["event_id"]] = (
                    dict.fromkeys(get_column_names("uploads")) | request | initial_state
                )
    return rows


@cache
def replay(tables):
    """Replay upload events and return the final catalog and a list of (event, row before, row after) tuples."""
    catalog = index_by(tables["uploads"], "file_id")
    transitions = []
    for event in events(tables):
        file_id = event["file_id"]
        detail = event["detail"]
        before = catalog.get(event["file_id"])
        completion_fields = {
            "completed_time": event["event_time"],
            "extracted_metadata": detail,
        }
        updates_by_kind = {
            "queued": {"status": "processing", "error": None},
            "enqueue_failed": {"error": detail},
            "started": {"status": "processing"},
            "succeeded": {"status": "completed", "error": None, **completion_fields},
            "failed": {"status": "failed", "error": detail},
            "retried": {"status": "pending", "error": None},
        }
        if event["event_id"] in admitted(tables):
            catalog[file_id] = admitted(tables)[event["event_id"]]
        elif event["kind"] == "deleted":
            catalog.pop(file_id, None)
        elif file_id in catalog:
            catalog[file_id] = catalog[file_id] | updates_by_kind.get(event["kind"], {})
        transitions.append((event, before, catalog.get(file_id)))
    return catalog, transitions


@reference_job("file_id")
def maintain_upload_catalog(tables):
    return replay(tables)[0].values()


@reference_job("event_id")
def delete_from_live_catalog(tables):
    snapshot = index_by(tables["uploads"], "file_id")
    for event, file, _ in replay(tables)[1]:
        if event["kind"] == "deleted":
            size = file and get_nested(
                objects(tables).get((UPLOAD_BUCKET, file["s3_key"])), "size_bytes"
            )
            flags = {
                "found": bool(file),
                "after_snapshot": file and file["file_id"] not in snapshot,
            }
            deleted_file = select_fields(file, "user_id status s3_key") | {
                "freed_bytes": size
            }
            yield select_fields(event, "event_id file_id") | flags | deleted_file


@reference_job("file_id period")
def upload_status_history(tables):
    def open_period(file, period_number, valid_from):
        return (
            select_fields(file, "file_id status")
            | {"period": period_number, "valid_from": valid_from}
            | select_fields(None, "valid_to ended_by")
        )

    periods_by_file = {
        file["file_id"]: [open_period(file, 1, None)] for file in tables["uploads"]
    }
    for event, before, after in replay(tables)[1]:
        if select_fields(before, "file_id status") != select_fields(
            after, "file_id status"
        ):
            periods = periods_by_file.setdefault(event["file_id"], [])
            if before:
                periods[-1] |= {
                    "valid_to": event["event_time"],
                    "ended_by": event["kind"],
                }
            if after:
                periods.append(
                    open_period(after, len(periods) + 1, event["event_time"])
                )
    return (row for periods in periods_by_file.values() for row in periods)


@reference_job("file_id")
def stream_upload_catalog(tables):
    return maintain_upload_catalog(tables)


@reference_job("event_id")
def enqueue_finished_uploads(tables):
    catalog = index_by([*tables["uploads"], *admitted(tables).values()], "file_id")
    for event in events(tables):
        if event["kind"] == "queued":
            file = catalog.get(event["file_id"])
            body = file and match_json(
                {
                    "fileId": file["file_id"],
                    "userId": file["user_id"],
                    "fileType": file["file_type"],
                }
                | {"s3Location": {"bucket": UPLOAD_BUCKET, "key": file["s3_key"]}}
            )
            job = {"known": bool(file), "status": file and "processing", "body": body}
            yield select_fields(event, "event_id file_id") | select_fields(
                file, "user_id file_type s3_key"
            ) | job


@reference_job("issue subject")
def reconcile_uploads_with_store(tables):
    sizes = {
        key: row["size_bytes"]
        for (bucket, key), row in objects(tables).items()
        if bucket == UPLOAD_BUCKET
    }
    for file in maintain_upload_catalog(tables):
        size = sizes.get(file["s3_key"])
        if size is None or file["file_size"] not in (None, size):
            issue = {
                "issue": "missing_object" if size is None else "size_mismatch",
                "subject": file["file_id"],
            }
            yield issue | {
                "status": file["status"],
                "declared_size": file["file_size"],
                "stored_size": size,
            }
    for key in sizes.keys() - {
        file["s3_key"] for file in maintain_upload_catalog(tables)
    }:
        yield {
            "issue": "orphan_object",
            "subject": key,
            "stored_size": sizes[key],
        } | select_fields(None, "status declared_size")


@reference_job("user_id")
def apply_user_changes(tables):
    users = index_by(tables["app_users"], "user_id")
    changes = index_by(tables["user_changes"], "change_id").values()
    for change in sorted(
        changes, key=lambda row: (row["requested_at"], row["change_id"])
    ):
        user_id = change["user_id"]
        requested_at = change["requested_at"]
        user = users.get(user_id)
        taken_usernames = {
            other["username"] for other in users.values() if other is not user
        }
        if change["kind"] == "delete":
            users.pop(user_id, None)
        elif change["kind"] == "create" and not user:
            if change["role"] in ("admin", "system") and change["username"] not in {
                None,
                *taken_usernames,
            }:
                users[user_id] = select_fields(change, "user_id username role") | {
                    "created_at": requested_at,
                    "updated_at": requested_at,
                }
        elif change["kind"] == "update" and user:
            updated_user = user | {
                name: change[name] for name in ("username", "role") if change[name]
            }
            if (
                updated_user != user
                and updated_user["username"] not in taken_usernames
                and change["role"] in (None, "", "admin", "system")
            ):
                users[user_id] = updated_user | {"updated_at": requested_at}
    return users.values()


@reference_job("user_id kind id")
def erase_deleted_users(tables):
    user_tables = (
        "app_users",
        "uploads",
        "upload_events",
        "prompts",
        "support_tickets",
    )
    referenced_user_ids = {
        row["user_id"] for table in user_tables for row in tables[table]
    }
    for user_id in (
        referenced_user_ids
        - index_by(apply_user_changes(tables), "user_id").keys()
        - {None}
    ):
        file_ids = {
            row["file_id"]
            for row in maintain_upload_catalog(tables)
            if row["user_id"] == user_id
        }
        prompt_ids = {
            row["prompt_id"] for row in tables["prompts"] if row["user_id"] == user_id
        }
        replies = [
            row
            for row in tables["model_replies"]
            if row["file_id"] in file_ids or row["prompt_id"] in prompt_ids
        ]
        keys = [key for bucket, key in objects(tables) if bucket == UPLOAD_BUCKET]
        erased_ids = {
            "file": file_ids,
            "object": {key for key in keys if key.startswith(f"uploads/{user_id}/")},
            "prompt": prompt_ids,
            "ticket": {
                row["ticket_id"]
                for row in tables["support_tickets"]
                if row["user_id"] == user_id
            },
            "reply": index_by(replies, "reply_id"),
        }
        yield from (
            {"user_id": user_id, "kind": kind, "id": str(record_id)}
            for kind, ids in erased_ids.items()
            for record_id in ids
        )


def parse_csv_records(content):
    try:
        text = content.decode().removeprefix("\ufeff") + "\n"
    except UnicodeDecodeError:
        return []
    records, record = [], []
    for field, delimiter in re.findall(r'("(?:[^"]|"")*"|[^,\n]*?)(,|\r?\n)', text):
        record.append(field)
        if delimiter != ",":
            if record != [""]:
                records.append(
                    [
                        f[1:-1].replace('""', '"') if f.startswith('"') else f
                        for f in record
                    ]
                )
            record = []
    return records


def extract(tables, bucket, key, file_type):
    """Return an object's full text (None on any failure) and its page count (PDFs only)."""
    content = get_nested(objects(tables).get((bucket, key)), "content")
    if content is None or file_type in (JPEG, PNG):
        return None, None
    readers = {
        PDF: pdf_pages,
        DOCX: docx_pages,
        CSV: lambda data: [""] if parse_csv_records(data) else None,
    }
    pages = (
        readers[file_type](content) if file_type in readers else ["Unsupported format"]
    )
    return (
        (None, None)
        if pages is None
        else ("".join(pages), len(pages) if file_type == PDF else None)
    )


@cache
def stored_uploads(tables):
    """Return uploads that have content, with the full text (``whole``) and its first 5,000 characters (``text``)."""
    uploads = []
    for file in tables["uploads"]:
        if (
            content := get_nested(
                objects(tables).get((UPLOAD_BUCKET, file["s3_key"])), "content"
            )
        ) is not None:
            text, page_count = extract(
                tables, UPLOAD_BUCKET, file["s3_key"], file["file_type"]
            )
            error_fields = {
                "failed": text is None,
                "error": ANY_TEXT if text is None else None,
            }
            content_fields = {
                "content": content,
                "whole": text,
                "text": text and text[:5000],
                "page_count": page_count,
            }
            uploads.append(file | error_fields | content_fields)
    return uploads


@reference_job("file_id")
def extract_by_mime(tables):
    return (
        select_fields(file, "file_id text page_count failed error")
        for file in stored_uploads(tables)
    )


@reference_job("file_id")
def extract_pdf_text(tables):
    return (
        row
        for row, file in zip(extract_by_mime(tables), stored_uploads(tables))
        if file["file_type"] == PDF
    )


@reference_job("file_id")
def extract_docx_text(tables):
    return (
        row
        for row, file in zip(extract_by_mime(tables), stored_uploads(tables))
        if file["file_type"] == DOCX
    )


@reference_job("file_id")
def profile_csv_files(tables):
    for file in stored_uploads(tables):
        if file["file_type"] == CSV:
            header, *rows = parse_csv_records(file["content"]) or [None]
            sample = header and [
                [row[i] if i < len(row) else "" for i in range(len(header))]
                for row in rows[:3]
            ]
            yield select_fields(file, "file_id failed") | {
                "column_names": header,
                "sample_rows": sample,
            }


@reference_job("file_id chunk_index")
def index_redacted_uploads(tables):
    for file in stored_uploads(tables):
        if file["file_type"] in (PDF, DOCX) and file["user_id"] is not None:
            for index, text in enumerate(split(redact(file["whole"] or ""))):
                yield select_fields(file, "file_id user_id") | {
                    "chunk_index": index,
                    "text": text,
                    "embedding": match_embedding(text),
                }


def get_label(tables, file_id):
    label = (
        (get_first_reply(tables, "classify", "file_id", file_id) or "")
        .replace('"', "")
        .strip(WHITESPACE)
    )
    return label if label in LABELS else None


def parse_reply_object(reply):
    fence_match = re.fullmatch(
        r"(?is)```+(?:json)?(.*?)`*", text := (reply or "").strip(WHITESPACE)
    )
    return get_nested(
        parse_strict_json(fence_match[1] if fence_match else text), kind=dict
    )


def describe_file(tables, file_id, text, pages):
    """Return the model's metadata for a file, or placeholder metadata if it has no text or supported label."""
    if text and (label := get_label(tables, file_id)):
        extracted_fields = (
            parse_reply_object(get_first_reply(tables, "extract", "file_id", file_id))
            or {}
        )
        return {"documentType": label} | extracted_fields | {"pageCount": pages}
    placeholder = {
        "documentType": "To be supported",
        "shortSummary": "Document type not yet supported.",
    }
    return placeholder | {"rawTextPreview": text[:500], "pageCount": pages}


def expected_call_error(tables, task, file, was_called):
    return (
        ANY_TEXT
        if was_called
        and get_first_reply(tables, task, "file_id", file["file_id"]) is None
        else None
    )


@reference_job("file_id")
def classify_documents(tables):
    for file in stored_uploads(tables):
        if not file["failed"]:
            yield {
                "file_id": file["file_id"],
                "document_type": file["text"]
                and get_label(tables, file["file_id"])
                or "To be supported",
                "model_error": expected_call_error(
                    tables, "classify", file, file["text"]
                ),
            }


@reference_job("file_id")
def extract_metadata(tables):
    for file in stored_uploads(tables):
        if not file["failed"]:
            label = file["text"] and get_label(tables, file["file_id"])
            error = expected_call_error(
                tables, "classify", file, file["text"]
            ) or expected_call_error(tables, "extract", file, label)
            metadata = describe_file(
                tables, file["file_id"], file["text"], file["page_count"]
            )
            yield {
                "file_id": file["file_id"],
                "metadata": match_json(metadata),
                "model_error": error,
            }


@reference_job("file_id task")
def build_document_prompts(tables):
    for file in stored_uploads(tables):
        if text := file["text"]:
            prompt = match_substrings(text[:4000], *LABELS, "To be supported")
            yield select_fields(file, "file_id") | {
                "task": "classify",
                "label": None,
                "excerpt": text[:4000],
                "prompt": prompt,
            }
            if label := get_label(tables, file["file_id"]):
                prompt = match_substrings(
                    text,
                    label,
                    "JSON only",
                    "shortSummary",
                    str(file["page_count"] or "unknown"),
                )
                yield select_fields(file, "file_id") | {
                    "task": "extract",
                    "label": label,
                    "excerpt": text,
                    "prompt": prompt,
                }


@reference_job("delivery_id")
def resolve_jobs(tables):
    catalog = index_by(tables["uploads"], "file_id")
    for delivery in tables["job_deliveries"]:
        body = parse_strict_json(delivery["body"])
        json_paths = {
            "file_id": ["fileId"],
            "bucket": ["s3Location", "bucket"],
            "s3_key": ["s3Location", "key"],
        }
        job = {
            name: get_nested(body, *path, kind=str) for name, path in json_paths.items()
        }
        if None in job.values():
            job = dict.fromkeys(job)
        file = catalog.get(job["file_id"])
        outcome = (
            "malformed"
            if job["file_id"] is None
            else "ready" if file else "unknown_file"
        )
        yield select_fields(delivery, "delivery_id") | {
            "outcome": outcome
        } | job | select_fields(file, "file_type")


@reference_job("bucket s3_key")
def fetch_job_objects(tables):
    ready_jobs = [job for job in resolve_jobs(tables) if job["outcome"] == "ready"]
    for location, jobs in group_by(
        ready_jobs, lambda job: (job["bucket"], job["s3_key"])
    ).items():
        row = select_fields(jobs[0], "bucket s3_key") | {
            "n_deliveries": len(jobs),
            "n_bytes": None,
            "sha256": None,
        }
        if (content := get_nested(objects(tables).get(location), "content")) is None:
            yield row | {
                "outcome": "archived" if location in objects(tables) else "missing"
            }
        else:
            yield row | {
                "outcome": "fetched",
                "n_bytes": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
            }


def run_job(tables, job, bucket, processed_at):
    text, page_count = extract(tables, bucket, job["s3_key"], job["file_type"])
    if text is None:
        null_fields = select_fields(
            None, "page_count text_preview document_type short_summary metadata"
        )
        return {"status": "failed", "error": ANY_TEXT} | null_fields
    metadata = describe_file(tables, job["file_id"], text, page_count)
    envelope = {
        "processedAt": processed_at,
        "documentType": metadata["documentType"],
        "llmMetadata": metadata,
    }
    return {
        "status": "completed",
        "error": None,
        "page_count": page_count,
        "text_preview": text[:1000],
        "document_type": get_nested(metadata, "documentType", kind=str),
        "short_summary": get_nested(metadata, "shortSummary", kind=str),
        "metadata": match_json(
            envelope | {"textPreview": text[:1000], "pageCount": page_count}
        ),
    }


@reference_job("delivery_id")
def process_document_jobs(tables):
    for delivery, job in zip(tables["job_deliveries"], resolve_jobs(tables)):
        if job["outcome"] == "ready":
            processed_at = delivery["received_at"].isoformat().replace("+00:00", "Z")
            yield select_fields(job, "delivery_id file_id") | run_job(
                tables, job, job["bucket"], processed_at
            )


@reference_job("file_id")
def stream_document_jobs(tables):
    received_times = {
        row["delivery_id"]: row["received_at"] for row in tables["job_deliveries"]
    }
    sorted_jobs = sorted(
        process_document_jobs(tables),
        key=lambda job: (received_times[job["delivery_id"]], job["delivery_id"]),
    )
    jobs_by_file = group_by(sorted_jobs, lambda job: job["file_id"])
    for file in tables["uploads"]:
        row = select_fields(file, "file_id status completed_time last_delivery_id") | {
            "has_error": file["error"] is not None
        }
        row["document_type"] = get_nested(
            parse_strict_json(file["extracted_metadata"]), "documentType", kind=str
        )
        for job in jobs_by_file[file["file_id"]]:
            row |= {
                "status": job["status"],
                "has_error": bool(job["error"]),
                "last_delivery_id": job["delivery_id"],
            }
            if job["status"] == "completed":
                row |= {
                    "completed_time": received_times[job["delivery_id"]],
                    "document_type": job["document_type"],
                }
        yield row


@reference_job("file_id")
def ingest_uploads_end_to_end(tables):
    for file in maintain_upload_catalog(tables):
        job = (
            run_job(tables, file, UPLOAD_BUCKET, None)
            if file["status"] == "processing"
            else None
        )
        status = (job or file)["status"]
        report = {
            "status": status,
            "message": STATUS_MESSAGES.get(status, "Unknown status"),
            "processed": bool(job),
        }
        yield select_fields(file, "file_id user_id") | report | select_fields(
            job, "document_type page_count text_preview"
        )


@reference_job("reply_id")
def parse_model_json(tables):
    for reply_id, [call] in replies_to(tables, "extract", "reply_id").items():
        metadata = parse_reply_object(call["reply"])
        yield {
            "reply_id": reply_id,
            "parsed": metadata is not None,
            "field_names": sorted(metadata or {}),
            "document_type": get_nested(metadata, "documentType", kind=str),
            "metadata": match_json(metadata or {}),
        }


@reference_job("query file_id entry_key")
def search_metadata(tables):
    for file in tables["uploads"]:
        for key, value in (
            get_nested(parse_strict_json(file["extracted_metadata"]), kind=dict) or {}
        ).items():
            for query in ("Institute", "PAGE", ""):
                if any(
                    query.lower() in text.lower()
                    for text in (key, json.dumps(value, ensure_ascii=False))
                ):
                    yield {
                        "query": query,
                        "file_id": file["file_id"],
                        "entry_key": key,
                        "entry_value": match_json(value),
                    }


@reference_job("query file_id entry_key")
def search_metadata_in_bulk(tables):
    queries = {
        row["name"] for row in tables["known_names"] if not is_blank(row["name"])
    }
    for file in tables["uploads"]:
        for key, value in (
            get_nested(parse_strict_json(file["extracted_metadata"]), kind=dict) or {}
        ).items():
            texts = key.lower(), json.dumps(value, ensure_ascii=False).lower()
            for query in queries:
                if query.lower() in texts[0] or query.lower() in texts[1]:
                    yield {"query": query, "file_id": file["file_id"], "entry_key": key}


def string(value):
    return get_nested(value, kind=str)


def strings(value):
    return (
        [item for item in value if isinstance(item, str)]
        if isinstance(value, list)
        else None
    )


def number(value):
    numeric_match = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    )
    return float(value) if numeric_match or type(value) in (int, float) else None


def whole(value, bits=31):
    parsed = number(value) if not isinstance(value, str) or value.isdigit() else None
    return (
        int(parsed)
        if parsed is not None and parsed.is_integer() and abs(parsed) < 2**bits
        else None
    )


def money(value):
    if number(value) is not None and abs(number(value)) < 1e16:
        return Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def fields(record, read, names):
    """Return the named columns, each parsed with ``read`` from the corresponding camelCase JSON field."""
    return {
        name: read(get_nested(record, re.sub("_(.)", lambda m: m[1].upper(), name)))
        for name in names.split()
    }


def iter_documents_by_type(tables, document_type):
    for file_id, calls in replies_to(tables, "extract", "file_id").items():
        record = parse_reply_object(calls[0]["reply"]) or {}
        if (
            file_id is not None
            and record.get("documentType", get_label(tables, file_id)) == document_type
        ):
            yield {"file_id": file_id} | fields(record, string, "short_summary"), record


@reference_job("file_id")
def extract_invoices(tables):
    for row, record in iter_documents_by_type(tables, "Invoice"):
        lines = get_nested(record, "lineItems", kind=list)
        row["line_items"] = lines and [
            fields(line, string, "description")
            | fields(line, number, "quantity")
            | fields(line, money, "unit_price line_total")
            for line in lines
            if isinstance(line, dict)
        ]
        row |= fields(
            record,
            string,
            "invoice_number invoice_date due_date supplier_name supplier_address",
        )
        row |= fields(record, string, "customer_name customer_address currency")
        yield row | fields(record, money, "total_amount tax_amount")


@reference_job("file_id")
def extract_research_papers(tables):
    for row, record in iter_documents_by_type(tables, "Research Paper"):
        row |= fields(
            record, string, "title publication_venue abstract domain conclusion_summary"
        )
        yield row | fields(record, strings, "authors affiliations keywords") | fields(
            record, whole, "year"
        )


@reference_job("file_id")
def extract_question_papers(tables):
    for row, record in iter_documents_by_type(tables, "Question Paper"):
        row |= fields(
            record,
            string,
            "exam_name subject grade_or_class duration instructions_summary language",
        )
        row |= fields(record, number, "total_marks") | fields(
            record, whole, "num_questions"
        )
        yield row | fields(record, strings, "topics")


@reference_job("file_id")
def extract_information_documents(tables):
    for row, record in iter_documents_by_type(tables, "Information Document"):
        row |= fields(record, string, "title author_or_source category")
        row |= fields(record, strings, "main_topics key_points")
        yield row | fields(
            record.get("namedEntities"), strings, "people organizations locations"
        )


@reference_job("supplier currency")
def invoice_spend_by_supplier(tables):
    def get_group_key(invoice):
        return (invoice["supplier_name"] or "").strip(
            " "
        ).lower() or "unknown", invoice["currency"] or "unknown"

    def is_unbalanced(invoice):
        total, *components = invoice["total_amount"], invoice["tax_amount"]
        components += [line["line_total"] for line in invoice["line_items"] or []]
        return (
            len(components) > 1
            and None not in (total, *components)
            and total != sum(components)
        )

    for (supplier, currency), invoices in group_by(
        extract_invoices(tables), get_group_key
    ).items():
        amounts = {
            name: [row[name] for row in invoices if row[name] is not None]
            for name in ("total_amount", "tax_amount")
        }
        counts = {
            "n_invoices": len(invoices),
            "n_unbalanced": sum(map(is_unbalanced, invoices)),
        }
        sums = {
            name: sum(values) if values else None for name, values in amounts.items()
        }
        yield {"supplier": supplier, "currency": currency} | counts | sums
