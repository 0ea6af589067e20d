"""Expected results of the jobs that load, chunk and index files."""

import html
import io
import re
import zipfile
from functools import cache

import numpy as np
import pyarrow as pa

from docflow.models.encoders import DEFAULT_ENCODER
from tests.plain import WHITESPACE, reference_job, group_by, is_blank, select_fields
from tests.support import ANY_TEXT, Satisfies, march_timestamp


def split(text, size=1000, overlap=200, separators=("\n\n", "\n", " ", "")):
    level, separator = next((i, s) for i, s in enumerate(separators) if s in text)
    first, *rest = text.split(separator) if separator else ["", *text]
    chunks, buffer = [], []
    for segment in filter(None, [first, *[separator + part for part in rest]]):
        if separator and len(segment) >= size:
            chunks += [
                "".join(buffer),
                *split(segment, size, overlap, separators[level + 1 :]),
            ]
            buffer = []
            continue
        if len("".join(buffer) + segment) > size:
            chunks.append("".join(buffer))
            while len("".join(buffer)) > min(overlap, size - len(segment)):
                buffer.pop(0)
        buffer.append(segment)
    return [
        chunk.strip(WHITESPACE)
        for chunk in [*chunks, "".join(buffer)]
        if not is_blank(chunk)
    ]


@cache
def vector(text):
    return (
        DEFAULT_ENCODER.encode(pa.array([text]))[0]
        .astype(np.float32)
        .astype(np.float64)
    )


def match_embedding(text):
    return (
        None
        if is_blank(text)
        else Satisfies(
            lambda actual: np.array_equal(actual, vector(text)), "its text's vector"
        )
    )


def pdf_pages(content):
    if not (content.startswith(b"%PDF-") and content.strip().endswith(b"%%EOF")):
        return None
    pages = []
    for line in content.decode("cp1252").split("\n"):
        if line == "stream":
            pages.append([])
        elif line.startswith("("):
            pages[-1].append(re.sub(r"\\(.)", r"\1", line[1 : line.rindex(")")]))
    return ["\n".join(lines) for lines in pages]


def docx_pages(content):
    try:
        xml = zipfile.ZipFile(io.BytesIO(content)).read("word/document.xml").decode()
    except (zipfile.BadZipFile, KeyError):
        return None
    return [
        "\n".join(
            html.unescape(re.sub("<[^>]*>", "", part))
            for part in re.split("<w:p/?>", xml)[1:]
        )
    ]


def txt_pages(content):
    try:
        return [content.decode().replace("\r\n", "\n").replace("\r", "\n")]
    except UnicodeDecodeError:
        return None


@cache
def files(tables):
    """Return every file with its ``file_type`` (None if unsupported) and ``pages`` (None if unreadable)."""
    readers = {"txt": txt_pages, "pdf": pdf_pages, "docx": docx_pages}
    decoded = []
    for file in tables["corpus_files"]:
        file_type = next(
            (suffix for suffix in readers if file["path"].endswith("." + suffix)), None
        )
        pages = readers[file_type](file["content"]) if file_type else None
        path_parts = file["path"].split("/")
        path_fields = {"top": len(path_parts) == 2, "source_file": path_parts[-1]}
        decoded.append(file | path_fields | {"file_type": file_type, "pages": pages})
    return decoded


def index_rows(source_files, **extra_fields):
    for file in source_files:
        chunks = [
            (page_index, chunk)
            for page_index, page in enumerate(file["pages"] or [])
            for chunk in split(page)
        ]
        for index, (page, text) in enumerate(chunks):
            page = page if file["file_type"] == "pdf" else None
            metadata = select_fields(file, "path collection") | {
                "chunk_index": index,
                "page": page,
            }
            yield metadata | {
                "text": text,
                "embedding": match_embedding(text),
                **extra_fields,
            }


@reference_job("path page")
def scan_pdf_pages(tables):
    for file in files(tables):
        for page, text in (
            enumerate(file["pages"] or []) if file["file_type"] == "pdf" else ()
        ):
            page_fields = {
                "page": page,
                "total_pages": len(file["pages"]),
                "text": text,
            }
            yield select_fields(file, "path source_file file_type") | page_fields


@reference_job("path position")
def scan_mixed_corpus(tables):
    for file in files(tables):
        for position, text in enumerate(file["pages"] or []) if file["top"] else ():
            yield select_fields(file, "path collection file_type") | {
                "position": position,
                "text": text,
            }


@reference_job("doc_id chunk_index")
def chunk_documents(tables):
    for row in tables["documents"]:
        for index, text in enumerate(split(row["text"] or "")):
            yield {"doc_id": row["doc_id"], "chunk_index": index, "text": text}


@reference_job("kind id")
def embed_texts(tables):
    for kind, table, key in (
        ("document", "documents", "doc_id"),
        ("question", "benchmark", "item_id"),
    ):
        for row in tables[table]:
            yield {
                "kind": kind,
                "id": row[key],
                "embedding": match_embedding(row["text"]),
            }


@reference_job("path chunk_index")
def build_corpus_index(tables):
    return index_rows(file for file in files(tables) if file["top"])


@reference_job("path chunk_index")
def append_files_to_index(tables):
    yield from index_rows(
        (
            f
            for f in files(tables)
            if f["top"] and f["modified_at"] < march_timestamp(1)
        ),
        appended=False,
    )
    yield from index_rows(
        (f for f in files(tables) if f["modified_at"] >= march_timestamp(1)),
        appended=True,
    )


@reference_job("path chunk_index")
def replace_index_with_upload(tables):
    for collection_files in group_by(
        files(tables), lambda file: file["collection"]
    ).values():
        if uploads := [
            f
            for f in collection_files
            if f["modified_at"] >= march_timestamp(25) and f["pages"] is not None
        ]:
            yield from index_rows(
                [max(uploads, key=lambda f: (f["modified_at"], f["path"]))],
                replaced=True,
            )
        else:
            yield from index_rows(
                (
                    f
                    for f in collection_files
                    if f["top"] and f["modified_at"] < march_timestamp(25)
                ),
                replaced=False,
            )


@reference_job("collection")
def reopen_or_rebuild_index(tables):
    stored_chunks = group_by(tables["collection_chunks"], lambda row: row["collection"])
    rebuilt_chunks = group_by(build_corpus_index(tables), lambda row: row["collection"])
    for name in {*stored_chunks, *(file["collection"] for file in files(tables))}:
        rows = stored_chunks[name]
        counts_match = sum(row["text"] is None for row in rows) == sum(
            row["embedding"] is None for row in rows
        )
        outcome = "created" if not rows else "kept" if counts_match else "rebuilt"
        final_rows = rows if outcome == "kept" else rebuilt_chunks[name]
        yield {
            "collection": name,
            "outcome": outcome,
            "rows_before": len(rows),
            "rows_after": len(final_rows),
        }


@reference_job("chunk_id")
def reembed_stored_index(tables):
    chunks = tables["collection_chunks"]
    return (
        chunk | {"embedding": match_embedding(chunk["text"])}
        for chunk in chunks
        if not is_blank(chunk["text"])
    )


@reference_job("collection doc_index")
def build_pdf_collections(tables):
    pdfs = sorted(
        (file for file in files(tables) if file["file_type"] == "pdf"),
        key=lambda file: file["path"],
    )
    for rows in group_by(index_rows(pdfs), lambda row: row["collection"]).values():
        for position, row in enumerate(rows):
            yield select_fields(row, "collection path page text embedding") | {
                "doc_index": position,
                "chunk_id": ANY_TEXT,
                "source_file": row["path"].split("/")[-1],
                "file_type": "pdf",
                "content_length": len(row["text"]),
            }


@reference_job("path")
def stream_index_files(tables):
    for file in files(tables):
        outcome = (
            "unsupported"
            if not file["file_type"]
            else "failed" if file["pages"] is None else "indexed"
        )
        lengths = [len(row["text"]) for row in index_rows([file])]
        yield select_fields(file, "path collection") | {
            "outcome": outcome,
            "n_chunks": len(lengths),
            "n_chars": sum(lengths),
        }
