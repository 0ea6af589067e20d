"""Decoders for the bytes of a single file. They run on the executors and raise if the file has the wrong format."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Callable
from itertools import islice
from xml.etree import ElementTree

PdfDecoder = Callable[[bytes], list[str]]
Recogniser = Callable[[bytes], str]

_PDF_STREAM = re.compile(rb"(?:<<\s*/Length\s+(?P<length>\d+)\s*)?>>\s*stream\r?\n")
_PDF_TEXT_LITERAL = re.compile(rb"\(([^\\()]*+(?:\\.[^\\()]*+)*+)\)\s*Tj", re.DOTALL)
_PDF_ESCAPE = re.compile(rb"\\([\\()])")
_PDF_TEXT_OPERATOR = re.compile(rb"T[Jj]|['\"]")
_WORD_NAMESPACE = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
_WORD_BREAKS = {
    f"{_WORD_NAMESPACE}tab": "\t",
    f"{_WORD_NAMESPACE}br": "\n",
    f"{_WORD_NAMESPACE}cr": "\n",
}


def plain_pdf_pages(content: bytes) -> list[str]:
    """Extract per-page text from a PDF that has one uncompressed stream per page and renders each line with ``Tj``.

    Needs no third-party packages. More complex PDFs are rejected and require a custom decoder.
    """
    if not content.startswith(b"%PDF-") or not content.rstrip().endswith(b"%%EOF"):
        raise ValueError("not a complete PDF file")
    pages, position = [], 0
    while stream_match := _PDF_STREAM.search(content, position):
        if stream_match["length"] is None:
            raise ValueError("the PDF has encoded streams and needs a full decoder")
        position = stream_match.end() + int(stream_match["length"])
        parts = _PDF_TEXT_LITERAL.split(content[stream_match.end() : position])
        operators = b"".join(parts[::2])
        lines = parts[1::2]
        if _PDF_TEXT_OPERATOR.search(operators) or b"\\" in _PDF_ESCAPE.sub(
            b"", b"".join(lines)
        ):
            raise ValueError(
                "the PDF shows text in other ways and needs a full decoder"
            )
        pages.append(
            _PDF_ESCAPE.sub(rb"\1", b"\n".join(lines)).decode("cp1252", "replace")
        )
    return pages


def extract_docx_text(content: bytes) -> str:
    """Return the paragraphs of a Word document, including empty ones, joined by newlines."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        document = ElementTree.fromstring(archive.read("word/document.xml"))
    return "\n".join(
        "".join(
            (
                (element.text or "")
                if element.tag == f"{_WORD_NAMESPACE}t"
                else _WORD_BREAKS.get(element.tag, "")
            )
            for run in paragraph.iter(f"{_WORD_NAMESPACE}r")
            for element in run
        )
        for paragraph in document.iter(f"{_WORD_NAMESPACE}p")
    )


def read_csv_head(content: bytes, n_rows: int = 3) -> tuple[list[str], list[list[str]]]:
    """Return the raw header and first rows of a UTF-8 CSV file, padding or truncating rows to the header's width."""
    # Only LF and CRLF end a record. Mask a lone CR from the reader with a surrogate, which cannot occur in valid UTF-8.
    text = re.sub("\r(?!\n)", "\ud800", content.decode("utf-8-sig"))
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    head = islice(filter(None, csv.reader(io.StringIO(text, newline=""))), n_rows + 1)
    records = [[field.replace("\ud800", "\r") for field in record] for record in head]
    if not records:
        raise ValueError("the CSV file has no record")
    header, *rows = records
    return header, [(row + [""] * len(header))[: len(header)] for row in rows]
