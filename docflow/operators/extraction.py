"""Extract text from files, choosing the decoder by extension for knowledge files and declared MIME type for uploads.

An unreadable file records an error in its own row instead of failing the job.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    substring,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from docflow.functions.evaluation import bind_once
from docflow.functions.keys import base_name, extension
from docflow.functions.text import decode_utf8
from docflow.models.loading import format_error, replace_lone_surrogates
from docflow.schemas import CSV, DOCX, JPEG, PDF, PNG, UPLOAD_BUCKET
from docflow.session import limit_arrow_batch_size
from docflow.sources.formats import (
    PdfDecoder,
    Recogniser,
    read_csv_head,
    extract_docx_text,
    plain_pdf_pages,
)
from docflow.sources.journal import Journal
from docflow.sources.objects import ObjectStore, fetch_resumably

FILE_TYPES = ("txt", "pdf", "docx")
# Placeholder text for uploads whose MIME type has no decoder.
UNSUPPORTED_FORMAT = "Unsupported format"
# Maximum number of characters of an upload's text kept for the catalog and the model.
STORED_TEXT_LENGTH = 5000

# MIME types with a dedicated decoder. JPEG uses the PNG decoder.
_FORMATS = (PDF, DOCX, CSV, PNG)
_DECODED_SCHEMA = "pages array<string>, column_names array<string>, sample_rows array<array<string>>, error string"


@dataclass(frozen=True)
class Decoders:
    """Pluggable file decoders. Images fail to decode unless an ``image`` recogniser (OCR) is provided."""

    pdf: PdfDecoder = plain_pdf_pages
    image: Recogniser | None = None

    def decode(self, mime_type: str, content: bytes) -> dict:
        """Decode a file into pages, plus column names and sample rows for CSV. Raise if the file is unreadable."""
        if mime_type == PDF:
            return {
                "pages": [
                    replace_lone_surrogates(page or "") for page in self.pdf(content)
                ]
            }
        if mime_type == DOCX:
            return {"pages": [extract_docx_text(content)]}
        if mime_type == CSV:
            column_names, sample_rows = read_csv_head(content)
            return {
                "pages": [""],
                "column_names": column_names,
                "sample_rows": sample_rows,
            }
        if self.image is None:
            raise ValueError("no text recogniser was supplied for images")
        return {"pages": [replace_lone_surrogates(self.image(content))]}


def _decode(mime_type: Column, content: Column, decoders: Decoders) -> Column:
    """Decode supported types in an Arrow UDF. Other types return null, and their bytes never leave the JVM."""
    limit_arrow_batch_size()
    schema = StructType.fromDDL(_DECODED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def try_decode(mime: str, data: bytes) -> dict:
        try:
            return decoders.decode(mime, data)
        except ImportError:
            # A missing package on the executors is an environment problem, not a per-file error.
            raise
        except Exception as error:
            return {"error": format_error(error)}

    @arrow_udf(schema)
    def decode(mime_types: pa.Array, contents: pa.Array) -> pa.Array:
        files = zip(mime_types.to_pylist(), contents.to_pylist())
        return pa.array(
            [None if data is None else try_decode(mime, data) for mime, data in files],
            arrow_type,
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in a downstream filter.
    return decode.asNondeterministic()(
        mime_type, when(mime_type.isin(*_FORMATS), content)
    )


def has_suffix(file_types: Sequence[str] = FILE_TYPES) -> Column:
    """Check whether ``path`` ends in one of the given extensions (case-sensitive)."""
    return reduce(
        or_, [col("path").endswith(f".{file_type}") for file_type in file_types]
    )


def is_top_level() -> Column:
    """Check whether a file is directly under its collection's folder."""
    return col("path").rlike(r"\A[^/]*/[^/]*\z")


def decode_files(
    files: DataFrame,
    file_types: Sequence[str] = FILE_TYPES,
    decoders: Decoders = Decoders(),
) -> DataFrame:
    """Decode files, replacing ``content`` with ``source_file``, ``file_type``, ``pages`` and ``error``.

    Files not matching ``file_types`` are dropped. Only PDFs have multiple pages. Unreadable files have an error and
    null pages. Text files are decoded in the JVM.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    file_type = extension(col("path"))
    content = col("content")
    if set(file_types) == {"txt"}:
        decoded = lit(None).cast(f"struct<{_DECODED_SCHEMA}>")
    else:
        decoded = _decode(
            when(file_type == "pdf", PDF).when(file_type == "docx", DOCX),
            content,
            decoders,
        )
    is_text, text = file_type == "txt", col("_text")
    error = when(content.isNull(), "the file cannot be opened").when(
        is_text & text.isNull(), "not valid UTF-8"
    )
    return (
        files.where(has_suffix(file_types))
        .withColumns(
            {"_decoded": decoded, "_text": when(is_text, decode_utf8(content))}
        )
        .select(
            *passthrough_cols,
            base_name(col("path")).alias("source_file"),
            file_type.alias("file_type"),
            when(text.isNotNull(), array(text))
            .otherwise(col("_decoded.pages"))
            .alias("pages"),
            error.otherwise(col("_decoded.error")).alias("error"),
        )
    )


def extract_objects(
    requests: DataFrame,
    store: ObjectStore,
    decoders: Decoders = Decoders(),
    max_length: int | None = STORED_TEXT_LENGTH,
    journal: Journal | None = None,
) -> DataFrame:
    """Fetch each requested object by ``bucket`` and ``s3_key``, and decode it according to ``file_type``.

    Requests for missing or archived objects are dropped. Adds ``text`` (truncated to ``max_length`` unless that is
    None), ``page_count``, ``column_names`` and ``sample_rows`` (CSV only), and ``error``. With a ``journal``, text
    is checkpointed as it is extracted, and objects already in the journal are not fetched again.
    """

    def concat_pages(decoded: Column) -> Column:
        full_text = array_join(decoded["pages"], "")
        text = full_text if max_length is None else substring(full_text, 1, max_length)
        return (
            decoded.withField("text", text)
            .withField("n_pages", array_size(decoded["pages"]))
            .dropFields("pages")
        )

    mime_type = col("file_type")
    is_fetched = isnull("fetch_error")
    formats = [*_FORMATS, ""]
    decode_format = (
        when(mime_type == JPEG, PNG)
        .when(mime_type.isin(*_FORMATS), mime_type)
        .otherwise("")
    )
    result = bind_once(_decode(col("format"), col("content"), decoders), concat_pages)
    df = requests.withColumn("format", decode_format)
    fetched_df = (
        fetch_resumably(store, df, result, formats, journal)
        if journal
        else store.fetch(df, result, formats)
    )
    return fetched_df.where("not archived").select(
        *requests.columns,
        when(is_fetched & isnull("result"), UNSUPPORTED_FORMAT)
        .otherwise(col("result.text"))
        .alias("text"),
        when(mime_type.isin(PDF, JPEG, PNG), col("result.n_pages")).alias("page_count"),
        "result.column_names",
        "result.sample_rows",
        coalesce("fetch_error", "result.error").alias("error"),
    )


def extract_uploads(
    uploads: DataFrame,
    store: ObjectStore,
    decoders: Decoders = Decoders(),
    max_length: int | None = STORED_TEXT_LENGTH,
    bucket: str = UPLOAD_BUCKET,
) -> DataFrame:
    """Run ``extract_objects`` on catalog rows, keeping each file's ``file_id``, ``user_id`` and ``file_type``."""
    requests = uploads.where("s3_key is not null").select(
        "file_id", "user_id", "file_type", lit(bucket).alias("bucket"), "s3_key"
    )
    return extract_objects(requests, store, decoders, max_length)
