"""Jobs that build, extend, audit and repair vector indexes. Each reads back and returns the data it wrote."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, lit, xxhash64

from docflow.functions.keys import extension
from docflow.functions.pii import redact
from docflow.functions.text import is_not_blank
from docflow.models.encoders import DEFAULT_ENCODER, Encoder
from docflow.operators import collections
from docflow.operators.chunking import Chunker, chunk_texts
from docflow.operators.collections import CollectionStore
from docflow.operators.embedding import PRECOMPUTED, embed_for_index
from docflow.operators.extraction import (
    Decoders,
    decode_files,
    extract_uploads,
    is_top_level,
)
from docflow.operators.file_index import FileIndex, chunk_files
from docflow.operators.joins import adaptive_join
from docflow.operators.stored_index import STORED_CHUNKS, read_index
from docflow.plans.corpus import keep_readable
from docflow.schemas import DOCX, PDF, STORED_VECTOR_WIDTH, get_column_names
from docflow.session import materialize, spread
from docflow.sources.files import read_files
from docflow.sources.objects import ObjectStore, open_store
from docflow.sources.store import DELETED, Table, Workspace
from docflow.sources.tables import read_table, table_path

_INDEX_METADATA_COLUMNS = ("modified_at", "encoder", "width")


def build_corpus_index(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    size: int = 1000,
    overlap: int = 200,
    encoder: Encoder = DEFAULT_ENCODER,
    decoders: Decoders = Decoders(),
) -> DataFrame:
    """Index the top-level text, PDF and DOCX files in each folder, overwriting any existing index.

    Writes ``index`` and ``index_report``.
    """
    index = FileIndex(
        Workspace(spark, out_dir), Chunker(size, overlap), encoder, decoders
    )
    index.build(read_files(spark, source).filter(is_top_level()))
    return index.read().drop(*_INDEX_METADATA_COLUMNS)


def _bootstrap_index(index: FileIndex, files: DataFrame, since: datetime) -> DataFrame:
    """Build the index from files modified before ``since`` if it is missing. Return files modified at or after it."""
    is_new = col("modified_at") >= since
    index.require_own_encoder()
    if not index.chunks.exists():
        index.build(files.filter(~is_new & is_top_level()))
    return files.filter(is_new)


def append_files_to_index(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    since: datetime = datetime(2025, 3, 1, tzinfo=UTC),
    encoder: Encoder = DEFAULT_ENCODER,
    decoders: Decoders = Decoders(),
) -> DataFrame:
    """Append files modified at or after ``since``, including nested files, without re-embedding indexed ones.

    Writes ``index`` and ``index_report``. Idempotent: rerunning or resuming does not create duplicates.
    """
    index = FileIndex(Workspace(spark, out_dir), encoder=encoder, decoders=decoders)
    index.add_new(_bootstrap_index(index, read_files(spark, source), since))
    return (
        index.read()
        .withColumn("appended", col("modified_at") >= since)
        .drop(*_INDEX_METADATA_COLUMNS)
    )


def replace_index_with_upload(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    since: datetime = datetime(2025, 3, 25, tzinfo=UTC),
    encoder: Encoder = DEFAULT_ENCODER,
    decoders: Decoders = Decoders(),
) -> DataFrame:
    """Replace each collection with its latest readable file uploaded at or after ``since``.

    Collections without such a file are unchanged. Writes ``index`` and ``index_report``.
    """
    index = FileIndex(Workspace(spark, out_dir), encoder=encoder, decoders=decoders)
    index.replace_collections(_bootstrap_index(index, read_files(spark, source), since))
    return (
        index.read()
        .withColumn("replaced", col("modified_at") >= since)
        .drop(*_INDEX_METADATA_COLUMNS)
    )


def _build_collection_chunks(decoded_files: DataFrame, encoder: Encoder) -> DataFrame:
    """Chunk and embed decoded files, adding the ID and source columns of the collection schema."""
    return embed_for_index(chunk_files(decoded_files), encoder).withColumns(
        {
            "chunk_id": collections.chunk_id(col("path"), col("chunk_index")),
            "doc_id": xxhash64("path"),
            "source": col("path"),
            "added_at": col("modified_at"),
        }
    )


def reopen_or_rebuild_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder: Encoder = DEFAULT_ENCODER,
    decoders: Decoders = Decoders(),
) -> DataFrame:
    """Load stored collections, rebuilding from source files any that are missing or have mismatched texts and vectors.

    Writes ``collection_chunks`` and ``unreadable_files``. Valid collections skip decoding and embedding.
    """
    index, repair_plan = repair_index(
        Workspace(spark, out_dir), data_dir, encoder, decoders
    )
    row_counts = index.read().groupBy("collection").agg(count("*").alias("rows_after"))
    return repair_plan.join(row_counts, "collection", "left").fillna(0, ["rows_after"])


def repair_index(
    workspace: Workspace, data_dir: str, encoder: Encoder, decoders: Decoders
) -> tuple[Table, DataFrame]:
    """Repair the index and return it with each collection's ``outcome``. Every row records its encoder and width."""
    index = workspace.table("collection_chunks", STORED_CHUNKS, key=["collection"])
    encoder_columns = {"encoder": lit(PRECOMPUTED), "width": lit(STORED_VECTOR_WIDTH)}
    if not index.exists():
        index.overwrite(
            read_table(workspace.spark, data_dir, "collection_chunks").withColumns(
                encoder_columns
            )
        )
    files = read_files(workspace.spark, data_dir)
    repair_plan = materialize(collections.plan_repairs(index.read(), files))
    stale_collections = repair_plan.filter("outcome != 'kept'").select("collection")

    source_files = adaptive_join(
        files.filter(is_top_level()), stale_collections, ["collection"], "path", "inner"
    )
    rebuilt = _build_collection_chunks(
        keep_readable(decode_files(source_files, decoders=decoders), workspace), encoder
    )
    tombstones = stale_collections.withColumn(DELETED, lit(True))
    return (
        index.upsert(
            rebuilt.select(*index.schema.names).unionByName(
                tombstones, allowMissingColumns=True
            )
        ),
        repair_plan,
    )


def reembed_stored_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    index_dir: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Re-embed the text of a stored index with the current encoder so it can be searched like a newly built index.

    Reads the index from ``index_dir`` if provided, otherwise from the input table. Writes ``collection_chunks``
    atomically so that it never mixes encoders. Chunks with no text are dropped and reported in ``chunks_without_text``.
    """
    workspace = Workspace(spark, out_dir)
    has_text = is_not_blank(col("text"))
    source_chunks = read_index(
        spark, index_dir or table_path(data_dir, "collection_chunks")
    ).drop("embedding")
    workspace.report(
        "chunks_without_text",
        source_chunks.filter(~has_text).select("chunk_id", "collection"),
    )
    index = workspace.table("collection_chunks", STORED_CHUNKS, key=["collection"])
    index.overwrite(
        embed_for_index(spread(source_chunks).filter(has_text), encoder).select(
            *index.schema.names
        )
    )
    return index.read().select(*get_column_names("collection_chunks"))


def build_pdf_collections(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    *,
    encoder: Encoder = DEFAULT_ENCODER,
    decoders: Decoders = Decoders(),
) -> DataFrame:
    """Load all PDFs page by page, chunk and embed them, and store them in one collection per folder.

    Writes ``collections``, ``collection_counts``, ``refused_batches`` and ``unreadable_files``.
    """
    workspace = Workspace(spark, out_dir)
    pdfs = keep_readable(
        decode_files(read_files(spark, source), ["pdf"], decoders), workspace
    )
    store = CollectionStore(workspace)
    store.add(
        materialize(_build_collection_chunks(pdfs, encoder)), ["path", "chunk_index"]
    )
    workspace.report("collection_counts", store.counts())
    return store.read().select(
        "collection",
        "doc_index",
        "chunk_id",
        col("source").alias("path"),
        "source_file",
        extension(col("source_file")).alias("file_type"),
        "page",
        "text",
        "content_length",
        "embedding",
    )


def add_to_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store chunks with precomputed embeddings, rejecting any collection with mismatched texts and vectors.

    Writes ``collections`` and ``refused_batches``.
    """
    store = CollectionStore(Workspace(spark, out_dir))
    order_by = [asc_nulls_last("doc_id"), asc_nulls_last("chunk_index"), "chunk_id"]
    store.add(read_table(spark, data_dir, "collection_chunks"), order_by)
    return store.read().select(
        "chunk_id", "collection", "doc_index", "content_length", "text", "embedding"
    )


def audit_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chunks and vectors in each collection and flag corrupt collections."""
    return collections.audit_collections(
        read_table(spark, data_dir, "collection_chunks")
    ).drop("n_rows")


def index_redacted_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder: Encoder = DEFAULT_ENCODER,
    decoders: Decoders = Decoders(),
    store: ObjectStore | None = None,
) -> DataFrame:
    """Index PDF and DOCX uploads that have an owner, with PII redacted.

    The full text is redacted before anything is stored, chunked or embedded. Writes ``unreadable_uploads`` and
    ``upload_index``, which is sorted by owner to enable data skipping in per-owner searches.
    """
    workspace = Workspace(spark, out_dir)
    owned_uploads = read_table(spark, data_dir, "uploads").filter("user_id is not null")
    documents = owned_uploads.filter(col("file_type").isin(PDF, DOCX))
    extracted = extract_uploads(
        documents, open_store(spark, data_dir, store), decoders, max_length=None
    )
    redacted = materialize(
        extracted.select(
            "file_id", "user_id", redact(col("text")).alias("text"), "error"
        )
    )
    workspace.report(
        "unreadable_uploads",
        redacted.filter("error is not null").select("file_id", "error"),
    )

    # Range partitioning by owner and file clusters each owner's rows while splitting skewed owners across partitions.
    sorted_by_owner = (
        redacted.filter("error is null").drop("error").orderBy("user_id", "file_id")
    )
    chunks = embed_for_index(chunk_texts(sorted_by_owner), encoder)
    return workspace.save("upload_index", chunks).select(
        "file_id", "chunk_index", "user_id", "text", "embedding"
    )
