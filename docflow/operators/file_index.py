"""A persistent index of knowledge files, with one row per chunk holding its text and embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from docflow.models.encoders import DEFAULT_ENCODER, Encoder
from docflow.operators.chunking import Chunker, chunk_pages
from docflow.operators.collections import chunk_id
from docflow.operators.embedding import (
    PROVENANCE_SCHEMA,
    embed_for_index,
    validate_index_encoder,
)
from docflow.operators.extraction import Decoders, decode_files, has_suffix
from docflow.operators.joins import apply_bloom_filter
from docflow.operators.ordering import latest_per_key
from docflow.session import materialize
from docflow.sources.store import DELETED, Workspace

INDEX_SCHEMA = (
    "path string, chunk_index int, collection string, page int, text string, embedding array<float>, "
    f"modified_at timestamp, {PROVENANCE_SCHEMA}"
)
REPORT_SCHEMA = "path string, collection string, outcome string, reason string"


def chunk_files(decoded: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Split successfully decoded files into chunks. ``page`` is null except for PDFs."""
    valid_df = decoded.filter("error is null").drop("error")
    return chunk_pages(valid_df, chunker).withColumn(
        "page", when(col("file_type") == "pdf", col("page"))
    )


class FileIndex:
    """Manages a workspace's ``index`` and ``index_report`` tables. The report records each input file's outcome.

    Decoding, chunking and embedding need no shuffle. A chunk and its embedding share a row, so they stay in sync.
    """

    def __init__(
        self,
        workspace: Workspace,
        chunker: Chunker = Chunker(),
        encoder: Encoder = DEFAULT_ENCODER,
        decoders: Decoders = Decoders(),
    ):
        self.chunks = workspace.table("index", INDEX_SCHEMA, key=["collection"])
        self.report = workspace.table("index_report", REPORT_SCHEMA, key=["path"])
        self.chunker = chunker
        self.encoder = encoder
        self.decoders = decoders

    def read(self) -> DataFrame:
        """Return the stored index, or an empty DataFrame if nothing has been indexed yet."""
        return self.chunks.read()

    def require_own_encoder(self) -> None:
        """Raise ``ValueError`` if the stored index was built with a different encoder."""
        if self.chunks.exists():
            validate_index_encoder(self.read(), self.encoder)

    def searchable(self) -> DataFrame:
        """Return the stored index with a ``chunk_id`` that breaks distance ties by path and position."""
        return self.read().withColumn(
            "chunk_id", chunk_id(col("path"), col("chunk_index"))
        )

    def build(self, files: DataFrame) -> None:
        """Overwrite the index with the chunks of ``files``."""
        decoded, report = self._decode(files)
        self.chunks.overwrite(self.index_rows(decoded))
        self.report.overwrite(report)

    def append(self, files: DataFrame, tag: str) -> None:
        """Append a batch of files that are known to be new. Idempotent for a given ``tag``."""
        if not self.report.has(tag):
            decoded, report = self._decode(files)
            self.chunks.append(self.index_rows(decoded), tag)
            self.report.append(report, tag)

    def add_new(self, files: DataFrame) -> None:
        """Add the files whose path is not in the index yet.

        The anti join uses only paths, and its result filters the files at the scan, so file contents are not shuffled.
        """
        indexed_paths = self.read().filter("chunk_index = 0").select("path")
        new_paths = materialize(
            files.select("path").join(indexed_paths, "path", "left_anti")
        )
        decoded, report = (
            df.join(new_paths, "path", "left_semi")
            for df in self._decode(apply_bloom_filter(files, new_paths, ["path"]))
        )
        # Write the chunks last, because their presence marks a file as indexed.
        self.report.upsert(report)
        self.chunks.append(self.index_rows(decoded))

    def replace_collections(self, uploads: DataFrame) -> None:
        """Replace each collection with its latest readable upload, even if that upload has no chunks.

        Other collections are not rewritten, and superseded uploads are not embedded.
        """
        decoded, report = self._decode(uploads)
        latest_df = materialize(
            latest_per_key(
                decoded.filter("error is null"), ["collection"], ["modified_at", "path"]
            )
        )
        tombstones = latest_df.select("collection", lit(True).alias(DELETED))
        self.report.upsert(report)
        self.chunks.upsert(
            self.index_rows(latest_df).unionByName(tombstones, allowMissingColumns=True)
        )

    def index_rows(self, decoded: DataFrame) -> DataFrame:
        """Chunk and embed decoded files."""
        return embed_for_index(chunk_files(decoded, self.chunker), self.encoder).select(
            *self.chunks.schema.names
        )

    def _decode(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        decoded = materialize(decode_files(files, decoders=self.decoders))
        outcome = when(col("error").isNull(), "indexed").otherwise("failed")
        processed = decoded.select(
            "path", "collection", outcome.alias("outcome"), col("error").alias("reason")
        )
        skipped = files.filter(~has_suffix()).select(
            "path", "collection", lit("unsupported"), lit("unknown suffix")
        )
        return decoded, processed.union(skipped)
