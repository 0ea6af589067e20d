"""Auditing and storage of named collections of embedded chunks, partitioned so each can be read independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lpad,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from docflow.functions import vectors
from docflow.operators.embedding import PROVENANCE_SCHEMA
from docflow.operators.joins import adaptive_join
from docflow.operators.ordering import Order, number_rows
from docflow.session import materialize
from docflow.sources.store import Workspace

COLLECTION_SCHEMA = (
    "chunk_id string, collection string, doc_index bigint, content_length int, text string, source string, "
    f"source_file string, chunk_index int, page int, embedding array<float>, {PROVENANCE_SCHEMA}, folder string"
)


def chunk_id(path: Column, chunk_index: Column) -> Column:
    """Build a deterministic chunk id that sorts by path, then by position in the file."""
    return concat(path, lit("\t"), lpad(chunk_index.cast("string"), 10, "0"))


def audit_collections(chunks: DataFrame) -> DataFrame:
    """Count the texts and vectors in each collection, and flag it for a rebuild if the counts differ."""
    has_text = col("text").isNotNull()
    has_vector = col("embedding").isNotNull()
    return (
        chunks.groupBy("collection")
        .agg(
            count("*").alias("n_rows"),
            count_if(has_text).alias("n_chunks"),
            count_if(has_vector).alias("n_vectors"),
            count_if(has_text != has_vector).alias("n_unpaired"),
            count_distinct(array_size("embedding")).alias("n_widths"),
            count_if(has_vector & ~vectors.is_finite(col("embedding"))).alias(
                "n_not_finite"
            ),
        )
        .withColumn("needs_rebuild", col("n_chunks") != col("n_vectors"))
    )


def plan_repairs(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each collection in the index or the source folders as ``kept``, ``rebuilt`` or ``created``."""
    stored = audit_collections(chunks).select("collection", "n_rows", "needs_rebuild")
    outcome = (
        when(col("n_rows").isNull(), "created")
        .when(col("needs_rebuild"), "rebuilt")
        .otherwise("kept")
    )
    return stored.join(
        files.select("collection").distinct(), "collection", "full"
    ).select(
        "collection",
        outcome.alias("outcome"),
        coalesce("n_rows", lit(0)).alias("rows_before"),
    )


class CollectionStore:
    """Manages a workspace's ``collections`` table (one partition per collection) and ``refused_batches`` table."""

    def __init__(self, workspace: Workspace):
        self.table = workspace.table(
            "collections", COLLECTION_SCHEMA, key=["chunk_id"], partition_by=["folder"]
        )
        self.refusals = workspace.table(
            "refused_batches", "collection string, reason string"
        )

    def read(self) -> DataFrame:
        """Read all collections."""
        return self.table.read().drop("folder")

    def open(self, collection: str) -> DataFrame:
        """Read one collection, using partition pruning to skip the others' files."""
        name = lit(collection)
        partition_rows = self.table.read().filter(
            col("folder") == _collection_folder_name(name)
        )
        return partition_rows.filter(col("collection") == name).drop("folder")

    def counts(self) -> DataFrame:
        """Return the row count of each collection."""
        return self.read().groupBy("collection").agg(count("*").alias("n_rows"))

    def add(self, chunks: DataFrame, order: Order) -> None:
        """Append each collection's chunks as one batch, numbered by ``order`` after its existing rows.

        The whole batch is rejected if a text or vector is missing or the vectors differ in width or encoder. Chunks
        whose id is already stored are skipped.
        """
        missing_fields = [
            field
            for field in self.table.schema
            if field.name not in (*chunks.columns, "doc_index")
        ]
        chunks = chunks.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
        batches = self._judge(chunks)
        self.refusals.overwrite(
            batches.filter("reason is not null").select("collection", "reason")
        )
        accepted = batches.filter("reason is null").select("collection", "n_stored")
        rows = adaptive_join(chunks, accepted, ["collection"], "chunk_id", "inner")
        if self.table.exists():
            rows = rows.join(
                self.table.read().select("chunk_id"), "chunk_id", "left_anti"
            )
        numbered = number_rows(
            rows, order, "doc_index", within=["collection"], start=0
        ).withColumns(
            {
                "doc_index": col("doc_index") + col("n_stored"),
                "content_length": length("text"),
                "folder": _collection_folder_name(col("collection")),
            }
        )
        self.table.append(numbered.select(*self.table.schema.names))

    def _judge(self, chunks: DataFrame) -> DataFrame:
        """Validate each collection's batch, returning its rejection reason (null if valid) and stored row count."""
        columns = ("collection", "text", "embedding", "encoder")
        # One stored row per collection is enough to determine the width and encoder of its vectors.
        stored_samples = self.table.read().filter("doc_index = 0").select(*columns)
        width = array_size("embedding")
        encoder = coalesce("encoder", lit(""))
        reason = (
            when(count("text") < count("*"), "a vector has no text")
            .when(count("embedding") < count("*"), "a text has no vector")
            .when(F.min(width) < F.max(width), "the vectors differ in width")
            .when(
                F.min(encoder) < F.max(encoder),
                "the vectors come from different encoders",
            )
        )
        validated = (
            chunks.select(*columns)
            .union(stored_samples)
            .groupBy("collection")
            .agg(reason.alias("reason"))
        )
        with_counts = validated.join(self.counts(), "collection", "left")
        return materialize(
            with_counts.select(
                "collection", "reason", coalesce("n_rows", lit(0)).alias("n_stored")
            )
        )


def _collection_folder_name(collection: Column) -> Column:
    """Build a folder name that is safe on any file system, regardless of the collection name's characters or case."""
    slug = regexp_replace(substring(collection, 1, 48), "[^A-Za-z0-9_-]", "_")
    return concat_ws("-", slug, F.hex(xxhash64(collection)))
