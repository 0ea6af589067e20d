"""Jobs that parse the model's extraction replies into typed tables and report on extracted metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, map_keys, sort_array, when

from docflow.functions import json
from docflow.functions.text import is_not_blank
from docflow.models.language import RecordedModel
from docflow.operators import metadata
from docflow.operators.metadata_index import MetadataIndex
from docflow.operators.upload_catalog import read_catalog
from docflow.session import spread
from docflow.sources import paths
from docflow.sources.store import Workspace
from docflow.sources.tables import read_replies, read_table


def parse_model_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the code fence from each extraction reply and parse it as a JSON object, using ``{}`` if it is invalid."""
    value = col("value")
    parsed = read_replies(spark, data_dir, "extract").withColumn(
        "value", metadata.parse_json_reply(col("reply"))
    )
    return parsed.select(
        "reply_id",
        value.isNotNull().alias("parsed"),
        coalesce(sort_array(map_keys(json.entries(value))), array()).alias(
            "field_names"
        ),
        json.get_string_field(value, "documentType").alias("document_type"),
        # Keep the validated text, since re-serializing the parsed value would lose precision on very long numbers.
        when(value.isNotNull(), metadata.strip_code_fence(col("reply")))
        .otherwise("{}")
        .alias("metadata"),
    )


def _load_typed_table(
    spark: SparkSession, data_dir: str, document_type: str
) -> DataFrame:
    recorded_model = RecordedModel.read(spark, data_dir)
    label = metadata.read_label(col("reply")).alias("label")
    labels = recorded_model.nth_replies("classify", "file_id").select("file_id", label)
    replies = recorded_model.nth_replies("extract", "file_id").join(
        labels, "file_id", "left"
    )
    return metadata.build_typed_table(replies, document_type)


def extract_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a typed table of invoices, with amounts and line items. Writes ``invoices``."""
    return Workspace(spark, out_dir).save(
        "invoices", _load_typed_table(spark, data_dir, "Invoice")
    )


def extract_research_papers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a typed table of research papers, with authors, venues and keywords. Writes ``research_papers``."""
    return Workspace(spark, out_dir).save(
        "research_papers", _load_typed_table(spark, data_dir, "Research Paper")
    )


def extract_question_papers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a typed table of exam papers, with subjects, marks and topics. Writes ``question_papers``."""
    return Workspace(spark, out_dir).save(
        "question_papers", _load_typed_table(spark, data_dir, "Question Paper")
    )


def extract_information_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a typed table of articles and reports, with key points and names. Writes ``information_documents``."""
    return Workspace(spark, out_dir).save(
        "information_documents",
        _load_typed_table(spark, data_dir, "Information Document"),
    )


def invoice_spend_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice totals by supplier and currency, and count invoices whose line items do not reconcile."""
    return metadata.spend_by_supplier(_load_typed_table(spark, data_dir, "Invoice"))


def search_metadata(
    spark: SparkSession,
    data_dir: str,
    *,
    queries: Sequence[str] = ("Institute", "PAGE", ""),
    catalog_dir: str | None = None,
) -> DataFrame:
    """Search the stored metadata of all uploads and return the matching top-level entries."""
    return metadata.search(spread(read_catalog(spark, data_dir, catalog_dir)), queries)


def search_metadata_in_bulk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    queries_path: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Index the stored metadata of all uploads and run a batch of search queries against it.

    Queries come from the ``query`` column of the Parquet data at ``queries_path``, defaulting to the known names. Blank
    queries are skipped. Writes ``metadata_entries``, ``metadata_postings``, ``metadata_trigrams`` and
    ``metadata_index_state``. Later runs update them incrementally, indexing only files with new or changed metadata.
    """
    index = MetadataIndex(Workspace(spark, out_dir))
    index.refresh(spread(read_catalog(spark, data_dir, catalog_dir)))
    if queries_path:
        queries = spark.read.parquet(paths.literal(queries_path))
    else:
        queries = read_table(spark, data_dir, "known_names").withColumnRenamed(
            "name", "query"
        )
    return index.search(queries.filter(is_not_blank(col("query")))).drop("entry_value")
