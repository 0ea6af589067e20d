"""Document types, LLM prompts for classification and metadata extraction, and response parsing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    lower,
    map_concat,
    map_contains_key,
    map_filter,
    nullif,
    parse_json,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    trim,
    when,
)
from pyspark.sql.types import StructType

from docflow.functions import json
from docflow.functions.evaluation import block_filter_pushdown, bind_once
from docflow.functions.text import render_template, strip
from docflow.functions.times import format_iso

# DDL schema of the JSON fields extracted for each supported document type.
DOCUMENT_FIELDS = {
    "Question Paper": (
        "examName string, subject string, gradeOrClass string, totalMarks double, duration string, numQuestions int, "
        "topics array<string>, instructionsSummary string, language string, shortSummary string"
    ),
    "Research Paper": (
        "title string, authors array<string>, affiliations array<string>, publicationVenue string, year int, "
        "abstract string, keywords array<string>, domain string, conclusionSummary string, shortSummary string"
    ),
    "Invoice": (
        "invoiceNumber string, invoiceDate string, dueDate string, supplierName string, supplierAddress string, "
        "customerName string, customerAddress string, currency string, totalAmount decimal(18,2), "
        "taxAmount decimal(18,2), lineItems array<struct<description:string,quantity:double,"
        "unitPrice:decimal(18,2),lineTotal:decimal(18,2)>>, shortSummary string"
    ),
    "Information Document": (
        "title string, authorOrSource string, category string, mainTopics array<string>, keyPoints array<string>, "
        "namedEntities struct<people:array<string>,organizations:array<string>,locations:array<string>>, "
        "shortSummary string"
    ),
}
# Fallback type and summary for unsupported documents.
OTHER_TYPE = "To be supported"
OTHER_SUMMARY = "Document type not yet supported."

# Maximum lengths, in characters, of the classifier input and the two stored previews.
CLASSIFIER_EXCERPT_LENGTH = 4000
TEXT_PREVIEW_LENGTH = 1000
RAW_PREVIEW_LENGTH = 500


@dataclass(frozen=True)
class PromptTemplates:
    """Prompt templates for document classification and metadata extraction."""

    classify: str = (
        "Which kind of document is this: {types}? If it is none of them, the kind is: {other}. "
        "Write the name of the kind and nothing else.\n\nDocument:\n{excerpt}"
    )
    extract: str = (
        "This document is of the kind {label}. Its page count is {page_count}. Describe it in JSON only: one object "
        "with documentType and these fields, null where the document does not say: {fields}\n\nDocument:\n{excerpt}"
    )

    def classify_prompt(self, text: Column) -> Column:
        """Build the document classification prompt."""
        types = lit(", ".join(DOCUMENT_FIELDS))
        return render_template(
            self.classify,
            types=types,
            other=lit(OTHER_TYPE),
            excerpt=classifier_excerpt(text),
        )

    def extract_prompt(self, text: Column, label: Column, page_count: Column) -> Column:
        """Build the field extraction prompt, or return null if ``label`` is not a supported document type."""
        fields = coalesce(
            *[when(label == name, ddl) for name, ddl in DOCUMENT_FIELDS.items()]
        )
        pages = coalesce(page_count.cast("string"), lit("unknown"))
        prompt = render_template(
            self.extract, label=label, page_count=pages, fields=fields, excerpt=text
        )
        return when(label.isin(*DOCUMENT_FIELDS), prompt)


def classifier_excerpt(text: Column) -> Column:
    """Truncate the document text to the classifier's input length."""
    return substring(text, 1, CLASSIFIER_EXCERPT_LENGTH)


def read_label(reply: Column) -> Column:
    """Return the supported type that exactly matches the reply, ignoring quotes and outer whitespace, or null."""
    label = strip(replace(reply, lit('"'), lit("")))
    return when(label.isin(*DOCUMENT_FIELDS), label)


def strip_code_fence(reply: Column) -> Column:
    """Strip surrounding whitespace and any enclosing Markdown code fence from a reply."""

    def remove_fence(text: Column) -> Column:
        content = regexp_replace(btrim(text, lit("`")), r"(?i)\Ajson", "")
        return when(text.startswith("```"), strip(content)).otherwise(text)

    return bind_once(strip(reply), remove_fence)


def parse_json_reply(reply: Column) -> Column:
    """Parse an optionally code-fenced reply into a variant, or return null if it is not a JSON object."""
    return json.parse_object(strip_code_fence(reply))


def _build_variant_map(**fields: Column) -> Column:
    return create_map(
        *[
            part
            for name, value in fields.items()
            for part in (lit(name), value.cast("variant"))
        ]
    )


def build_model_metadata(
    label: Column, reply: Column, text: Column, page_count: Column
) -> Column:
    """Build a variant map of the fields the model extracted, or of fallback values if ``label`` is null.

    A missing ``documentType`` defaults to the label, and the measured page count overrides the model's.
    """

    def merge_fields(fields: Column) -> Column:
        defaults = map_filter(
            _build_variant_map(documentType=label),
            lambda name, _: ~map_contains_key(fields, name),
        )
        model_fields = map_filter(fields, lambda name, _: name != "pageCount")
        return map_concat(
            defaults, model_fields, _build_variant_map(pageCount=page_count)
        )

    fallback = _build_variant_map(
        documentType=lit(OTHER_TYPE),
        shortSummary=lit(OTHER_SUMMARY),
        rawTextPreview=substring(text, 1, RAW_PREVIEW_LENGTH),
        pageCount=page_count,
    )
    extracted = json.entries(coalesce(parse_json_reply(reply), parse_json(lit("{}"))))
    return when(label.isNull(), fallback).otherwise(bind_once(extracted, merge_fields))


def build_metadata_envelope(
    llm_metadata: Column, text_preview: Column, page_count: Column, processed_at: Column
) -> Column:
    """Wrap the output of ``build_model_metadata`` in the JSON that the catalog stores for a processed file."""
    return json.serialize(
        struct(
            format_iso(processed_at).alias("processedAt"),
            llm_metadata["documentType"].alias("documentType"),
            llm_metadata.alias("llmMetadata"),
            text_preview.alias("textPreview"),
            page_count.alias("pageCount"),
        )
    )


def build_typed_table(replies: DataFrame, document_type: str) -> DataFrame:
    """Return one typed row per file of ``document_type``, using its ``label`` and the model's extraction ``reply``.

    Columns are the type's fields in snake case, with nested objects flattened. The reply's ``documentType``
    determines which table a file belongs to, falling back to the label only if that field is missing.
    """
    ddl = DOCUMENT_FIELDS[document_type]
    output_schema = StructType.fromDDL(
        re.sub("[A-Z]", lambda match: "_" + match[0].lower(), ddl)
    )
    value = col("_value")
    has_type = json.get_field(value, "documentType").isNotNull()
    resolved_type = when(
        has_type, json.get_string_field(value, "documentType")
    ).otherwise(col("label"))
    record = json.read_as(value, StructType.fromDDL(ddl), skip_misfits=True).cast(
        output_schema
    )
    parsed = block_filter_pushdown(
        replies.withColumn("_value", parse_json_reply(col("reply"))), "_value"
    )
    typed = parsed.filter(resolved_type == document_type).select(
        "file_id", inline(array(record))
    )
    flat_columns = [
        f"{f.name}.*" if isinstance(f.dataType, StructType) else f.name
        for f in output_schema
    ]
    return typed.select("file_id", *flat_columns)


def spend_by_supplier(invoices: DataFrame) -> DataFrame:
    """Aggregate spend by supplier and currency, counting invoices whose total differs from line items plus tax.

    An invoice with no line items, or with any amount missing, cannot be checked and does not count as unbalanced.
    """

    def fill_unknown(column: Column) -> Column:
        return coalesce(nullif(column, lit("")), lit("unknown"))

    amount_type = "decimal(28,2)"
    expected_total = aggregate(
        "line_items",
        col("tax_amount").cast(amount_type),
        lambda acc, line: (acc + line["line_total"]).cast(amount_type),
    )
    return invoices.groupBy(
        fill_unknown(lower(trim("supplier_name"))).alias("supplier"),
        fill_unknown(col("currency")).alias("currency"),
    ).agg(
        count("*").alias("n_invoices"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("tax_amount").alias("tax_amount"),
        count_if(
            (size("line_items") > 0) & (col("total_amount") != expected_total)
        ).alias("n_unbalanced"),
    )


def entries(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode top-level metadata into rows of ``file_id``, ``extra_cols``, ``entry_key`` and JSON ``entry_value``."""
    metadata_map = json.entries(json.parse_object(col("extracted_metadata")))
    return catalog.select(
        "file_id", *extra_cols, explode(metadata_map).alias("entry_key", "_value")
    ).select(
        "file_id",
        *extra_cols,
        "entry_key",
        coalesce(json.serialize(col("_value")), lit("null")).alias("entry_value"),
    )


def search(catalog: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return the top-level metadata entries whose key or JSON value contains a query, ignoring case.

    Handles a few queries in a single scan; for many, use a ``MetadataIndex``. An empty query matches every entry.
    """
    lowercased = entries(catalog).withColumns(
        {"_key": lower("entry_key"), "_text": lower("entry_value")}
    )
    matches = [
        when(
            col("_key").contains(query.lower()) | col("_text").contains(query.lower()),
            query,
        )
        for query in dict.fromkeys(queries)
    ]
    matched_query = explode(array_compact(array(*matches).cast("array<string>")))
    return lowercased.select(
        matched_query.alias("query"), "file_id", "entry_key", "entry_value"
    )
