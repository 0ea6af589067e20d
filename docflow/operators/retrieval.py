"""Retrieve chunks for a table of questions, and build contexts, sources and citations from the hits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from docflow.functions.text import render_template, preview
from docflow.models.encoders import Encoder
from docflow.operators.embedding import embed
from docflow.operators.joins import adaptive_join, fetch
from docflow.operators.neighbours import nearest
from docflow.schemas import STORED_VECTOR_WIDTH

CHUNK_PAYLOAD_COLUMNS = ("text", "source", "source_file", "page")


def search(
    questions: DataFrame,
    chunks: DataFrame,
    k: int = 5,
    *,
    min_similarity: float | None = None,
    metric: str = "l2",
    width: int = STORED_VECTOR_WIDTH,
    within: str | None = "collection",
    encoder: Encoder | None = None,
    precomputed_width: int | None = None,
) -> DataFrame:
    """Find each question's ``k`` nearest chunks with non-null text, by default within its own collection.

    Returns ``query_id``, ``chunk_id``, ``rank``, ``distance`` and ``similarity``. Ranks are assigned before filtering
    on ``min_similarity``. Only ids and vectors are shuffled. With an ``encoder``, questions are embedded from their
    text. If ``precomputed_width`` is also set, this applies only to collections embedded by that encoder; the rest use
    the questions' precomputed embeddings and L2 distance, so vectors from different encoders are never compared.
    """
    if precomputed_width is not None:
        matches_encoder = col("encoder") == encoder.name
        collections = chunks.groupBy("collection").agg(
            bool_or(matches_encoder).alias("_by_text")
        )
        routed = adaptive_join(
            questions, collections, ["collection"], "query_id", "inner"
        )
        search_top_k = partial(search, k=k, min_similarity=min_similarity)
        text_hits = search_top_k(
            routed.filter("_by_text"),
            chunks.filter(matches_encoder),
            metric=metric,
            width=width,
            encoder=encoder,
        )
        return text_hits.union(
            search_top_k(
                routed.filter("not _by_text"),
                chunks.filter(~matches_encoder),
                width=precomputed_width,
            )
        )
    if encoder is not None:
        questions = embed(questions, "question", encoder)
    scope_columns = [within] if within else []
    # Nulling the vector instead of filtering the row lets the search size its tiles without reading the text column.
    vector = when(col("text").isNotNull(), col("embedding")).alias("embedding")
    hits = nearest(
        questions.select("query_id", *scope_columns, "embedding"),
        chunks.select("chunk_id", *scope_columns, vector),
        k,
        width=width,
        within=within,
        metric=metric,
    )
    return (
        hits
        if min_similarity is None
        else hits.filter(col("similarity") >= min_similarity)
    )


def fetch_chunks(
    hits: DataFrame,
    chunks: DataFrame,
    payload_columns: Sequence[str] = CHUNK_PAYLOAD_COLUMNS,
) -> DataFrame:
    """Join each hit to its chunk's ``payload_columns``."""
    return fetch(
        hits, chunks.select("chunk_id", *payload_columns), ["chunk_id"], "query_id"
    )


def group_hits_by_question(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add a ``hits`` array to each question: up to ``k`` hits sorted by rank, or empty if there are none."""
    hit = struct(
        "rank", *[name for name in hits.columns if name not in ("query_id", "rank")]
    )
    grouped_hits = hits.groupBy("query_id").agg(
        sort_array(collect_list(hit)).alias("hits")
    )
    return questions.join(grouped_hits, "query_id", "left").withColumn(
        "hits", coalesce("hits", array())
    )


def context(hits: Column, separator: str = "\n\n") -> Column:
    """Concatenate the texts in a ``hits`` array in rank order."""
    return array_join(hits["text"], separator)


def confidence(hits: Column) -> Column:
    """Return the highest similarity in a ``hits`` array, or 0 if it is empty."""
    return coalesce(array_max(hits["similarity"]), lit(0.0))


def source_name(source_file: Column, source: Column) -> Column:
    """Return a chunk's citation name: its file name, falling back to its path and then ``unknown``."""
    return coalesce(source_file, source, lit("unknown"))


def sources(hits: Column, preview_length: int) -> Column:
    """Map a ``hits`` array to (source, page, score, preview) structs."""
    return transform(
        hits,
        lambda hit: struct(
            source_name(hit["source_file"], hit["source"]).alias("source"),
            coalesce(hit["page"].cast("string"), lit("unknown")).alias("page"),
            hit["similarity"].alias("score"),
            preview(hit["text"], preview_length).alias("preview"),
        ),
    )


def build_passages(hits: Column, preview_length: int) -> Column:
    """Map a ``hits`` array to (path, chunk_index, page, score, preview) structs that identify the source chunks."""
    return transform(
        hits,
        lambda hit: struct(
            hit["source"].alias("path"),
            hit["chunk_index"].alias("chunk_index"),
            hit["page"].alias("page"),
            hit["similarity"].alias("score"),
            preview(hit["text"], preview_length).alias("preview"),
        ),
    )


def append_citations(answer: Column, citations: Column) -> Column:
    """Append a numbered list of citations to the answer, or return it unchanged if there are none."""

    def format_citation(entry: Column, i: Column) -> Column:
        return render_template(
            "\n[{number}] {source} (page {page})",
            number=i + 1,
            source=entry["source"],
            page=entry["page"],
        )

    with_citations = concat(
        answer,
        lit("\n\nCitations:"),
        array_join(transform(citations, format_citation), ""),
    )
    return when(size(citations) > 0, with_citations).otherwise(answer)


def format_hit(text: Column, score: Column, rank: Column | None = None) -> Column:
    """Prefix a hit's text with its optional rank and its score, rounded half-even to four decimal places."""
    formatted_score = call_function("format_number", score, lit("0.0000"))
    if rank is None:
        return render_template(
            "[Score: {score}] {text}", score=formatted_score, text=text
        )
    return render_template(
        "[Rank: {rank} | Score: {score}] {text}",
        rank=rank,
        score=formatted_score,
        text=text,
    )


def source_usage(chunks: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute chunk, citation and distinct question counts, plus the best score, per collection and source."""
    chunk_sources = chunks.select(
        "chunk_id",
        "collection",
        source_name(col("source_file"), col("source")).alias("source"),
    )
    keys = ["collection", "source"]
    citation_stats = (
        fetch_chunks(
            hits.select("query_id", "chunk_id", "similarity"), chunk_sources, keys
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("n_citations"),
            count_distinct("query_id").alias("n_questions"),
            F.max("similarity").alias("best_score"),
        )
    )
    chunk_counts = chunk_sources.groupBy(*keys).agg(count("*").alias("n_chunks"))
    return chunk_counts.join(citation_stats, keys, "left").fillna(
        0, ["n_citations", "n_questions"]
    )
