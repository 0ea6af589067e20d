"""Detect and redact PII using built-in patterns, a name lookup table and a named-entity recognition (NER) model."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    length,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from docflow.functions import pii
from docflow.functions.text import locate_matches
from docflow.models.loading import cache_per_worker
from docflow.operators.names import NameModel, find_names

# Called once per worker. Returns a function that maps text to (start, end, entity) spans with Python slice offsets.
TaggerFactory = Callable[[], Callable[[str], Iterable[tuple[int, int, str]]]]
# Matches a capitalized word that follows another word, which excludes the first word of a sentence.
_INNER_CAPITAL = (
    r"(?<=[\p{L}\p{M},][\h-])(?:\p{Lu}['’])?\p{Lu}\p{M}*+\p{Ll}[\p{L}\p{M}]*+"
)


def findings(
    texts_df: DataFrame,
    key: str,
    entities: Sequence[str],
    tagger: TaggerFactory | None = None,
    names: DataFrame | None = None,
    learned: NameModel | None = None,
) -> DataFrame:
    """Return non-overlapping PII findings in ``text`` as ``key``, 1-based ``start``, ``entity`` and ``matched``.

    The optional ``tagger``, ``names`` table and ``learned`` model detect entities that the patterns miss, such as
    names without a title. Names inside an address, number or date are discarded. Overlapping names and consecutive
    parts of a person's name are merged into one finding, along with adjacent capitalized words. Each text is
    processed independently.
    """
    text = col("text")
    pattern_matches = texts_df.select(key, inline(pii.find_pii(text, entities)))
    if tagger is None and names is None and learned is None:
        return pattern_matches
    candidates = (
        [texts_df.select(key, inline(_tag_entities(text, tagger)))] if tagger else []
    )
    if learned:
        candidates.append(learned.tag(texts_df, key))
    if names is not None:
        candidates.append(
            (learned.find_listed if learned else find_names)(texts_df, key, names)
        )
    capitalized_words = texts_df.select(
        key, inline(locate_matches(text, _INNER_CAPITAL))
    )
    candidates.append(
        capitalized_words.select(key, "start", lit(None).alias("entity"), "matched")
    )
    spans = pattern_matches.withColumn(
        "certain", ~col("entity").isin("PERSON", "LOCATION")
    )
    spans = spans.union(
        reduce(DataFrame.union, candidates).withColumn("certain", lit(False))
    )

    def build_finding(span: Column) -> Column:
        matched = substring("text", span["start"], span["end"] - span["start"])
        return struct(
            span["start"].alias("start"),
            span["entity"].alias("entity"),
            matched.alias("matched"),
        )

    spans_by_key = (
        _resolve_overlapping_spans(spans, key)
        .groupBy(key)
        .agg(collect_list(struct("start", "end", "entity")).alias("spans"))
    )
    return texts_df.join(spans_by_key, key).select(
        key, inline(transform("spans", build_finding))
    )


def redact_findings(texts_df: DataFrame, findings_df: DataFrame, key: str) -> DataFrame:
    """Mask each finding with its entity tag, replacing the ``text`` column with ``redacted`` and ``n_findings``."""
    text, spans = col("text"), col("spans")
    span = struct("start", (col("start") + length("matched")).alias("end"), "entity")
    spans_by_key = findings_df.groupBy(key).agg(
        sort_array(collect_list(span)).alias("spans")
    )

    def get_span_end(index: Column) -> Column:
        return coalesce(get(spans, index)["end"], lit(1))

    def mask_span(finding: Column, index: Column) -> Column:
        prefix = substring(
            text, get_span_end(index - 1), finding["start"] - get_span_end(index - 1)
        )
        return concat(prefix, lit("<"), finding["entity"], lit(">"))

    tail = substr(text, get_span_end(size(spans) - 1))
    results = {
        "redacted": concat(array_join(transform(spans, mask_span), ""), tail),
        "n_findings": size(spans),
    }
    joined_df = texts_df.join(spans_by_key, key, "left").withColumn(
        "spans", coalesce(spans, array())
    )
    return joined_df.withColumns(results).drop("text", "spans")


def _resolve_overlapping_spans(spans: DataFrame, key: str) -> DataFrame:
    """Drop spans that overlap a ``certain`` span, then merge those that overlap or continue a person's name.

    A span with a null entity can extend a name but is dropped if it stands alone.
    """
    start = col("start")
    end = col("end")
    certain = col("certain")
    asc_window = Window.partitionBy(key).orderBy("start", desc("end"), "entity")
    prior = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = Window.partitionBy(key).orderBy(desc("start"))
    overlaps_certain = F.max(when(certain, end)).over(prior) > start
    overlaps_certain |= F.min(when(certain, start)).over(desc_window) < end
    flagged_df = spans.withColumn("end", start + length("matched")).withColumn(
        "inside", overlaps_certain
    )

    is_person = coalesce("entity", lit("PERSON")) == "PERSON"
    can_merge = (F.max(end).over(prior) > start) | is_person & (
        F.max(when(is_person, end)).over(prior) + 1 == start
    )
    return (
        flagged_df.filter("certain or inside is not true")
        .withColumn("opens", ~can_merge.eqNullSafe(True))
        .withColumn("number", count_if("opens").over(asc_window))
        .groupBy(key, "number")
        .agg(
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            max_by("entity", struct(isnotnull("entity"), end - start, "entity")).alias(
                "entity"
            ),
        )
        .filter("entity is not null")
    )


def _tag_entities(text: Column, tagger: TaggerFactory) -> Column:
    load_tagger = cache_per_worker(tagger)
    span_type = pa.struct(
        [("start", pa.int32()), ("entity", pa.string()), ("matched", pa.string())]
    )

    @arrow_udf(pii.FINDINGS_SCHEMA)
    def tag(texts: pa.Array) -> pa.Array:
        spans = [
            (
                [
                    (start + 1, entity, doc[start:end])
                    for start, end, entity in load_tagger()(doc)
                ]
                if doc
                else []
            )
            for doc in texts.to_pylist()
        ]
        return pa.array(spans, pa.list_(span_type))

    return tag(text)
