"""Detect and redact secrets by linking credential parts: identifiers, secrets and endpoints.

A short password, random string, user name or host is not enough evidence on its own. Two parts are complementary if
their roles differ and each weak part needs the other's role. An interval join links every part to the nearest
complementary part of each role, within the same scope and the maximum link distance. A weak part is reported only if it
is linked. Texts are scanned once, and only the offsets of their parts are shuffled.

Null texts are treated as empty, texts are never truncated, and empty input produces an empty result. Every row gets its
own result, even if its id is null or duplicated, and other columns may have any name.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from docflow.functions.evaluation import bind_once
from docflow.llm.credential_parts import KINDS, ROLES, PartKind, find_parts
from docflow.llm.rows import KEY, sanitize_utf8, key_columns, pack_rows
from docflow.operators.joins import sparse_left_join
from docflow.session import materialize_to_parquet

# Maximum number of characters between two parts of the same credential.
MAX_LINK_DISTANCE = 200
_UTF32_CHAR_BYTES = 4
_SPAN_SCHEMA = "struct<kind:string,start:long,end:long>"
FINDINGS_SCHEMA = f"array<struct<kind:string,role:string,start:long,end:long,linked:array<{_SPAN_SCHEMA}>,match_start:long>>"


def scan_secrets(
    docs: DataFrame,
    kinds: Sequence[PartKind] = KINDS,
    reach: int = MAX_LINK_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and ``findings`` of each row of ``docs``, with findings sorted by start, then by ``kinds`` order.

    A finding has a ``kind``, a ``role``, the ``start`` and ``end`` of its value in code points, and the parts
    ``linked`` to it. ``match_start`` is the offset of the full match, such as the name in an assignment.
    Findings of different kinds may overlap. If two parts are equally close, the earlier one is linked.
    """
    scanned = _scan(docs, kinds, id_col, text_col)
    doc_findings = _collect_findings(scanned, kinds, reach)
    candidates = (
        scanned.filter("size(parts) > 0")
        .join(doc_findings, list(KEY), "left")
        .select("id", "findings")
    )
    results = candidates.unionByName(
        scanned.filter("size(parts) = 0").select("id"), allowMissingColumns=True
    )
    findings = coalesce("findings", array().cast(FINDINGS_SCHEMA))
    return results.select(col("id").alias(id_col), findings.alias("findings"))


def redact_secrets(
    docs: DataFrame,
    kinds: Sequence[PartKind] = KINDS,
    reach: int = MAX_LINK_DISTANCE,
    tag: str = "<SECRET>",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all rows of ``docs`` with findings replaced by ``tag``. Adjacent or overlapping findings share one tag.

    In texts with findings, invalid UTF-8 bytes are replaced with U+FFFD.
    """
    doc_findings = _collect_findings(_scan(docs, kinds, id_col, text_col), kinds, reach)
    offsets = doc_findings.select(
        *KEY,
        *[
            sort_array(f"findings.{field}").alias(f"{field}s")
            for field in ("start", "end")
        ],
    )
    text = col("row")[text_col]
    starts = col("starts")
    redacted = when(starts.isNull(), text).otherwise(
        concat_ws(tag, _split_around_spans(text, starts, col("ends")))
    )
    joined = sparse_left_join(pack_rows(docs, id_col, text_col), offsets, KEY)
    return joined.select(col("row").withField(text_col, redacted).alias("row")).select(
        "row.*"
    )


def _split_around_spans(text: Column, starts: Column, ends: Column) -> Column:
    """Return the text segments before, between and after the spans. ``starts`` and ``ends`` must each be sorted.

    Segments are sliced from UTF-32, which allows direct indexing. In UTF-8, every slice would scan from the start.
    """

    def extract_gaps(utf32: Column) -> Column:
        def extract_gap(next_start: Column, prev_end: Column) -> Column:
            n_bytes = coalesce(
                (next_start - prev_end) * _UTF32_CHAR_BYTES, length(utf32)
            )
            # Prepend a byte order mark for the decoder to strip, so that one belonging to the text is preserved.
            segment = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(utf32, prev_end * _UTF32_CHAR_BYTES + 1, n_bytes),
            )
            return when((prev_end == 0) | (n_bytes > 0), decode(segment, "UTF-32"))

        # With starts and ends both sorted, the gaps are exactly the ranges between the n-th end and the next start.
        return zip_with(starts, array_prepend(ends, 0), extract_gap)

    return bind_once(encode(sanitize_utf8(text), "UTF-32"), extract_gaps)


def _scan(
    docs: DataFrame, kinds: Sequence[PartKind], id_col: str, text_col: str
) -> DataFrame:
    parts = find_parts(col(text_col), kinds).alias("parts")
    return materialize_to_parquet(
        docs.select(*key_columns(id_col, text_col), col(id_col).alias("id"), parts)
    )


def _collect_findings(
    scanned: DataFrame, kinds: Sequence[PartKind], reach: int
) -> DataFrame:
    """Return ``KEY`` and ``findings`` for each document with at least one finding."""
    if reach < 0:
        raise ValueError("The reach cannot be negative.")
    names = lit([kind.name for kind in kinds])
    roles = lit([kind.role for kind in kinds])
    is_strong = lit([not kind.needs for kind in kinds])[col("kind")]
    parts = (
        scanned.select(*KEY, inline("parts"))
        .distinct()
        .withColumn("role", roles[col("kind")])
    )

    def build_span(part: Column) -> Column:
        return struct(names[part["kind"]], part["start"], part["end"])

    def build_finding(part: Column) -> Column:
        span = (part["start"], part["end"])
        linked = transform(part["linked"], build_span)
        return struct(
            names[part["kind"]], roles[part["kind"]], *span, linked, part["match_start"]
        )

    reported = _link_nearest_parts(parts, kinds, reach).filter(
        is_strong | (size("linked") > 0)
    )
    sorted_parts = sort_array(
        collect_list(struct("start", "kind", "end", "linked", "match_start"))
    )
    return reported.groupBy(*KEY).agg(
        transform(sorted_parts, build_finding).cast(FINDINGS_SCHEMA).alias("findings")
    )


def _link_nearest_parts(
    parts: DataFrame, kinds: Sequence[PartKind], reach: int
) -> DataFrame:
    """Return each part with ``linked``, its nearest complementary part per role. Overlapping parts are not linked.

    The interval join uses bins of width ``reach``, so each part is compared only with its neighbours, regardless of how
    many parts its scope has, and a long scope is distributed across many tasks.
    """
    start = col("start")
    end = col("end")
    other = col("other")
    bin_width = max(reach, 1)

    def explode_bins(margin: int) -> DataFrame:
        first_bin = floor((start - margin) / bin_width)
        last_bin = floor((end + margin) / bin_width)
        return parts.withColumn("bin", explode(sequence(first_bin, last_bin)))

    join_keys = [*KEY, "scope", "bin"]
    other_parts = explode_bins(0).select(
        *join_keys, struct("start", "kind", "end", "role").alias("other")
    )
    gap = greatest(other["start"] - end, start - other["end"])
    candidate = struct(gap.alias("gap"), "other.start", "other.kind", "other.end")
    linkable_roles = lit(
        [[role for role in kind.needs or ROLES if role != kind.role] for kind in kinds]
    )
    accepts_other = array_contains(linkable_roles[col("kind")], other["role"])
    can_link = (
        accepts_other
        & array_contains(linkable_roles[other["kind"]], col("role"))
        & gap.between(0, reach)
    )
    nearest = [
        F.min(when(can_link & (other["role"] == role), candidate)) for role in ROLES
    ]
    # Every part matches itself, so the inner join drops none of them.
    pairs = explode_bins(reach).join(other_parts, join_keys)
    linked = array_compact(array(*nearest)).alias("linked")
    return pairs.groupBy(*KEY, "start", "kind", "end", "match_start").agg(linked)
