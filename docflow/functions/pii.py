"""Column expressions for detecting and redacting personally identifiable information (PII).

Text is scanned once, left to right. At the leftmost match, the entity listed first in ``PATTERNS`` takes
priority and scanning resumes after that match, so findings never overlap.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    call_function,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    lpad,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    right,
    size,
    struct,
    transform,
    translate,
    try_make_timestamp_ntz,
    when,
    zip_with,
)

from docflow.functions.evaluation import bind_once, running_totals


def _build_number_pattern(*alternatives: str) -> str:
    return f"(?<![0-9])(?:{'|'.join(alternatives)})(?![0-9])"


def _build_phrase_pattern(*alternatives: str) -> str:
    return rf"(?<![\p{{L}}0-9])(?:{'|'.join(alternatives)})(?![\p{{L}}0-9])"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH = f"(?:{'|'.join(_MONTHS)})"
_WEEKDAY = "(?:Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday)"
_DAY = "[0-3]?[0-9](?:st|nd|rd|th)?"
_NAME = r"\p{Lu}[\p{L}'-]{1,40}(?: \p{Lu}[\p{L}'-]{1,40}){0,2}"

PATTERNS = {
    # An address can only begin at the start of a run of local-part characters or at the end of the previous match.
    # Anchoring it there keeps matching linear on very long words.
    "EMAIL_ADDRESS": rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}",
    "URL": r"(?<![\p{L}0-9])(?:https?://|www\.)[^\s<>\"]*[^\s<>\".,;:!?)]",
    "IBAN_CODE": _build_phrase_pattern(
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
    ),
    "CREDIT_CARD": _build_number_pattern(
        "[2-9][0-9]{3}(?:[ -]?[0-9]{4}){3}", "3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}"
    ),
    "PHONE_NUMBER": _build_number_pattern(
        r"\+[0-9] \([0-9]{3}\) [0-9]{3}-[0-9]{4}",
        "[0-9]{3}-[0-9]{3}-[0-9]{4}",
        "[0-9]{10}",
    ),
    "IN_AADHAAR": _build_number_pattern("[0-9]{4} [0-9]{4} [0-9]{4}", "[0-9]{12}"),
    "US_SSN": _build_number_pattern("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "IP_ADDRESS": _build_number_pattern(
        rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.[0-9])"
    ),
    "DATE_TIME": _build_phrase_pattern(
        "[0-9]{4}-[01][0-9]-[0-3][0-9](?:[T ][0-2][0-9]:[0-5][0-9](?::[0-5][0-9])?Z?)?",
        "[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4}",
        f"(?:{_DAY} (?:of )?{_MONTH}|{_MONTH} {_DAY})(?:,? [0-9]{{4}})?",
        f"{_MONTH} [0-9]{{4}}",
        "[0-2]?[0-9]:[0-5][0-9](?: ?(?i:[ap]m))?",
        f"(?i:yesterday|today|tomorrow|(?:last|next) (?:week|month|year)|{_WEEKDAY})",
    ),
    # Names have no fixed format, so without a lookup table they can only be detected from context words.
    "LOCATION": _build_phrase_pattern(
        f"[0-9]{{1,5}} {_NAME} (?:Street|Road|Lane|Avenue|Drive|Boulevard|Square)(?:, {_NAME})?",
        rf"(?=\p{{Lu}})(?<=\b(?i:live in|lives in|living in|born in|based in|moved to|am from|city of) ){_NAME}",
    ),
    "PERSON": _build_phrase_pattern(
        rf"(?=\p{{Lu}})(?<=\b(?i:mr|mrs|ms|dr|prof)\.? |\b(?i:name is|signed by) )"
        rf"(?!(?i:mr|mrs|ms|dr|prof)\b){_NAME}"
    ),
}


def _is_valid_date(matched: Column) -> Column:
    """Return false only for a complete date that is invalid in both day-first and month-first order."""
    year = regexp_substr(matched, lit("[0-9]{4}")).cast("int")
    month_from_name = nullif(
        array_position(lit(_MONTHS), regexp_extract(matched, _MONTH, 0)), lit(0)
    )
    date_parts = regexp_extract_all(
        matched, lit(_build_number_pattern("[0-9]{1,2}")), 0
    ).cast("array<int>")
    day = get(date_parts, 0)
    month = coalesce(month_from_name.cast("int"), get(date_parts, 1))
    zero = lit(0)
    candidates = [
        try_make_timestamp_ntz(year, *order, zero, zero, zero)
        for order in ((month, day), (day, month))
    ]
    return year.isNull() | day.isNull() | coalesce(*candidates).isNotNull()


# Serial numbers can resemble card numbers and dates, so these matches must pass a Luhn check or date validation.
VALIDATORS = {
    "CREDIT_CARD": lambda matched: call_function(
        "luhn_check", translate(matched, " -", "")
    ),
    "DATE_TIME": _is_valid_date,
}

# Entity types that the guardrails detect by default.
DEFAULT_ENTITIES = ("EMAIL_ADDRESS", "PHONE_NUMBER", "IN_AADHAAR")
ALL_ENTITIES = tuple(PATTERNS)

FINDINGS_SCHEMA = "array<struct<start:int,entity:string,matched:string>>"

# Upper bound on any pattern's lookbehind, in characters.
_CONTEXT_LENGTH = 16


def _sort_by_priority(entities: Collection[str]) -> list[str]:
    requested = set(entities)
    if not requested or not requested <= PATTERNS.keys():
        raise ValueError(
            f"Choose entities from {ALL_ENTITIES}, not {sorted(requested)}."
        )
    return [entity for entity in PATTERNS if entity in requested]


def _build_entity_pattern(entities: Collection[str]) -> str:
    # No entity starts mid-word, so a single boundary check avoids trying every pattern at most positions.
    alternatives = "|".join(PATTERNS[entity] for entity in _sort_by_priority(entities))
    return rf"(?>(?![a-z])|(?<![A-Za-z])|\G)(?:{alternatives})"


def contains_pii(text: Column, entities: Collection[str] = DEFAULT_ENTITIES) -> Column:
    """Check whether the text contains any of the given PII entities."""
    return (
        _may_contain_pii(text, entities)
        if VALIDATORS.keys().isdisjoint(entities)
        else count_pii(text, entities) > 0
    )


def _may_contain_pii(text: Column, entities: Collection[str]) -> Column:
    has_match = text.rlike(_build_entity_pattern(entities))
    if not set(entities) <= set(DEFAULT_ENTITIES):
        return has_match
    # Cheap prefilter: most text contains neither an at sign nor four consecutive digits.
    return (text.contains("@") | text.rlike("[0-9][0-9]{3}")) & has_match


def _pieces(text: Column, entities: Collection[str]) -> Column:
    """Split text into (gap, entity, matched) segments: plain text followed by an entity match, if any.

    A match that fails validation is rescanned, together with the following gap, for entities without a validator.
    """
    entities_without_validator = [
        entity for entity in entities if entity not in VALIDATORS
    ]
    if not entities_without_validator or VALIDATORS.keys().isdisjoint(entities):
        return _find_matches(text, entities)

    def rescan_invalid_matches(matches: Column) -> Column:
        def build_segments(match: Column, index: Column) -> Column:
            previous = get(matches, index - 1)
            current = match.withField(
                "matched",
                when(match["entity"].isNull(), "").otherwise(match["matched"]),
            )
            rescanned = _find_matches(
                concat(previous["matched"], match["gap"]), entities_without_validator
            )
            segments = array_append(rescanned, current.withField("gap", lit("")))
            return when(
                previous.isNotNull() & previous["entity"].isNull(), segments
            ).otherwise(array(current))

        return flatten(transform(matches, build_segments))

    return bind_once(_find_matches(text, entities), rescan_invalid_matches)


def _find_matches(text: Column, entities: Collection[str]) -> Column:
    """Run a single scan for ``_pieces``. The entity is null at the end of the text and where validation fails."""
    segment_pattern = lit(rf"(?s)(.*?)({_build_entity_pattern(entities)}|\z)")

    def build_segment(gap: Column, matched: Column) -> Column:
        match_with_context = concat(
            lpad(right(gap, lit(_CONTEXT_LENGTH)), _CONTEXT_LENGTH, " "), matched
        )
        labels = []
        for entity in _sort_by_priority(entities):
            is_match = match_with_context.rlike(
                rf"(?s)\A.{{{_CONTEXT_LENGTH}}}(?:{PATTERNS[entity]})\z"
            )
            labels.append(
                when(
                    (
                        is_match & VALIDATORS[entity](matched)
                        if entity in VALIDATORS
                        else is_match
                    ),
                    entity,
                )
            )
        return struct(
            gap.alias("gap"),
            coalesce(*labels).alias("entity"),
            matched.alias("matched"),
        )

    return zip_with(
        regexp_extract_all(text, segment_pattern, 1),
        regexp_extract_all(text, segment_pattern, 2),
        build_segment,
    )


def count_pii(text: Column, entities: Collection[str] = DEFAULT_ENTITIES) -> Column:
    """Count the PII findings; 0 for null text."""
    if VALIDATORS.keys().isdisjoint(entities):
        count = regexp_count(text, lit(_build_entity_pattern(entities)))
    else:
        count = size(
            F.filter(
                _pieces(text, entities), lambda segment: segment["entity"].isNotNull()
            )
        )
    return when(_may_contain_pii(text, entities), count).otherwise(0)


def find_pii(text: Column, entities: Collection[str] = DEFAULT_ENTITIES) -> Column:
    """Return the PII findings in order as (start, entity, matched) structs, where ``start`` is 1-based."""

    def build_finding(segment: Column, end: Column) -> Column:
        start = end - length(segment["matched"]) + 1
        return when(
            segment["entity"].isNotNull(),
            struct(start, segment["entity"], segment["matched"]),
        )

    def locate_findings(segments: Column) -> Column:
        lengths = transform(
            segments,
            lambda segment: length(segment["gap"]) + length(segment["matched"]),
        )
        findings = zip_with(segments, bind_once(lengths, running_totals), build_finding)
        return F.filter(findings, lambda finding: finding.isNotNull()).cast(
            FINDINGS_SCHEMA
        )

    pii_findings = bind_once(_pieces(text, entities), locate_findings)
    return when(_may_contain_pii(text, entities), pii_findings).otherwise(
        array().cast(FINDINGS_SCHEMA)
    )


def redact(text: Column, entities: Collection[str] = DEFAULT_ENTITIES) -> Column:
    """Replace each PII finding with its entity type in angle brackets, leaving all other text unchanged."""

    def redact_segment(segment: Column) -> Column:
        return concat(
            segment["gap"],
            coalesce(concat(lit("<"), segment["entity"], lit(">")), segment["matched"]),
        )

    redacted = array_join(transform(_pieces(text, entities), redact_segment), "")
    return when(_may_contain_pii(text, entities), redacted).otherwise(text)
