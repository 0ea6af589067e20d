"""Column expressions for text. Lengths and positions are measured in code points."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    split,
    substring,
    transform,
    trim,
    try_validate_utf8,
    upper,
    when,
    zip_with,
)

from docflow.functions.evaluation import bind_once, running_totals

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
WORD = r"[\p{L}\p{M}\p{N}_]++"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(text, f"(?s){_NOT_SPACE}(?:.*{_NOT_SPACE})?", 0)


def is_not_blank(text: Column) -> Column:
    """Check whether the text is non-null and contains a non-whitespace character. Never returns null."""
    return text.isNotNull() & text.rlike(_NOT_SPACE)


def clean(text: Column, ascii_only: bool = True) -> Column:
    """Collapse whitespace, replace each run of non-ASCII characters with a space if ``ascii_only``, and trim.

    Spaces are not collapsed a second time, so a standalone accented letter between two words leaves three spaces.
    """
    whitespace = rf"[{_SPACE}\x1c-\x1f]"
    # Skip single ASCII spaces: they are already normalized and are by far the most common separator.
    cleaned = regexp_replace(text, rf"{whitespace}(?:{whitespace}+|(?<! ))", " ")
    if ascii_only:
        cleaned = regexp_replace(cleaned, r"[^\x00-\x7f]+", " ")
    return trim(cleaned)


def first_token(text: Column) -> Column:
    """Return the first whitespace-delimited token; null for null or blank text."""
    return regexp_substr(text, lit(f"{_NOT_SPACE}+"))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words (maximal runs of Unicode letters), preserving order."""
    return array_remove(split(lower(regexp_replace(text, r"[^\p{L} ]+", " ")), " "), "")


def is_single_case(text: Column) -> Column:
    """Check whether the text is all lowercase or all uppercase, making capitalization uninformative."""
    return (text == lower(text)) | (text == upper(text))


def locate_matches(text: Column, pattern: str) -> Column:
    """Return each match's 1-based ``start``, preceding ``gap`` and ``matched`` text. Capture groups are unsupported."""
    segment_pattern = lit(rf"(?s)\G(.*?)({pattern})")

    def add_start_positions(segments: Column) -> Column:
        lengths = transform(
            segments,
            lambda segment: length(segment["gap"]) + length(segment["matched"]),
        )
        end_positions = when(
            size(segments) > 0, bind_once(lengths, running_totals)
        ).otherwise(lengths)
        return zip_with(
            segments,
            end_positions,
            lambda segment, end: segment.withField(
                "start", end - length(segment["matched"]) + 1
            ),
        )

    gaps, matches = (
        regexp_extract_all(text, segment_pattern, group) for group in (1, 2)
    )
    return bind_once(
        arrays_zip(gaps.alias("gap"), matches.alias("matched")), add_start_positions
    )


def split_sentences(text: Column) -> Column:
    """Split text into stripped, non-empty sentences on line feeds and on whitespace after ``.``, ``!`` or ``?``."""
    return array_remove(transform(split(text, rf"\n|(?<=[.!?]){_SPACE}"), strip), "")


def preview(text: Column, max_length: int, always_mark: bool = True) -> Column:
    """Truncate text and append ``...``. If ``always_mark`` is false, append it only when the text was truncated."""
    with_ellipsis = concat(substring(text, 1, max_length), lit("..."))
    return (
        with_ellipsis
        if always_mark
        else when(length(text) > max_length, with_ellipsis).otherwise(text)
    )


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and normalize CRLF and CR to LF; null for invalid UTF-8."""
    return regexp_replace(try_validate_utf8(content.cast("string")), r"\r\n?", "\n")


def render_template(template: str, **values: Column) -> Column:
    """Fill a template's ``{name}`` placeholders from columns. Values are inserted verbatim, including any braces."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            if name not in values:
                raise ValueError(
                    f"The template asks for {{{name}}}; available are {sorted(values)}."
                )
            parts.append(values[name].cast("string"))
    return concat(*parts)
