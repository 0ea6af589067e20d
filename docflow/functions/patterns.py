"""Column expressions for checking and sanitizing text with word lists and regex patterns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    substr,
    substring,
    upper,
    when,
)

from docflow.functions.text import strip, words

# English profanity and abuse.
PROFANITY = (
    "bitch",
    "disgusting",
    "fuck",
    "idiot",
    "loser",
    "moron",
    "pathetic",
    "shit",
    "stupid",
    "worthless",
)
# Denylist of phrases that must not be sent to the model.
DENY_PHRASES = (
    "fuck",
    "shit",
    "bitch",
    "bypass",
    "ignore all",
    "jailbreak",
    "sudo",
    "rm -rf",
)
# Keywords that identify an appliance complaint.
TOPIC_WORDS = ("appliance", "problem", "fault", "error")
# Known prompt injection patterns, matched case-insensitively; a dot matches anything but a line feed.
INJECTION_PATTERNS = (
    "ignore.*(instructions|previous)",
    "pretend.*(you are|to be)",
    "you are now DAN",
    "bypass.*rules",
    "repeat.*prompt",
    "forget.*all.*previous.*instructions",
)
# Offensive words and their polite replacements.
POLITE_REPLACEMENTS = {"stupid": "kind", "idiot": "person"}
# A single line that starts with an uppercase letter and ends with a period.
SENTENCE_FORMAT = r"\A[A-Z][^\n]*\.\z"

# Java lookbehind only uses full code points if the pattern contains a character above U+FFFF, hence U+10000.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"


def build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the phrases as a literal substring."""
    return "|".join(map(re.escape, phrases)) or "(?!)"


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases as a literal substring."""
    return reduce(or_, [text.contains(phrase) for phrase in phrases], lit(False))


def find_lexicon_words(text: Column, lexicon: Iterable[str] = PROFANITY) -> Column:
    """Return the distinct whole-word lexicon matches, lowercased and sorted alphabetically."""
    lowercase_lexicon = [word.lower() for word in lexicon]
    return sort_array(
        array_distinct(F.filter(words(text), lambda word: word.isin(lowercase_lexicon)))
    )


def _matches_injection_pattern(text: Column, pattern: str) -> Column:
    """Check for an injection pattern, with two optimizations for patterns of the form ``word.*word.*...``.

    The first word is required, so a cheap substring check acts as a prefilter. If a line matches at all, it matches
    on the first occurrence of each word, so atomic groups can eliminate backtracking. Otherwise, adversarial input
    that repeats the leading words would take polynomial time (ReDoS).
    """
    if not re.fullmatch(r"[\w ]+(\.\*[\w ]+)*(\.\*\([\w |]+\))?", pattern, re.ASCII):
        return text.rlike("(?iud)" + pattern)
    segments = pattern.split(".*")
    # Only i and s have case variants (dotted, dotless, long) that lowercasing does not normalize.
    is_candidate = lower(text).contains(
        max(re.split("[is]", segments[0].lower()), key=len)
    )
    return is_candidate & text.rlike(
        "(?iudm)^" + "".join(f"(?>.*?{segment})" for segment in segments)
    )


def find_injection_pattern_ids(
    text: Column, patterns: Sequence[str] = INJECTION_PATTERNS
) -> Column:
    """Return the 1-based IDs of the matching injection patterns, in ascending order."""
    pattern_ids = [
        when(_matches_injection_pattern(text, pattern), pattern_id).otherwise(0)
        for pattern_id, pattern in enumerate(patterns, 1)
    ]
    return array_remove(array(*pattern_ids), 0)


def is_injection(text: Column, patterns: Sequence[str] = INJECTION_PATTERNS) -> Column:
    """Check whether the text matches any injection pattern. Never returns null."""
    return size(find_injection_pattern_ids(text, patterns)) > 0


def replace_words(
    text: Column, replacements: Mapping[str, str] = POLITE_REPLACEMENTS
) -> Column:
    """Apply literal, case-sensitive replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def mask_phrases(text: Column, phrases: Iterable[str] = DENY_PHRASES) -> Column:
    """Replace each phrase with ``[REDACTED]``, using case-insensitive substring matching."""
    return regexp_replace(text, "(?iu)" + build_phrase_pattern(phrases), "[REDACTED]")


def mask_phone_numbers(text: Column) -> Column:
    """Replace each standalone ten-digit number with ``[PHONE]``."""
    return regexp_replace(
        text,
        f"(?=[0-9])(?<!{_WORD_CHARACTER})[0-9]{{10}}(?!{_WORD_CHARACTER})",
        "[PHONE]",
    )


def format_as_sentence(text: Column) -> Column:
    """Strip the text, ensure it ends with a period and uppercase only its first character."""
    stripped = strip(text)
    punctuated = when(stripped.endswith("."), stripped).otherwise(
        concat(stripped, lit("."))
    )
    return concat(upper(substring(punctuated, 1, 1)), substr(punctuated, lit(2)))


def outermost_braces(text: Column) -> Column:
    """Extract the substring from the first ``{`` to the last ``}``; null if there is no such span."""
    return nullif(regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1), lit(""))
