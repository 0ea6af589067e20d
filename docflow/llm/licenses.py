"""Detect licence notices and SPDX tags in full texts with a single pass of an Aho-Corasick automaton.

Matching is word-based. A word is a run of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased, so
a notice still matches when it contains punctuation, line breaks or comment markers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import ahocorasick
from pyspark.sql import Column

from docflow.llm.license_expressions import (
    RESTRICTIVENESS,
    UNKNOWN_RESTRICTIVENESS,
    LicenseTerms,
    evaluate,
    get_restrictiveness,
)
from docflow.llm.rows import map_texts

# Notice phrases for the most common licences, mapped to their labels.
CORE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = CORE_NOTICES | {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "boost software license": "bsl-1",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc0 1 0": "cc0",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "spdx license identifier"
UNREADABLE = "unreadable"

SCAN_SCHEMA = (
    "struct<n_words:long,findings:array<struct<word:long,phrase:string,expression:string,labels:array<string>,"
    "restrictiveness:double>>,labels:array<string>,score:double>"
)

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
# An SPDX expression follows a colon and stops at the end of the line, the next tag or the first invalid character.
_EXPRESSION = re.compile(
    rb"[ \t\"']*+:[ \t\"']*+((?:(?!(?i:spdx\W+license))[A-Za-z0-9 \t().:+-])*+)"
)


def _words(content: bytes) -> list[bytes]:
    return content.translate(_NORMALISATION_TABLE).split()


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces, decoding one character per byte for the automaton."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _Scanner:
    def __init__(self, notices: Mapping[str, str], scale: Mapping[str, float]):
        self._scale = scale
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, SPDX_TAG: None}.items():
            if not (words := _words(phrase.encode())):
                raise ValueError(f"The notice {phrase!r} has no word.")
            terms = (
                None
                if label is None
                else LicenseTerms(frozenset([label]), get_restrictiveness(label, scale))
            )
            self._automaton.add_word(_join_words(words), (phrase, len(words), terms))
        self._automaton.make_automaton()

    def scan_licenses(self, texts: list[str | None]) -> list[tuple]:
        return [self._scan((text or "").encode()) for text in texts]

    def _scan(self, content: bytes) -> tuple:
        words = _words(content)
        normalised = _join_words(words)
        findings = []
        word_ends = []
        offset = words_read = 0
        for end, (phrase, length, terms) in self._automaton.iter(normalised):
            words_read = words_read + normalised.count(" ", offset, end)
            offset = end
            expression = None
            if terms is None:
                word_ends = word_ends or [
                    word.end() for word in _WORD.finditer(content)
                ]
                if not (
                    tag_match := _EXPRESSION.match(content, word_ends[words_read - 1])
                ):
                    continue
                expression = tag_match[1].decode().rstrip(" \t-")
                terms = self._read(expression)
            findings.append(
                (
                    words_read - length,
                    phrase,
                    expression,
                    sorted(terms.labels),
                    terms.restrictiveness,
                )
            )
        labels = sorted(
            {label for *_, finding_labels, _ in findings for label in finding_labels}
        )
        return (
            len(words),
            sorted(findings),
            labels,
            max((score for *_, score in findings), default=0.0),
        )

    def _read(self, expression: str) -> LicenseTerms:
        try:
            return evaluate(expression, self._scale)
        except ValueError:
            return LicenseTerms(frozenset([UNREADABLE]), UNKNOWN_RESTRICTIVENESS)


def scan(
    text: Column,
    notices: Mapping[str, str] = NOTICES,
    scale: Mapping[str, float] = RESTRICTIVENESS,
) -> Column:
    """Scan for licences and return a struct of ``n_words``, ``findings``, sorted distinct ``labels`` and ``score``.

    A finding is a match of a notice or SPDX tag on consecutive words; matches may overlap. It holds the zero-based
    index of its first ``word``, the ``phrase``, the ``expression`` (tags only), ``labels`` and ``restrictiveness``.
    A tag must be followed by a colon, and a malformed expression is labelled ``unreadable``. The score is the maximum
    restrictiveness, or 0 if there are no findings. Null is treated as empty, and texts are never truncated. Duplicate
    rows get identical results, empty input gives empty output, and other columns are ignored.
    """
    return map_texts(text, SCAN_SCHEMA, _Scanner(notices, scale).scan_licenses)
