"""Define patterns for credential parts (identifiers, secrets and endpoints) and locate them in text."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from docflow.llm.rows import map_texts

IDENTIFIER, SECRET, ENDPOINT = ROLES = ("identifier", "secret", "endpoint")
_CONTEXT_ROLES = (IDENTIFIER, ENDPOINT)
PARTS_SCHEMA = "array<struct<start:long,kind:int,end:long,scope:int,match_start:long>>"

# A scope ends at a blank line, a config section header or a YAML document separator.
_SCOPE_BREAK = re.compile(r"\n[ \t]*+(?:---|\[[^\[\]\n]++\])?[ \t\r]*+(?=\n)")
_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_LABEL_START = r"(?<![A-Za-z])"
# Skip values that start like a variable or template placeholder, since they only reference a secret.
_LITERAL = r"""(?P<value>[^\s"',;$<{%*][^\s"',;]*+)"""
_HOST = r"(?P<value>[\w-]++(?:\.[\w-]++)*+(?::\d++)?)(?!:)"
_MIN_BITS_PER_CHARACTER = 3.5
# Label patterns for each role, as used in config keys, command-line options and XML element names.
_LABELS = {
    SECRET: "(?:pass(?:word|wd|phrase)?|pwd|secret|token)",
    IDENTIFIER: "(?:user(?:_?name|_?id)?|login|uid|(?:client|app|account|key)[_-]?s?id|account(?:_?name)?)",
    ENDPOINT: "(?:host(?:name)?|server|endpoint)",
}


@dataclass(frozen=True)
class PartKind:
    """Detection rule for one kind of credential part.

    A part is the ``value`` group of each leftmost, non-overlapping match of ``pattern`` that passes the ``min_length``
    and ``accept`` checks. A kind with ``needs`` is weak: its parts only count near a part with one of those roles.
    """

    name: str
    role: str
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    accept: Callable[[str], bool] = bool
    # Prefilter: every match contains one of these substrings, so the regex is skipped for texts that have none.
    marks: tuple[str, ...] = ("",)

    def matches(self, text: str) -> Iterator[re.Match]:
        if any(marker in text for marker in self.marks):
            for match in re.finditer(self.pattern, text, re.ASCII):
                if len(match["value"]) >= self.min_length and self.accept(
                    match["value"]
                ):
                    yield match

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        return (match.span("value") for match in self.matches(text))


def looks_random(value: str) -> bool:
    """Return whether a string mixes digits with both letter cases and has the Shannon entropy of a generated key."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_all_classes = all(
        re.search(char_class, value) for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    )
    return (
        has_all_classes
        and -sum(p * math.log2(p) for p in probabilities) >= _MIN_BITS_PER_CHARACTER
    )


def _build_labelled_kind(
    name: str,
    role: str,
    labels: str,
    value: str,
    min_length: int,
    needs: tuple[str, ...] = (),
) -> PartKind:
    return PartKind(
        name,
        role,
        f"(?i:{labels}){_ASSIGNMENT}{value}",
        min_length,
        needs,
        marks=(":", "="),
    )


def _build_cli_option_kind(
    name: str, role: str, value: str, min_length: int, needs: tuple[str, ...]
) -> PartKind:
    option_pattern = rf"""(?<!\S)--(?:[a-z]++-)?{_LABELS[role]}\x20++["']?(?!-)"""
    return PartKind(
        name, role, option_pattern + value, min_length, needs, marks=("--",)
    )


def _build_xml_element_kind(
    name: str, role: str, min_length: int, needs: tuple[str, ...]
) -> PartKind:
    element_pattern = rf"<(?i:{_LABELS[role]})>\s*+(?P<value>[^\s$<{{%*][^\s<]*+)\s*+</"
    return PartKind(name, role, element_pattern, min_length, needs, marks=("</",))


def _build_netrc_kind(name: str, role: str, needs: tuple[str, ...]) -> PartKind:
    keywords = {ENDPOINT: "machine", IDENTIFIER: "login", SECRET: "password"}
    fields = [
        word + r"\s++" + (_LITERAL if field_role == role else r"\S++")
        for field_role, word in keywords.items()
    ]
    entry_pattern = r"(?m)^[ \t]*+" + r"\s++".join(fields) + r"[ \t\r]*+$"
    return PartKind(name, role, entry_pattern, needs=needs, marks=("machine",))


# Reported regardless of context: long values assigned to a sensitive name, cloud access keys and long hex strings.
STRONG_KINDS = (
    _build_labelled_kind(
        "assign",
        SECRET,
        "password|passwd|secret|token|api_?key",
        "(?P<value>[A-Za-z0-9+/_.=-]+)",
        8,
    ),
    PartKind("access", IDENTIFIER, "(?P<value>AKIA[A-Z0-9]{12,})"),
    PartKind("hex", SECRET, "(?P<value>[0-9a-f][0-9a-f]{31,})"),
)
# Secrets identified by format alone: PEM private key bodies (complete or truncated) and signed JWTs.
SELF_DESCRIBING_KINDS = (
    PartKind(
        "private_key",
        SECRET,
        r"-----BEGIN (?:[A-Z0-9]++\x20)?PRIVATE KEY(?: BLOCK)?-----\s*+"
        r"(?P<value>(?:\s*+(?!-----)\S)++(?=\s*+-----END)|(?:\s*+[A-Za-z0-9+/=]{40,}+)++)",
        min_length=40,
        marks=("PRIVATE KEY",),
    ),
    PartKind(
        "web_token",
        SECRET,
        r"(?<![\w-])(?P<value>eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}+)",
        marks=(".eyJ",),
    ),
)
WEAK_KINDS = (
    _build_labelled_kind(
        "password", SECRET, _LABEL_START + _LABELS[SECRET], _LITERAL, 4, _CONTEXT_ROLES
    ),
    PartKind(
        "url_password",
        SECRET,
        r"://[^\s:/@]*+:(?P<value>[^\s/@$<{*][^\s/@]*+)@",
        needs=_CONTEXT_ROLES,
    ),
    PartKind(
        "random",
        SECRET,
        r"(?<![\w+/-])(?P<value>[\w+/-]{20,}+={0,2})",
        needs=(IDENTIFIER,),
        accept=looks_random,
    ),
    _build_labelled_kind(
        "account",
        IDENTIFIER,
        _LABEL_START + _LABELS[IDENTIFIER],
        _LITERAL,
        2,
        (SECRET,),
    ),
    PartKind(
        "url_user", IDENTIFIER, r"://(?P<value>[^\s:/@]++):[^\s/@]*+@", needs=(SECRET,)
    ),
    PartKind(
        "url",
        ENDPOINT,
        r"""://(?:[^\s/@]*+@)?(?P<value>\w[^\s"'<>]*[\w/])""",
        needs=(SECRET,),
    ),
    _build_labelled_kind(
        "host", ENDPOINT, _LABEL_START + _LABELS[ENDPOINT], _HOST, 2, (SECRET,)
    ),
    # Require a digit in the value, because in documentation the option is followed by an ordinary word.
    _build_cli_option_kind(
        "password", SECRET, r"(?=\S*?\d)" + _LITERAL, 4, _CONTEXT_ROLES
    ),
    _build_cli_option_kind("account", IDENTIFIER, _LITERAL, 2, (SECRET,)),
    _build_cli_option_kind("host", ENDPOINT, _HOST, 2, (SECRET,)),
    _build_xml_element_kind("password", SECRET, 4, _CONTEXT_ROLES),
    _build_xml_element_kind("account", IDENTIFIER, 2, (SECRET,)),
    _build_xml_element_kind("host", ENDPOINT, 2, (SECRET,)),
    _build_netrc_kind("password", SECRET, _CONTEXT_ROLES),
    _build_netrc_kind("account", IDENTIFIER, (SECRET,)),
    _build_netrc_kind("host", ENDPOINT, (SECRET,)),
    PartKind(
        "authorization",
        SECRET,
        rf"(?:[Aa]uthorization|AUTHORIZATION){_ASSIGNMENT}(?i:bearer|basic|token)\x20++(?P<value>[\w.~+/-]++=*+)",
        min_length=8,
        needs=_CONTEXT_ROLES,
        accept=lambda value: not re.fullmatch("[A-Z_-]+", value),
        marks=("uthorization", "UTHORIZATION"),
    ),
)
KINDS = STRONG_KINDS + SELF_DESCRIBING_KINDS + WEAK_KINDS


def find_parts(text: Column, kinds: Sequence[PartKind] = KINDS) -> Column:
    """Find the credential parts in a text, each with its ``kind`` (an index into ``kinds``) and ``scope`` number.

    ``start`` and ``end`` (exclusive) are 0-based code point offsets. ``match_start`` is the offset of the full match,
    including the label before the value. A null text has no parts. Weak parts with the same span and role as a strong
    part are dropped, as are identifiers and endpoints that have no secret to link to.
    """
    context_indices = [
        index
        for index, kind in enumerate(kinds)
        if kind.role != SECRET and kind.needs == (SECRET,)
    ]
    primary_indices = [
        index for index in range(len(kinds)) if index not in context_indices
    ]

    def find_match_starts(
        content: str, kind_indices: list[int]
    ) -> dict[tuple[int, int, int], int]:
        matches = (
            (index, match)
            for index in kind_indices
            for match in kinds[index].matches(content)
        )
        return {
            (match.start("value"), index, match.end("value")): match.start()
            for index, match in matches
        }

    def extract_parts(content: str) -> list[tuple[int, ...]]:
        match_starts = find_match_starts(content, primary_indices)
        if not match_starts:
            return []
        match_starts |= find_match_starts(content, context_indices)
        strong_spans = {
            (start, kinds[index].role, end)
            for start, index, end in match_starts
            if not kinds[index].needs
        }
        scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(content)]
        return [
            (
                start,
                index,
                end,
                bisect_right(scope_breaks, start),
                match_starts[start, index, end],
            )
            for start, index, end in sorted(match_starts)
            if not kinds[index].needs
            or (start, kinds[index].role, end) not in strong_spans
        ]

    def credential_parts(texts: list[str | None]) -> list[list[tuple[int, ...]]]:
        return [extract_parts(content or "") for content in texts]

    return map_texts(text, PARTS_SCHEMA, credential_parts)
