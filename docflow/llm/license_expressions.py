"""Restrictiveness scores for licences and SPDX expressions like ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from itertools import pairwise
from typing import NamedTuple

# Scores range from 0 (unrestricted) to 1 (proprietary). Labels are looked up by longest prefix match.
RESTRICTIVENESS = {
    "public-domain": 0.05,
    "cc0": 0.05,
    "unlicense": 0.05,
    "0bsd": 0.05,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "zlib": 0.1,
    "bsl-1": 0.1,
    "apache": 0.15,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.85,
    "cc-by-nc": 0.9,
    "proprietary": 1.0,
}
# Unlisted licences and unparseable expressions need manual review.
UNKNOWN_RESTRICTIVENESS = 0.8
# Prefixes of other SPDX identifiers that are recognised as licences but have no restrictiveness score of their own.
UNRATED_FAMILIES = (
    "afl artistic busl cddl cdla cecill ecl elastic eupl lppl ms-pl ms-rl ncsa odbl odc-by ofl openssl osl php "
    "polyform postgresql psf python sspl unicode upl w3c wtfpl zpl licenseref documentref"
).split()
# A licence exception waives some conditions, so it lowers the score.
EXCEPTION_FACTOR = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_EXCEPTION = re.compile(r".+-(exception|note)(-.+)?|additionref-.+")
_TOKEN = re.compile(r"[()]|[^\s()]+")


class LicenseTerms(NamedTuple):
    """The licences and exceptions named in an expression, and its overall restrictiveness."""

    labels: frozenset[str]
    restrictiveness: float


def normalise_spdx_id(identifier: str) -> str:
    """Normalise an SPDX identifier to the short label also used for notices: ``GPL-3.0-or-later`` becomes ``gpl-3``."""
    label = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower(), count=1)
    return re.sub(r"-[\d.]+$", "", label) if label.startswith("cc") else label


def _matching_families(label: str, families: Iterable[str]) -> list[str]:
    return [family for family in families if f"{label}-".startswith(f"{family}-")]


def get_restrictiveness(
    label: str, scale: Mapping[str, float] = RESTRICTIVENESS
) -> float:
    """Return the score of the longest matching prefix, which must end at a hyphen or at the end of the label."""
    matches = _matching_families(label, scale)
    return scale[max(matches, key=len)] if matches else UNKNOWN_RESTRICTIVENESS


def evaluate(
    expression: str, scale: Mapping[str, float] = RESTRICTIVENESS
) -> LicenseTerms:
    """Evaluate an expression with the shunting-yard algorithm; raise ``ValueError`` if it is malformed.

    Operators are case-insensitive; ``WITH`` has the highest precedence and ``OR`` the lowest. ``OR`` takes the less
    restrictive operand and ``AND`` the more restrictive. Only known identifiers and ``LicenseRef-`` references count as
    licences. Any other word is treated as prose and ends the expression. A lower-case ``and``, ``or`` or ``with``
    directly before the prose is dropped, whereas an upper-case operator there is an error.
    """
    operands: list[LicenseTerms] = []
    operators: list[str] = []

    def apply_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE.get(operators[-1], 0) >= min_precedence:
            operator = operators.pop()
            right = operands.pop()
            left = operands.pop()
            if operator == "with" and (len(left.labels) > 1 or len(right.labels) > 1):
                raise ValueError("WITH joins one licence and one exception.")
            scores = (left.restrictiveness, right.restrictiveness)
            combined_score = {
                "or": min(scores),
                "and": max(scores),
                "with": scores[0] * EXCEPTION_FACTOR,
            }[operator]
            operands.append(LicenseTerms(left.labels | right.labels, combined_score))

    def is_operand(label: str) -> bool:
        return bool(
            _EXCEPTION.fullmatch(label)
            if operators[-1:] == ["with"]
            else _matching_families(label, known_families)
        )

    known_families = [*scale, *UNRATED_FAMILIES]
    expects_operand = True
    for prev_token, raw_token in pairwise(["", *_TOKEN.findall(expression)]):
        token, label = raw_token.lower(), normalise_spdx_id(raw_token.rstrip(".:-"))
        if expects_operand and token == "(":
            operators.append(token)
        elif expects_operand and is_operand(label):
            operands.append(
                LicenseTerms(frozenset([label]), get_restrictiveness(label, scale))
            )
            expects_operand = False
        elif (
            expects_operand
            and prev_token in _PRECEDENCE
            and token.rstrip(".:").isalpha()
        ):
            operators.pop()
            expects_operand = False
            break
        elif not expects_operand and token in _PRECEDENCE:
            apply_operators(_PRECEDENCE[token])
            operators.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and "(" in operators:
            apply_operators(1)
            operators.pop()
        else:
            break
    if expects_operand or "(" in operators:
        raise ValueError("The expression is incomplete.")
    apply_operators(1)
    return operands[0]
