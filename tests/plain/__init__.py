"""Plain Python reference implementations that compute each job's expected output without Spark."""

import json
import re
from collections import defaultdict
from collections.abc import Callable
from functools import cache

WHITESPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
INVALID_JSON = object()


def reference_job(key: str):
    """Mark a row generator as the cached reference for the job of the same name; ``key`` names its key columns."""

    def decorator(func):
        wrapper = cache(lambda tables: list(func(tables)))
        wrapper.key = key
        return wrapper

    return decorator


def select_fields(row: dict | None, fields: str) -> dict:
    return {field: row and row.get(field) for field in fields.split()}


def group_by(rows, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def index_by(rows, field: str) -> dict:
    return {row[field]: row for row in rows}


def is_blank(text: str | None) -> bool:
    return not (text or "").strip(WHITESPACE)


def split_sentences(text: str | None) -> list[str]:
    segments = re.split(f"\n|(?<=[.!?])(?=[{WHITESPACE}])", text or "")
    return [segment.strip(WHITESPACE) for segment in segments if not is_blank(segment)]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return INVALID_JSON


def get_nested(value, *path, kind=object):
    """Return the value at a nested key path, or None if it is missing or not an instance of ``kind``."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


@cache
def replies_to(tables, task: str, subject: str) -> dict:
    """Group a task's recorded model calls by the ``subject`` column, deduplicated and ordered by ``reply_id``."""
    calls = [
        row
        for _, row in sorted(index_by(tables["model_replies"], "reply_id").items())
        if row["task"] == task
    ]
    return dict(group_by(calls, lambda row: row[subject]))


def get_first_reply(tables, task: str, subject: str, subject_id) -> str | None:
    return replies_to(tables, task, subject).get(subject_id, [{"reply": None}])[0][
        "reply"
    ]
