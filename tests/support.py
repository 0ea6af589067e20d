"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
import zipfile
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from docflow.models.calling import CallPolicy
from docflow.models.language import LiveModel
from docflow.schemas import TABLES
from docflow.sources.store import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


class Tables:
    """A directory of Parquet input tables; ``tables[name]`` returns a table's rows as dictionaries."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()


@contextmanager
def configured(spark, settings: dict):
    """Set Spark session configs for the duration of the block and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def write_table(folder, name: str, rows: list[dict], part: int | None = None) -> None:
    """Write an input table as a single Parquet file, or add a numbered part file. Missing columns are null."""
    schema = pa.schema(
        [
            (field.split()[0], _ARROW_TYPES[field.split()[1]])
            for field in TABLES[name].split(", ")
        ]
    )
    path = Path(
        folder, f"{name}.parquet", *([] if part is None else [f"part-{part}.parquet"])
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_files(root: Path, files: dict[str, bytes]) -> Path:
    """Write files at their relative paths under ``root``, and return ``root``."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


def march_timestamp(day: float) -> datetime:
    """Return a UTC timestamp in March 2025; day 1.5 is noon on March 1."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=day - 1)


def pdf(*pages: list[str]) -> bytes:
    """Build a minimal PDF with the given lines of text on each page."""
    body = b"%PDF-1.4\n"
    for page_number, lines in enumerate(pages, 1):
        escaped = [
            line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
            for line in lines
        ]
        stream = (
            "BT\n" + "".join(f"({line}) Tj T*\n" for line in escaped) + "ET"
        ).encode("cp1252")
        body += b"%d 0 obj\n<< /Length %d >>\nstream\n%s\nendstream\nendobj\n" % (
            page_number,
            len(stream),
            stream,
        )
    return body + b"%%EOF\n"


def make_docx(*paragraphs: list[str], member: str = "word/document.xml") -> bytes:
    """Build a Word document whose paragraphs consist of the given text runs."""
    body = "".join(
        "<w:p>"
        + "".join(f"<w:r><w:t>{escape(run)}</w:t></w:r>" for run in runs)
        + "</w:p>"
        for runs in paragraphs
    )
    namespace = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            member,
            f'<w:document xmlns:w="{namespace}"><w:body>{body}</w:body></w:document>',
        )
    return buffer.getvalue()


def make_logging_model(
    log_path: Path, reply: str = "fine", fail_on: str | None = None
) -> LiveModel:
    """Build a ``LiveModel`` that returns a fixed reply, appends every prompt to ``log_path`` and never retries."""
    log_path.touch()

    def load():
        def complete(prompt: str) -> str:
            with open(log_path, "a", encoding="utf-8") as file:
                file.write(json.dumps(prompt) + "\n")
            if fail_on and fail_on in prompt:
                raise TimeoutError("no answer in time")
            return reply

        return complete

    return LiveModel(
        load, concurrency=2, tasks=2, policy=CallPolicy(max_calls=1, first_wait=0)
    )


def read_logged_prompts(log_path: Path) -> list[str]:
    """Return the prompts logged by a model from ``make_logging_model``."""
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def collect_rows(df) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def stored(spark, folder, name: str, key=()) -> list[dict]:
    """Read the rows of a job's output table."""
    return collect_rows(Table(spark, f"{folder}/{name}", key=key).read())


class Satisfies:
    """A matcher for expected rows that accepts any non-null value satisfying a predicate."""

    def __init__(self, predicate, description):
        self.test = predicate
        self.description = description

    def __repr__(self):
        return f"<{self.description}>"


ANY_TEXT = Satisfies(lambda text: text != "", "any text")


def match_json(value) -> Satisfies:
    """Match JSON text that parses to ``value``, ignoring whitespace and key order."""
    return Satisfies(lambda text: json.loads(text) == value, f"JSON of {value}")


def match_substrings(*substrings: str) -> Satisfies:
    """Match text that contains all the given substrings."""
    return Satisfies(
        lambda text: all(substring in text for substring in substrings),
        f"text with {substrings}",
    )


def _values_match(actual, expected) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, Satisfies):
        return expected.test(actual)
    if isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[name], expected[name]) for name in expected
        )
    if isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(expected, float):
        return (
            math.isnan(actual)
            if math.isnan(expected)
            else math.isclose(actual, expected, abs_tol=1e-12)
        )
    return actual == expected


def assert_same_rows(
    actual: list[dict], expected: list[dict], key_columns: str
) -> None:
    """Assert that the rows match in any order and are unique on the space-separated ``key_columns``."""
    actual_by_key, expected_by_key = (
        {tuple(row[name] for name in key_columns.split()): row for row in rows}
        for rows in (actual, expected)
    )
    assert len(actual_by_key) == len(actual), "a key occurs twice"
    assert len(expected_by_key) == len(expected), "an expected key occurs twice"
    missing = list(expected_by_key.keys() - actual_by_key.keys())
    extra = list(actual_by_key.keys() - expected_by_key.keys())
    assert (
        not missing and not extra
    ), f"{len(missing)} missing, as {missing[:3]}; {len(extra)} extra, as {extra[:3]}"
    for key, row in expected_by_key.items():
        assert actual_by_key[key].keys() == row.keys()
        for name, value in row.items():
            assert _values_match(
                actual_by_key[key][name], value
            ), f"{key} {name}: {actual_by_key[key][name]!r} != {value!r}"


@contextmanager
def shuffling_at_most(spark, n_bytes: int):
    """Assert that the shuffle files written inside the block use at most ``n_bytes`` of disk space."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    yield
    bytes_written = sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )
    assert bytes_written <= n_bytes, f"{bytes_written} bytes were shuffled."
