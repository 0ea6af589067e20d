"""Test data and helpers for the training-data operators. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
from pyspark.sql.functions import lit

from tests.support import collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key_id",
    "id",
    "score",
    "label",
    "words",
    "window",
    "n_hit",
    "fingerprint",
    "line",
    "a.b",
)


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate random words, with a different deterministic result for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, null IDs, duplicates and one ID with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n "),
        (9004, generate_text(9004, 40_000)),
        (9005, "x" * 100_000),
        (9006, "😀 日本語 É \x00 \u2028 İ ß"),
        (None, generate_text(9007)),
        (None, None),
        (9008, generate_text(9008)),
        (9008, generate_text(9008)),
        (9008, generate_text(9009)),
    ]


def create_documents_df(spark, rows, clashing: bool = False):
    df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    return (
        df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


def create_turns_df(spark, rows):
    """Create a (conv_id, turn, role, text) DataFrame, plus columns that collide with the operators' internal names."""
    conflicting_columns = (
        "place",
        "part",
        "block",
        "rows",
        "tokens",
        "node",
        "state",
        "high",
        "cost",
        "a.b",
    )
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns({name: lit(name) for name in conflicting_columns})


def collect_row_counts(df) -> Counter:
    """Collect rows as tuples and count the occurrences of each."""
    return Counter(tuple(row.values()) for row in collect_rows(df))


def query_duckdb(data_dir, query: str) -> list[dict]:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings", "labels", "conversations"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result = connection.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
