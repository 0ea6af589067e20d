"""Test benchmark decontamination against SQL and a brute-force n-gram search."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from docflow.llm import decontamination, jobs, sql
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    query_duckdb,
    collect_row_counts,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_TEXT = generate_text(1, 20)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (3, "Été Chaud"),
    (4, "solo"),
    (5, None),
    (6, "?!"),
    (None, "no name"),
]
DOCS = [
    (1, f"{generate_text(11, 30)} {BENCHMARK_TEXT.upper()}. {generate_text(12, 30)}"),
    (2, "- " + ",\n".join(BENCHMARK_TEXT.split()[3:16])),
    (3, " ".join(BENCHMARK_TEXT.split()[:12])),
    (4, "été chaud; Été, CHAUD! Été"),
    (5, "solo " + generate_text(13, 19)),
    (6, "solo " + generate_text(13, 20)),
    (7, f"{generate_text(14, 30_000)} {BENCHMARK_TEXT} {BENCHMARK_TEXT}"),
    (8, "no_name"),
    (None, "solo solo"),
    (9, "solo"),
    (9, "solo"),
    (9, "duo"),
    *make_edge_case_documents(),
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def overlap(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        n = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + n]) in ngrams
        ):
            hit_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def assert_report_matches_reference(spark, docs, items):
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    report_df = decontamination.measure_contamination(
        create_documents_df(spark, docs, clashing=True), benchmark_df
    )
    actual = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            (*ids,),
            tuple(position for span in spans for position in range(*span)),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, spans, contaminated in report_df.collect()
    )
    expected = ((doc_id, *overlap(text, items)) for doc_id, text in docs)
    assert actual == Counter(
        (doc_id, n_words, len(hits), (*ids,), (*sorted(hits),), contaminated)
        for doc_id, n_words, hits, ids, contaminated in expected
    )


def test_job_matches_sql(spark, samples):
    expected = query_duckdb(samples / "sf0.01", sql.get_statement("contamination"))
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_rows(jobs.measure_contamination(spark, str(samples / "sf0.01"))),
        expected,
        "doc_id",
    )


@pytest.mark.parametrize(
    ("docs", "items"), [(DOCS, BENCHMARK_ITEMS), ([], BENCHMARK_ITEMS), (DOCS[:3], [])]
)
def test_report_matches_brute_force_search(spark, docs, items):
    assert_report_matches_reference(spark, docs, items)


def test_benchmark_above_broadcast_threshold_with_skewed_ngrams(spark, at_scale):
    items = BENCHMARK_ITEMS + [(100 + n, generate_text(100 + n, 60)) for n in range(25)]
    docs = DOCS[:6] + [
        (100 + n, f"{BENCHMARK_TEXT} {generate_text(100 + n, 30)}") for n in range(30)
    ]
    assert_report_matches_reference(spark, docs, items)
    clean_df = decontamination.drop_contaminated(
        create_documents_df(spark, docs), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert collect_row_counts(clean_df) == Counter(
        row for row in docs if not overlap(row[1], items)[3]
    )


def test_documents_are_scanned_once_regardless_of_benchmark_size(spark, at_scale):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 30)) for n in range(10)]
    ).mapInArrow(count_rows, DOCUMENTS_SCHEMA)
    benchmark_df = spark.createDataFrame(
        [(n, generate_text(n, 60)) for n in range(100)], BENCHMARK_SCHEMA
    )
    assert (
        decontamination.find_overlaps(docs_df, benchmark_df).count()
        == rows_read.value
        == 10
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns: (
            original_hash(*columns) % 2
            if len(columns) == 1
            else original_hash(*columns)
        ),
    )
    assert_report_matches_reference(spark, DOCS[:6], BENCHMARK_ITEMS)


def test_drop_contaminated_and_remove_spans_preserve_other_data(spark):
    docs_df = create_documents_df(spark, DOCS, clashing=True)
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    expected = Counter(
        (*row, *CONFLICTING_COLUMNS)
        for row in DOCS
        if not overlap(row[1], BENCHMARK_ITEMS)[3]
    )
    assert (
        collect_row_counts(decontamination.drop_contaminated(docs_df, benchmark_df))
        == expected
    )

    stripped_df = decontamination.remove_spans(docs_df, benchmark_df)
    assert stripped_df.columns == docs_df.columns
    row_counts = collect_row_counts(stripped_df.select("doc_id", "text"))
    assert row_counts.total() == len(DOCS) and all(
        row_counts[row] for row in DOCS if not overlap(row[1], BENCHMARK_ITEMS)[1]
    )
    assert (
        row_counts[1, f"{generate_text(11, 30)} {generate_text(12, 30)}"]
        == row_counts[2, "- "]
        == row_counts[4, "été chaud; Été"]
        == 1
    )
    assert row_counts[9, ""] == 2
