"""Test each corpus pipeline stage on sample documents mixed with synthetic cases."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from docflow.llm import jobs
from docflow.llm.resuming import load_or_compute
from docflow.session import materialize_to_parquet
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, samples):
    data_dir = str(samples / "sf0.01")
    texts = pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()
    benchmark_text = pq.read_table(f"{data_dir}/benchmark.parquet")["text"][0].as_py()
    non_toxic_ids = [
        row["doc_id"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        if not row["toxic"]
    ]
    lines = list(
        dict.fromkeys(
            max(texts[doc_id].split("\n"), key=len) for doc_id in non_toxic_ids[:40]
        )
    )
    # The insult and the footer are synthetic test data.
    rows = [(n, f"{lines[n]}\nShare page {n} with your friends") for n in range(10)]
    rows += [
        (10, f"{lines[10]} stupid idiot"),
        (11, lines[11]),
        (12, lines[11]),
        (13, f"{benchmark_text} {lines[13]}"),
    ]
    docs = create_documents_df(
        spark, rows + make_edge_case_documents(), clashing=True
    ).withColumn("n_chars", length("text").cast("long"))

    removed_by_stage = {}
    expected_dtypes = docs.dtypes
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        counts_before, docs = Counter(
            row.doc_id for row in docs.collect()
        ), materialize_to_parquet(stage_fn(spark, docs, data_dir))
        removed_by_stage[name] = counts_before - Counter(
            row.doc_id for row in docs.collect()
        )
        assert docs.dtypes == expected_dtypes
    assert removed_by_stage == {
        "toxicity": {10: 1},
        "line_dedup": {},
        "simhash_near_dedup": {12: 1, 9002: 1, 9003: 1, None: 1, 9008: 1},
        "decontamination": {13: 1},
    }
    retained_rows = docs.collect()
    assert [
        row.doc_id for row in retained_rows if "Share page" in (row.text or "")
    ] == [0]
    assert all(
        row.n_chars == (row.text and len(row.text)) and row[2:-1] == CONFLICTING_COLUMNS
        for row in retained_rows
    )
    encoded = corpus_pipeline.encode(spark, docs, data_dir).collect()
    assert len(encoded) == len(retained_rows) and all(row.round_trip for row in encoded)


def run_dedup_stages(spark, texts: dict) -> list[dict]:
    """Return the texts by document ID after line deduplication and after near-duplicate removal."""
    stripped_df = materialize_to_parquet(
        corpus_pipeline.strip_boilerplate(
            spark, create_documents_df(spark, list(texts.items())), ""
        )
    )
    results = (
        stripped_df.collect(),
        corpus_pipeline.drop_near_duplicates(spark, stripped_df, "").collect(),
    )
    assert all(row.n_chars == len(row.text) for rows in results for row in rows)
    return [{row.doc_id: row.text for row in rows} for rows in results]


def test_deduplicates_shared_passages_and_drops_near_duplicate_documents(spark):
    # All texts are synthetic. Uppercasing makes a line distinct for line deduplication but preserves its fingerprint.
    texts = {
        n: f"{generate_text(n, 40)}\n{generate_text(100, 51)}\n{generate_text(101, 6)}"
        for n in (1, 2)
    } | {3: generate_text(100, 51)}
    texts |= {
        4: generate_text(4, 200),
        5: generate_text(4, 200).upper(),
        6: generate_text(4, 200),
    }
    stripped, deduplicated = run_dedup_stages(spark, texts)
    assert stripped == {n: texts[n] for n in (1, 4, 5, 6)} | {2: generate_text(2, 40)}
    assert deduplicated == {n: stripped[n] for n in (1, 2, 4)}


def test_end_to_end_run_retains_most_documents(spark, samples):
    encoded = corpus_pipeline.run(spark, str(samples / "sf0.001")).collect()
    assert 150 < len(encoded) == len({row.doc_id for row in encoded}) < 190 and all(
        row.round_trip for row in encoded
    )


def test_resumed_run_skips_completed_stages_unless_input_changed(
    spark, samples, tmp_path, monkeypatch
):
    calls = []

    def make_drop_stage(doc_id):
        def stage_fn(spark, docs, data_dir):
            calls.append(doc_id)
            if calls == [1, 2]:
                raise InterruptedError
            return docs.filter(col("doc_id") != doc_id)

        return f"without_{doc_id}", stage_fn

    def run_and_collect_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), f"{tmp_path}/out[1]"
            ).collect()
        )

    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").write_bytes(
            (samples / f"sf0.001/{name}.parquet").read_bytes()
        )
    create_documents_df(spark, [(n, "text") for n in range(4)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    with pytest.raises(InterruptedError):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [0, 3] and calls == [
        1,
        2,
        2,
    ]
    create_documents_df(spark, [(4, "later")]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert run_and_collect_ids() == [0, 3, 4] and calls == [1, 2, 2, 1, 2]


def test_ignores_output_of_incomplete_write(spark, tmp_path):
    (tmp_path / "stage-stopped").mkdir()
    pq.write_table(pa.table({"id": [7]}), tmp_path / "stage-stopped/part-0.parquet")
    assert load_or_compute(
        spark, f"{tmp_path}/stage", lambda: spark.range(1)
    ).collect() == [(0,)]


def test_empty_tables(spark, samples, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        jobs.read(spark, str(samples / "sf0.001"), name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
