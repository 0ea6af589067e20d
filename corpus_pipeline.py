"""Corpus pipeline from raw documents to token IDs: toxicity filtering, boilerplate removal, near-deduplication,
benchmark decontamination and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All stages process text without
truncation and return empty output for empty input. All but the last pass through extra columns, whatever their names.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from docflow.cli import main
from docflow.llm import decontamination, jobs, line_templates, simhash
from docflow.llm.resuming import fingerprint_input_files, load_or_compute
from docflow.session import spread, materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are all kept or all dropped.
    """
    return spread(docs).filter(
        jobs.train_toxicity(spark, sf_dir).score(col("text")) < jobs.THRESHOLD
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop boilerplate-only documents and recompute ``n_chars``.

    Each line is retained in the document with the lowest ID and its exact duplicates. Null and blank texts are kept.
    """
    return line_templates.remove_boilerplate(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping exactly one unmodified row per cluster: the one with the lowest ID.

    All null and blank texts form a single cluster.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece token IDs and flag whether the text round-trips.

    Null text yields null IDs, and empty text yields an empty array.
    """
    return jobs.encode_with_check(spread(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet.

    Outputs stay in the shared directory until the application ends, or persist under ``out_dir`` if set. Reusing an
    ``out_dir`` skips stages already completed for the same input files. Use a new one when changing the tokenizer.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    fingerprint = out_dir and fingerprint_input_files(
        [
            docs,
            jobs.read(spark, sf_dir, "labels"),
            jobs.read(spark, sf_dir, "benchmark"),
        ]
    )
    for stage_name, stage_fn in STAGES:
        compute = partial(stage_fn, spark, docs, sf_dir)
        docs = (
            load_or_compute(spark, f"{out_dir}/{stage_name}/{fingerprint}", compute)
            if out_dir
            else materialize_to_parquet(compute())
        )
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
