"""Multi-pattern substring search over a table of texts, in one pass with cost nearly independent of the pattern count.

At each text position, a short prefix is probed against a Bloom filter of the patterns and their prefixes. Longer
substrings are probed only where it may match, with prefix lengths at least doubling each round. This avoids a cross join
of texts and patterns, and only matches and a few false positives are shuffled to the exact join that verifies them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from docflow.functions.evaluation import block_filter_pushdown
from docflow.operators.joins import adaptive_join, apply_bloom_filter
from docflow.session import empty_frame, materialize_to_parquet


def find_substrings(texts: DataFrame, key: str, needles: DataFrame) -> DataFrame:
    """Return distinct (``key``, ``needle``) pairs for needles found in ``text``. Needles must be unique and non-empty."""
    # Binary supports constant-time offset access, whereas each substring of a string would scan from the start.
    patterns = needles.select("needle", col("needle").cast("binary").alias("piece"))
    size = col("size")
    lengths = sorted(
        row[0] for row in patterns.select(F.length("piece")).distinct().collect()
    )
    if not lengths:
        return empty_frame(
            texts.sparkSession, texts.select(key, lit("").alias("needle")).schema
        )
    probes_by_prefix = _probe_lengths_by_stem(lengths)

    def slice_bytes(column: str, start: Column | int) -> Column:
        return substring(column, start, F.abs(size))

    sizes = explode(array(F.length("piece"), *map(lit, probes_by_prefix)))
    pattern_hashes = patterns.withColumn("size", sizes).filter(
        F.abs(size) <= F.length("piece")
    )
    pattern_hashes = materialize_to_parquet(
        pattern_hashes.select(xxhash64(size, slice_bytes("piece", 1)).alias("mark"))
    )

    def filter_candidates(candidates: DataFrame) -> DataFrame:
        hashed = candidates.withColumn(
            "mark", xxhash64(size, slice_bytes("text", col("start")))
        )
        return apply_bloom_filter(
            block_filter_pushdown(hashed, "mark"), pattern_hashes, ["mark"]
        )

    eligible_texts = texts.select(key, col("text").cast("binary")).filter(
        F.length("text") >= lengths[0]
    )
    starts = explode(sequence(lit(1), F.length("text") - lengths[0] + 1))
    candidates = filter_candidates(
        eligible_texts.withColumn("start", starts).withColumn("size", lit(-lengths[0]))
    )
    for prefix_size, next_sizes in probes_by_prefix.items():
        sizes = explode(
            when(size == prefix_size, lit(next_sizes)).otherwise(array(size))
        )
        candidates = filter_candidates(
            candidates.select(key, "text", "start", sizes.alias("size"))
        )
    substrings = materialize_to_parquet(
        candidates.select(
            key, slice_bytes("text", col("start")).alias("piece")
        ).distinct()
    )
    return adaptive_join(substrings, patterns, ["piece"], key, "inner").select(
        key, "needle"
    )


def _probe_lengths_by_stem(lengths: list[int]) -> dict[int, list[int]]:
    """Map each prefix length to the lengths to probe after a match. Prefix lengths are negated; full lengths are not."""
    prefix_length = lengths[0]
    probes_by_prefix = {-lengths[0]: []}
    for length in lengths:
        if length >= 2 * prefix_length:
            probes_by_prefix[-prefix_length].append(-length)
            prefix_length, probes_by_prefix[-length] = length, []
        probes_by_prefix[-prefix_length].append(length)
    return probes_by_prefix
