"""Edit-distance join between the words in texts and a lexicon of any size, without a cross join.

Two strings within k edits of each other can be made equal by deleting at most k characters from each (Mor and Fraenkel,
1982). Both sides are expanded into deletion variants and equi-joined to generate candidate pairs, which are then
filtered by exact edit distance. Only distinct words are expanded, and everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    substring,
    transform,
    xxhash64,
)

from docflow.functions.text import words
from docflow.operators.joins import adaptive_join, apply_bloom_filter
from docflow.session import fits_single_task, materialize

# If two strings share a variant within k deletions, so do their prefixes of any fixed length. Expanding only a prefix
# therefore loses no matches and bounds the cost of very long words.
_MAX_EXPANSION_LENGTH = 24


def find_fuzzy_matches(
    texts: DataFrame, key: str, lexicon: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Return one row per ``text``, distinct ``word`` and lexicon ``term`` within ``max_edits`` of that word.

    Rows contain ``key``, the lowercased word and term, their Levenshtein ``distance`` and the word's ``n_occurrences``.
    A word is a sequence of letters. Terms are deduplicated, and null or empty terms are ignored.
    """
    if max_edits < 0:
        raise ValueError("The limit cannot be negative.")
    terms = materialize(
        lexicon.select(lower("term").alias("term")).filter("term != ''").distinct()
    )
    min_length, max_length = (
        terms.agg(F.min(length("term")), F.max(length("term"))).fillna(0).first()
    )
    tokens = texts.select(key, explode(words(col("text"))).alias("word"))
    tokens = tokens.filter(
        length("word").between(min_length - max_edits, max_length + max_edits)
    )
    matches = adaptive_join(
        tokens,
        find_fuzzy_pairs(tokens.select("word").distinct(), terms, max_edits),
        ["word"],
        key,
        "inner",
    )
    return matches.groupBy(key, "word", "term", "distance").agg(
        count("*").cast("int").alias("n_occurrences")
    )


def find_fuzzy_pairs(
    vocabulary: DataFrame, terms: DataFrame, max_edits: int
) -> DataFrame:
    """Return the distinct ``word`` and ``term`` pairs whose edit ``distance`` is at most ``max_edits``."""
    word_variants = _hash_deletion_variants(vocabulary, "word", max_edits)
    term_variants = _hash_deletion_variants(terms, "term", max_edits)
    if not fits_single_task(vocabulary):
        # Most words match no term, so filter them out before the shuffle.
        word_variants = materialize(
            apply_bloom_filter(word_variants, term_variants, ["remainder"])
        )
    candidates = adaptive_join(
        word_variants, term_variants, ["remainder"], "word", "inner"
    )
    scored = candidates.select(
        "word", "term", levenshtein("word", "term", max_edits).alias("distance")
    )
    return scored.filter(col("distance") >= 0).distinct()


def _hash_deletion_variants(df: DataFrame, col_name: str, max_edits: int) -> DataFrame:
    """Explode each string into its distinct variants with up to ``max_edits`` deletions, hashed as ``remainder``."""

    def generate_single_deletions(text: Column) -> Column:
        # The position past the last character deletes nothing, which keeps the original string.
        positions = sequence(lit(1), length(text) + 1)
        return transform(
            positions, lambda position: overlay(text, lit(""), position, 1)
        )

    variants = array(substring(col_name, 1, _MAX_EXPANSION_LENGTH))
    for _ in range(max_edits):
        variants = array_distinct(
            flatten(transform(variants, generate_single_deletions))
        )
    return df.select(col_name, explode(variants).alias("remainder")).withColumn(
        "remainder", xxhash64("remainder")
    )
