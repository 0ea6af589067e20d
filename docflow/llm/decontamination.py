"""Detect and remove benchmark passages in training documents, using only Spark built-in functions.

Hashes of the benchmark's word windows (n-grams) are broadcast, and every document window is looked up map-side. Only
the matches are shuffled, and each is verified word for word, so hash collisions cannot cause false positives.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased. A window is ``n``
consecutive words of an item, or all its words if it has fewer. A null text has no words. Duplicate items count once,
and every document row gets its own result, even if its id is null or duplicated. Texts are never truncated. Empty input
produces no rows, an empty benchmark flags no documents, and other columns may have any name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from docflow.functions.evaluation import bind_once
from docflow.functions.text import null_to_empty
from docflow.llm.rows import KEY, key_columns, pack_rows
from docflow.operators.joins import sparse_left_join, adaptive_join, apply_bloom_filter
from docflow.session import BROADCAST_BYTES, materialize

WINDOW_WORDS = 13
# A document is contaminated if at least this percentage of its words fall within benchmark windows.
CONTAMINATED_PERCENT = 5

_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"
# Size of one window across both broadcast sets, and the minimum capacity of those sets in windows.
_BROADCAST_BYTES_PER_WINDOW = 48
_MIN_CAPACITY = 1024


def normalised_words(text: Column) -> Column:
    """Split a text into words, lower-casing A-Z and leaving all other characters unchanged."""
    text = null_to_empty(text)
    is_ascii = octet_length(text) == length(text)
    lowered = when(is_ascii, lower(text))
    lowered = lowered.otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(_WORD), 0)


def build_benchmark_windows(benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """Return the distinct windows of each ``item_id``, as space-separated words in the ``window`` column."""
    if n < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select("item_id", normalised_words(col("text")).alias("words"))
    starts = sequence(lit(1), greatest(size("words") - n + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, n), " ")
    )
    return (
        items.select("item_id", explode(windows).alias("window"))
        .filter("window != ''")
        .distinct()
    )


def _scan(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Find candidate window matches by hash, returning ``KEY``, ``start`` (0-based), ``length`` and ``window``.

    A hash set over the broadcast limit is sent as a Bloom filter, which adds false positives but no false negatives.
    """
    capacity = max(
        _MIN_CAPACITY,
        BROADCAST_BYTES.value(docs.sparkSession) // _BROADCAST_BYTES_PER_WINDOW,
    )
    tokens = split("window", " ")
    window = F.slice("words", col("start") + 1, col("length"))
    n_windows, n_lengths = windows.agg(count("*"), count_distinct(size(tokens))).first()

    def hash_word(word: Column) -> Column:
        return (
            xxhash64(word)
            if n_windows <= capacity
            else pmod(xxhash64(word), lit(capacity // n_lengths + 1))
        )

    # The first word determines which window lengths to hash at each position, so short items need no separate pass.
    first_words = windows.select(
        hash_word(tokens[0]).alias("opening"), size(tokens).alias("length")
    ).distinct()
    doc_windows = (
        docs.select(
            *key_columns(id_col, text_col),
            normalised_words(col(text_col)).alias("words"),
        )
        # A non-outer explode would make Spark tokenize every text a second time to filter out the empty ones.
        .select(*KEY, "words", posexplode_outer("words").alias("start", "word"))
        .join(broadcast(first_words), hash_word(col("word")) == col("opening"))
        .withColumn("hash", xxhash64(window))
    )
    hashes = windows.select(xxhash64(tokens).alias("hash"))
    if n_windows <= capacity:
        candidates = doc_windows.join(broadcast(hashes.distinct()), "hash", "left_semi")
    else:
        candidates = apply_bloom_filter(doc_windows, hashes, ["hash"])
    return candidates.select(
        *KEY,
        "start",
        size(window).alias("length"),
        array_join(window, " ").alias("window"),
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``KEY``, ``hit_words`` (sorted 0-based indices) and ``item_ids`` for each document with a benchmark match.

    The documents are scanned once, regardless of the benchmark's size.
    """
    windows = materialize(build_benchmark_windows(benchmark, n))
    candidates = materialize(_scan(docs, windows, id_col, text_col))
    covered = transform(
        collect_set("start"), lambda start: sequence(start, start + col("length") - 1)
    )
    doc_windows = candidates.groupBy(*KEY, "window", "length").agg(
        flatten(covered).alias("covered")
    )
    verified = adaptive_join(doc_windows, windows, ["window"], "key_id", "inner")
    return verified.groupBy(*KEY).agg(
        sort_array(array_distinct(flatten(collect_set("covered")))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _merge_into_spans(hit_words: Column) -> Column:
    """Merge sorted word indices into maximal contiguous spans with a ``start`` and an exclusive ``end``."""
    starts = F.filter(
        hit_words,
        lambda word_index, i: ~get(hit_words, i - 1).eqNullSafe(word_index - 1),
    )
    ends = F.filter(
        hit_words,
        lambda word_index, i: ~get(hit_words, i + 1).eqNullSafe(word_index + 1),
    )
    return zip_with(
        starts,
        ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def _count_words(text: Column) -> Column:
    return regexp_count(null_to_empty(text), lit(_WORD)).cast("long")


def _is_contaminated(n_hit: Column, n_words: Column, percent: float) -> Column:
    return when(n_hit > 0, 100 * n_hit >= percent * n_words).otherwise(False)


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words``, ``n_hit``, ``item_ids``, word ``spans`` and ``contaminated`` flag."""
    word_counts = docs.select(
        *key_columns(id_col, text_col),
        id_col,
        _count_words(col(text_col)).alias("n_words"),
    )
    overlaps = find_overlaps(docs, benchmark, n, id_col, text_col)
    n_hit = coalesce(array_size("hit_words"), lit(0)).cast("long")
    return word_counts.join(overlaps, list(KEY), "left").select(
        id_col,
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce(_merge_into_spans(col("hit_words")), array()).alias("spans"),
        _is_contaminated(n_hit, col("n_words"), percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents with at least ``percent`` of their words in benchmark windows. Other rows are unchanged."""
    overlaps = find_overlaps(docs, benchmark, n, id_col, text_col)
    hit_counts = overlaps.select(*KEY, size("hit_words").cast("long").alias("n_hit"))
    joined = sparse_left_join(pack_rows(docs, id_col, text_col), hit_counts, KEY)
    contaminated = _is_contaminated(
        col("n_hit"), _count_words(col("row")[text_col]), percent
    )
    return joined.filter(~contaminated).select("row.*")


def remove_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the words in benchmark windows, and their trailing separators, from each text. All rows are kept."""
    overlaps = find_overlaps(docs, benchmark, n, id_col, text_col).drop("item_ids")
    text = col("row")[text_col]

    def remove_hits(tokens: Column) -> Column:
        clean_indices = array_except(sequence(lit(0), size(tokens) - 1), "hit_words")
        return array_join(transform(clean_indices, lambda index: tokens[index]), "")

    body = bind_once(
        regexp_extract_all(text, lit(f"{_WORD}{_SEPARATOR}*"), 0), remove_hits
    )
    cleaned = when(isnull("hit_words"), text).otherwise(
        concat(regexp_extract(text, rf"\A{_SEPARATOR}*", 0), body)
    )
    joined = sparse_left_join(pack_rows(docs, id_col, text_col), overlaps, KEY)
    return joined.select(col("row").withField(text_col, cleaned).alias("row")).select(
        "row.*"
    )
