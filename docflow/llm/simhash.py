"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are hashed map-side to 64-bit fingerprints, which are deduplicated before comparison. Null or blank text has
fingerprint zero and is matched like any other. Texts are never truncated, empty input produces empty output, and there
are no restrictions on other column names.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from docflow.llm.components import connected_components
from docflow.llm.hamming import link_fingerprints
from docflow.llm.rows import KEY, key_columns, map_texts, pack_rows
from docflow.operators.joins import sparse_left_join, salted_join
from docflow.session import materialize_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_HASHES_PER_BATCH = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bits set in over half the XXH64 shingle hashes, counting duplicates.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms one shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def fingerprints(texts: list[str | None]) -> list[int]:
        return [
            _majority_bits((text or "").encode().lower().split(), shingle_words)
            for text in texts
        ]

    return map_texts(text, "long", fingerprints)


def _majority_bits(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return document ids with fingerprints, and each fingerprint's component ``root`` and ``first`` document."""
    doc_fingerprints = materialize_to_parquet(
        docs.select(
            *key_columns(id_col, text_col),
            col(id_col).alias("id"),
            fingerprint(col(text_col), shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*KEY, "id")).alias("first")
        )
    )
    roots = connected_components(
        link_fingerprints(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return doc_fingerprints, distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Documents within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in the connected
    component, and is null only if all its ids are. Rows with the same id but different text are separate documents.
    """
    doc_fingerprints, members = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_col, text_col
    )
    members = materialize_to_parquet(members.select("fingerprint", "root", "first.id"))
    component_ids = members.groupBy("root").agg(F.min("id").alias("component_id"))
    component_lookup = salted_join(
        members, component_ids, ["root"], "fingerprint"
    ).select("fingerprint", "component_id")
    return salted_join(
        doc_fingerprints, component_lookup, ["fingerprint"], "id"
    ).select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest id (nulls last)."""
    doc_fingerprints, members = _group_by_fingerprint(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys = (
        members.groupBy("root")
        .agg(F.min("first").alias("first"))
        .select(*[f"first.{name}" for name in KEY])
    )
    key_counts = (
        doc_fingerprints.groupBy(*KEY)
        .count()
        .join(canonical_keys.withColumn("keep", lit(True)), list(KEY), "left")
    )
    # Most documents have no duplicates, so leave them out of the lookup to avoid shuffling their text.
    duplicate_keys = key_counts.filter("keep is null or count > 1").select(
        *KEY, col("keep").isNotNull().alias("keep")
    )
    flagged = sparse_left_join(pack_rows(docs, id_col, text_col), duplicate_keys, KEY)
    return (
        flagged.filter("keep is null")
        .union(flagged.filter("keep").dropDuplicates(list(KEY)))
        .select("row.*")
    )
