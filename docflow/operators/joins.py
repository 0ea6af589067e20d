"""Join helpers that handle data skew and check a table's size before broadcasting it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from docflow.session import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    fits_single_task,
    materialize,
)

_log = logging.getLogger(__name__)

# Only the most frequent keys are salted. Any other key has less than 1/4096 of the rows and is joined unsalted.
MAX_HOT_KEYS = 4096
MAX_SALT_BUCKETS = 4096
# Broadcast row size of one 64-bit Bloom filter word, and the minimum number of words per filter.
_BLOOM_ROW_BYTES = 32
_MIN_BLOOM_WORDS = 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of scalars and vectors fits the broadcast threshold. Materialize it first."""
    sizes = [lit(16 * len(df.columns)).cast("long")]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(coalesce(octet_length(field.name), lit(0)))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            sizes.append(16 * coalesce(array_size(field.name), lit(0)))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}.")
    total_bytes = df.agg(F.sum(reduce(add, sizes))).first()[0] or 0
    return total_bytes <= BROADCAST_BYTES.value(df.sparkSession)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that exceed the per-task row limit with their ``_splits`` count, or None if there are none.

    The count reads only the key columns and is partially aggregated before the shuffle. The result has at most
    ``MAX_HOT_KEYS`` rows regardless of input size.
    """
    if fits_single_task(df):
        return None
    rows_per_task = ROWS_PER_TASK.value(df.sparkSession)
    hot_keys = (
        df.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_task).alias("_splits"))
        .filter("_splits > 1")
        .orderBy(desc("_splits"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    arrow_table = hot_keys.toArrow()
    _log.info("%d hot values of %s", arrow_table.num_rows, ", ".join(keys))
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def join_hot_keys(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``df`` to ``hot_keys``, which has one row per key, using a null-safe broadcast join."""
    aliases = {key: f"_hot_{key}" for key in keys}
    condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    )
    return df.join(
        broadcast(hot_keys.withColumnsRenamed(aliases)), condition, "left"
    ).drop(*aliases.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Perform a many-to-one join from ``df`` to ``lookup_df``. ``how`` must be ``left`` or ``inner``.

    Rows with a hot key are salted by ``row_id``, and only the matching rows of ``lookup_df`` are replicated. Hot key
    detection scans the keys of ``df`` one extra time, so materialize expensive input first.
    """
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    splits = least(coalesce("_splits", lit(1)), lit(MAX_SALT_BUCKETS))
    salted_df = join_hot_keys(df, hot_keys, keys).withColumn(
        "_salt", pmod(xxhash64(row_id), splits)
    )
    replicas = join_hot_keys(lookup_df, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), splits - 1))
    )
    return (
        salted_df.drop("_splits")
        .join(replicas.drop("_splits"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def adaptive_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join to a ``lookup_df`` that is usually, but not always, small, such as one row per collection.

    The lookup table is broadcast if it fits, which avoids shuffling ``df``. Otherwise ``salted_join`` is used.
    """
    if fits_single_task(df):
        return df.join(lookup_df, list(keys), how)
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, row_id, how)


def sparse_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a wide ``df`` to ``lookup_df``, which has one row per key and covers a minority of the keys.

    The lookup table is broadcast if it fits. Otherwise only rows that pass a Bloom filter go through a salted join,
    and a second scan returns the remaining rows without a shuffle.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), "left")
    candidates = materialize(
        apply_bloom_filter(df, lookup_df, keys).withColumn(
            "_task", spark_partition_id()
        )
    )
    unmatched = df.join(*_build_bloom_filter(lookup_df, keys), "left_anti")
    return (
        salted_join(candidates, lookup_df, keys, "_task")
        .drop("_task")
        .unionByName(unmatched, allowMissingColumns=True)
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without a shuffle, allowing false positives but no false negatives.

    The blocked Bloom filter is sized by the broadcast threshold, regardless of the number of keys. At the default
    threshold, seven million keys give a false positive rate of about 2%. The key columns must have the same types on
    both sides.
    """
    return df.join(*_build_bloom_filter(keys_df, keys), "left_semi")


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter as a broadcast DataFrame, and the join condition that tests for possible membership."""
    n_words = max(
        _MIN_BLOOM_WORDS,
        BROADCAST_BYTES.value(keys_df.sparkSession) // _BLOOM_ROW_BYTES,
    )
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(n_words))
    one = lit(1).cast("long")
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return broadcast(bloom_df), (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )


def fetch(
    requests: DataFrame, lookup_df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Inner-join narrow ``requests`` to a large, wide ``lookup_df`` that has one row per key.

    The requests are broadcast if they fit, which avoids shuffling the lookup table. Otherwise the table is
    Bloom-filtered at the scan and then goes through a salted join.
    """
    if fits_single_task(lookup_df):
        return requests.join(lookup_df, list(keys))
    requests = materialize(requests)
    if fits_broadcast(requests):
        return broadcast(requests).join(lookup_df, list(keys))
    return salted_join(
        requests, apply_bloom_filter(lookup_df, requests, keys), keys, row_id, "inner"
    )


def prefilter_for_join(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large ``df`` for any type of join with a materialized ``batch_df``.

    Rows that match no batch key are dropped at the scan, so a micro-batch never shuffles the whole table. The filter
    is exact if the keys fit the broadcast threshold. Otherwise a Bloom filter is used, leaving a few false positives.
    """
    keys_df = batch_df.select(*keys)
    if fits_single_task(df):
        return df
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), list(keys), "left_semi")
    return apply_bloom_filter(df, keys_df, keys)


def anti_join(df: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in a materialized ``batch_df``, with minimal shuffling."""
    keys_df = batch_df.select(*keys)
    if fits_single_task(df) or fits_broadcast(keys_df):
        unmatched = df.join(
            keys_df if fits_single_task(df) else broadcast(keys_df),
            list(keys),
            "left_anti",
        )
    else:
        flagged_keys = keys_df.distinct().withColumn("_unwanted", lit(True))
        unmatched = sparse_left_join(df, flagged_keys, keys).filter("_unwanted is null")
    return unmatched.select(*df.columns)
