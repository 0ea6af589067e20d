"""Rank and number rows without moving an entire table or skewed group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from docflow.operators.joins import join_hot_keys, find_hot_keys
from docflow.session import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark keeps only ``k`` rows per group and task before the shuffle, which limits skew. For ``k`` above
    1,000, raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimization.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, treating null as oldest. Rows are pruned before the shuffle."""
    newest_first = [desc_nulls_last(name) for name in order_by]
    return top_per_group(df, keys, newest_first, 1, "_age").drop("_age")


def number_rows(
    df: DataFrame,
    order_by: Order,
    output_column: str,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers, globally or per ``within`` group. ``order_by`` must not produce ties.

    Non-skewed groups use a window function. Skewed groups and ungrouped tables are range-partitioned across
    tasks instead.
    """
    if not within:
        return (
            _with_sorted_index(df, order_by)
            .withColumn(output_column, col("_index") + start)
            .drop("_index")
        )

    window_row_number = row_number().over(
        Window.partitionBy(*within).orderBy(*order_by)
    ).cast("long") + (start - 1)
    hot_keys = find_hot_keys(df, within)
    if hot_keys is None:
        return df.withColumn(output_column, window_row_number)

    flagged = join_hot_keys(df, hot_keys, within)
    non_skewed = flagged.filter("_splits is null").select(
        *df.columns, window_row_number.alias(output_column)
    )
    skewed = _with_sorted_index(
        flagged.filter("_splits is not null").drop("_splits"), [*within, *order_by]
    )
    group_offsets = skewed.groupBy(*within).agg(F.min("_index").alias("_first"))
    range_row_number = col("_index") - col("_first") + start
    return non_skewed.unionByName(
        join_hot_keys(skewed, group_offsets, within).select(
            *df.columns, range_row_number.alias(output_column)
        )
    )


def _with_sorted_index(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a zero-based global ``_index`` using a distributed sort. Collects one count per partition to the driver."""
    # Range boundaries are resampled on every evaluation, so materialize to keep the sorted partitions stable.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_part": spark_partition_id(),
                "_row": monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
            }
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = from_json(lit(str(list(offsets))), "array<bigint>")[col("_part")]
    return sorted_df.withColumn("_index", partition_offset + col("_row")).drop(
        "_part", "_row"
    )
