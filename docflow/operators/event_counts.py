"""Reconciliation counts for notifications: each record is counted as filtered, missing its object, or written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from docflow.functions.times import utc_hour
from docflow.operators.joins import salted_join
from docflow.sources.objects import OBJECT

HOURLY_KEYS = ["channel", "hour_start"]
COUNT_COLUMNS = (
    "n_invocations",
    "n_messages",
    "n_records",
    "n_filtered",
    "n_missing",
    "n_written",
)
HOURLY_SCHEMA = ", ".join(
    [
        "channel string, hour_start timestamp",
        *(f"{name} bigint" for name in COUNT_COLUMNS),
    ]
)


def build_notification_aggregates(record_filter: Column) -> dict[str, Column]:
    """Build the aggregate expressions over unwrapped notifications that require no object store lookup."""
    is_first_in_payload = F.expr(
        "coalesce(message_index, 0) = 0 and coalesce(record_index, 0) = 0"
    )
    return {
        "n_invocations": count_if(is_first_in_payload),
        "n_messages": F.sum(when(is_first_in_payload, col("n_messages"))),
        "n_records": count_if(isnull("problem")),
        "n_filtered": count_if(isnull("problem") & ~record_filter.eqNullSafe(True)),
    }


def aggregate_hourly_counts(
    notifications: DataFrame, record_filter: Column, objects: DataFrame
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per channel and UTC hour. ``objects`` holds the ``file_size`` of each object found."""
    df = notifications.withColumn("hour_start", utc_hour(col("received_at")))
    # Null the object key of invalid and filtered records so they collapse to one row per group before the shuffle.
    keyed_df = df.withColumns(
        {
            f"_{name}": when(isnull("problem") & record_filter, col(name))
            for name in OBJECT
        }
    )
    aggregates = build_notification_aggregates(record_filter)
    object_counts = keyed_df.groupBy(
        *HOURLY_KEYS, *[col(f"_{name}").alias(name) for name in OBJECT]
    ).agg(*[expr.alias(name) for name, expr in aggregates.items()])
    object_exists = isnotnull("file_size")
    n_accepted = col("n_records") - col("n_filtered")
    return (
        salted_join(
            object_counts, objects.select(*OBJECT, "file_size"), OBJECT, "hour_start"
        )
        .groupBy(*HOURLY_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in aggregates],
            F.sum(when(object_exists, 0).otherwise(n_accepted)).alias("n_missing"),
            F.sum(when(object_exists, n_accepted).otherwise(0)).alias("n_written"),
        )
    )
