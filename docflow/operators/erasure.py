"""Find data that belongs to deleted users. Only ids are shuffled, and skewed users are salted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    substr,
    transform,
)

from docflow.operators.joins import adaptive_join
from docflow.sources.objects import ObjectStore

_USER_FOLDER_PREFIX = "uploads/"


def find_deleted_users(
    current_users: DataFrame, tables: Sequence[DataFrame]
) -> DataFrame:
    """Return each distinct ``user_id`` that appears in ``tables`` but not in ``current_users``."""
    referenced_users = reduce(
        DataFrame.union, [table.select("user_id") for table in tables]
    )
    return (
        referenced_users.dropna().distinct().join(current_users, "user_id", "left_anti")
    )


def filter_by_owner(
    df: DataFrame, owners: DataFrame, join_key: str, *cols: str
) -> DataFrame:
    """Return ``user_id`` and ``cols`` for the rows that match ``owners`` on ``join_key``."""
    matched = adaptive_join(
        df.select(join_key, *cols).dropna(subset=[join_key]),
        owners,
        [join_key],
        cols[0],
        "inner",
    )
    return matched.select("user_id", *cols)


def list_user_objects(store: ObjectStore, bucket: str, users: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``s3_key`` for each object in the users' folders. User ids may contain slashes."""
    slash = lit("/")
    max_slashes = users.agg(F.max(regexp_count("user_id", slash))).first()[0] or 0
    path = substr(col("s3_key"), lit(len(_USER_FOLDER_PREFIX) + 1))
    depths = sequence(lit(1), least(regexp_count(path, slash), lit(max_slashes + 1)))
    prefixes = transform(
        depths, lambda depth: call_function("substring_index", path, slash, depth)
    )
    objects = store.inventory(users.sparkSession, [bucket], _USER_FOLDER_PREFIX).filter(
        path.contains("/")
    )
    return filter_by_owner(
        objects.withColumn("user_id", explode(prefixes)), users, "user_id", "s3_key"
    )


def record(**removed_by_kind: tuple[DataFrame, str]) -> DataFrame:
    """Return distinct ``user_id``, ``kind`` and ``id`` rows. Each keyword maps a kind to (DataFrame, id column)."""
    record_dfs = [
        df.select(
            "user_id", lit(kind).alias("kind"), col(id_col).cast("string").alias("id")
        )
        for kind, (df, id_col) in removed_by_kind.items()
    ]
    return reduce(DataFrame.union, record_dfs).distinct()
