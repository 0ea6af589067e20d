"""Apply creates, partial updates and deletes to the user table, with the same result as sequential execution.

Most users have no username conflict with another user in the change log. Their changes are hash-partitioned by user
and resolved in a single pass.

The remaining changes have cross-user dependencies. One contended username can connect a third of the log, so grouping
cannot bound task size. These changes are range-partitioned by time into bounded slices that are replayed in parallel,
each starting from what the earlier slices wrote in the previous pass. The first pass optimistically assumes that every
username is available, which resolves a chain of username transfers in two passes. After the second pass, only slices
whose initial state has changed are replayed.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    last,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from docflow.operators.joins import salted_join, prefilter_for_join, apply_bloom_filter
from docflow.schemas import TABLES, get_column_names
from docflow.session import ROWS_PER_TASK, materialize_to_parquet
from docflow.sources.store import Workspace

_log = logging.getLogger(__name__)

ROLES = ("admin", "system")

# State is stored as key-value facts: the "username" and "role" of a user id, and the "holder" of a username. A user
# exists while it has a username. "created" and "updated" have no value; only their write timestamps are used.
Facts = dict[tuple[str, str], str | None]

_FACT_KEYS = ["fact", "subject"]
_VALIDATION_RESULT_SCHEMA = f"{TABLES['user_changes']}, slice int, reason string, writes array<struct<fact:string,subject:string,value:string>>"


def apply_changes(users: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply changes in ``requested_at``, ``change_id`` order and return the updated users and the rejected changes."""
    spark = changes.sparkSession
    change_log = materialize_to_parquet(changes.distinct())
    rows_per_task = ROWS_PER_TASK.value(spark)
    by_id, by_name = (
        prefilter_for_join(users, change_log, [key]) for key in ("user_id", "username")
    )
    referenced_users = materialize_to_parquet(by_id.unionByName(by_name).distinct())
    flagged = materialize_to_parquet(
        salted_join(
            change_log,
            _find_conflicting_or_hot_users(change_log, referenced_users, rows_per_task),
            ["user_id"],
            "change_id",
        )
    )

    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(change_log.count() / rows_per_task),
    )
    user_slice = pmod(xxhash64("user_id"), lit(n_tasks)).cast("int").alias("slice")
    independent = flagged.where("entangled is null").select(
        *change_log.columns, user_slice
    )
    results = materialize_to_parquet(
        _replay_changes(
            independent,
            _get_initial_facts(_get_read_set(independent), referenced_users, None),
        )
    )
    results = results.unionByName(
        _resolve_dependent_changes(
            flagged.where("entangled").select(*change_log.columns),
            referenced_users,
            rows_per_task,
        )
    )
    rejected = results.where("reason is not null").select(
        *get_column_names("user_changes"), "reason"
    )
    return _build_final_users(users, results), rejected


def _find_conflicting_or_hot_users(
    change_log: DataFrame, users: DataFrame, rows_per_task: int
) -> DataFrame:
    """Find users in the log who hold or request the same username, or have more than ``rows_per_task`` changes."""
    requested_names = change_log.select("user_id", "username").dropna()
    change_counts = change_log.groupBy("user_id").count()
    name_claims = requested_names.union(
        users.join(change_counts, "user_id", "left_semi").select(
            *requested_names.columns
        )
    ).distinct()
    conflicting_names = name_claims.groupBy("username").count().where("count > 1")
    conflicting_users = salted_join(
        name_claims, conflicting_names, ["username"], "user_id", "inner"
    ).select("user_id")
    hot_users = change_counts.where(col("count") > rows_per_task).select("user_id")
    return (
        conflicting_users.union(hot_users).distinct().withColumn("entangled", lit(True))
    )


def _resolve_dependent_changes(
    changes: DataFrame, users: DataFrame, rows_per_task: int
) -> DataFrame:
    """Validate interdependent changes by replaying time slices until the results converge."""
    n_slices = max(1, math.ceil(changes.count() / rows_per_task))
    by_time = changes.repartitionByRange(n_slices, "requested_at", "change_id")
    change_log = materialize_to_parquet(
        by_time.withColumn("slice", spark_partition_id())
    )
    reads = _get_read_set(change_log)
    optimistic_facts = _get_initial_facts(reads, users, None).where(
        "fact != 'holder' or opens = 0"
    )
    table = Workspace(changes.sparkSession).table(
        "verdicts", _VALIDATION_RESULT_SCHEMA, key=["slice"]
    )
    results = table.overwrite(_replay_changes(change_log, optimistic_facts)).read()

    def filter_slices(df: DataFrame, slices: Collection[int]) -> DataFrame:
        return df if len(slices) == n_slices else df.where(col("slice").isin(*slices))

    pending = range(n_slices) if n_slices > 1 else []
    while pending:
        _log.info("Replaying %d of %d slices of user changes", len(pending), n_slices)
        replayed = _replay_changes(
            filter_slices(change_log, pending),
            _get_initial_facts(filter_slices(reads, pending), users, results),
        )
        previous, results = results, table.upsert(replayed).read()
        changed_writes = _symmetric_difference(
            *[
                _get_write_set(filter_slices(state, pending))
                for state in (previous, results)
            ]
        )
        affected_reads = materialize_to_parquet(
            apply_bloom_filter(reads, changed_writes, _FACT_KEYS)
        )
        changed_facts = _symmetric_difference(
            *[
                _get_initial_facts(affected_reads, users, state)
                for state in (previous, results)
            ]
        )
        pending = [
            row.opens for row in changed_facts.select("opens").distinct().collect()
        ]
    return results


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows that appear in exactly one of two duplicate-free DataFrames."""
    return left.unionByName(right).groupBy(*left.columns).count().where("count = 1")


def _evaluate_change(change: dict, facts: Facts) -> str | Facts:
    """Return the rejection reason for an invalid change, or the facts written by a valid one."""
    kind = change["kind"]
    user_id = change["user_id"]
    name = change["username"]
    role = change["role"]
    old_name = facts.get(("username", user_id))
    holder = facts.get(("holder", name))
    if kind == "create":
        if role not in ROLES:
            return "invalid role"
        if name is None:
            return "missing username"
        if holder is not None:
            return "username is taken"
        if old_name is not None:
            return "user exists already"
        writes = {
            ("username", user_id): name,
            ("holder", name): user_id,
            ("role", user_id): role,
        }
        return writes | {("created", user_id): None, ("updated", user_id): None}
    if kind not in ("update", "delete"):
        return "unknown kind of change"
    if old_name is None:
        return "unknown user"
    if kind == "delete":
        return {("username", user_id): None, ("holder", old_name): None}
    if name and holder not in (None, user_id):
        return "username is taken"
    if role and role not in ROLES:
        return "invalid role"
    writes = {("role", user_id): role} if role else {}
    if name:
        writes |= {("holder", old_name): None} | {
            ("holder", name): user_id,
            ("username", user_id): name,
        }
    has_changes = any(facts.get(fact) != value for fact, value in writes.items())
    return writes | {("updated", user_id): None} if has_changes else writes


def _replay_changes(change_log: DataFrame, initial_facts: DataFrame) -> DataFrame:
    """Replay the changes within each slice in order, adding each change's rejection ``reason`` or its ``writes``."""
    schema = StructType.fromDDL(_VALIDATION_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def replay_slice(changes: pa.Table, slice_facts: pa.Table) -> pa.Table:
        changes = changes.sort_by(
            [("requested_at", "ascending"), ("change_id", "ascending")]
        )
        facts = {
            (row["fact"], row["subject"]): row["value"]
            for row in slice_facts.to_pylist()
        }
        reasons, writes = [], []
        for change in changes.select(
            ["kind", "user_id", "username", "role"]
        ).to_pylist():
            outcome = _evaluate_change(change, facts)
            reason, updates = (
                (outcome, {}) if isinstance(outcome, str) else (None, outcome)
            )
            facts |= updates
            reasons.append(reason)
            writes.append([(*fact, value) for fact, value in updates.items()])
        results = changes.append_column("reason", pa.array(reasons, pa.string()))
        return results.append_column(
            "writes", pa.array(writes, arrow_schema.field("writes").type)
        ).cast(arrow_schema)

    return (
        change_log.groupBy("slice")
        .cogroup(initial_facts.groupBy("opens"))
        .applyInArrow(replay_slice, schema)
    )


def _build_fact(name: str, subject: str, value: Column) -> Column:
    return struct(
        lit(name).alias("fact"), col(subject).alias("subject"), value.alias("value")
    )


def _explode_user_facts() -> Column:
    fact_specs = [
        ("username", "user_id", "username"),
        ("role", "user_id", "role"),
        ("holder", "username", "user_id"),
    ]
    return inline(
        array(
            *[
                _build_fact(name, subject, col(value))
                for name, subject, value in fact_specs
            ]
        )
    )


def _get_read_set(change_log: DataFrame) -> DataFrame:
    """Return the distinct fact keys that each slice reads."""
    return (
        change_log.select("slice", _explode_user_facts())
        .where("subject is not null")
        .drop("value")
        .distinct()
    )


def _get_initial_facts(
    reads: DataFrame, users: DataFrame, results: DataFrame | None
) -> DataFrame:
    """Return the value of each fact that a slice reads, as of the start of that slice.

    Reads and writes have one row per fact and slice, so window partitions stay small even for hot keys.
    """
    # Wrap each write in a struct to distinguish writing null from not writing at all.
    written = struct("value").alias("written")
    writes = users.select(lit(-1).alias("slice"), _explode_user_facts()).select(
        "slice", *_FACT_KEYS, written
    )
    if results is not None:
        last_write = max_by(struct("value"), struct("requested_at", "change_id")).alias(
            "written"
        )
        writes = writes.union(
            apply_bloom_filter(_get_write_set(results), reads, _FACT_KEYS)
            .groupBy("slice", *_FACT_KEYS)
            .agg(last_write)
        )
    preceding_slices = (
        Window.partitionBy("fact", "subject")
        .orderBy("slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        reads.unionByName(writes, allowMissingColumns=True)
        .withColumn(
            "value", last("written", ignorenulls=True).over(preceding_slices)["value"]
        )
        .where("written is null and value is not null")
        .select(col("slice").alias("opens"), "fact", "subject", "value")
    )


def _get_write_set(results: DataFrame) -> DataFrame:
    return results.select("slice", "requested_at", "change_id", inline("writes"))


def _build_final_users(users: DataFrame, results: DataFrame) -> DataFrame:
    def get_latest_write(fact: str) -> Column:
        return F.max(
            when(col("fact") == fact, struct("requested_at", "change_id", "value"))
        ).alias(f"_{fact}")

    def merge_column(fact: str, field: str, column: str) -> Column:
        write = col(f"_{fact}")
        return (
            when(write.isNotNull(), write[field]).otherwise(col(column)).alias(column)
        )

    latest_writes = (
        _get_write_set(results)
        .where("fact != 'holder'")
        .groupBy(col("subject").alias("user_id"))
        .agg(
            get_latest_write("username"),
            get_latest_write("role"),
            get_latest_write("created"),
            get_latest_write("updated"),
        )
    )
    return (
        users.join(latest_writes, "user_id", "full")
        .select(
            "user_id",
            merge_column("username", "value", "username"),
            merge_column("role", "value", "role"),
            merge_column("created", "requested_at", "created_at"),
            merge_column("updated", "requested_at", "updated_at"),
        )
        .where("username is not null")
    )
