"""Repair conversations at minimum edit cost so that user and assistant alternate after an optional system turn.

Spark sorts the rows, detects faults and applies the edits. Only one small symbol per row is sent to Python, where
``edit_tables`` chooses the edits. Long conversations are split into parts, whose cost effects are combined by tree
aggregation and propagated back down. All parts are then traced in parallel, and the result is still globally optimal.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    floor,
    get,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from docflow.functions.text import null_to_empty
from docflow.llm import edit_tables
from docflow.llm.edit_tables import (
    END,
    ROLE_INITIALS,
    MUST_GO,
    OTHER,
    START,
    TRUNCATED,
    BlockTables,
    EditCosts,
)
from docflow.models.loading import cache_per_worker
from docflow.operators.joins import sparse_left_join
from docflow.operators.ordering import number_rows
from docflow.session import materialize, materialize_to_parquet

ROWS_PER_PART = 1024
FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_VALID_TRANSITIONS = ("su", "ua", "au")
_SORT_COLUMNS = ("turn", "role", "text")
_PART_KEY = ["conv_id", "part"]


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Repair the conversations in ``turns``, which has ``conv_id``, an integer ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and 0-based ``part`` of at most ``rows_per_part`` input rows, with the repaired
    ``turns``, ``audit`` and ``COUNT_COLUMNS``. To combine a conversation's parts, sum the counts and concatenate the rest.

    - Each row is assigned its first matching fault: ``blank``, ``duplicate`` (same role and text as an earlier row) or
      ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are always deleted.
    - ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid transitions between adjacent role initials.
    - ``audit`` has one letter per edit: K (keep), R (reassign role), D (delete) or I (insert an empty turn). Ties on
      cost are broken by the ASCII order of this string.

    Rows are ordered by ``turn`` (nulls first), then role and text, so a repeated row counts as a duplicate. Null roles
    and texts are treated as empty, and rows with a null ``conv_id`` are dropped. Texts are compared and kept in full,
    regardless of length. Empty input produces empty output, and other columns are ignored.
    """
    if rows_per_part < 2:
        raise ValueError("A part has room for at least two rows.")
    get_tables = cache_per_worker(lambda: BlockTables(costs), identity=repr(costs))
    content_cols = [null_to_empty(col(name)).alias(name) for name in ("role", "text")]
    rows = turns.where(col("conv_id").isNotNull()).select(
        "conv_id", col("turn").cast("long"), *content_cols
    )
    part_counts = rows.groupBy("conv_id").agg(
        ceil(count("*") / rows_per_part).alias("n_parts")
    )
    long_conversations = materialize(part_counts.where("n_parts > 1"))
    if (max_parts := long_conversations.agg(F.max("n_parts")).first()[0]) is None:
        return _apply_edits(_group_short_conversations(rows), get_tables)

    with_part_counts = sparse_left_join(rows, long_conversations, ["conv_id"])
    parts = materialize_to_parquet(
        _split_long_conversations(
            with_part_counts.where("n_parts is not null"), rows_per_part
        )
    )
    effect = _map_rows(
        lambda symbols: get_tables().effect(symbols),
        "array<int>",
        _encode_symbols(col("rows")),
    )
    effects = materialize_to_parquet(parts.select(*_PART_KEY, effect.alias("effect")))
    preceding = parts.select(
        "conv_id",
        (col("part") + 1).alias("part"),
        _last_turn(col("rows")).alias("preceding"),
    )
    parts_with_context = parts.join(
        _compute_boundary_states(effects, max_parts, rows_per_part), _PART_KEY
    ).join(preceding, _PART_KEY, "left")
    short_conversations = _group_short_conversations(
        with_part_counts.where("n_parts is null")
    )
    return _apply_edits(short_conversations.unionByName(parts_with_context), get_tables)


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Flatten ``repair_conversations`` output to ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``."""
    exploded = materialize(
        parts.select(*_PART_KEY, posexplode("turns").alias("place", "spoken"))
    )
    return number_rows(
        exploded, ["part", "place"], "turn", ["conv_id"], start=0
    ).select("conv_id", "turn", "spoken.*")


def _classify_fault(text: Column, is_duplicate: Column) -> Column:
    last_char = substring(rtrim(text, lit(" \t\n\v\f\r")), -1, 1)
    return (
        when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )


def _build_row_struct(source: Column, is_duplicate: Column) -> Column:
    return struct(
        *[source[name].alias(name) for name in _SORT_COLUMNS],
        _classify_fault(source["text"], is_duplicate).alias("fault"),
    )


def _last_turn(rows: Column) -> Column:
    return struct(
        *[element_at(rows[name], -1).alias(name) for name in ("turn", "role")]
    )


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Aggregate each short conversation into a single part, using one shuffle."""
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    flagged = rows.repartition("conv_id").withColumn("is_repeat", is_duplicate)
    sorted_rows = sort_array(collect_list(struct(*_SORT_COLUMNS, "is_repeat")))
    single_part_cols = {
        "part": lit(0).cast("long"),
        "n_parts": lit(1),
        "vector": lit(END),
        "state": lit(START),
    }
    return (
        flagged.groupBy("conv_id")
        .agg(
            transform(
                sorted_rows, lambda row: _build_row_struct(row, row["is_repeat"])
            ).alias("rows")
        )
        .withColumns(
            single_part_cols
            | {"preceding": lit(None).cast("struct<turn:long,role:string>")}
        )
    )


def _split_long_conversations(rows: DataFrame, rows_per_part: int) -> DataFrame:
    """Split long conversations into parts of consecutive ``rows``, finding duplicates by aggregation to avoid skew."""
    numbered = materialize_to_parquet(
        number_rows(rows, _SORT_COLUMNS, "place", ["conv_id"], start=0)
    )
    part = floor(col("place") / rows_per_part).alias("part")
    first_occurrences = numbered.groupBy("conv_id", "role", sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    first_positions = first_occurrences.groupBy("conv_id", part).agg(
        collect_list("place").alias("fresh")
    )
    sorted_rows = sort_array(collect_list(struct("place", *_SORT_COLUMNS)))
    parts = numbered.groupBy("conv_id", part).agg(
        sorted_rows.alias("rows"), F.max("n_parts").alias("n_parts")
    )

    def classify_row(row: Column) -> Column:
        return _build_row_struct(
            row, ~array_contains("fresh", row["place"]).eqNullSafe(True)
        )

    return (
        parts.join(first_positions, _PART_KEY, "left")
        .withColumn("rows", transform("rows", classify_row))
        .drop("fresh")
    )


def _compute_boundary_states(
    effects: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Compute the cost ``vector`` after and the ``state`` before each part, in groups of at most ``fan_in`` parts."""
    sorted_effects = sort_array(collect_list(struct("part", "effect")))["effect"].alias(
        "effects"
    )
    groups = effects.groupBy("conv_id", floor(col("part") / fan_in).alias("group")).agg(
        sorted_effects
    )
    groups = groups.withColumnRenamed("group", "part")
    if max_parts <= fan_in:
        groups = groups.withColumns({"vector": lit(END), "state": lit(START)})
    else:
        combined = _map_rows(edit_tables.chain_effects, "array<int>", col("effects"))
        group_states = _compute_boundary_states(
            materialize_to_parquet(groups.select(*_PART_KEY, combined.alias("effect"))),
            -(-max_parts // fan_in),
            fan_in,
        )
        groups = groups.join(group_states, _PART_KEY)
    arguments = map(col, ["effects", "vector", "state"])
    part_states = _map_rows(
        edit_tables.surroundings, "array<struct<vector:int,state:int>>", *arguments
    )
    exploded = groups.select(
        *_PART_KEY, posexplode_outer(part_states).alias("place", "around")
    )
    return exploded.select(
        "conv_id", (col("part") * fan_in + col("place")).alias("part"), "around.*"
    )


def _encode_symbols(rows: Column) -> Column:
    def encode_row(row: Column) -> Column:
        role_codes = [
            when(row["role"].startswith(initial), code)
            for code, initial in enumerate(ROLE_INITIALS)
        ]
        role = coalesce(*role_codes, lit(OTHER))
        fault = row["fault"]
        return (
            when(fault.isNull(), role)
            .when(fault == "truncated", role + TRUNCATED)
            .otherwise(MUST_GO)
        )

    return transform(rows, encode_row)


def _apply_edits(parts: DataFrame, get_tables: Callable[[], BlockTables]) -> DataFrame:
    rows = col("rows")
    role_names = {role[0]: role for role in edit_tables.EXPECTED_ROLES}

    def choose_edits(
        symbols: list[int], vector: int, state: int, is_last: bool
    ) -> tuple[int, str, list[tuple]]:
        cost, audit, expected_roles = get_tables().trace(
            symbols, vector, state, is_last
        )
        indices = iter(range(len(symbols)))
        edits = [
            (op, None if op == "I" else next(indices), role_names[role])
            for op, role in zip(audit, expected_roles)
        ]
        return (
            cost,
            audit,
            [
                (index, None if op == "K" else role)
                for op, index, role in edits
                if op != "D"
            ],
        )

    def build_turn(step: Column) -> Column:
        row = get(rows, step["place"])
        return struct(
            coalesce(step["role"], row["role"]).alias("role"),
            null_to_empty(row["text"]).alias("text"),
        )

    def sum_over_adjacent_rows(
        field: str, metric: Callable[[Column, Column], Column]
    ) -> Column:
        def evaluate_pair(row: Column, index: Column) -> Column:
            previous = when(index == 0, col("preceding")[field]).otherwise(
                get(rows, index - 1)[field]
            )
            return coalesce(metric(previous, row[field]).cast("long"), lit(0))

        return aggregate(
            transform(rows, evaluate_pair), lit(0).cast("long"), lambda acc, x: acc + x
        )

    def count_missing_turns(previous: Column, turn: Column) -> Column:
        return when(turn > previous, turn - previous - 1)

    def is_invalid_transition(previous: Column, role: Column) -> Column:
        return ~concat(substring(previous, 1, 1), substring(role, 1, 1)).isin(
            *_VALID_TRANSITIONS
        )

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter(rows["fault"], lambda row_fault: row_fault == fault))
            .cast("long")
            .alias(fault)
        )

    arguments = (
        _encode_symbols(rows),
        col("vector"),
        col("state"),
        col("part") == col("n_parts") - 1,
    )
    plan = _map_rows(
        choose_edits,
        "cost long, audit string, steps array<struct<place:int,role:string>>",
        *arguments,
    )
    return parts.withColumn("plan", plan).select(
        *_PART_KEY,
        sum_over_adjacent_rows("turn", count_missing_turns).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_over_adjacent_rows("role", is_invalid_transition).alias("illegal"),
        "plan.cost",
        "plan.audit",
        transform("plan.steps", build_turn).alias("turns"),
    )


def _map_rows(func: Callable, return_type: str, *arguments: Column) -> Column:
    """Apply ``func`` to the values of each row, in Arrow batches. ``return_type`` is the DDL type of one result."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return arrow_udf(process_batch, spark_type)(*arguments)
