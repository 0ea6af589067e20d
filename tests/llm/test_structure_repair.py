"""Test structure repair against an edit-script search. All conversations are synthetic and deliberately malformed."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from docflow.llm import jobs, sql
from docflow.llm.edit_tables import (
    END,
    MUST_GO,
    START,
    TRUNCATED,
    BlockTables,
    EditCosts,
)
from docflow.llm.structure_repair import FAULTS, repair_conversations, repaired_turns
from tests.llm.support import query_duckdb, collect_row_counts, create_turns_df


def find_min_cost_edit_script(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Find the lowest-cost edit script that makes (role, text, fault) rows well formed; break ties in ASCII order."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, n_consumed, turns = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (n_consumed, role_initials[-1:]) in visited
        ):
            continue
        if n_consumed == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, script, turns
        visited.add((n_consumed, role_initials[-1:]))
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in rows[n_consumed : n_consumed + 1]:
            edits.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, opcode, step, new_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    script + opcode,
                    n_consumed + step,
                    (*turns, *new_turns),
                ),
            )


def label_turn_faults(rows) -> dict[int, list[tuple]]:
    """Return the ordered (turn, role, text, fault) rows for each conversation."""
    conversations = defaultdict(list)
    normalized_rows = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    for conv_id, turn, role, text in sorted(
        normalized_rows, key=lambda row: (row[1] is not None, row[1] or 0, *row[2:])
    ):
        last_char, is_duplicate = text.rstrip(" \t\n\v\f\r")[-1:], any(
            row[1:3] == (role, text) for row in conversations[conv_id]
        )
        faults = [
            name
            for name, detected in zip(
                FAULTS, (not last_char, is_duplicate, last_char not in ".!?")
            )
            if detected
        ]
        conversations[conv_id].append((turn, role, text, next(iter(faults), None)))
    return conversations


def reference_repairs(rows, conv_ids) -> Counter:
    conversations = label_turn_faults(rows)
    results = Counter()
    for conv_id in set(conv_ids):
        conv_rows = conversations[conv_id]
        turn_numbers = {turn for turn, *_ in conv_rows} - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [sum(row[3] == name for row in conv_rows) for name in FAULTS]
        n_invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in pairwise(conv_rows)
        )
        cost, script, repaired = find_min_cost_edit_script(
            [row[1:] for row in conv_rows]
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        results[
            conv_id, n_gaps, *fault_counts, n_invalid_transitions, cost, script, digest
        ] += 1
    return results


def generate_malformed_conversations(lengths) -> list[tuple]:
    rng, rows = random.Random(1), []
    for conv_id, length in enumerate(lengths):
        for n in range(length):
            role = rng.choice(
                [("user", "assistant")[n % 2]] * 6
                + ["user", "assistant", "system", "tool", None]
            )
            text = rng.choice(
                [
                    f"é{n}.",
                    f"{n}?\r\n",
                    f"{n}!",
                    f"{n}",
                    f"{n}.\xa0",
                    "Again.",
                    " \t",
                    None,
                ]
            )
            rows.append(
                (conv_id, rng.choice([2 * n] * 8 + [2 * n + 2, None]), role, text)
            )
    return rows


def check(spark, rows, **options):
    conv_ids = [conv_id for conv_id, *_ in rows if conv_id is not None] + [-1]
    parts_df = repair_conversations(create_turns_df(spark, rows), **options)
    summary_df = jobs.describe_repairs(
        parts_df, spark.createDataFrame(zip(conv_ids), "conv_id long")
    )
    assert collect_row_counts(summary_df) == reference_repairs(rows, conv_ids)


@pytest.mark.parametrize(
    ("costs", "length"),
    [(EditCosts(), 4), (EditCosts(), 1), (EditCosts(2, 2, 1, 0), 3)],
)
def test_block_tables_return_lexicographically_first_min_cost_script(costs, length):
    tables = BlockTables(costs, length)
    rng = random.Random(2)
    short_sequences = [
        symbols for n in range(5) for symbols in product(range(MUST_GO + 1), repeat=n)
    ]
    for symbols in short_sequences + [
        rng.choices(range(MUST_GO + 1), k=rng.randint(5, 40)) for _ in range(300)
    ]:
        rows = [
            (
                "sua?"[symbol % TRUNCATED],
                "",
                (None, "truncated", "blank")[symbol // TRUNCATED],
            )
            for symbol in symbols
        ]
        assert (
            tables.trace(symbols, END, START, is_last=True)[:2]
            == find_min_cost_edit_script(rows, costs)[:2]
        )


def test_repairs_match_reference_on_edge_case_rows(spark):
    long_text = "word " * 100_000
    edge_case_rows = [
        (900, 0, "user", long_text),
        (900, 0, "user", long_text),
        (900, 1, "admin", long_text + "."),
    ]
    check(
        spark,
        generate_malformed_conversations([n % 12 for n in range(300)])
        + edge_case_rows
        + [(None, 0, "user", "Lost."), (901, None, None, None)],
    )


def test_repairs_stay_optimal_when_long_conversations_are_split_hierarchically(spark):
    check(
        spark,
        generate_malformed_conversations([100, 3, 4, 9, 10, 27, 28, 1])
        + [(50, 1, "user", "Same.")] * 20,
        rows_per_part=3,
    )


def test_skewed_conversation_lengths_at_scale(spark, at_scale):
    check(spark, generate_malformed_conversations([120, *range(15)]), rows_per_part=11)


def test_repaired_turns_are_numbered_consecutively_across_parts(spark):
    rows = generate_malformed_conversations([30, 5, 2])
    expected = Counter(
        (conv_id, n, *turn)
        for conv_id, conv_rows in label_turn_faults(rows).items()
        for n, turn in enumerate(
            find_min_cost_edit_script([row[1:] for row in conv_rows])[2]
        )
    )
    assert (
        collect_row_counts(
            repaired_turns(
                repair_conversations(create_turns_df(spark, rows), rows_per_part=7)
            )
        )
        == expected
    )


def test_job_matches_reference_and_sql(spark, samples):
    rows = [
        tuple(row.values())
        for row in query_duckdb(samples / "sf0.01", "FROM conversations")
    ]
    expected = reference_repairs(rows, [row[0] for row in rows])
    sql_rows = Counter(
        tuple(row.values())
        for row in query_duckdb(
            samples / "sf0.01", sql.get_statement("cheapest_repairs")
        )
    )
    assert (
        collect_row_counts(jobs.audit_conversations(spark, str(samples / "sf0.01")))
        == expected
        == sql_rows
    )


def test_empty_input_and_invalid_edit_costs(spark):
    assert repair_conversations(create_turns_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        EditCosts(insert=0)
