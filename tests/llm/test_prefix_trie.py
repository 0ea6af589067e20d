"""Test the prefix trie against a reference that enumerates every prefix. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import size, split

from docflow.llm import jobs, sql
from docflow.llm.prefix_trie import build_trie
from tests.llm.support import (
    query_duckdb,
    collect_row_counts,
    get_physical_plan,
    create_turns_df,
)


def reference_trie(conversations: dict[int, list[tuple]]) -> Counter:
    """Return the expected ``describe_trie`` rows for conversations given as lists of (role, text)."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    rows = Counter()
    subtree_totals = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[
                tuple((role or "", text or "") for role, text in turns[:depth])
            ].append(conv_id)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_totals = ids_by_prefix[prefix], [
            subtree_totals[child] for child in children[prefix]
        ]
        saved_tokens = (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        subtree_totals[prefix] = sum(
            leaves for leaves, _ in child_totals
        ) or 1, saved_tokens + sum(tokens for _, tokens in child_totals)
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(ending_ids.encode()).hexdigest()
        rows[
            ids[0],
            len(prefix),
            parent,
            len(ids),
            len(child_totals),
            *subtree_totals[prefix],
            digest,
        ] += 1
        children[prefix[:-1]].append(prefix)
    return rows


def generate_branching_conversations(
    n_conversations: int, max_turns: int
) -> dict[int, list[tuple]]:
    """Generate conversations with random IDs, each starting with a prefix of an earlier conversation."""
    rng = random.Random(max_turns)
    conversations = [[]]
    turns = [
        ("user", "hi"),
        ("user", "é😀"),
        ("assistant", "hi"),
        (None, ""),
        ("", None),
        ("use", "rhi"),
        ("u", "1:"),
    ]
    while len(conversations) < n_conversations:
        prefix = rng.choice(conversations)[: rng.randint(0, max_turns)]
        conversations.append(
            (prefix + rng.choices(turns, k=rng.choice([0, 0, 1, 2, max_turns // 2])))[
                :max_turns
            ]
        )
    return dict(zip(rng.sample(range(-20, 2000), n_conversations), conversations))


def check(spark, conversations, **options):
    rows = [
        (conv_id, 3 * n - 5, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids_df = spark.createDataFrame(zip(conversations), "conv_id long")
    trie = build_trie(
        create_turns_df(spark, random.Random(0).sample(rows, len(rows))),
        conv_ids_df,
        **options,
    )
    assert collect_row_counts(jobs.describe_trie(trie)) == reference_trie(conversations)


@pytest.mark.parametrize("turns_per_block", [1, 3, 8])
def test_nodes_match_reference_across_blocks(spark, turns_per_block):
    check(
        spark,
        generate_branching_conversations(150, 26),
        turns_per_block=turns_per_block,
    )


def test_long_and_heavily_duplicated_conversations_at_scale(spark, at_scale):
    long_conv = [("user", str(n % 7)) for n in range(90)]
    duplicates = dict.fromkeys(range(3000, 3040), long_conv[:2])
    check(
        spark,
        generate_branching_conversations(30, 6)
        | duplicates
        | {2001: long_conv, 2002: long_conv[:64], 2003: long_conv},
        turns_per_block=2,
    )


def test_null_turns_duplicate_rows_and_very_long_texts(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, "system", None),
        (1, 0, "user", long_text),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, None, "system", ""),
        (2, 5, "user", long_text),
        (2, 6, "user", long_text + "!"),
    ]
    first_conv = [("system", ""), ("user", long_text), ("user", long_text)]
    expected = reference_trie(
        {1: first_conv, 2: [*first_conv[:2], ("user", long_text + "!")]}
    )
    assert (
        collect_row_counts(jobs.describe_trie(build_trie(create_turns_df(spark, rows))))
        == expected
    )


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counter(spark):
    rows = [
        (1, 0, "user", "a b"),
        (1, 0, "user", "c d"),
        (2, 4, "user", "c d"),
        (2, 4, "user", "a b"),
    ]
    trie = build_trie(
        create_turns_df(spark, rows), count_tokens=lambda text: size(split(text, " "))
    )
    nodes = sorted(trie.nodes.collect(), key=lambda node: node.depth)
    assert [(node.n_convs, node.saved_tokens) for node in nodes] == [
        (2, 4),
        (2, 4),
        (2, 2),
    ]
    assert [node.parent for node in nodes] == [None, nodes[0].node, nodes[1].node]
    assert dict(trie.endings.collect()) == {1: nodes[2].node, 2: nodes[2].node}
    assert "Expand" in get_physical_plan(
        trie.nodes
    ) and "Python" not in get_physical_plan(trie.nodes)


def test_job_matches_reference_and_sql(spark, samples):
    statement = "SELECT conv_id, list([role, text] ORDER BY turn) AS turns FROM conversations GROUP BY conv_id"
    conversations = {
        row["conv_id"]: row["turns"]
        for row in query_duckdb(samples / "sf0.01", statement)
    }
    sql_rows = Counter(
        tuple(row.values())
        for row in query_duckdb(
            samples / "sf0.01", sql.get_statement("shared_prefixes")
        )
    )
    assert (
        collect_row_counts(jobs.measure_shared_prefixes(spark, str(samples / "sf0.01")))
        == reference_trie(conversations)
        == sql_rows
    )


def test_empty_input_and_invalid_block_size(spark):
    assert jobs.describe_trie(build_trie(create_turns_df(spark, []))).collect() == []
    with pytest.raises(ValueError):
        build_trie(create_turns_df(spark, []), turns_per_block=0)
