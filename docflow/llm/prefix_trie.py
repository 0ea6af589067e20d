"""Build a trie of shared conversation prefixes and compute the tokens that prefix caching would save.

Each conversation is pivoted into blocks: rows with a fixed number of turn-id columns. A ROLLUP over those columns
aggregates all prefixes at once, and ``grouping_id`` gives each group's depth. Long conversations span multiple blocks,
each keyed by the last node of the previous block.

A node id is the XOR of the 128-bit hashes of the blocks in its prefix. Block keys therefore come from a running XOR,
with no sequential pass per block. Subtree totals need no traversal either: a conversation adds nodes only from the
depth at which it diverges from all conversations with smaller ids, and a second ROLLUP derives totals from that depth.
Texts are hashed during the scan and never shuffled, and all aggregates use partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    min_by,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from docflow.functions.text import null_to_empty
from docflow.operators.joins import MAX_SALT_BUCKETS, salted_join
from docflow.operators.ordering import number_rows
from docflow.session import ROWS_PER_TASK, materialize_to_parquet

TURNS_PER_BLOCK = 8
# Blocks per salt bucket. Conversation stats are replicated per bucket so a long conversation is not a hot join key.
_BLOCKS_PER_SALT = 4
_HASH_COLUMNS = ("high", "low")


class PrefixTrie(NamedTuple):
    """A trie with one row in ``nodes`` per distinct prefix. ``endings`` maps each ``conv_id`` to its terminal ``node``.

    Each node has an id (``node``), the smallest ``conv_id`` with that prefix, ``depth``, ``parent`` and
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and the subtree totals ``n_leaves`` and
    ``saved_tokens``. The latter counts the tokens of each node's last turn once per conversation after the first.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = octet_length,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build a prefix trie from ``turns``, which has columns ``conv_id`` (integer), ``turn``, ``role`` and ``text``.

    Turns are equal if their role and text match, with null treated as empty. They are ordered by ``turn``, nulls first,
    with ties broken by a hash of role and text. Duplicate rows count as separate turns, and rows with a null
    ``conv_id`` are dropped. A ``conv_id`` found only in ``conversations`` has no turns and ends at the root. If there
    are no conversations, the trie has no root. Tokens are counted over the full text, by default as UTF-8 bytes. Other
    columns are ignored.
    """
    if not 1 <= turns_per_block <= 32:
        raise ValueError("A block has from 1 to 32 turns.")
    layout = _BlockLayout(turns_per_block)
    blocks = materialize_to_parquet(
        _chain_blocks(
            layout.pivot(_numbered_steps(turns, conversations, count_tokens)), layout
        )
    )
    last_blocks = blocks.filter("is_last")
    salt = floor(col("block") / _BLOCKS_PER_SALT)
    salts = sequence(lit(0), least(salt, lit(MAX_SALT_BUCKETS - 1))).alias("salt")
    totals = last_blocks.select(
        "conv_id", salts, element_at("tokens", -1).alias("total")
    )
    conv_stats = totals.join(_find_branch_points(blocks, layout), "conv_id", "left")
    conv_stats = conv_stats.withColumn(
        "shared_tokens", coalesce("shared_tokens", "total")
    ).drop("total")
    salted_stats = conv_stats.withColumn("salt", explode("salt"))

    depth = layout.depth
    branch_depth = col("own_from")
    parent_owner = when(branch_depth < depth, col("conv_id")).when(
        branch_depth == depth, col("leaves_conv_id")
    )
    nodes = layout.roll_up(
        blocks.withColumn("salt", salt % MAX_SALT_BUCKETS).join(
            salted_stats, ["conv_id", "salt"]
        ),
        parent_conv_id=F.max(parent_owner),
        n_convs=count("*"),
        n_children=count_if(layout.goes_on & (branch_depth <= depth + 1)),
        n_leaves=count_if("owns_leaf"),
        saved_tokens=F.sum(
            greatest(col("shared_tokens") - layout.tokens_above, lit(0))
        ),
    )
    return PrefixTrie(
        nodes, last_blocks.select("conv_id", layout.node(col("n_turns")).alias("node"))
    )


class _BlockLayout:
    """Column layout of a block, with expressions describing the prefix that each ROLLUP group represents."""

    def __init__(self, width: int):
        self.width = width
        self.names = [f"turn_{slot}" for slot in range(width)]
        self.turn_ids = array(*self.names)
        self.slots_used = width - bit_count(grouping_id())
        self.depth = col("block") * width + self.slots_used
        self.goes_on = ~col("is_last") | (col("n_turns") > self.slots_used)
        self.tokens_above = get("tokens", greatest(self.slots_used - 1, lit(0)))

    def pivot(self, steps: DataFrame) -> DataFrame:
        """Pivot steps to one row per ``block`` with turn ids, ``n_turns``, ``is_last`` and cumulative ``tokens``."""
        # Assign a conversation's end marker to the same block as its last turn.
        position = greatest(col("place") - col("is_end").cast("long"), lit(0))
        indexed_steps = steps.withColumns(
            {"block": floor(position / self.width), "slot": position % self.width}
        )
        slot, slots = col("slot"), range(self.width)
        ids = [
            struct(
                *[
                    F.max(when(slot == n, col(half))).alias(half)
                    for half in _HASH_COLUMNS
                ]
            )
            for n in slots
        ]
        cumulative_tokens = [
            F.sum(when(slot < n, col("tokens")).otherwise(0))
            for n in range(self.width + 1)
        ]
        n_turns = count_if(~col("is_end"))
        return indexed_steps.groupBy("conv_id", "block").agg(
            *[when(n_turns > n, ids[n]).alias(self.names[n]) for n in slots],
            n_turns.cast("int").alias("n_turns"),
            bool_or("is_end").alias("is_last"),
            array(*cumulative_tokens).alias("tokens"),
        )

    def hash_of(self, n_turns: Column, half: str) -> Column:
        """Return one 64-bit half of the hash of a block's first ``n_turns`` turns, or 0 if there are none."""
        turn_ids = F.slice(self.turn_ids, 1, n_turns)
        return when(n_turns > 0, xxhash64(lit(half), "block", turn_ids)).otherwise(0)

    def node(self, n_turns: Column) -> Column:
        """Return the id of the node reached from ``prior`` after a block's first ``n_turns`` turns."""
        halves = [
            col("prior")[half].bitwiseXOR(self.hash_of(n_turns, half)).alias(half)
            for half in _HASH_COLUMNS
        ]
        return struct(*halves)

    def roll_up(self, blocks: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate conversations by prefix into ``node``, ``parent``, ``conv_id``, ``depth`` and ``aggregates``."""
        agg_exprs = [
            aggregate.alias(name)
            for name, aggregate in {"conv_id": F.min("conv_id"), **aggregates}.items()
        ]
        groups = blocks.rollup("block", "prior", *self.names).agg(
            self.slots_used.alias("used"), *agg_exprs
        )
        n_slots = col("used")
        depth = col("block") * self.width + col("used")
        # Drop groups that duplicate the prior node or represent slots past the end of a conversation.
        prefixes = groups.filter(
            (depth == 0) & (n_slots == 0) | get(self.turn_ids, n_slots - 1).isNotNull()
        )
        parent = when(depth > 0, self.node(n_slots - 1)).alias("parent")
        return prefixes.select(
            self.node(n_slots).alias("node"),
            parent,
            "conv_id",
            depth.alias("depth"),
            *aggregates,
        )


def _numbered_steps(
    turns: DataFrame,
    conversations: DataFrame | None,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Return each turn's zero-based ``place``, ``tokens`` and 120-bit id, then one ``is_end`` row per conversation."""
    role = null_to_empty(col("role"))
    text = null_to_empty(col("text"))
    conv_id = col("conv_id").cast("long")
    digest = sha2(concat_ws(":", octet_length(role), role, text), 256)
    n_tokens = coalesce(count_tokens(text).cast("long"), lit(0))
    hashed = turns.select(
        conv_id, "turn", digest.alias("digest"), n_tokens.alias("tokens")
    )
    halves = {
        half: conv(substring("digest", pos, 15), 16, 10).cast("long")
        for half, pos in zip(_HASH_COLUMNS, (1, 16))
    }
    turn_steps = materialize_to_parquet(hashed.withColumns(halves).drop("digest"))

    conv_ids = turn_steps.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id))
    end_markers = conv_ids.distinct().withColumns(
        {"tokens": lit(0), "is_end": lit(True)}
    )
    steps = turn_steps.withColumn("is_end", lit(False)).unionByName(
        end_markers, allowMissingColumns=True
    )
    return number_rows(
        steps.filter("conv_id is not null"),
        ["is_end", "turn", *_HASH_COLUMNS],
        "place",
        ["conv_id"],
        start=0,
    )


def _chain_blocks(blocks: DataFrame, layout: _BlockLayout) -> DataFrame:
    """Add each block's ``prior`` node and make its ``tokens`` cumulative from the start of the conversation.

    Running totals are computed within each chunk of blocks (``stretch``) and then offset by the totals of preceding
    chunks, so a very long conversation is distributed across many tasks.
    """
    agg_fns = {"high": bit_xor, "low": bit_xor, "total": F.sum}
    chunk_size = ROWS_PER_TASK.value(blocks.sparkSession)
    block_cols = {
        half: layout.hash_of(col("n_turns"), half) for half in _HASH_COLUMNS
    } | {"total": element_at("tokens", -1)}
    chunked = blocks.withColumns(
        block_cols | {"stretch": floor(col("block") / chunk_size)}
    )

    chunk_window = Window.partitionBy("conv_id").orderBy("stretch")
    chunk_offsets = (
        chunked.groupBy("conv_id", "stretch")
        .agg(
            count("*").alias("n_blocks"),
            *[agg(name).alias(name) for name, agg in agg_fns.items()],
        )
        .filter(col("n_blocks") == chunk_size)
        .select(
            "conv_id",
            (col("stretch") + 1).alias("stretch"),
            struct(
                *[
                    agg(name).over(chunk_window).alias(name)
                    for name, agg in agg_fns.items()
                ]
            ).alias("carried"),
        )
    )
    preceding = (
        Window.partitionBy("conv_id", "stretch")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials = {
        name: (
            coalesce(col("carried")[name], lit(0)),
            coalesce(agg(name).over(preceding), lit(0)),
        )
        for name, agg in agg_fns.items()
    }
    prior = struct(
        *[
            partials[half][0].bitwiseXOR(partials[half][1]).alias(half)
            for half in _HASH_COLUMNS
        ]
    )
    return (
        chunked.join(chunk_offsets, ["conv_id", "stretch"], "left")
        .select(
            *blocks.columns,
            prior.alias("prior"),
            sum(partials["total"]).alias("offset"),
        )
        .withColumn(
            "tokens", transform("tokens", lambda n_tokens: n_tokens + col("offset"))
        )
        .drop("offset")
    )


def _find_branch_points(blocks: DataFrame, layout: _BlockLayout) -> DataFrame:
    """Find where each conversation diverges from all those with smaller ids, omitting any that never diverge.

    A node's owner is the conversation with the smallest id that passes through it. A conversation owns its nodes from
    depth ``own_from`` onwards, after a prefix of ``shared_tokens`` tokens owned by ``leaves_conv_id``. ``owns_leaf``
    is true if its terminal node has no children.
    """
    nodes = materialize_to_parquet(
        layout.roll_up(
            blocks, above=F.max(layout.tokens_above), is_leaf=~bool_or(layout.goes_on)
        )
    )
    branch_points = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_from"),
        F.min("above").alias("shared_tokens"),
        bool_or("is_leaf").alias("owns_leaf"),
        *[min_by(col("parent")[half], "depth").alias(half) for half in _HASH_COLUMNS],
    )
    owners = nodes.filter("not is_leaf").select(
        "node.*", col("conv_id").alias("leaves_conv_id")
    )
    return salted_join(
        materialize_to_parquet(branch_points), owners, _HASH_COLUMNS, "conv_id"
    ).drop(*_HASH_COLUMNS)
