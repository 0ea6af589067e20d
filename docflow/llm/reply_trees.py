"""Turning trees of replies into conversations, with built-in functions only.

Each self-join doubles how far every message looks towards its root, so a path of a thousand messages takes ten. Only
ids and scores take part. The branches are ranked once their totals are known, and only the chosen ones are then spelt
out, by the same jumps in reverse; a tree's paths are never all held at once. The texts stay where they lie until then.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
    when,
)

from docflow.operators.joins import join_hot_keys, find_hot_keys, salted_join
from docflow.operators.ordering import number_rows, top_per_group
from docflow.session import materialize_to_parquet

_MESSAGE_KEY = ["tree_id", "message_id"]
_SLOT_KEY = ["tree_id", "slot"]
_CONTENT_COLUMNS = ["role", "text"]
BRANCH_COLUMNS = ["tree_id", "branch", "branch_score", "n_messages"]


class ReplyTrees(NamedTuple):
    """Messages in two tables, so that the trees can be walked without moving any text.

    ``links`` has one row per message: ``tree_id``, ``message_id``, ``parent_id``, ``score``, ``slot`` and ``nth``.
    ``contents`` has ``tree_id``, ``slot``, ``role`` and ``text``. A slot is what a scan can tell of a row's place;
    a message says what the ``nth`` row of its slot does, counted from 1 by role and text.
    """

    links: DataFrame
    contents: DataFrame


def build_reply_trees(messages: DataFrame) -> ReplyTrees:
    """The trees in rows of ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

    A null or NaN score counts as 0. A row with a null tree or id is no message. Of rows that share tree and id, the
    best scored counts, and of those the first by parent, role and text.
    """
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0))
    rows = messages.select(
        *_MESSAGE_KEY, "parent_id", *_CONTENT_COLUMNS, score.alias("score")
    ).dropna(subset=_MESSAGE_KEY)
    rows = rows.withColumn("slot", struct("message_id", "parent_id", "score"))
    links = top_per_group(
        rows.drop(*_CONTENT_COLUMNS),
        _MESSAGE_KEY,
        [desc("score"), "parent_id"],
        1,
        "nth",
    )
    return ReplyTrees(
        materialize_to_parquet(links), rows.select(*_SLOT_KEY, *_CONTENT_COLUMNS)
    )


def build_reply_chains(turns: DataFrame) -> ReplyTrees:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as messages, each of which replies to the one before it.

    Every row with a ``conv_id`` is a message, also a repeated one. Equal turns are ordered by role, then text; null
    turns come last.
    """
    rows = turns.select(
        col("conv_id").alias("tree_id"), struct("turn").alias("slot"), *_CONTENT_COLUMNS
    )
    rows = rows.filter("tree_id is not null")
    places = number_rows(
        rows.select(*_SLOT_KEY),
        [asc_nulls_last("slot.turn")],
        "message_id",
        within=["tree_id"],
    )
    links = number_rows(places, ["message_id"], "nth", within=_SLOT_KEY)
    parent = nullif(col("message_id") - 1, lit(0))
    return ReplyTrees(
        materialize_to_parquet(
            links.withColumns({"parent_id": parent, "score": lit(0.0)})
        ),
        rows,
    )


def select_best_branches(trees: ReplyTrees, per_tree: int | None = 1) -> DataFrame:
    """The messages on the ``per_tree`` best root-to-leaf paths of each tree, or on all paths if that is None.

    The result has ``tree_id``, ``branch`` (its rank, from 1), ``branch_score``, ``n_messages``, ``position`` (from 1)
    and ``message_id``. A branch scores the mean of its messages; ties go to the longer branch, then to the smaller leaf
    id. A message whose parent is null or missing is a root. One whose ancestors form a cycle is on no path.
    """
    rooted, jumps = _compute_ancestors(trees.links)

    parents = trees.links.select(
        "tree_id", col("parent_id").alias("message_id")
    ).distinct()
    leaves = rooted.join(parents, _MESSAGE_KEY, "left_anti").withColumn(
        "branch_score", col("total") / col("position")
    )
    order = [desc("branch_score"), desc("position"), "message_id"]
    if per_tree is None:
        chosen = number_rows(
            materialize_to_parquet(leaves), order, "branch", within=["tree_id"]
        )
    else:
        chosen = top_per_group(leaves, ["tree_id"], order, per_tree, "branch")

    chosen = chosen.withColumns(
        {"branch": col("branch").cast("long"), "n_messages": col("position")}
    )
    members = chosen.select(*BRANCH_COLUMNS, "position", "message_id")
    for level, jump in reversed(list(enumerate(jumps))):
        # A message is on no more branches than are chosen, so only without a limit can it be a hot key.
        jumped = (
            members.join(jump, _MESSAGE_KEY, "left")
            if per_tree
            else salted_join(
                materialize_to_parquet(members), jump, _MESSAGE_KEY, "branch"
            )
        )
        members = _with_ancestors(jumped, 2**level)
    return members


def with_contents(members: DataFrame, trees: ReplyTrees) -> list[DataFrame]:
    """The ``members`` of branches with their ``role`` and ``text``, in one or two tables that share no tree.

    The texts of ordinary trees are shuffled once, by tree, so grouping them by branch takes no further shuffle.
    Those of hot trees are spread over all tasks by message.
    """
    members = members.join(
        trees.links.select(*_MESSAGE_KEY, "slot", "nth"), _MESSAGE_KEY
    )
    hot = find_hot_keys(trees.contents, ["tree_id"])
    if hot is None:
        return [_attach_contents_by_tree(members, trees.contents)]

    members, contents = (
        join_hot_keys(rows, hot, ["tree_id"])
        for rows in (materialize_to_parquet(members), trees.contents)
    )
    ways = (
        (_attach_contents_by_tree, isnull("_splits")),
        (_attach_contents_by_message, isnotnull("_splits")),
    )
    return [
        fill(*[rows.filter(part).drop("_splits") for rows in (members, contents)])
        for fill, part in ways
    ]


def _attach_contents_by_tree(members: DataFrame, contents: DataFrame) -> DataFrame:
    """Sort each content just before the members that want it. A join would insist on a shuffle by all its keys."""
    both = contents.unionByName(members, allowMissingColumns=True).repartition(
        "tree_id"
    )
    contents_first = asc_nulls_first("branch")
    nth = row_number().over(
        Window.partitionBy(*_SLOT_KEY).orderBy(contents_first, *_CONTENT_COLUMNS)
    )
    message = (
        Window.partitionBy(*_SLOT_KEY, "nth")
        .orderBy(contents_first)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        both.withColumn("nth", coalesce("nth", nth))
        .withColumns({name: first(name).over(message) for name in _CONTENT_COLUMNS})
        .filter("branch is not null")
    )


def _attach_contents_by_message(members: DataFrame, contents: DataFrame) -> DataFrame:
    return salted_join(
        members,
        number_rows(contents, _CONTENT_COLUMNS, "nth", within=_SLOT_KEY),
        [*_SLOT_KEY, "nth"],
        "branch",
        "inner",
    )


def _compute_ancestors(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each rooted message's ``position`` and ``total`` score; and for n = 0, 1, ... its ``ancestor`` 2**n steps up."""
    parents = messages.select(
        "tree_id",
        col("message_id").alias("parent_id"),
        col("message_id").alias("ancestor"),
    )
    linked = salted_join(messages, parents, ["tree_id", "parent_id"], "message_id")
    level = materialize_to_parquet(
        linked.selectExpr(*_MESSAGE_KEY, "ancestor", "1L as position", "score as total")
    )
    rooted, jumps, climbing_before = [], [], None
    while True:
        rooted.append(level.filter("ancestor is null"))
        climbing = level.filter("ancestor is not null")
        # While any message can still reach a root, some do in every pass; what is left after that hangs on a cycle.
        if (count := climbing.count()) in (0, climbing_before):
            return reduce(DataFrame.unionByName, rooted), jumps
        jumps.append(climbing.select(*_MESSAGE_KEY, "ancestor"))
        above = reduce(DataFrame.unionByName, rooted, climbing).select(
            "tree_id",
            col("message_id").alias("ancestor"),
            struct("ancestor", "position", "total").alias("above"),
        )
        sums = [
            (col(name) + col("above")[name]).alias(name)
            for name in ("position", "total")
        ]
        joined = salted_join(
            climbing, above, ["tree_id", "ancestor"], "message_id", "inner"
        )
        level = materialize_to_parquet(
            joined.select(*_MESSAGE_KEY, "above.ancestor", *sums)
        )
        climbing_before = count


def _with_ancestors(members: DataFrame, steps: int) -> DataFrame:
    """Add to each branch the ``ancestor`` that is ``steps`` above each of its members, where there is one."""
    here = struct("position", "message_id")
    above = struct(
        (col("position") - steps).alias("position"), col("ancestor").alias("message_id")
    )
    both = when(isnull("ancestor"), array(here)).otherwise(array(here, above))
    return members.select(*BRANCH_COLUMNS, inline(both))
