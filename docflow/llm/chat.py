"""Formatting conversations for fine-tuning, with a loss mask, and reading them back. Built-in functions only.

Texts of any length are kept whole, an empty table gives no conversation, and other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    decode,
    encode,
    floor,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from docflow.functions.evaluation import bind_once
from docflow.functions.text import null_to_empty
from docflow.llm.reply_trees import (
    BRANCH_COLUMNS,
    ReplyTrees,
    select_best_branches,
    with_contents,
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class ChatTemplate:
    """``begin``, then ``turn_start``, role, ``role_end``, text and ``turn_end`` for each turn, then ``end``.

    Within roles and texts a backslash is doubled, and every marker and ``reserved`` string gets one after its first
    character, so that no text can end its turn or pose as another speaker.
    """

    begin: str = "<s>"
    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        openers = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or openers & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string has two or more characters, no backslash, and no other starts in it."
            )
        if any(
            sum(other.startswith(control) for other in self.controls) > 1
            for control in self.controls
        ):
            raise ValueError("No control string may begin with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.turn_start,
            self.role_end,
            self.turn_end,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """The text without any control string in it. Null counts as empty."""
        escaped = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in ("\\", *self.controls)
        ]
        # One class rules out nearly every character before any of the alternatives is tried.
        openers = "".join(sorted({first for first, _ in escaped}))
        alternatives = "|".join(f"(?<={first})(?={rest})" for first, rest in escaped)
        return regexp_replace(
            null_to_empty(text), f"[{openers}](?:{alternatives})", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """The text as it was before ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The turns of a formatted conversation, as structs of ``role`` and ``text``."""

        def turn(fields: Column) -> Column:
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        pieces = F.filter(
            split(formatted, re.escape(self.turn_start)), lambda _, place: place > 0
        )
        field_ends = f"{re.escape(self.role_end)}|{re.escape(self.turn_end)}"
        return transform(
            pieces, lambda piece: bind_once(split(piece, field_ends), turn)
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """The unescaped text under each span of the loss mask."""

        # At four bytes per character, a span is cut out without walking over all the text before it.
        def cut(wide: Column, span: Column) -> Column:
            content = substring(
                wide,
                (4 * span["start"] + 1).cast("int"),
                (4 * span["length"]).cast("int"),
            )
            return self.unescape(
                decode(concat(lit(_BYTE_ORDER_MARK), content), "UTF-32")
            )

        return bind_once(
            encode(formatted, "UTF-32"),
            lambda wide: transform(loss_spans, lambda span: cut(wide, span)),
        )


def format_reply_trees(
    trees: ReplyTrees,
    template: ChatTemplate = ChatTemplate(),
    per_tree: int | None = 1,
    turns_per_row: int | None = None,
) -> DataFrame:
    """One conversation for each branch that ``best_branches`` chooses from the ``trees``.

    The columns are ``tree_id``, ``branch``, ``branch_score``, ``part``, ``message_ids``, ``formatted`` and
    ``loss_spans``: the ``start`` (from 0) and ``length``, in code points of ``formatted``, of each text by a trained
    role. A null role or text is empty.

    With ``turns_per_row``, a longer conversation goes on in further rows, which give all of it when they are joined in
    order of ``part`` (from 0), and no task holds a hot path whole. Without it, each path is one row.
    """
    if turns_per_row is not None and turns_per_row < 1:
        raise ValueError("A row has at least one turn.")
    filled = with_contents(select_best_branches(trees, per_tree), trees)
    return reduce(
        DataFrame.unionByName,
        [_format_branches(members, template, turns_per_row) for members in filled],
    )


def _format_branches(
    members: DataFrame, template: ChatTemplate, turns_per_row: int | None
) -> DataFrame:
    def part_of(position: str) -> Column:
        return floor((col(position) - 1) / (turns_per_row or col("n_messages")))

    begin = when(col("part") == 0, template.begin).otherwise("")
    end = when(col("part") == part_of("n_messages"), template.end).otherwise("")
    head = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    turns = members.withColumns(
        {
            "head": head,
            "text": template.escape(col("text")),
            "part": part_of("position"),
        }
    )
    in_row = Window.partitionBy("tree_id", "branch", "part").orderBy("position")
    so_far = in_row.rowsBetween(Window.unboundedPreceding, 0)
    written = F.sum(length("head") + length("text") + len(template.turn_end)).over(
        so_far
    ) + length(begin)
    start = written - len(template.turn_end) - length("text")
    span = struct(start.alias("start"), length("text").cast("long").alias("length"))
    turn = struct(
        "position",
        "message_id",
        concat("head", "text", lit(template.turn_end)).alias("content"),
        when(col("role").isin(*template.trained_roles), span).alias("span"),
    )
    rows = turns.withColumn("turn", turn).groupBy(*BRANCH_COLUMNS, "part")
    return rows.agg(sort_array(collect_list("turn")).alias("turns")).select(
        "tree_id",
        "branch",
        "branch_score",
        "part",
        col("turns.message_id").alias("message_ids"),
        concat(begin, array_join("turns.content", ""), end).alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
    )


def hash_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read conversations of one row each back, for comparing them with their source without moving either.

    Gives ``tree_id``, ``branch``, ``n_turns``, ``turns_sha256`` (of each turn's role and text, with a line feed after
    both), ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask) and ``formatted_chars``.
    """

    def plain(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    read = conversations.select(
        "tree_id",
        "branch",
        length("formatted").cast("long").alias("formatted_chars"),
        template.read_turns(col("formatted")).alias("turns"),
        array_join(template.read_masked(col("formatted"), col("loss_spans")), "").alias(
            "trained"
        ),
    )
    return read.select(
        "tree_id",
        "branch",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(transform("turns", plain), ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
