"""Removing boilerplate lines by the templates that they share, with built-in functions only.

Lines are parsed as a log parser does it (He et al., 2017). A tree of fixed depth sorts them by token count and leading
tokens, of which the rarest goes to a wildcard child, and within a leaf the fields that vary become wildcards. Unlike
that parser, this one does not depend on the order of the lines: a field is constant if it is about as common in its
leaf as most other fields of its line.

One rule holds for lines of every length: once enough different texts have a template, the text with the smallest id
keeps its lines and all others lose theirs. So no content leaves the corpus altogether.

A token is a run of characters other than ASCII white space, and one with a digit is a wildcard from the start. Lines,
leaves and templates travel as 64-bit hashes; tokens leave the scan only for lines that share their leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from docflow.functions.evaluation import block_filter_pushdown, bind_once
from docflow.llm.rows import KEY, key_columns, pack_rows
from docflow.operators.joins import sparse_left_join, adaptive_join, apply_bloom_filter
from docflow.session import materialize

WILDCARD = "<*>"
# A leaf of no more different lines fits one task, so its fields are counted there and never shuffled one by one.
_SMALL_LEAF = 256


@dataclass(frozen=True)
class TemplateTree:
    """When lines share a template, and when a template counts as boilerplate."""

    # A template recurs if this many different texts have it. Exact copies of a document count once.
    min_documents: int = 2
    # How many of a line's first tokens pick its leaf. One more among them goes to a wildcard child.
    leading_tokens: int = 3
    # The least share of a line's tokens that stay constant in its template.
    similarity: float = 0.8
    # A token that some of a template's texts lack, such as a name, is a variable unless this many texts have it.
    min_constant: int = 5

    def __post_init__(self):
        if (
            self.min_documents < 2
            or self.leading_tokens < 0
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "Needs at least two documents, no negative depth and a similarity above 0 and up to 1."
            )

    def paths(self, tokens: Column) -> dict[str, Column]:
        """The leaves that a line could reach: one for each level at which it might take the wildcard child."""
        levels = range(self.leading_tokens + 1)
        kept = {
            wild: [get(tokens, level) for level in levels if level != wild]
            for wild in levels
        }
        return {
            f"path_{wild}": xxhash64(size(tokens), lit(wild), *kept[wild])
            for wild in levels
        }

    def constants_needed(self, n_tokens: Column) -> Column:
        return ceil(F.round(n_tokens * self.similarity, 6)).cast("int")

    def template(self, common_fields: Column, n_tokens: Column) -> Column:
        """The hash of a line's constant fields, given its common ones by falling support; null if those are too few."""

        def constants(typical: Column) -> Column:
            least = F.least(typical, lit(self.min_constant))
            kept = F.filter(
                common_fields,
                lambda field: (2 * field["support"] > typical)
                & (field["support"] >= least),
            )
            return when(typical.isNotNull(), xxhash64(kept["field"]))

        return bind_once(
            get(common_fields, self.constants_needed(n_tokens) - 1)["support"],
            constants,
        )


def line_tokens(line: Column) -> Column:
    """A line's tokens, with a wildcard for each that has a digit. A line of nothing but such tokens keeps them."""
    masked = regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*+", WILDCARD)
    mixed = line.rlike(r"\d") & line.rlike(r"(?<!\S)[^\s\d]++(?!\S)")
    return array_remove(split(when(mixed, masked).otherwise(line), r"\s+"), "")


def find_boilerplate(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For each document that has lines of a recurring template: ``KEY`` and their numbers (from 0), ``boilerplate``."""
    lines = (
        docs.select(
            *key_columns(id_col, text_col),
            xxhash64(text_col).alias("copy"),
            col(text_col).alias("text"),
        )
        .select(*KEY, "copy", posexplode(split("text", "\n")).alias("number", "line"))
        .filter(col("line").rlike(r"\S"))
        .withColumn("wording", xxhash64("line"))
    )
    parsed = lines.withColumn("tokens", line_tokens(col("line")))
    tokens = col("tokens")
    traits = {"shape": xxhash64(tokens), "n_tokens": size(tokens), **tree.paths(tokens)}
    occurrences = materialize(parsed.withColumns(traits).drop("line", "tokens"))

    templated = adaptive_join(
        occurrences, _assign_templates(lines, occurrences, tree), ["shape"], "key_id"
    ).select(*KEY, "copy", "number", coalesce("template", "shape").alias("template"))
    recurring = (
        templated.groupBy("template", "copy")
        .agg(F.min("key_id").alias("key_id"))
        .groupBy("template")
        .agg(
            count("*").alias("texts"),
            F.min(struct("key_id", "copy"))["copy"].alias("first_copy"),
        )
        .filter(col("texts") >= tree.min_documents)
        .select("template", "first_copy")
    )
    found = adaptive_join(templated, recurring, ["template"], "key_id", "inner").filter(
        "copy != first_copy"
    )
    return found.groupBy(*KEY).agg(collect_set("number").alias("boilerplate"))


def _assign_templates(
    lines: DataFrame, occurrences: DataFrame, tree: TemplateTree
) -> DataFrame:
    """The ``template`` of each ``shape``, a sequence of tokens, that has enough fields in common with its leaf."""
    paths = list(tree.paths(col("tokens")))
    n_tokens = col("n_tokens")
    shapes = (
        occurrences.filter(tree.constants_needed(n_tokens) < n_tokens)
        .groupBy("shape", *paths)
        .agg(count_distinct("copy").alias("texts"), F.min("wording").alias("wording"))
    )
    # Of its possible leaves, a shape takes the one that most shapes could reach, and then the latest wildcard.
    routes = materialize(shapes).select(
        "shape", "texts", "wording", posexplode(array(paths)).alias("wild", "leaf")
    )
    shared = routes.groupBy("leaf").agg(count("*").alias("shapes")).filter("shapes > 1")
    members = materialize(
        adaptive_join(routes, shared, ["leaf"], "shape", "inner")
        .groupBy("shape", "texts", "wording")
        .agg(F.max(struct("shapes", "wild", "leaf")).alias("best"))
        .select(
            "shape",
            "texts",
            "wording",
            "best.leaf",
            (col("best.shapes") <= _SMALL_LEAF).alias("small"),
        )
    )

    def field_hashes(tokens: Column) -> Column:
        return transform(tokens, lambda token, place: xxhash64(place, token))

    # A shape is parsed from one of its wordings, fetched by a second scan so that the first need not keep any text.
    wordings = apply_bloom_filter(
        lines.select("wording", "line"), members, ["wording"]
    ).distinct()
    parsed = members.join(wordings, "wording").withColumn(
        "fields", field_hashes(line_tokens(col("line")))
    )
    parsed = materialize(
        parsed.drop("wording", "line").withColumn("n_tokens", size("fields"))
    )

    fields = _fields(parsed.filter("not small"))
    is_common = col("support") >= tree.min_documents
    common = (
        fields.groupBy("field").agg(F.sum("texts").alias("support")).filter(is_common)
    )
    in_large = adaptive_join(fields, common, ["field"], "shape", "inner")
    support = F.sum("texts").over(Window.partitionBy("leaf", "field"))
    in_small = _fields(parsed.filter("small").repartition("leaf")).withColumn(
        "support", support
    )
    return _build_templates(in_large, tree).union(
        _build_templates(in_small.filter(is_common), tree)
    )


def _fields(shapes: DataFrame) -> DataFrame:
    """One row for each of a shape's ``fields``, as a ``field`` that no other leaf has."""
    fields = shapes.withColumn("field", explode("fields")).drop("fields")
    return fields.withColumn("field", xxhash64("leaf", "field"))


def _build_templates(common_fields: DataFrame, tree: TemplateTree) -> DataFrame:
    return (
        common_fields.groupBy("leaf", "shape", "n_tokens")
        .agg(
            sort_array(collect_list(struct("support", "field")), asc=False).alias(
                "common"
            )
        )
        .select(
            "shape", tree.template(col("common"), col("n_tokens")).alias("template")
        )
        .filter("template is not null")
    )


def _strip_boilerplate_lines(
    docs: DataFrame, tree: TemplateTree, id_col: str, text_col: str
) -> DataFrame:
    """Every ``row`` as it was, with ``text``, what is left of its text, and ``n_removed``."""

    def without_boilerplate(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), "boilerplate")
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    text = col("row")[text_col]
    left = when(isnull("boilerplate"), text).otherwise(
        bind_once(split(text, "\n"), without_boilerplate)
    )
    marked = sparse_left_join(
        pack_rows(docs, id_col, text_col),
        find_boilerplate(docs, tree, id_col, text_col),
        KEY,
    )
    n_removed = coalesce(array_size("boilerplate"), lit(0))
    return marked.select("row", left.alias("text"), n_removed.alias("n_removed"))


def report_boilerplate(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, its text without boilerplate, ``n_lines`` before and ``n_removed``.

    Lines end at line feeds. Blank lines always stay, and so does a line that recurs only within one text. A null text
    stays null and has no lines, and a text of any length is read whole. Exact copies and repeated rows get equal
    results, and of texts with the same smallest id a hash picks the first. An empty table gives an empty result, and
    other columns may have any names.
    """
    n_lines = coalesce(array_size(split(col("row")[text_col], "\n")), lit(0))
    return _strip_boilerplate_lines(docs, tree, id_col, text_col).select(
        col("row")[id_col].alias(id_col),
        col("text").alias(text_col),
        n_lines.alias("n_lines"),
        "n_removed",
    )


def remove_boilerplate(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with the texts of ``report_boilerplate``, without the rows that were nothing but boilerplate."""
    stripped = block_filter_pushdown(
        _strip_boilerplate_lines(docs, tree, id_col, text_col), "text"
    )
    kept = stripped.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return kept.select(col("row").withField(text_col, col("text")).alias("row")).select(
        "row.*"
    )
