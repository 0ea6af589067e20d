"""Score document quality with a sparse ensemble of interpretable rules (Friedman and Popescu, 2008).

Boosted trees are trained on text statistics, each tree path becomes a conjunctive rule, and a lasso selects a small
subset of the rules. The model compiles to a single column expression, so scoring is a scan that runs in the JVM.
Texts are never truncated, duplicate rows get identical scores, empty input gives empty output, and other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    exp,
    get,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from docflow.functions.evaluation import block_filter_pushdown, bind_once
from docflow.functions.text import null_to_empty
from docflow.llm.fitting import Condition, fit_boosted_trees, fit_lasso_logistic
from docflow.llm.training import sample_labelled_documents

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "echoed_word_share",
    "distinct_line_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "symbol_share",
)


def text_statistics(text: Column) -> Column:
    """Compute a struct of language-independent ``STATISTICS`` over the full text. Null is treated as empty."""

    def split_text(full_text: Column) -> Column:
        return struct(
            F.length(full_text).alias("length"),
            array_remove(split(full_text, r"\s+"), "").alias("words"),
            array_remove(split(full_text, "\n"), "").alias("lines"),
            # Prose is mostly lowercase letters and whitespace, so strip those before counting other character classes.
            regexp_replace(full_text, r"[\p{Ll}\s\p{Lo}\p{M}]+", "").alias("marks"),
        )

    def compute_statistics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        marks = parts["marks"]
        length = parts["length"]

        def ratio(count: Column, total: Column) -> Column:
            return count / greatest(total, lit(1))

        def word_ratio(subset: Column) -> Column:
            return ratio(size(subset), size(words))

        def char_ratio_excluding(pattern: str) -> Column:
            return ratio(F.length(regexp_replace(marks, pattern, "")), length)

        values = {
            "words": size(words).cast("double"),
            "word_length": ratio(length, size(words)),
            "words_per_line": ratio(size(words), size(lines)),
            "short_word_share": word_ratio(
                F.filter(words, lambda word: octet_length(word) <= 3)
            ),
            "distinct_word_share": word_ratio(array_distinct(words)),
            "echoed_word_share": word_ratio(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            "distinct_line_share": ratio(size(array_distinct(lines)), size(lines)),
            "capital_share": char_ratio_excluding(r"\P{Lu}+"),
            "digit_share": char_ratio_excluding(r"\P{N}+"),
            "stop_share": char_ratio_excluding(r"[^.,]+"),
            "symbol_share": char_ratio_excluding(r"[\p{L}\p{N}.,]+"),
        }
        return struct(*[values[name].alias(name) for name in STATISTICS])

    return bind_once(bind_once(null_to_empty(text), split_text), compute_statistics)


@dataclass(frozen=True)
class Rule:
    """A rule that adds ``weight`` to the log-odds of good quality when all its conditions hold."""

    conditions: tuple[Condition, ...]
    weight: float

    def fires(self, statistics: Column) -> Column:
        predicates = [
            (statistics[STATISTICS[i]] > threshold) == above
            for i, above, threshold in self.conditions
        ]
        return reduce(and_, predicates)

    def __str__(self) -> str:
        clauses = [
            f"{STATISTICS[i]} {'>' if above else '<='} {threshold:.4g}"
            for i, above, threshold in self.conditions
        ]
        return f"{self.weight:+.2f} if {' and '.join(clauses)}"


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over rules, ordered by descending absolute weight."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good quality. Null is scored as empty, so the result is never null."""

        def compute_log_odds(statistics: Column) -> Column:
            terms = [
                when(rule.fires(statistics), rule.weight).otherwise(0.0)
                for rule in self.rules
            ]
            return aggregate(
                array(lit(self.intercept), *terms),
                lit(0.0),
                lambda total, term: total + term,
            )

        return 1 / (1 + exp(-bind_once(text_statistics(text), compute_log_odds)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 5e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a rule ensemble on the documents listed in ``labels`` (the id column and ``label``: 1 good, 0 bad).

    Statistics for at most ``max_training_rows`` labelled documents are deduplicated and collected to the driver. A
    larger ``penalty`` selects fewer rules. With a single class or no labels, every text's score is the smoothed
    fraction of positive labels.
    """
    sample = sample_labelled_documents(
        docs, labels, max_training_rows, id_col, text_col
    )
    statistics = block_filter_pushdown(
        sample.select("label", text_statistics(col("text")).alias("statistics")),
        "statistics",
    )
    deduplicated = statistics.select("label", "statistics.*").distinct()
    table = (
        deduplicated.orderBy(xxhash64(*deduplicated.columns))
        .limit(max_training_rows)
        .toArrow()
    )
    features = np.column_stack([table[name].to_numpy() for name in STATISTICS])
    targets = table["label"].to_numpy()

    trees = fit_boosted_trees(
        features, targets, n_trees, depth, learning_rate=0.1, feature_share=0.6
    ).trees
    candidates = _deduplicate_rules(
        (path for tree in trees for path in tree.paths()), features
    )
    rule_matrix = (
        np.array(list(candidates.values()), bool)
        .reshape(len(candidates), len(features))
        .T
    )
    intercept, weights = fit_lasso_logistic(rule_matrix, targets, penalty)
    rules = [
        Rule(conditions, float(weight))
        for conditions, weight in zip(candidates, weights)
        if weight
    ]
    return QualityModel(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def _deduplicate_rules(
    paths: Iterable[tuple[Condition, ...]], features: np.ndarray
) -> dict[tuple, np.ndarray]:
    """Map each path to a boolean mask of the rows it matches, keeping only the shortest path per distinct mask."""
    rules_by_mask: dict[bytes, tuple] = {}
    for path in sorted(
        {tuple(sorted(path)) for path in paths}, key=lambda path: (len(path), path)
    ):
        mask = np.logical_and.reduce(
            [(features[:, i] > threshold) == above for i, above, threshold in path]
        )
        rules_by_mask.setdefault(np.packbits(mask).tobytes(), (path, mask))
    return dict(rules_by_mask.values())
