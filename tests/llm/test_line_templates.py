"""Test boilerplate removal with examples and against a pure-Python reference implementation of the template tree."""

import math
import re
from collections import Counter, defaultdict

import pytest

from docflow.llm import jobs, line_templates
from docflow.llm.line_templates import (
    TemplateTree,
    remove_boilerplate,
    report_boilerplate,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    query_duckdb,
    collect_row_counts,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def tokens_of(line: str) -> tuple:
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    return tuple(
        tokens if all(re.search("[0-9]", token) for token in tokens) else masked
    )


def reference_report(rows, tree=TemplateTree()) -> Counter:
    texts_by_pattern = defaultdict(set)
    support = Counter()
    texts_by_template = defaultdict(set)
    min_id_by_text = {}
    for doc_id, text in rows:
        min_id_by_text[text] = min(
            min_id_by_text.get(text, math.inf), math.inf if doc_id is None else doc_id
        )
        for pattern in filter(None, map(tokens_of, (text or "").split("\n"))):
            texts_by_pattern[pattern].add(text)

    def get_paths(pattern):
        depth = tree.leading_tokens + 1
        return [
            (
                wildcard_pos,
                len(pattern),
                pattern[:wildcard_pos] + pattern[wildcard_pos + 1 : depth],
            )
            for wildcard_pos in range(depth)
        ]

    path_counts = Counter(
        path for pattern in texts_by_pattern for path in get_paths(pattern)
    )

    def get_fields(pattern):
        leaf = max(get_paths(pattern), key=lambda path: (path_counts[path], path))
        return [(leaf, position, token) for position, token in enumerate(pattern)]

    def infer_template(pattern):
        supports = sorted(
            (support[field] for field in get_fields(pattern)), reverse=True
        )
        quantile_support = supports[
            math.ceil(round(tree.similarity * len(pattern), 6)) - 1
        ]
        min_support = max(
            tree.min_documents,
            min(quantile_support, tree.min_constant),
            quantile_support // 2 + 1,
        )
        return (
            pattern
            if quantile_support < min_support
            else tuple(
                field for field in get_fields(pattern) if support[field] >= min_support
            )
        )

    for pattern, texts in texts_by_pattern.items():
        support.update(dict.fromkeys(get_fields(pattern), len(texts)))
    for pattern, texts in texts_by_pattern.items():
        texts_by_template[infer_template(pattern)] |= texts
    matching_texts = {
        pattern: texts_by_template[infer_template(pattern)]
        for pattern in texts_by_pattern
    }
    canonical_texts = {
        pattern: min(candidates, key=min_id_by_text.get)
        for pattern, candidates in matching_texts.items()
        if len(candidates) >= tree.min_documents
    }

    def build_report_row(doc_id, text):
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line for line in lines if canonical_texts.get(tokens_of(line), text) == text
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return Counter(build_report_row(*row) for row in rows)


def page(n: int) -> str:
    """Generate a synthetic web page with a constant line, a line with varying numbers and one with a varying name."""
    byline = f"Comment posted by {generate_text(n, 1)}x in the general forum"
    return f"  Accept all\tcookies\r\n{generate_text(n)}\n\nPage {n} of 40, seen {n * 7}x\n{n} {n + 1}\n{byline}"


PAGES = [(n, page(n)) for n in range(1, 25)]
OTHER_DOCUMENTS = [
    *[(30 + n, f"{generate_text(30)}\n{generate_text(31)}") for n in range(9)],
    *[(40 + n, f"Only four pages say this\n{generate_text(40 + n)}") for n in range(4)],
    (50, "again and again\n" * 20),
    (51, "Comment posted by somebody who had much to-say"),
    (52, "Accept all cookies\n"),
    (None, page(53)),
    (1, page(1)),
    *make_edge_case_documents(),
]


def test_generalises_variable_fields_and_preserves_other_lines(spark):
    report = collect_row_counts(
        report_boilerplate(
            create_documents_df(spark, PAGES + OTHER_DOCUMENTS, clashing=True)
        )
    )
    assert report == reference_report(PAGES + OTHER_DOCUMENTS)
    assert report[7, f"{generate_text(7)}\n\n7 8", 6, 3] == 1
    assert {doc_id for doc_id, _, _, n_removed in report if n_removed} == {
        *range(2, 25),
        41,
        42,
        43,
        52,
        None,
    }


def test_skewed_lines_at_scale(spark, at_scale, monkeypatch):
    monkeypatch.setattr(line_templates, "_SMALL_LEAF", 4)
    assert collect_row_counts(
        report_boilerplate(create_documents_df(spark, PAGES + OTHER_DOCUMENTS[:17]))
    ) == reference_report(PAGES + OTHER_DOCUMENTS[:17])


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    row_counts = collect_row_counts(
        remove_boilerplate(
            create_documents_df(spark, PAGES + OTHER_DOCUMENTS, clashing=True)
        )
    )
    assert (
        row_counts[(1, page(1), *CONFLICTING_COLUMNS)] == 2
        and row_counts[(2, f"{generate_text(2)}\n\n2 3", *CONFLICTING_COLUMNS)] == 1
    )
    assert Counter(row[0] for row in row_counts.elements()) == Counter(
        doc_id for doc_id, _ in PAGES + OTHER_DOCUMENTS if doc_id != 52
    )


def test_deduplicates_shared_lines_of_any_length_but_not_identical_documents(spark):
    shared_lines = "\n".join(generate_text(100 + n, n) for n in (1, 4, 50, 51, 300))
    rows = [(n, f"{generate_text(n)}\n{shared_lines}") for n in (1, 2)] + [
        (n, generate_text(102, 80)) for n in (3, 4)
    ]
    assert collect_row_counts(
        remove_boilerplate(create_documents_df(spark, rows))
    ) == Counter([rows[0], (2, generate_text(2)), *rows[2:]])
    assert collect_row_counts(
        remove_boilerplate(
            create_documents_df(spark, rows), TemplateTree(min_documents=3)
        )
    ) == Counter(rows)


def test_template_matches_with_variable_token_at_any_position(spark):
    def make_documents(seed, n_before, n_after, names):
        line = (
            f"{generate_text(seed, n_before)} {{}} {generate_text(seed + 50, n_after)}"
        )
        return [
            (n, f"{generate_text(n)}\n{line.format(name)}")
            for n, name in enumerate(names, seed + 1)
        ]

    groups = [
        make_documents(100 * n, 30, 20, names)
        for n, names in enumerate(["AB", "AAB", "ABCD", "AAAAB"], 1)
    ]
    groups += [
        make_documents(1000 + 100 * n_before, n_before, 8, "ABCDEFGHIJKL")
        for n_before in range(5)
    ]
    expected = [
        row
        for first, *others in groups
        for row in (first, *[(n, generate_text(n)) for n, _ in others])
    ]
    assert collect_row_counts(
        remove_boilerplate(create_documents_df(spark, sum(groups, [])))
    ) == Counter(expected)


def test_job_matches_reference(spark, samples):
    rows = [
        tuple(row.values())
        for row in query_duckdb(
            samples / "sf0.01", "SELECT doc_id, text FROM documents"
        )
    ]
    assert collect_row_counts(
        jobs.strip_boilerplate(spark, str(samples / "sf0.01"))
    ) == reference_report(rows)


def test_empty_input_and_invalid_config(spark):
    assert report_boilerplate(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        TemplateTree(min_documents=1)
