"""Test license notice detection against SQL, and SPDX expression evaluation against Python's operator precedence."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from docflow.llm import jobs, licenses, sql
from docflow.llm.license_expressions import (
    RESTRICTIVENESS,
    UNKNOWN_RESTRICTIVENESS,
    evaluate,
)
from tests.llm.support import (
    query_duckdb,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def test_core_notices_match_sql(spark, samples):
    results = collect_rows(jobs.scan_licenses(spark, str(samples / "sf0.01")))
    for row in results:
        labels = row.pop("labels")
        score = row.pop("score")
        assert set(row["base_labels"].split(",")) - {""} <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)
    assert any(row["n_base"] for row in results)
    assert_same_rows(
        results,
        query_duckdb(samples / "sf0.01", sql.get_statement("core_license_notices")),
        "doc_id",
    )


def test_detects_notices_and_spdx_tags_in_synthetic_documents(spark):
    texts = {
        1: "# Released UNDER the\n#   MIT-License. cc by nc/CC_BY_NC",
        2: "thunder the mit license, under the mit licensed, écc by nc",
        3: "é /* SPDX-License-Identifier: (MIT OR GPL-2.0+) AND Apache-2.0 */\n<!-- spdx-license-identifier: ISC -->",
        4: "SPDX-License-Identifier: MIT AND\nGPL-3.0",
        5: f"{generate_text(1, 50_000)} Apache License, Version 2.0",
        6: "SPDX-License-Identifier: MIT " * 3000,
    }
    docs_df = create_documents_df(
        spark, [*texts.items(), *make_edge_case_documents()], clashing=True
    )
    scans = dict(docs_df.select("doc_id", licenses.scan(col("text"))).collect())
    assert [(finding.word, *finding.labels) for finding in scans[1].findings] == [
        (1, "mit"),
        (5, "cc-by-nc"),
        (8, "cc-by-nc"),
    ]
    assert (scans[1].n_words, scans[1].labels, scans[1].score) == (
        11,
        ["cc-by-nc", "mit"],
        0.9,
    )
    assert [finding.expression for finding in scans[3].findings] == [
        "(MIT OR GPL-2.0+) AND Apache-2.0",
        "ISC",
    ]
    assert (scans[3].labels, scans[3].score) == (
        ["apache-2", "gpl-2", "isc", "mit"],
        0.15,
    )
    assert (scans[4].labels, scans[4].score) == (
        ["unreadable"],
        UNKNOWN_RESTRICTIVENESS,
    )
    assert (
        scans[5].findings[0].word == 50_000
        and len(scans[6].findings) == 3000
        and scans[6].labels == ["mit"]
    )
    assert (
        all(
            scans[doc_id][1:] == ([], [], 0)
            for doc_id in scans.keys() - {1, 3, 4, 5, 6}
        )
        and scans[9001].n_words == 0
    )
    assert (
        create_documents_df(spark, []).select(licenses.scan(col("text"))).collect()
        == []
    )


def test_prose_is_not_labelled_as_a_license(spark):
    expected = {
        "The SPDX license identifier is MIT.": ([], 0),
        "SPDX-License-Identifier: MIT and see the file COPYING": (["mit"], 0.1),
        "SPDX-License-Identifier: ISC or MIT with thanks.": (["isc", "mit"], 0.1),
        "SPDX-License-Identifier: see below": (["unreadable"], UNKNOWN_RESTRICTIVENESS),
        "SPDX-License-Identifier: MIT AND Unheard-Of-1.0": (
            ["unreadable"],
            UNKNOWN_RESTRICTIVENESS,
        ),
        '"SPDX-License-Identifier": "MIT and EUPL-1.2"': (
            ["eupl-1.2", "mit"],
            UNKNOWN_RESTRICTIVENESS,
        ),
    }
    results = (
        create_documents_df(spark, list(enumerate(expected)))
        .select("text", licenses.scan(col("text")))
        .collect()
    )
    assert {text: (scan.labels, scan.score) for text, scan in results} == expected


@pytest.mark.parametrize(
    ("expression", "value"),
    [
        ("GPL-2.0-only WITH Classpath-exception-2.0 or AGPL-3.0", 0.45),
        ("CC-BY-NC-SA-4.0. See the file COPYING", 0.9),
        ("LicenseRef-Own", UNKNOWN_RESTRICTIVENESS),
        ("(" * 5000 + "MIT" + ")" * 5000, 0.1),
    ],
    ids=["exception", "prose", "unknown", "deep"],
)
def test_expression_restrictiveness(expression, value):
    assert evaluate(expression).restrictiveness == pytest.approx(value)


@pytest.mark.parametrize(
    "expression", ["", "()", "(MIT", "OR MIT", "MIT OR OR ISC", "(MIT OR ISC) WITH x"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)


@given(
    st.recursive(
        st.sampled_from(["mit", "apache", "lgpl", "gpl", "agpl"]),
        lambda inner: inner.map("({})".format)
        | st.tuples(inner, st.sampled_from(["and", "or"]), inner).map(" ".join),
    ),
    st.floats(0, 1),
)
def test_restrictiveness_threshold_matches_boolean_evaluation(expression, threshold):
    acceptable = {name: value <= threshold for name, value in RESTRICTIVENESS.items()}
    assert (evaluate(expression).restrictiveness <= threshold) == eval(
        expression, acceptable
    )
