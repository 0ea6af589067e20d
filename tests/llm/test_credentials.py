"""Test secret scanning with examples and against a brute-force pairwise reference. All credentials here are fake."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql.functions import col

from docflow.llm import jobs
from docflow.llm.credential_parts import KINDS
from docflow.llm.credentials import MAX_LINK_DISTANCE, redact_secrets, scan_secrets
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    query_duckdb,
    collect_row_counts,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

ACCESS = "AKIA" + "MADEUP0" * 2
RANDOM = "q7Zx0LmA9tRb4Kc2Vw8Ns1Yd"
HEX = "0123456789abcdef" * 2
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
TEXT_FRAGMENTS = [
    *(
        ACCESS,
        ACCESS[:15],
        RANDOM,
        HEX,
        HEX[1:],
        f"TOKEN = '{HEX}'",
        "token=secret: abcdefgh",
        "to\u212aen=abcdefgh",
    ),
    *(
        "user: ann",
        "pwd=h4nt",
        "host=db.example:54",
        "https://a.example/x",
        "ftp://bo:pw@b.example",
        "pass=${PW}",
    ),
    *(
        "\n",
        "\n\n",
        "\n[next]\n",
        "\r\n \r\n",
        "😀",
        generate_text(1, 8),
        generate_text(2, 30),
    ),
]


def find_high_confidence_spans(text: str) -> list[str]:
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, min_length)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def are_complementary(left, right) -> bool:
    return left.role != right.role and all(
        b.role in a.needs for a, b in ((left, right), (right, left)) if a.needs
    )


def reference_findings(text: str, max_distance: int) -> tuple:
    parts = sorted(
        (start, kind_index, end)
        for kind_index, kind in enumerate(KINDS)
        for start, end in kind.spans(text)
    )
    high_confidence = {
        (start, KINDS[kind_index].role, end)
        for start, kind_index, end in parts
        if not KINDS[kind_index].needs
    }
    parts = [
        (a, n, b)
        for a, n, b in parts
        if not KINDS[n].needs or (a, KINDS[n].role, b) not in high_confidence
    ]
    findings = []
    for start, kind_index, end in parts:
        kind, nearest_by_role = KINDS[kind_index], {}
        for distance, a, n, b in sorted(
            (max(a - end, start - b), a, n, b) for a, n, b in parts
        ):
            lines = [
                line.strip()
                for line in text[min(a, start) : max(a, start)].split("\n")[1:-1]
            ]
            if (
                0 <= distance <= max_distance
                and are_complementary(kind, KINDS[n])
                and not {"", "[next]"} & set(lines)
            ):
                nearest_by_role.setdefault(KINDS[n].role, (KINDS[n].name, a, b))
        if nearest_by_role or not kind.needs:
            findings.append(
                (kind.name, kind.role, start, end, frozenset(nearest_by_role.values()))
            )
    return tuple(findings)


def check(spark, rows, max_distance=MAX_LINK_DISTANCE):
    results = scan_secrets(
        create_documents_df(spark, rows, clashing=True), reach=max_distance
    ).collect()
    actual = Counter(
        (
            row[0],
            tuple(
                (*finding[:4], frozenset(map(tuple, finding.linked)))
                for finding in row[1]
            ),
        )
        for row in results
    )
    assert actual == Counter(
        (doc_id, reference_findings(text or "", max_distance)) for doc_id, text in rows
    )


def generate_random_documents(n_docs: int, n_fragments: int) -> list[tuple]:
    return [
        (n, " ".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n_fragments)))
        for n in range(n_docs)
    ]


def test_low_confidence_parts_require_nearby_complementary_part(spark):
    expected = {
        "pwd=h4nt": [],
        f"host=db.example and https://a.example/{RANDOM}": [],
        f"{RANDOM} at https://a.example": [],
        "user: ann\n\npwd=h4nt": [],
        "[one]\nuser=ann\n[two]\npwd=h4nt": [],
        "user=ann pwd=${PASSWORD}": [],
        "user=ann" + " " * 197 + "pwd=h4nt": [],
        "user=ann" + " " * 196 + "pwd=h4nt": [("account", "ann"), ("password", "h4nt")],
        f"😀 {ACCESS},{RANDOM}": [("access", ACCESS), ("random", RANDOM)],
        f"curl https://a.example/v1. token: {HEX}": [
            ("url", "a.example/v1"),
            ("assign", HEX),
            ("hex", HEX),
        ],
        "db://bo:pw@b.example:54/x": [
            ("url_user", "bo"),
            ("url_password", "pw"),
            ("url", "b.example:54/x"),
        ],
        '{"DB_HOST": "10.0.0.1", "DB_PASS": "a!b#"}': [
            ("host", "10.0.0.1"),
            ("password", "a!b#"),
        ],
    }
    texts = list(expected)
    results = scan_secrets(create_documents_df(spark, list(enumerate(texts)))).collect()
    assert {
        texts[n]: [
            (finding.kind, texts[n][finding.start : finding.end])
            for finding in findings
        ]
        for n, findings in results
    } == expected


def test_detects_secrets_in_cli_args_xml_netrc_headers_and_pem_blocks(spark):
    body = f"{'MadeUp' * 10}\n{'madeup' * 10}"
    token = "eyJmadeup.eyJmadeup.madeup-madeup-madeup"
    header, footer = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    full_credential = [("host", "db.example"), ("account", "ann"), ("password", "h4nt")]
    expected = {
        "sql --host db.example --user ann --db-password 'h4nt' --verbose": full_credential,
        "Give --user and --password flags, or --user NAME --password PASSWORD.": [],
        "sql --user ann --password --port5": [],
        "<server><Host>db.example</Host>\n<username> ann </username>\n<password>h4nt</password></server>": full_credential,
        "<username>ann</username><password>${env.PASSWORD}</password>": [],
        "<password>h4nt</password>": [],
        "machine db.example\r\n  login ann\r\n  password h4nt\r\n": full_credential,
        "machine learning login page password reset is broken": [],
        'curl -H "Authorization: Bearer made.up-1" https://a.example': [
            ("authorization", "made.up-1"),
            ("url", "a.example"),
        ],
        'curl -H "Authorization: Bearer YOUR_TOKEN" https://a.example': [],
        "Authorization: Basic bWFkZTp1cA==": [],
        f"{header}\nProc-Type: 4\n\n{body}\nup==\n{footer}": [
            ("private_key", f"Proc-Type: 4\n\n{body}\nup==")
        ],
        f"{header.replace('RSA ', '')}\n{body}\nand there the page ends": [
            ("private_key", body)
        ],
        f"A key file starts with {header} {generate_text(4)}": [],
        f"{header}\n...\n{footer}": [],
        f"The cookie is {token}.": [("web_token", token)],
    }
    texts = list(expected)
    results = scan_secrets(create_documents_df(spark, list(enumerate(texts)))).collect()
    assert {
        texts[n]: [
            (finding.kind, texts[n][finding.start : finding.end])
            for finding in findings
        ]
        for n, findings in results
    } == expected


@pytest.mark.parametrize(
    "opening",
    ["-----BEGIN PRIVATE KEY-----", "--password ", "<user>", "\nmachine ", ".eyJ"],
)
def test_unterminated_patterns_scan_in_linear_time(opening):
    start = time.process_time()
    for text in (
        opening * 20_000,
        *(opening + filler * 100_000 for filler in ("x", " ", "\n", "x ", "-")),
    ):
        assert sum(1 for kind in KINDS for _ in kind.spans(text)) <= 1
    assert time.process_time() - start < 20


@pytest.mark.parametrize("reach", [1, 30, MAX_LINK_DISTANCE])
def test_links_match_pairwise_reference(spark, reach):
    extra_rows = [
        (7000, ACCESS),
        (7000, ACCESS),
        (7000, HEX),
        (None, HEX),
        (7001, f"{generate_text(3, 30_000)} {ACCESS}"),
    ]
    check(
        spark,
        generate_random_documents(150, 14) + extra_rows + make_edge_case_documents(),
        reach,
    )


def test_many_parts_in_one_scope_at_scale(spark, at_scale):
    check(
        spark, [(1000, "user=ann pwd=h4nt " * 150), *generate_random_documents(20, 14)]
    )


def test_job_high_confidence_spans_match_reference(spark, samples, tmp_path):
    rows = [
        tuple(row.values())
        for row in query_duckdb(
            samples / "sf0.01", "SELECT doc_id + 1000, text FROM documents"
        )
    ]
    texts = dict(rows + generate_random_documents(150, 14) + [(-1, None)])
    create_documents_df(spark, list(texts.items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = jobs.scan_secrets(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        spans = find_high_confidence_spans(texts[row.doc_id] or "")
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in HIGH_CONFIDENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in HIGH_CONFIDENCE_PATTERNS
        ] == spans


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, f'😀 token = "{HEX}" user=ann')])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    [row] = jobs.scan_secrets(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:43,hex:11:43,account:50:53"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()
    assert redact_secrets(docs_df).first().text == '😀 token = "<SECRET>" user=<SECRET>'


def test_redaction_replaces_exactly_the_detected_spans(spark):
    def reference_redact(text):
        secret_offsets = {
            offset
            for _, _, start, end, _ in reference_findings(text, MAX_LINK_DISTANCE)
            for offset in range(start, end)
        }
        return re.sub(
            "\1+",
            "<SECRET>",
            "".join(
                "\1" if offset in secret_offsets else char
                for offset, char in enumerate(text)
            ),
        )

    rows = generate_random_documents(80, 10) + make_edge_case_documents()
    expected = Counter(
        (doc_id, text and reference_redact(text), *CONFLICTING_COLUMNS)
        for doc_id, text in rows
    )
    assert (
        collect_row_counts(
            redact_secrets(create_documents_df(spark, rows, clashing=True))
        )
        == expected
    )


def test_redaction_offsets_handle_invalid_utf8_boms_and_many_matches(spark):
    texts = [
        b"\xf0 \xe2 %s and more",
        "\ufeff😀 %s\ufeff.".encode(),
        b"%s",
        "é %s\n".encode() * 5000,
    ]
    rows = [
        (doc_id, text.replace(b"%s", ACCESS.encode()))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary").withColumn(
        "text", col("text").cast("string")
    )
    expected = [
        text.decode(errors="replace").replace("%s", "<SECRET>") for text in texts
    ]
    assert dict(redact_secrets(docs_df).collect()) == dict(enumerate(expected))


def test_empty_input(spark):
    assert (
        scan_secrets(create_documents_df(spark, [])).collect()
        == redact_secrets(create_documents_df(spark, [])).collect()
        == []
    )
