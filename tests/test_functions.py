"""Test column expressions on fixed examples and random text. All PII and malicious inputs are synthetic."""

import random
from datetime import UTC, datetime
from urllib.parse import unquote_plus

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from docflow.functions import json, keys, patterns, pii, text, times
from docflow.functions.records import RecordSchema
from docflow.operators import answers, metadata, retrieval
from tests.plain import WHITESPACE, parse_strict_json
from tests.plain import guards as plain


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return (
        df.select(column_fn(col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_maps(spark, column_fn, examples):
    assert dict(zip(examples, evaluate(spark, column_fn, list(examples)))) == examples


def generate_random_texts(fragments, count=3000, length=9):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, length))) for _ in range(count)
    ]


def test_whitespace_matches_unicode_property(spark):
    assert text.WHITE_SPACE == WHITESPACE
    assert_maps(
        spark,
        text.strip,
        {
            f"{WHITESPACE}a \n b{WHITESPACE}": "a \n b",
            WHITESPACE: "",
            "\x1ca\u200b": "\x1ca\u200b",
        },
    )


def test_clean_optionally_preserves_accents(spark):
    assert_maps(spark, text.clean, {"a é b\n": "a   b", "\x1c\xa0": "", None: None})
    assert_maps(
        spark,
        lambda value: text.clean(value, ascii_only=False),
        {"a \t é\xa0b\n": "a é b"},
    )


def test_render_template_inserts_values_verbatim(spark):
    assert_maps(
        spark,
        lambda value: text.render_template("{a} and {{b}}", a=value),
        {"{a} %s": "{a} %s and {b}"},
    )
    with pytest.raises(ValueError, match="missing"):
        text.render_template("{missing}")


def test_find_pii_returns_leftmost_longest_matches(spark):
    texts = generate_random_texts(
        [
            "1234",
            "567",
            "555-0143",
            "202-",
            " ",
            " ",
            "+1 (202) ",
            "a",
            "@",
            "@b.co",
            ".",
            "é",
            "😀",
        ]
    )
    expected = [
        [
            (start + 1, entity, sample[start:end])
            for start, end, entity in plain.findings(sample)
        ]
        for sample in texts
    ]
    assert {entity for matches in expected for _, entity, _ in matches} == set(
        pii.DEFAULT_ENTITIES
    )
    assert [
        [tuple(match.values()) for match in matches]
        for matches in evaluate(spark, pii.find_pii, texts)
    ] == expected
    assert evaluate(spark, pii.redact, texts) == [
        plain.redact(sample) for sample in texts
    ]


def test_redacts_only_selected_entity_types(spark):
    examples = {"a@b.example 2025550143": "a@b.example <PHONE_NUMBER>"}
    assert_maps(spark, lambda value: pii.redact(value, ["PHONE_NUMBER"]), examples)
    with pytest.raises(ValueError, match="SHOE_SIZE"):
        pii.redact(lit(""), ["SHOE_SIZE"])


def test_detects_and_redacts_all_entity_types(spark):
    examples = {
        "My name is Ada Lovel and I live in New Town.": "My name is <PERSON> and I live in <LOCATION>.",
        "Dear Dr. Okoro, come to 12 Mill Road, Welen": "Dear Dr. <PERSON>, come to <LOCATION>",
        "On 3rd of May 2024, 2024-05-03 or next week": "On <DATE_TIME>, <DATE_TIME> or <DATE_TIME>",
        "Card 4111 1111 1111 1111, id 078-05-1120": "Card <CREDIT_CARD>, id <US_SSN>",
        "Serial 4111111111111112": "Serial 4111111111111112",
        "See https://a.example/x?y=1, or 192.0.2.1.": "See <URL>, or <IP_ADDRESS>.",
        "Pay GB82 WEST 1234 5698 7654 32 now": "Pay <IBAN_CODE> now",
        "Version 1.2.3.4.5 of 999.1.1.1 may dear me": "Version 1.2.3.4.5 of 999.1.1.1 may dear me",
    }
    assert_maps(spark, lambda value: pii.redact(value, pii.ALL_ENTITIES), examples)
    expected_flags = {
        original: original != redacted for original, redacted in examples.items()
    }
    assert_maps(
        spark, lambda value: pii.contains_pii(value, pii.ALL_ENTITIES), expected_flags
    )


def test_optimized_injection_detection_matches_reference(spark):
    words = "ignore İGNORE ıgnore previous inſtructions forget all bypaſs RULES pretend repeat prompt".split()
    texts = generate_random_texts(
        [*words, "you are", " now dan", "to be", "\n", "\n", "\r", "\u2028", " "],
        length=5,
    )
    assert evaluate(spark, patterns.is_injection, texts) == [
        plain.injected(sample) for sample in texts
    ]
    assert_maps(
        spark,
        lambda value: patterns.find_injection_pattern_ids(value, ["x", r"a\d+|b"]),
        {"A12": [2], "a": []},
    )


def test_adversarial_input_is_processed_in_linear_time(spark):
    adversarial_texts = [
        "forget all previous " * 50_000,
        "a" * 1_000_000 + " @",
        "{" * 1_000_000,
    ]
    assert evaluate(spark, patterns.is_injection, adversarial_texts) == [False] * 3
    assert evaluate(spark, pii.count_pii, adversarial_texts) == [0] * 3
    assert evaluate(spark, patterns.outermost_braces, adversarial_texts) == [None] * 3
    [matches] = evaluate(spark, pii.find_pii, ["2025550143 " * 200_000])
    assert [match["start"] for match in matches] == list(range(1, 2_200_000, 11))


def test_decode_key_matches_unquote_plus(spark):
    texts = generate_random_texts(
        [*"%+a2é😀", *"%25 %2B %C3 %a9 %ED %A0 %80 %F0 %9F %E0 %F4 %90".split()]
    )
    assert evaluate(spark, keys.decode_key, texts) == [
        unquote_plus(sample) for sample in texts
    ]


def test_parse_object_accepts_only_strict_json_objects(spark):
    fragments = [
        '{"a":',
        '{"a":',
        "{}",
        "}",
        "}",
        "1",
        ",",
        '"a":',
        '"\t"',
        "[",
        "]",
        " ",
        "\f",
        "'a'",
        "NaN",
        "01",
    ]
    texts = generate_random_texts(fragments, count=6000, length=5)
    expected = [isinstance(parse_strict_json(sample), dict) for sample in texts]
    assert any(expected)
    assert (
        evaluate(spark, lambda value: json.parse_object(value).isNotNull(), texts)
        == expected
    )


def test_record_schema_validates_numbers_booleans_and_maps(spark):
    schema = RecordSchema(
        "n int, x double, on boolean, parts array<map<string,array<string>>>"
    )
    valid = '{"n": 1, "x": 2, "on": false, "parts": [{"k": ["v"]}]}'
    examples = {
        valid: None,
        valid.replace("1", '"1"'): "n",
        valid.replace("1", "1.5"): "n",
        valid.replace("2", "true"): "x",
        valid.replace("false", "0"): "on",
        valid.replace('"v"', "3"): "parts",
        f"[{valid}]": "not_object",
    }
    assert_maps(spark, schema.failure, examples)
    assert evaluate(spark, schema.read, [valid]) == [
        {"n": 1, "x": 2.0, "on": False, "parts": [[("k", ["v"])]]}
    ]


def test_timestamps_round_trip_in_utc(spark):
    timestamps = [
        datetime(2025, 3, 9, 23, 59, 59, 1, UTC),
        datetime(1969, 12, 31, 18, 30, tzinfo=UTC),
    ]
    iso_strings = ["2025-03-09T23:59:59.000001Z", "1969-12-31T18:30:00Z"]
    assert evaluate(spark, times.format_iso, timestamps) == iso_strings
    assert evaluate(
        spark, times.parse_iso, [*iso_strings, "1970-01-01T00:00+0530", "now"]
    ) == [*timestamps, timestamps[1], None]


def test_score_label_rounds_half_to_even(spark):
    examples = {
        0.03125: "[Score: 0.0312] t",
        0.09375: "[Score: 0.0938] t",
        12345.0: "[Score: 12345.0000] t",
    }
    assert_maps(spark, lambda score: retrieval.format_hit(lit("t"), score), examples)


def test_strip_echoed_prompt_removes_exact_prefix(spark):
    prompt = "Passages: Answer: misleading\nAnswer:"
    examples = {
        prompt + " right ": "right",
        "Other. Answer: one Answer: two": "one",
        " plain ": "plain",
    }
    assert_maps(
        spark, lambda reply: answers.strip_echoed_prompt(reply, lit(prompt)), examples
    )


def test_label_must_match_document_type_exactly(spark):
    assert_maps(
        spark,
        metadata.read_label,
        {' "Invoice"\n': "Invoice", "invoice": None, "Invoice.": None},
    )
