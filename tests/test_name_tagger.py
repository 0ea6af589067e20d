"""Test tagging of people and locations missing from the known-name list, and redaction cases that could leak PII."""

import re
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from docflow.functions import pii
from docflow.models.tagger import viterbi
from docflow.operators.entities import findings
from docflow.plans.learning import learn_name_tagger
from tests.plain import index_by, group_by
from tests.support import Tables, march_timestamp, collect_rows, stored, write_table

ENTITY_BY_KIND = {"person": "PERSON", "place": "LOCATION"}


def find_known_name_matches(tables):
    """Yield (ticket, 1-based start, name, entity types) for each exact, leftmost-longest match of a known name."""
    name_rows = [
        row
        for row in tables["known_names"]
        if row["kind"] in ENTITY_BY_KIND and (row["name"] or "").strip()
    ]
    rows_by_name = group_by(name_rows, lambda row: row["name"])
    names_by_first_word = group_by(
        sorted(rows_by_name, key=len, reverse=True),
        lambda name: re.match(r"\w*", name)[0],
    )
    for ticket in tables["support_tickets"]:
        text, end = ticket["text"] or "", 0
        for word in re.finditer(r"\w+", text):
            start, suffix = word.start(), text[word.start() :]
            matches = [
                name
                for name in names_by_first_word[word[0]]
                if re.match(rf"{re.escape(name)}(?!\w)", suffix)
            ]
            if matches and start >= end:
                end = start + len(matches[0])
                yield ticket, start + 1, matches[0], {
                    ENTITY_BY_KIND[row["kind"]] for row in rows_by_name[matches[0]]
                }


def is_found(findings_by_ticket, ticket, start, name, entities):
    rows = [
        row
        for row in findings_by_ticket[ticket["ticket_id"]]
        if row["entity"] in entities
    ]
    return any(
        row["start"] <= start
        and start + len(name) <= row["start"] + len(row["matched"])
        for row in rows
    )


def write_tickets(folder, *texts):
    rows = [
        {"ticket_id": ticket_id, "sent_at": march_timestamp(1), "text": text}
        for ticket_id, text in enumerate(texts)
    ]
    write_table(folder, "support_tickets", rows)


@pytest.fixture(scope="module")
def large(samples):
    return Tables(samples / "sf0.1")


@pytest.fixture(scope="module")
def learned(spark, large, tmp_path_factory):
    """Train a tagger on the large sample and return its model directory and findings grouped by ticket ID."""
    model_dir = tmp_path_factory.mktemp("model")
    return model_dir, group_by(
        collect_rows(learn_name_tagger(spark, large.folder, model_dir)),
        lambda row: row["ticket_id"],
    )


def test_tagger_generalizes_to_later_tickets_and_unseen_names(spark, large, learned):
    model_dir, findings_by_ticket = learned
    matches_by_split = group_by(
        find_known_name_matches(large),
        lambda match: match[0]["sent_at"] >= march_timestamp(21),
    )
    eval_matches = matches_by_split[True]
    seen_names = {name for _, _, name, _ in matches_by_split[False]}
    unseen_matches = [match for match in eval_matches if match[2] not in seen_names]
    expected_positions = {
        (ticket["ticket_id"], start + offset)
        for ticket, start, name, _ in eval_matches
        for offset in range(len(name))
    }
    tagged_positions = []
    for ticket in (
        ticket
        for ticket in large["support_tickets"]
        if ticket["sent_at"] >= march_timestamp(21)
    ):
        for row in findings_by_ticket[ticket["ticket_id"]]:
            assert ticket["text"].startswith(row["matched"], row["start"] - 1)
            tagged_positions += [
                (row["ticket_id"], row["start"] + offset)
                for offset in range(len(row["matched"]))
            ]
    assert (
        len(tagged_positions) == len(set(tagged_positions))
        and np.mean([pos in expected_positions for pos in tagged_positions]) >= 0.85
    )
    assert len(unseen_matches) > 50 and all(
        np.mean([is_found(findings_by_ticket, *m) for m in subset]) >= 0.9
        for subset in (eval_matches, unseen_matches)
    )
    [report] = stored(spark, model_dir, "name_tagger_report")
    assert (
        report["n_unseen"] > 50
        and min(report["precision"], report["recall"], report["unseen_recall"]) >= 0.9
    )


def test_tagger_detects_held_out_names(spark, large, tmp_path):
    def is_held_out(name):
        return zlib.crc32((name or "").encode()) % 5 == 0

    write_table(tmp_path, "support_tickets", large["support_tickets"])
    write_table(
        tmp_path,
        "known_names",
        [row for row in large["known_names"] if not is_held_out(row["name"])],
    )
    findings_by_ticket = group_by(
        collect_rows(learn_name_tagger(spark, tmp_path)), lambda row: row["ticket_id"]
    )
    detected = [
        is_found(findings_by_ticket, *match)
        for match in find_known_name_matches(large)
        if is_held_out(match[2])
    ]
    assert len(detected) > 2000 and np.mean(detected) >= 0.9


def test_saved_model_tags_texts_independently_without_known_names(
    spark, large, learned, tmp_path
):
    model_dir, findings_by_ticket = learned
    ticket = next(
        ticket
        for ticket in large["support_tickets"]
        if len(findings_by_ticket[ticket["ticket_id"]]) > 3
    )
    write_tickets(
        tmp_path,
        ticket["text"],
        None,
        " \n",
        ticket["text"],
        "",
        f"{ticket['text']}\n" * 2000,
    )
    actual = group_by(
        sorted(learn_name_tagger(spark, tmp_path, model_dir=model_dir).collect()),
        lambda row: row[0],
    )
    expected = sorted(
        (row["start"], row["entity"], row["matched"])
        for row in findings_by_ticket[ticket["ticket_id"]]
    )
    assert actual.keys() == {0, 3, 5} and len(actual[5]) >= 2000 * (len(expected) - 1)
    assert [row[1:] for row in actual[0]] == [row[1:] for row in actual[3]] == expected
    with pytest.raises(FileNotFoundError):
        learn_name_tagger(spark, tmp_path, model_dir=tmp_path)


@pytest.mark.parametrize("texts", [[], [None, "No name here."]])
def test_tagger_returns_no_findings_without_training_data(spark, tmp_path, texts):
    write_tickets(tmp_path, *texts)
    write_table(tmp_path, "known_names", [])
    assert learn_name_tagger(spark, tmp_path).isEmpty()


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 4, 5, 5, 10, 13])
    emissions = rng.normal(size=(13, 3))
    transitions = rng.normal(size=(3, 3))
    states = viterbi(emissions, offsets, transitions)
    for start, end in zip(offsets, offsets[1:]):
        paths = product(range(3), repeat=end - start)
        path_scores = {
            p: sum(
                transitions[a, b] + emissions[start + n, b]
                for n, (a, b) in enumerate(zip((0, *p), p))
            )
            for p in paths
        }
        assert tuple(states[start:end]) == max(path_scores, key=path_scores.get)


def test_person_span_extends_to_adjacent_capitalized_words(spark):
    text = "Today Ada Quon-Berg O'Hare met Zed Ada, and I saw Big Ben."
    texts_df = spark.createDataFrame([(1, text)], "id int, text string")
    names_df = spark.createDataFrame([("Ada", "person")], "name string, kind string")
    rows = (
        findings(texts_df, "id", pii.DEFAULT_ENTITIES, names=names_df)
        .orderBy("start")
        .collect()
    )
    assert [row.matched for row in rows] == ["Ada Quon-Berg O'Hare", "Zed Ada"]


def test_invalid_checksum_does_not_suppress_nested_matches(spark):
    # The numbers and email address are synthetic.
    examples = {
        "2345 6789 0123 2025": "<IN_AADHAAR> 2025",
        "😀 2345 6789 0123 2025@b.example, 4111 1111 1111 1111.": "😀 <IN_AADHAAR> <EMAIL_ADDRESS>, <CREDIT_CARD>.",
        "31/02/1990 2345-6789-0123-2025 at 2025550143": "31/02/1990 2345-6789-0123-2025 at <PHONE_NUMBER>",
    }
    text_col = col("text")
    result_cols = [
        column_fn(text_col, pii.ALL_ENTITIES)
        for column_fn in (pii.redact, pii.find_pii, pii.count_pii)
    ]
    texts_df = spark.createDataFrame([[example] for example in examples], "text string")
    for original, redacted, matches, count in texts_df.select(
        text_col, *result_cols
    ).collect():
        assert redacted == examples[original] and count == len(
            matches
        ) == redacted.count("<")
        assert all(original.startswith(row.matched, row.start - 1) for row in matches)
