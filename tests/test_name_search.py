"""Test that known-name lookup generates no unnecessary candidates. All names and tickets are synthetic."""

from docflow.operators import names
from tests.support import write_table


def test_candidate_phrase_lengths_match_known_names_with_same_first_word(spark):
    texts_df = spark.createDataFrame(
        [(1, "ask Ulo Brem of Vask or ask Ulo"), (2, None), (3, "?")],
        "id int, text string",
    )
    known_names_df = spark.createDataFrame(
        [["ulo brem"], ["vask"], ["new port on the lake"]], "name string"
    )
    phrases = names._extract_candidate_phrases(texts_df, "id", known_names_df).collect()
    assert sorted((row.start, row.matched) for row in phrases) == [
        (5, "Ulo Brem"),
        (17, "Vask"),
    ]
