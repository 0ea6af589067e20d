"""Test SentencePiece encoding against the reference library and with encode/decode round trips."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from docflow.llm import jobs, pieces
from tests.llm.support import (
    query_duckdb,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def segmenter(model):
    return pieces.Segmenter(model)


def test_job_token_ids_match_sentencepiece(spark, samples, library):
    texts = {
        row["doc_id"]: row["text"]
        for row in query_duckdb(samples / "sf0.01", "SELECT * FROM documents")
    }
    encoded = collect_rows(jobs.encode_documents(spark, str(samples / "sf0.01")))
    assert len(encoded) == len(texts)
    for row in encoded:
        assert row["piece_ids"] == library.encode(texts[row["doc_id"]])
        assert row["round_trip"] and row["n_pieces"] == len(row["piece_ids"])


@settings(max_examples=1500, deadline=None)
@given(st.text() | st.text("  aeht=-*.\n</s>é日▁", max_size=80))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(library, segmenter, text):
    ids = segmenter.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert segmenter.decode(ids).to_pylist() == [text.replace("▁", " ")]


def test_selects_highest_scoring_segmentation_without_merge_ranks(model):
    # The appended bytes set the model type to unigram (same pieces and scores), so SentencePiece segments with Viterbi.
    unigram = sentencepiece.SentencePieceProcessor(
        model_proto=model + b"\x12\x02\x18\x01"
    )
    segmenter = pieces.Segmenter(model, by_merges=False)
    for word in generate_text(1, 300).split():
        (ids,) = segmenter.encode(pa.array([word])).to_pylist()
        assert sum(unigram.get_score(ids)) == sum(
            unigram.get_score(unigram.encode(word))
        )


def test_encoding_is_correct_when_word_cache_is_full(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "_MEMO_ENTRIES", 10)
    assert pieces.Segmenter(model).encode(
        pa.array([generate_text(2) * 2])
    ).to_pylist() == [library.encode(generate_text(2) * 2)]


def test_encodes_edge_case_documents(spark, library):
    encoded = jobs.encode_with_check(
        create_documents_df(spark, make_edge_case_documents(), clashing=True)
    ).collect()
    expected = [
        None if text is None else library.encode(text)
        for _, text in make_edge_case_documents()
    ]
    assert [row.piece_ids for row in encoded] == expected
    assert all(row.round_trip for row in encoded)
    assert jobs.encode_with_check(create_documents_df(spark, [])).collect() == []


def test_encode_and_decode_column_expressions_round_trip(spark):
    codec = pieces.PieceCodec()
    text_col = col("text")
    rows = (
        create_documents_df(spark, make_edge_case_documents())
        .select(text_col, codec.decode(codec.encode(text_col)))
        .collect()
    )
    assert all(original == decoded for original, decoded in rows)


def test_decodes_special_and_invalid_token_ids(spark, library):
    hello_ids = library.encode("hello")
    id_lists = [
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 10**12],
        [library.piece_to_id("<0xFF>")],
        [],
        None,
    ]
    decoded_df = spark.createDataFrame(zip(id_lists), "ids array<long>").select(
        pieces.PieceCodec().decode(col("ids"))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        "hello",
        "hello���",
        "�",
        "",
        None,
    ]
