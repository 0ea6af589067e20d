"""Tests for text chunking and embedding encoders."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from docflow.models.encoders import HashingEncoder, ModelEncoder
from docflow.operators.chunking import Chunker
from docflow.operators.embedding import embed
from tests.plain import is_blank
from tests.plain.corpus import split


def test_splits_text_into_overlapping_chunks():
    assert Chunker(8, 4).split("aaa bbb ccc ddd") == ["aaa bbb", "bbb ccc", "ccc ddd"]
    assert Chunker(4, 1).split("abcdefghij") == ["abcd", "defg", "ghij"]


@pytest.mark.parametrize(("size", "overlap"), [(4, 5), (0, 0), (4, -1)])
def test_rejects_invalid_size_or_overlap(size, overlap):
    with pytest.raises(ValueError):
        Chunker(size, overlap)


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text("ab😀 \n\xa0", max_size=60), st.integers(1, 12), st.integers(0, 12))
def test_chunks_match_reference_implementation(text, size, overlap):
    chunks = Chunker(size, min(overlap, size)).split(text)
    assert chunks == split(text, size, min(overlap, size))
    assert all(0 < len(chunk) <= size for chunk in chunks)
    if overlap == 0:
        assert "".join("".join(chunks).split()) == "".join(text.split())


@settings(deadline=None, database=None)
@given(
    st.lists(st.text().filter(lambda text: not is_blank(text)), min_size=1),
    st.sampled_from([1, 2, 384]),
)
def test_embeddings_have_unit_norm_and_are_batch_independent(texts, dimension):
    encoder = HashingEncoder(dimension)
    embeddings = encoder.encode(pa.array(texts))
    assert np.allclose(np.linalg.norm(embeddings, axis=1), 1)
    assert np.array_equal(embeddings[-1], encoder.encode(pa.array(texts[-1:]))[0])


def test_custom_encoder_skips_null_and_blank_text(spark):
    def load():
        return lambda texts: [[len(text), 1 / len(text.strip())] for text in texts]

    df = spark.sql(
        "select * from values ('abcd'), (' '), (null), ('xy') as t(text)"
    ).coalesce(1)
    embedded_df = embed(df, encoder=ModelEncoder(load, width=2, name="two"))
    assert [row.embedding for row in embedded_df.collect()] == [
        [4, 0.25],
        None,
        None,
        [2, 0.5],
    ]
    with pytest.raises(PythonException, match="width 3"):
        embed(df, encoder=ModelEncoder(load, width=3, name="three")).collect()
