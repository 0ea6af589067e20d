"""Tests for the learned encoder and for indexes whose collections use different encoders."""

import re

import numpy as np
import pyarrow as pa
import pytest

from docflow.models.encoders import DEFAULT_ENCODER
from docflow.plans import answering, indexing
from tests.plain import index_by
from tests.support import (
    make_logging_model,
    read_logged_prompts,
    collect_rows,
    stored,
    write_table,
)


def extract_keywords(text):
    return set(re.findall(r"[^\W\d_]{5,}", text.lower()))


def test_repaired_index_answers_from_kept_and_rebuilt_collections(
    spark, tables, tmp_path
):
    repairs = index_by(
        collect_rows(indexing.reopen_or_rebuild_index(spark, tables.folder, tmp_path)),
        "collection",
    )
    chunks = stored(spark, tmp_path, "collection_chunks")
    outcome_widths = {
        (repairs[row["collection"]]["outcome"] == "kept", row["width"])
        for row in chunks
    }
    assert outcome_widths == {(True, 64), (False, DEFAULT_ENCODER.width)}
    answers_df = answering.answer_with_sources(
        spark, tables.folder, index_dir=f"{tmp_path}/collection_chunks"
    )
    questions = index_by(tables["questions"], "query_id")
    cited_collections = [
        questions[row.query_id]["collection"]
        for row in answers_df.collect()
        if row.sources
    ]
    assert {"kept", "rebuilt"} <= {
        repairs[name]["outcome"] for name in cited_collections
    }

    model = make_logging_model(tmp_path / "calls")
    answers_df = answering.answer_from_repaired_index(
        spark, tables.folder, tmp_path, model=model
    )
    assert (
        len(read_logged_prompts(tmp_path / "calls"))
        == answers_df.filter("n_hits > 0").count()
        < answers_df.count()
    )
