"""Test histogram-based top-k selection against SQL and a full sort of all scores."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from docflow.llm import jobs, sql, top_k
from tests.llm.support import query_duckdb
from tests.support import assert_same_rows, collect_rows

VECTORS_SCHEMA = "id long, vector array<long>"


def usable(rows) -> dict:
    return dict(
        sorted(
            row
            for row in rows
            if row[0] is not None and row[1] is not None and None not in row[1]
        )
    )


def check(spark, queries, candidates, k, skip_own_id=False):
    expected = []
    for query_id, query in usable(queries).items():
        scores = {
            candidate_id: sum(a * b for a, b in zip(query, vector))
            for candidate_id, vector in usable(candidates).items()
        }
        sort_keys = [(-score, candidate_id) for candidate_id, score in scores.items()]
        top_matches = sorted(
            entry for entry in sort_keys if not skip_own_id or entry[1] != query_id
        )[:k]
        expected += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(top_matches, 1)
        ]
    conflicting_columns = {
        name: lit(name) for name in ("score", "rank", "block", "row", "low")
    }
    input_dfs = [
        spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(conflicting_columns)
        for rows in (queries, candidates)
    ]
    assert (
        sorted(
            map(tuple, top_k.top_inner_products(*input_dfs, k, skip_own_id).collect())
        )
        == expected
    )


def test_job_matches_sql(spark, samples):
    expected = query_duckdb(samples / "sf0.1", sql.get_statement("best_inner_products"))
    assert_same_rows(
        collect_rows(jobs.search_embeddings(spark, str(samples / "sf0.1"))),
        expected,
        "query_id rank",
    )


def test_many_tiles_with_a_third_of_the_rows_tied(spark, at_scale):
    rng = random.Random(4)
    rows = [
        (n, [300] * 6 if n % 3 == 0 else [rng.randint(-300, 300) for _ in range(6)])
        for n in range(-20, 130)
    ]
    check(spark, [*rows[::4], (999, [0] * 6)], rows, 7, skip_own_id=True)


def test_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (2, [-9, 9]), (3, []), (6, [-1, 1, 7])]
    rows += [(4, None), (5, [1, None]), (None, [5])]
    check(spark, rows, rows, 10)


def test_scores_beyond_float_precision_stay_exact(spark):
    rows = [(n, [2**30, n]) for n in range(6)] + [
        (7, [2**31, 2**31 - 1]),
        (8, [-(2**31), 1]),
    ]
    check(spark, rows, rows, 3)


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        check(spark, [(1, [2**62])], [(2, [2])], 1)


@pytest.mark.parametrize("size", [2**12 - 9, 2**12 + 1, 2**25])
def test_distinguishes_adjacent_scores_below_and_above_float32_precision_limit(
    spark, size
):
    rows = [(n, [size, n % 7 - 3]) for n in range(30)] + [(30, [-size, 1])]
    check(spark, rows, rows, 6, skip_own_id=True)


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_without_eligible_pairs(spark, queries, candidates):
    check(spark, queries, candidates, 5, skip_own_id=True)


def test_quantise_rounds_down_and_rejects_invalid_values(spark):
    vectors = [[0.5, -0.001], [], None, [None], [float("nan")], [3e38, float("-inf")]]
    actual = (
        spark.createDataFrame(zip(vectors), "v array<float>")
        .select(top_k.quantise(col("v"), 256))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1], [], None, None, None, None]
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        spark.range(1).select(top_k.quantise(lit([3e38]), 256)).collect()
