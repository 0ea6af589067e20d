"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest
from pyspark.sql.functions import lit

from docflow.cli import JOBS
from docflow.functions.pii import PATTERNS
from docflow.operators.joins import adaptive_join, fetch, prefilter_for_join
from docflow.session import BROADCAST_BYTES


@pytest.fixture
def plan_of(spark, samples, capsys):
    def explain_job(job_name, condition="true"):
        JOBS[job_name](spark, samples / "sf0.001").filter(condition).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain_job


def nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["filter_object_events"],
)
def test_rules_and_decoding_avoid_python_udfs_and_shuffles(plan_of, name):
    assert set(nodes(plan_of(name))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }


@pytest.mark.parametrize("name", ["recent_uploads", "strip_echoed_prompts"])
def test_top_k_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_filters_and_projections_are_pushed_down_to_scan(plan_of):
    plan = plan_of("upload_status")
    assert (
        "EqualTo(kind,polled)" in plan
        and "ReadSchema: struct<file_id:string,kind:string>" in plan
    )
    assert "content" not in plan_of("enrich_object_events")


def test_filter_does_not_recompute_expensive_expressions(plan_of):
    assert plan_of("filter_object_events", "event_size > 0").count("parseJson") == 2
    assert nodes(plan_of("extract_by_mime", "not failed")).count("ArrowEvalPython") == 1
    assert plan_of("parts_demand").count(PATTERNS["IN_AADHAAR"]) == 4


def test_join_with_small_batch_does_not_shuffle_large_table(spark, at_scale, capsys):
    spark.conf.set(BROADCAST_BYTES.key, "1000")
    large_df = spark.range(10_000)
    small_df = spark.range(5).withColumn("mark", lit("x"))
    joined_dfs = (
        fetch(small_df, large_df, ["id"], "id"),
        adaptive_join(large_df, small_df, ["id"], "id"),
        prefilter_for_join(large_df, small_df, ["id"]),
    )
    for joined_df in joined_dfs:
        joined_df.explain("formatted")
        assert "Exchange" not in nodes(capsys.readouterr().out)
    assert prefilter_for_join(large_df, small_df, ["id"]).count() == 5
    prefiltered_ids = {
        row.id
        for row in prefilter_for_join(large_df, spark.range(500), ["id"]).collect()
    }
    assert prefiltered_ids >= set(range(500)) and len(prefiltered_ids) < 510


@pytest.mark.parametrize(
    "name",
    ["extract_by_mime", "profile_csv_files", "classify_documents", "extract_metadata"],
)
def test_object_content_is_never_shuffled(plan_of, at_scale, name):
    exchange_inputs = re.findall(
        r"^\(\d+\) \w*Exchange\nInput .*", plan_of(name), re.MULTILINE
    )
    assert exchange_inputs and not any(
        "content#" in columns for columns in exchange_inputs
    )
