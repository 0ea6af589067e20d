"""Tests for the command-line interface."""

from docflow.cli import JOBS, build_parser
from docflow.models.encoders import DEFAULT_ENCODER
from tests.support import march_timestamp, write_table


def test_options_match_job_parameters():
    arguments = "append_files_to_index in --since 2025-03-02 --encoder docflow.models.encoders:DEFAULT_ENCODER"
    options = build_parser().parse_args(arguments.split())
    assert options.since == march_timestamp(2) and options.encoder is DEFAULT_ENCODER
    assert build_parser().parse_args(
        "search_metadata in --queries a b".split()
    ).queries == ["a", "b"]
    assert (
        build_parser()
        .parse_args("clean_documents in --no-ascii-only".split())
        .ascii_only
        is False
    )


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())
