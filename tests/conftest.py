"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docflow.schemas import TABLES
from docflow.session import (
    BROADCAST_BYTES,
    BUCKET_BYTES,
    ROWS_PER_TASK,
    TILE_ROWS,
    build_session,
)
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import Tables, configured, write_table


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="compare the jobs on this folder of tables, as it is"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, samples, tmp_path_factory) -> Tables:
    """Return the sample tables with hand-written edge-case rows appended."""
    if data_dir := request.config.getoption("--tables", None):
        return Tables(data_dir)
    data_dir = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        write_table(
            data_dir,
            name,
            pq.read_table(samples / "sf0.01" / f"{name}.parquet").to_pylist()
            + EDGE_CASE_ROWS[name],
        )
    return Tables(data_dir)


@pytest.fixture(scope="class")
def at_scale(spark):
    """Lower all size thresholds so that small inputs exercise the code paths for large, skewed data.

    The overrides apply to a single test, or to all tests in a class.
    """
    conf_overrides = {
        ROWS_PER_TASK.key: "8",
        BROADCAST_BYTES.key: "0",
        TILE_ROWS.key: "16",
        BUCKET_BYTES.key: "32768",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf_overrides):
        yield
