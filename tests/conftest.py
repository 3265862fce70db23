"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import write_with_edge_case_rows
from tests.support import connect_duckdb
from weirflow.operators.lookup import BROADCAST_BYTES_SETTING
from weirflow.operators.skew import MIN_SPLIT_ROWS_SETTING
from weirflow.session import build_session, overriding
from weirflow.streaming.runner import StreamOptions

# The suite runs many short tests, so the optimising JIT compiler would cost more time than it saves.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A SparkSession with task retries, a low skew-split threshold and a non-UTC time zone to catch UTC assumptions."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
        MIN_SPLIT_ROWS_SETTING: "2",
    }
    session = build_session("weirflow tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins for the duration of the test."""
    with overriding(
        spark,
        {BROADCAST_BYTES_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables at each scale factor. Skips dependent tests if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory containing the sample tables plus handwritten edge-case rows."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables in ``data_dir`` registered as views."""
    return connect_duckdb(data_dir)


@pytest.fixture
def once(tmp_path: Path) -> StreamOptions:
    """Stream options that process the available data and then stop, reusing one checkpoint across runs."""
    return StreamOptions(f"{tmp_path}/checkpoint", trigger=None, state_partitions=2)
