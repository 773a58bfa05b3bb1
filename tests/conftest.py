"""Shared fixtures: the Spark session, input captures, and job results for the selected tests."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from concurrent.futures import Future
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import make_edge_case_tables
from tests.support.captures import Capture
from tests.support.rows import Row
from tests.support.running import run_concurrently
from weirflow.jobs import get_all_jobs
from weirflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test with an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        # The optimizing JIT compiler and call-site capture are not worth the overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("weirflow-tests", "local[*]", spark_conf, log_level="OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def captures(tmp_path_factory: pytest.TempPathFactory) -> dict[str, Capture]:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1", 4
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": Capture(samples_dir / "sf0.01"),
        "large": Capture(samples_dir / "sf0.1"),
        "awkward": Capture.create(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": Capture.create(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def capture(request: pytest.FixtureRequest, captures: dict[str, Capture]) -> Capture:
    return captures[request.param]


@pytest.fixture
def feed(tmp_path: Path) -> Capture:
    """Return a capture with no tables, for tests that add rows incrementally."""
    return Capture(tmp_path / "feed")


@pytest.fixture
def namespace(spark: SparkSession) -> str:
    """Create a unique, empty namespace in the session catalog."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {name}")
    return name


def pytest_itemcollected(item: pytest.Item) -> None:
    """Allow `-k` to select tests by job name."""
    if marker := item.get_closest_marker("job"):
        item.extra_keyword_matches.add(marker.args[0])


def _get_job_and_capture(test: pytest.Item) -> tuple[str, str]:
    return test.get_closest_marker("job").args[0], test.callspec.params["capture"]


@pytest.fixture(scope="session")
def job_results(
    request: pytest.FixtureRequest, spark: SparkSession, captures: dict[str, Capture]
) -> dict[tuple[str, str], Future]:
    """Run each (job, capture) pair required by the selected tests once and return the futures."""
    jobs = get_all_jobs()

    def run_job(session: SparkSession, job_and_capture: tuple[str, str]) -> pa.Table:
        job_name, capture_name = job_and_capture
        return jobs[job_name](session, str(captures[capture_name])).toArrow()

    job_tests = (
        test for test in request.session.items if test.get_closest_marker("job")
    )
    return run_concurrently(spark, run_job, map(_get_job_and_capture, job_tests))


@pytest.fixture
def result_table(
    request: pytest.FixtureRequest, capture: Capture, job_results: dict
) -> pa.Table:
    """Return the output of the job named in the test's `job` marker for the current capture."""
    return job_results[_get_job_and_capture(request.node)].result()


@pytest.fixture
def result(result_table: pa.Table) -> list[Row]:
    return result_table.to_pylist()
