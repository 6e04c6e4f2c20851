"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest

from millwright.session import build_session
from tests import awkward_plant
from tests.builders import write_plant


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session with an unusual UTC offset to expose any reliance on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-Djdk.lang.Process.launchMechanism=VFORK"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which holds a week of realistic telemetry."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset with ties, boundary values and malformed rows, and return its directory."""
    return write_plant(tmp_path_factory.mktemp("awkward"), **awkward_plant.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write all input tables with no rows and return their directory."""
    return write_plant(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def workers(tmp_path_factory):
    """Yield a thread pool and a dict of futures. Create the base temp directory first to avoid a race."""
    tmp_path_factory.getbasetemp()
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, workers) -> Callable:
    """Run a check concurrently for all selected cases of a parametrised test, and wait for the current case.

    Small Spark jobs spend most of their time in query planning, so this makes the suite several times faster.
    """
    pool, futures = workers

    def run(check: Callable) -> None:
        if request.node.nodeid not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run
