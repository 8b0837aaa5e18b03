"""Shared fixtures: the Spark session and source data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starmart.session import get_session
from tests import awkward, tidy
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny stages.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with a DST gap in the calendar's date range; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), awkward.generate_marketplace(seed=1)
    )


@pytest.fixture(scope="session")
def tidy_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("tidy"), tidy.build_marketplace_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="module")
def started(request, spark):
    """Run the test module's ``compare(spark, name, source_dir)`` concurrently for all selected cases.

    Jobs on tiny tables are dominated by Spark scheduling overhead, so this saves minutes. Each case
    gets its own session, and its test reads the result from ``started[name, sources].result()``.
    """
    items = [
        item
        for item in request.session.items
        if item.module is request.module and "started" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["sources"])
        for item in items
    ]
    compare = request.module.compare
    get_fixture = request.getfixturevalue
    with ThreadPoolExecutor(5) as pool:
        return {
            (name, sources): pool.submit(
                compare, spark.newSession(), name, get_fixture(sources)
            )
            for name, sources in cases
        }
