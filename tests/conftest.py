"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gridtide.session import build_session
from gridtide.sources.files import Folder
from tests.awkward import generate_edge_case_tables
from tests.support import TIGHT_LIMITS, publish_or_crash, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone other than UTC or the grid's, to catch jobs that depend on that setting."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The remaining settings reduce per-query overhead, which dominates runtime on tiny tables.
        "spark.broadcast.blockSize": "128k",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def background(spark):
    """Yield a function that submits jobs to a thread pool, since serial jobs on small tables leave most cores idle."""
    pool = ThreadPoolExecutor(5)
    yield pool.submit
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_crash)
        yield


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tight_limits(configure):
    configure(TIGHT_LIMITS)


@pytest.fixture(params=["groups fit", "groups oversized"])
def either_plan(request):
    """Run a test twice, covering the query plans for both small and oversized groups."""
    if request.param == "groups oversized":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
