"""Shared test fixtures."""

import os

import pytest

from gatecast.plans import limits
from gatecast.session import start_session


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # On tiny tables the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def set_limit(spark):
    """Override a size limit for one test to exercise the large-data plan on small inputs."""
    overridden_settings = []

    def override_limit(limit: limits.SessionLimit, value: int) -> None:
        overridden_settings.append(limit.setting)
        spark.conf.set(limit.setting, value)

    yield override_limit
    for setting in overridden_settings:
        spark.conf.unset(setting)


@pytest.fixture(params=["small plans", "large plans"])
def either_plan(request, set_limit):
    """Run a test twice: with default limits, then with broadcasts disabled and range-partitioned ranking forced."""
    if request.param == "large plans":
        set_limit(limits.BROADCAST_BYTES, -1)
        set_limit(limits.WINDOW_ROWS, 4)
