"""Shared fixtures for the Spark session and the test data directory."""

import pytest

from georec.session import build_session
from tests.support import get_data_folder, reject_unscalable_plans


@pytest.fixture(scope="session")
def spark():
    """Yield a Spark session that rejects unscalable query plans, including intermediate ones."""
    session = build_session(
        "georec tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        reject_unscalable_plans(session, patch)
        yield session


@pytest.fixture(scope="session")
def data_dir():
    return get_data_folder("sf0.01")
