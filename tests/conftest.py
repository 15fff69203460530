"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest
from hypothesis import settings

from reelhouse.session import build_session
from reelhouse.sources.store import TableStore

settings.register_profile(
    "spark", deadline=None, max_examples=5, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST to expose results that depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the path to the standard input tables at the smallest scale factor."""
    return str(data_root / "sf0.001")


@pytest.fixture(params=["sample", "awkward"])
def inputs(request):
    return request.getfixturevalue(request.param)
