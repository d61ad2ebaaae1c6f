"""Shared fixtures for the Spark session, test data and fault injection."""

import os

import pytest

from sitewarden.session import build_session
from tests.awkward_fleet import write_edge_case_fleet
from tests.brute_force.fleet import Fleet
from tests.faults import FaultInjector


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Write and return the edge-case fleet. Queries read their input from its ``folder``."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_fleet(data_dir)
    return Fleet(data_dir)


@pytest.fixture(scope="session")
def sample():
    """Return the sample fleet of about fifteen sites."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Fleet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def faults():
    with pytest.MonkeyPatch.context() as monkeypatch:
        injector = FaultInjector()
        injector.install(monkeypatch)
        yield injector
