import os

import pytest

from tests.awkward_market import write_edge_case_market
from tests.support import MARKET_FIXTURES, session_settings, write_market
from tickloom.session import build_session
from tickloom.settings import BLOCK_ROWS, BROADCAST_ROWS, TILE_COMMODITIES

# Force the large-input code paths, and use a time zone with a DST transition inside the test data's date range.
AT_SCALE_CONF = {
    BLOCK_ROWS.name: "24",
    BROADCAST_ROWS.name: "0",
    TILE_COMMODITIES.name: "3",
    "spark.sql.session.timeZone": "America/New_York",
}


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Results must not depend on the JVM time zone either. Full JIT optimization doesn't pay off for small tests.
        "spark.driver.extraJavaOptions": (
            "-Duser.timezone=America/Chicago -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickloom tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_market():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def market():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_market():
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory):
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_at_scale(spark):
    with session_settings(spark, AT_SCALE_CONF):
        yield


@pytest.fixture(params=MARKET_FIXTURES)
def any_market(request):
    """Provide the sample dataset with default settings, then the edge-case dataset with `AT_SCALE_CONF`."""
    if request.param == "awkward_market":
        request.getfixturevalue("as_at_scale")
    return request.getfixturevalue(request.param)
