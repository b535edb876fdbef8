import os

import pytest

from tests.odd_market import write_edge_case_tables
from tickloom.operators.segments import SEGMENT_ROWS_SETTING
from tickloom.session import build_session, scoped_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 4,
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def remote_time_zone(request):
    """Run every Spark test with a large, fractional-hour UTC offset to expose dependence on the session time zone."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("spark").conf.set(
            "spark.sql.session.timeZone", "Pacific/Chatham"
        )


@pytest.fixture
def short_segments(spark):
    """Cut even small series into many segments."""
    with scoped_settings(spark, {SEGMENT_ROWS_SETTING: 7}):
        yield


@pytest.fixture(scope="session")
def sample_market():
    """Return the path to the sample tables, at a scale factor large enough for statistical checks."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_market")
    write_edge_case_tables(data_dir)
    return str(data_dir)
