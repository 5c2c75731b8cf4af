import os

import pytest

from jobloom.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import low_size_thresholds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(params=["roomy", "tight"])
def any_limits(request, spark):
    """Run a test with the default size thresholds, then with low thresholds that force the large-data code paths."""
    if request.param == "roomy":
        yield
    else:
        with low_size_thresholds(spark):
            yield


@pytest.fixture(scope="session")
def odd():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["supplied", "odd", "odd-tight"])
def data_dir(request, spark, medium_dir, odd_dir):
    """Run a test on the supplied tables, the edge-case tables, and the latter with large-data code paths forced."""
    if request.param == "odd-tight":
        with low_size_thresholds(spark):
            yield odd_dir
    else:
        yield medium_dir if request.param == "supplied" else odd_dir
