import os
from pathlib import Path

import pytest

from payscope.operators.skew import MAX_GROUP_ROWS_SETTING
from payscope.session import build_session, session_setting
from payscope.sources.warehouse import Warehouse
from tests import made_up
from tests.helpers import GROUP_LIMITS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.payscope.jdbc.url": "jdbc:derby:memory:payscope;create=true",
            # A large UTC offset and a DST transition in March expose any use of local time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=GROUP_LIMITS)
def data_dir(request, spark):
    """Run a test on the sample tables, then on the edge-case tables with skew handling."""
    with session_setting(spark, MAX_GROUP_ROWS_SETTING, GROUP_LIMITS[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture(params=[200_000, 6], ids=["ordinary", "hot"])
def either_route(request, spark):
    """Run a test with no hot keys, then with every key of more than six rows treated as hot."""
    with session_setting(spark, MAX_GROUP_ROWS_SETTING, request.param):
        yield


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.trial(spark)
