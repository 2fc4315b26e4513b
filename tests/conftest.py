import os

import pytest

from quayside.scaling import groups, joins, sizing
from quayside.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Daylight saving time and a half-hour offset expose any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow one retry per task, since tasks can be retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small shuffles use all their partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session", params=["odd", "sample"])
def data_dir(request):
    """Parametrize a test over the edge-case and sample data folders."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_huge(monkeypatch, configure, many_partitions):
    """Force large-table code paths on small data: all size checks fail and small groups are treated as skewed."""
    monkeypatch.setattr(sizing, "LOOKUP_SOURCE_BYTES", -1)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(groups, "HOT_GROUP_ROWS", 5)
    monkeypatch.setattr(joins, "TILE_ROWS", 3)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
