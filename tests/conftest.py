import os

import pytest

from priceflow.loads.store import Store
from priceflow.runtime import build_session
from priceflow.settings import DEMO
from priceflow.sources.inputs import Inputs
from tests.building import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from both UTC and the shops' to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled, so joins shuffle as they would on large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows given as tuples or dictionaries."""
    return lambda schema, rows: spark.createDataFrame(
        make_arrow_table(schema, rows), schema
    )


@pytest.fixture
def inputs(spark, tmp_path):
    """Return `Inputs` for an empty input directory; use `deliver` to populate it."""
    return Inputs(spark, str(tmp_path / "input"), DEMO)


@pytest.fixture
def deliver(inputs):
    return lambda **tables: write_tables(inputs.folder, **tables)


@pytest.fixture
def store(inputs, tmp_path):
    return Store(inputs, str(tmp_path / "store"))
