import os
from pathlib import Path

import pytest

from panelcast.runtime.folders import Folder
from panelcast.runtime.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.planted import write_synthetic_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with 32 shuffle partitions and auto-broadcast joins and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), small_dir)


@pytest.fixture(scope="session")
def planted_dir(spark, tmp_path_factory):
    return write_synthetic_tables(spark, tmp_path_factory.mktemp("planted"))


@pytest.fixture(params=["small_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))
