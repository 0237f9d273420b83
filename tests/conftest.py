import os

import pytest

from tests.odd_fleet import make_constant_model, generate_edge_case_tables
from tests.support import write_fleet
from tripgauge import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_fleet():
    """Path to a dataset of about 1,500 trips."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_fleet():
    """Path to a dataset of about 150 trips."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory):
    return write_fleet(
        tmp_path_factory.mktemp("odd_fleet"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory):
    """Path to a dataset that is empty except for one registered model."""
    return write_fleet(
        tmp_path_factory.mktemp("empty_fleet"),
        saved_models=[make_constant_model(1, 90.0)],
    )
