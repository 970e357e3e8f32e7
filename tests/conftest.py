import os
from pathlib import Path

import pytest

from tests.support.awkward import make_edge_case_tables
from tests.support.datasets import Dataset
from tests.support.settings import session_settings
from tickertone.jobs.known_posts import SMALL_STORE_SETTING
from tickertone.operators.joins import BROADCAST_BYTES_CONF, ROWS_PER_SALT_CONF
from tickertone.runtime import build_session
from tickertone.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow two attempts per task so that tests that inject task failures get a retry, as on a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples_folder):
    """Return the smallest sample dataset."""
    return Dataset(samples_folder / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample(samples_folder):
    return Dataset(samples_folder / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a small dataset that consists mostly of edge cases."""
    return Dataset.write(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="module", params=["sample", "awkward"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def nothing_fits(spark):
    """Treat every table as too large to broadcast or scan, and every repeated key as skewed."""
    settings = {
        BROADCAST_BYTES_CONF: 0,
        ROWS_PER_SALT_CONF: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings | {SMALL_STORE_SETTING: 0}):
        yield
