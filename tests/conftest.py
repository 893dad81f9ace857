import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_table
from tillbook.schemas import SOURCE_TABLES
from tillbook.session import build_session

# Force large-data query plans on small inputs: shuffle joins and no partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_dir_from_env(env_var: str, description: str) -> Path:
    if env_var not in os.environ:
        pytest.fail(
            f"set {env_var} to the folder that holds {description}", pytrace=False
        )
    return Path(os.environ[env_var])


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose results that wrongly depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_DATA_CONF)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "shop tables")


@pytest.fixture(scope="session")
def small_shop():
    return str(get_dir_from_env("TEST_DATA_DIR", "sf0.01 and sf0.1") / "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return str(get_dir_from_env("TEST_DATA_DIR", "sf0.01 and sf0.1") / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SOURCE_TABLES:
        write_table(data_dir, table_name, [])
    return str(data_dir)
