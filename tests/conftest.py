import os
from pathlib import Path

import pytest

from faunaflow.session import build_session
from faunaflow.sources.folders import Folder
from tests.made_up import write_tables
from tests.support import LARGE_SCALE_CONF
from tests.unruly import generate_fuzz_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the root directory of the sample tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def unruly_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("unruly"), **generate_fuzz_tables(seed=1)
    )


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes rows to a new data directory, leaving other tables empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("data"), **rows)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_at_scale(configure):
    """Simulate large-table query plans by disabling broadcast joins and partition coalescing."""
    configure(LARGE_SCALE_CONF)
