"""Shared fixtures for the Spark session, warehouse settings and data extracts."""

import os
from contextlib import suppress
from pathlib import Path

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.rows import write_extract
from tidelake.session import build_session, get_local_settings
from tidelake.warehouse.data_files import BULK_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with task retries and a non-UTC time zone, which must not affect results."""
    session = build_session(
        {
            **get_local_settings(8),
            "spark.master": "local[8, 2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def bulk(configure):
    """Force the bulk code path for small tables and disable automatic broadcast joins."""
    configure({BULK_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def shuffling(spark):
    """Provide a helper that returns a function's result and the bytes of its new shuffle files."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(folder.getPath()) for folder in disk_manager.localDirs()]

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path for folder in local_dirs for path in folder.rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def measure_shuffle(func, *args):
        before, result = get_file_sizes(), func(*args)
        return result, sum(
            size for path, size in get_file_sizes().items() if path not in before
        )

    return measure_shuffle


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample extracts."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_extract(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory, odd_rows):
    return write_extract(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))
