from __future__ import annotations

import os
from pathlib import Path

import pytest

from chalkline.session import build_session
from tests.support import write_landing_tables
from tests.untidy import make_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        # Use a time zone with DST to expose bugs that treat local timestamps as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def untidy(medium, tmp_path_factory) -> str:
    return make_dirty_copy(medium, tmp_path_factory.mktemp("untidy"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_landing_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def landed(tmp_path_factory):
    """Return a factory that creates a landing directory from lists of rows."""
    return lambda **tables: write_landing_tables(
        tmp_path_factory.mktemp("landed"), **tables
    )


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary output directory path."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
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
def many_partitions(configure):
    """Disable AQE partition coalescing, which would hide partition boundary bugs in small shuffles."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
