"""Shared fixtures: the Spark session, the sample tables and an edge-case dataset."""

import os
from pathlib import Path

import pytest

from exosift.session import build_session
from exosift.sources.topics import FolderTopic
from exosift.sources.warehouse import Table
from exosift.storage import SHARED_FOLDER_SETTING, unique_name
from exosift.streaming.sinks import StreamRun
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a half-hour offset and daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    awkward.write_tables(data_dir, with_rows=False)
    return str(data_dir)


@pytest.fixture
def new_table(spark):
    """Return a factory for tables in a database that does not exist yet."""
    database = unique_name("test")
    return lambda name="output": Table(spark, f"{database}.{name}")


@pytest.fixture
def topic(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))
