"""Shared fixtures for the Spark session and source directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_extracts
from tests.helpers import write_extracts
from vaultmere.session import build_session
from vaultmere.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional UTC offset with DST: results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_source():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_source():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_source(spark, tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_extracts(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def output(warehouse):
    return warehouse.folder.location


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_conf):
    """Disable automatic broadcast joins so small inputs exercise the large-table code paths."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
