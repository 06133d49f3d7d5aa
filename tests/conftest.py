"""Shared fixtures for Spark sessions and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from gridflow.session import build_session
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("gridflow tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def awkward_spark(spark):
    """Create a session with settings a cluster might use: a DST time zone, ANSI mode off and auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_splits(spark):
    """Create a session that splits even small files into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "512")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


@pytest.fixture(scope="session")
def tiny_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_folder", "odd_folder"])
def folder(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
