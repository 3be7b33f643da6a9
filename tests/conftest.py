"""Shared fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest

from tests.support.awkward import EDGE_CASE_SETTINGS, generate_edge_case_tables
from tests.support.inputs import Inputs
from yearbook.operators.balance import SKEW_THRESHOLD_SETTING
from yearbook.session import create_session, session_settings
from yearbook.sources import feeds, filesystem
from yearbook.sources.literals import literal_table


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the subfolder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # The tests run thousands of short tasks, which don't benefit from the optimizing JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return create_session("local[*]", settings)


@pytest.fixture(scope="session")
def given(request) -> Inputs:
    """Return the dataset provided under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Inputs(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Inputs:
    """Return a small dataset covering many edge cases and data quality issues."""
    return Inputs.write(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Inputs:
    """Return a dataset in which every table is empty."""
    return Inputs.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(feeds.TABLES, [])
    )


@pytest.fixture(params=["given", "awkward"])
def inputs(request, spark):
    """Parametrize a test over the provided and edge-case datasets."""
    with session_settings(
        spark, EDGE_CASE_SETTINGS if request.param == "awkward" else {}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Return a factory that builds a multi-partition DataFrame from a schema and rows."""
    return lambda schema, rows: literal_table(spark, rows, schema).repartition(3)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that injects one failure between writing and publishing the nth version."""

    def inject_failure(nth: int) -> None:
        call_counter = count(1)
        original_create_text = filesystem.create_text

        def create_text_or_fail(*args):
            if next(call_counter) == nth:
                raise InterruptedError("stopped by the test")
            original_create_text(*args)

        monkeypatch.setattr(filesystem, "create_text", create_text_or_fail)

    return inject_failure


@pytest.fixture
def many_tasks(spark):
    """Simulate large inputs: low skew threshold, no broadcast joins, no partition coalescing."""
    settings = {
        SKEW_THRESHOLD_SETTING: "10",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
