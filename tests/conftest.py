"""Shared fixtures: the Spark session, test data directories, and overrides that force large-data code paths."""

import logging
import os
from collections import defaultdict
from pathlib import Path

import pytest

from fleetgrain.session import build_session
from tests import made_up
from tests.support import simulate_large_data


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # The next four settings reduce per-job overhead, as the tests run many tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small tables with skew, duplicates and edge-case values."""
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def large(spark):
    with simulate_large_data(spark):
        yield


@pytest.fixture
def reports(caplog):
    """Return a function that collects the metrics logged so far, grouped by topic."""
    caplog.set_level(logging.INFO, "fleetgrain")

    def get_metrics_by_topic():
        metrics = defaultdict(list)
        for record in caplog.records:
            if record.name == "fleetgrain":
                metrics[record.topic].append(record.figures)
        return metrics

    return get_metrics_by_topic
