"""Shared fixtures: a local Spark session and the sample tables under TEST_DATA_DIR."""

import os
import uuid

import pytest

from arpent.session import build_session
from tests.helpers import SampleDataset


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="folder of sample tables that the jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def territory(spark, pytestconfig):
    return SampleDataset(
        spark,
        os.path.join(
            os.environ["TEST_DATA_DIR"], pytestconfig.getoption("scale", "sf0.01")
        ),
    )


@pytest.fixture
def schema():
    """Return a catalog schema name unique to this test."""
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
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
    """Disable automatic broadcast joins and partition coalescing so that small inputs behave like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
