"""Shared pytest fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from keytide.operators.skew import HOT_ROWS_SETTING
from tests.feeding import TopicFeed
from tests.made_up_data import write_data_folder


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession with an unusual time zone to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_stretches(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    spark.conf.set(HOT_ROWS_SETTING, "3")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def _awkward_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("awkward"), size=400)


@pytest.fixture
def awkward_dir(_awkward_folder, tiny_stretches):
    return _awkward_folder


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFeed(spark, tmp_path)
