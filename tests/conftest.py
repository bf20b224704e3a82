import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from marquee.session import SESSION_SETTINGS
from marquee.sources.tables import Tables


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; must be given by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def tables001(spark, sf001_dir):
    return Tables.load(spark, sf001_dir)
