import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from data_sets import data_root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("supplyflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="supplyflow-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for the tables one test writes."""
    return tempfile.mkdtemp(prefix="supplyflow-case-")


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
