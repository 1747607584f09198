import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from wearcast.session import RUNTIME_SETTINGS


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="wearcast-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("wearcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
    )
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="wearcast-case-")
