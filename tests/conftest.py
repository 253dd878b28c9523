import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from plaudit.operators.lookup import BROADCAST_LIMIT_KEY
from plaudit.operators.sentiment import SentimentModel
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    return (
        SparkSession.builder.master("local[*]")
        .appName("plaudit tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .getOrCreate()
    )


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def nothing_fits_a_broadcast(configure):
    """Disable broadcast joins so small inputs exercise the code paths for very large ones."""
    configure(BROADCAST_LIMIT_KEY, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def model_dir(awkward_dir):
    return awkward_dir


@pytest.fixture(scope="session")
def model(spark, model_dir):
    return SentimentModel.load(spark, model_dir)
