import os

import pytest
from pyspark.sql import SparkSession

from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow one retry per task, since tasks can also be retried on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large, fractional-hour UTC offset to catch jobs that depend on local dates.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small data is partitioned like large data."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def wordless_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("wordless"), tables.build_tables_without_words()
    )


@pytest.fixture(params=["sample", "odd", "wordless"])
def data_dir(request):
    """Parametrize over the input datasets; the edge-case dataset also uses ``many_partitions``."""
    if request.param == "odd":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_dir")
