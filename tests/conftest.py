import os
from pathlib import Path

import pytest

from starmart import Environment
from starmart.session import session_builder
from tests import sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("starmart-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark):
    """A session that plans small tables like large ones, in a time zone far from UTC.

    Automatic broadcast joins and AQE partition coalescing are disabled so that groups span tasks.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_location():
    """Realistic tables, large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_location(tmp_path_factory):
    """Small realistic tables with injected nulls, duplicates and skewed keys."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    return sources.write_skewed_dirty_copy(source_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_location(tmp_path_factory):
    return sources.write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop_location(tmp_path_factory):
    """A tiny dataset that passes all key checks and has hand-computed expected results."""
    return sources.write_sources(
        tmp_path_factory.mktemp("shop"), **sources.SAMPLE_TABLES
    )


@pytest.fixture
def environment(spark, tmp_path):
    return Environment(spark, str(tmp_path / "store"), "test" + os.urandom(4).hex())


@pytest.fixture
def namespace(environment):
    return environment.namespace("marts")
