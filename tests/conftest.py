from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from scoutlake.session import get_session
from scoutlake.sources.lakehouse import Lakehouse
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Runs start at 02:00, which falls in this zone's DST gap once a year. Results must not depend on the time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Rome",
    }
    # Disable the optimizing JIT compiler, which only slows down the suite's thousands of tiny jobs.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
    )
    settings |= {
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": java_options,
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which contains a few thousand stat lines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data directory of edge cases: nulls, ties, duplicates, outliers and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=7)
    )


@pytest.fixture
def data_folder(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that creates a data directory from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse.scratch(spark)
