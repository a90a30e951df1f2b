import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playtrace.session import SESSION_SETTINGS
from playtrace.sources.warehouse import Warehouse

# Tests are too short to benefit from the optimising JIT compiler.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a daylight saving time zone, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _SHORT_JOB_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_logs() -> Path:
    """Return the folder containing the sample logs for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), "day")
