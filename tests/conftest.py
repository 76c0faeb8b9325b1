import os
from pathlib import Path

import pytest

from tests.damage import write_dirty_tables
from tillbook.session import build_session
from tillbook.sinks.store import Store

JAVA_OPTIONS = (
    # Use a charset that cannot encode Chinese, as on a node with no locale, to expose default-charset dependencies.
    "-Dfile.encoding=US-ASCII",
    # Test tables are too small to benefit from the optimizing JIT compiler or a large young generation.
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:MetaspaceSize=512m -XX:+UseParallelGC -Xmn512m",
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose dependencies on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to the unmodified sample shop dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def roughened(sample, tmp_path_factory) -> str:
    """Return the path to a copy of the sample with extra nulls, duplicates, sub-cent amounts and edge-case rows."""
    return write_dirty_tables(sample, tmp_path_factory.mktemp("roughened"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
