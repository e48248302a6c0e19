import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strongroom.operators.lookup import MAX_BROADCAST_ROWS_SETTING
from strongroom.operators.skew import MIN_SLICE_ROWS_SETTING
from strongroom.session import build_session
from strongroom.sources.warehouse import Warehouse
from tests import tangled

# The tests run thousands of tiny jobs, for which the JVM's optimising compiler costs more than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield the shared session. It and the JVM use different DST time zones, as results must not depend on either."""
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.extraJavaOptions": f"-Duser.timezone=Europe/Berlin {FAST_JIT_OPTIONS}",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale code paths on small data: broadcasts are off and skewed keys split."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, 0)
    session.conf.set(MIN_SLICE_ROWS_SETTING, 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tangled.write(tmp_path_factory.mktemp("tangled"), rows=900)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tangled.write(tmp_path_factory.mktemp("empty"), rows=0)
