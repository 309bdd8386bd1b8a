import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from wickcast.session import create_session
from wickcast.settings import ConfigLimit


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a non-UTC time zone with DST, which must not affect any result.

    Failed tasks are retried, as on a cluster.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture
def set_limit(spark: SparkSession) -> Iterator[Callable[[ConfigLimit, int], None]]:
    """Lower a size limit for one test so that small inputs exercise the large-input code path."""
    overridden_limits = []

    def override_limit(limit: ConfigLimit, value: int) -> None:
        overridden_limits.append(limit)
        spark.conf.set(limit.name, value)

    yield override_limit
    for limit in overridden_limits:
        spark.conf.unset(limit.name)
