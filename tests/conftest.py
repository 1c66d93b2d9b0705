import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_shop import EdgeCaseDataGenerator
from tests.extreme_shop import ExtremeValueDataGenerator
from tests.support import ADVERSARIAL_SPARK_CONF, write_tables
from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries that finish too quickly to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def hostile(spark):
    """Return a session that uses a DST time zone and forces small tables onto the code paths for large, skewed data."""
    session = spark.newSession()
    for name, value in ADVERSARIAL_SPARK_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def with_its_siblings(request, outcomes):
    """Return a runner that calls ``check(name)`` for a test parametrized by ``name`` and propagates any exception.

    A small job uses only one core, so the first test case runs the checks for all selected cases
    concurrently. Each case then reports its own result.
    """

    def run_check(check: Callable[[str], None]) -> None:
        if request.function not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                outcomes[request.function] = {
                    case: pool.submit(check, case.callspec.params["name"])
                    for case in cases
                }
        outcomes[request.function][request.node].result()

    return run_check


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample shop at the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def extreme_shop(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **ExtremeValueDataGenerator(seed=2).tables()
    )


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
