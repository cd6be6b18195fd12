import os

import pytest

from hearthline.plans.workspace import Workspace
from hearthline.session import session_builder
from tests.support import LARGE_TABLE_SETTINGS, settings

# The suite runs thousands of tiny jobs, which don't benefit from the C2 JIT compiler or a large young generation.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn600m"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("hearthline-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_JOB_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def large_table_plans(spark):
    """Treat every table as too large to broadcast."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(spark, request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    with settings(spark, LARGE_TABLE_SETTINGS if request.param == "large" else {}):
        yield
