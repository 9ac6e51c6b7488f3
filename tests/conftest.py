import os
from pathlib import Path

import pytest

from fleetwake import Environment, build_session
from fleetwake.operators.slices import SLICE_ROWS_CONF_KEY
from fleetwake.plans.migrations import migrate
from tests.awkward import generate_edge_case_extracts
from tests.support import TINY_SLICE_ROWS, setting, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The tests run thousands of tiny jobs, so use a small heap and fast JIT compilation.
        "spark.driver.memory": "1500m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn300m -XX:TieredStopAtLevel=1"
        " -XX:ReservedCodeCacheSize=256m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_extracts()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over the smallest sample and the edge-case extracts with tiny hot-key slices."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def env(spark, tmp_path) -> Environment:
    return migrate(Environment(spark, str(tmp_path / "environment")))


@pytest.fixture
def tiny_slices(spark):
    """Split every key with more than a few rows to test correctness across slice boundaries."""
    with setting(spark, SLICE_ROWS_CONF_KEY, TINY_SLICE_ROWS):
        yield
