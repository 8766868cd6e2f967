import os
from pathlib import Path

import pytest

from reelwise.session import build_session
from tests.awkward_tables import generate_edge_case_tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help='what to compare the queries with their SQL on: "awkward", "empty", or a folder name under TEST_DATA_DIR',
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # The inputs are tiny, so fast JIT compilation saves more time than fully optimized code would.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Days and boost periods are computed in UTC and must not be affected by a session time zone with DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in generate_edge_case_tables()},
    )


@pytest.fixture(scope="session")
def chosen_dir(request):
    dataset_name = request.config.getoption("--tables")
    if dataset_name in ("awkward", "empty"):
        return request.getfixturevalue(f"{dataset_name}_dir")
    return str(request.getfixturevalue("data_root") / dataset_name)
