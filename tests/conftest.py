"""Shared fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest

from epistats.runtime import session_builder
from epistats.sinks.warehouse import Warehouse
from tests import datasets

pytest.register_assert_rewrite("tests.support")

# Without its native library, Hadoop spawns a process per local file, so spawning must be cheap.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="inputs for the whole-query tests: 'rough' (the default), 'empty' or a sample's name",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("dataset", None) or ["rough"]
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("epistats-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        .config("spark.driver.extraJavaOptions", QUICK_START_JVM)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving to expose unintended timestamp conversions.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, samples, tmp_path_factory) -> str:
    write_dataset = {"rough": datasets.write_rough, "empty": datasets.write_empty}.get(
        request.param
    )
    if write_dataset is None:
        return str(samples / request.param)
    folder = tmp_path_factory.mktemp(request.param)
    write_dataset(samples / "sf0.01", folder)
    return str(folder)


@pytest.fixture(scope="session")
def duck(data_dir):
    return datasets.connect(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
