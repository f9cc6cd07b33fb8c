"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from fareloom.models import clipping
from fareloom.plans import get_all_plans
from fareloom.scale import lookup, ordered
from fareloom.session import session_builder
from tests.awkward import make_edge_case_tables
from tests.builders import DataFrameFactory, values, write_tables

pytest.register_assert_rewrite("tests.comparison")

# A large, fractional-hour UTC offset exposes any accidental use of local time.
TIME_ZONE = "Asia/Kathmandu"
# The tests run many tiny jobs, for which the optimizing JIT compiler only adds overhead.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("fareloom-tests")
        .master("local[8]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.session.timeZone", TIME_ZONE)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frames(spark: SparkSession) -> DataFrameFactory:
    return DataFrameFactory(spark)


@pytest.fixture
def answer(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Return a function that runs a named plan on the given rows.

    Its result is a callable that collects the sorted values of the requested columns.
    """

    def run_plan(name: str, **tables: list[dict]) -> Callable[..., list]:
        folder = write_tables(tmp_path_factory.mktemp("case"), **tables)
        return partial(values, get_all_plans()[name](spark, folder))

    return run_plan


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force small inputs through the large-input code paths: salting, blocks and staging."""
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(lookup, "SAMPLE_STRIDE", 2)
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 7)
    monkeypatch.setattr(clipping, "MAX_PRICES_PER_TASK", 30)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
