"""Shared fixtures for the Spark session and input data folders."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from cardrisk.inputs import ParquetInputs
from cardrisk.sources.csv_files import CsvFiles
from tests import samples

pytest.register_assert_rewrite("tests.comparison")

# The tests run thousands of tiny queries, too short to benefit from the optimising JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override session config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins to exercise the join strategy for large lookups."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def rows_read(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> dict[str, Accumulator]:
    """Count the rows that tasks read from each input table or CSV dataset, keyed by name."""
    counters = defaultdict(lambda: spark.sparkContext.accumulator(0))

    def patch_reader(
        reader_cls: type, method_name: str, get_name: Callable[..., str]
    ) -> None:
        original_read = getattr(reader_cls, method_name)

        def read_and_count(*args) -> DataFrame:
            counter = counters[get_name(*args)]
            count_udf = udf(lambda: not counter.add(1), "boolean").asNondeterministic()
            return original_read(*args).filter(count_udf())

        monkeypatch.setattr(reader_cls, method_name, read_and_count)

    patch_reader(ParquetInputs, "_read", lambda inputs, name, schema: name)
    patch_reader(CsvFiles, "_fields", lambda files, *_: Path(files._path).name)
    return counters


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the sample dataset with 4,500 transactions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of the sample dataset with 45,000 transactions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with extreme, missing and duplicate values; return the path."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return the path."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
