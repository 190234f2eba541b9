"""Shared fixtures: a Spark session, the sample datasets, and factories for test tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.session import build_session
from shoptrail.sinks.journal import JournalStore
from shoptrail.sinks.parquet import ParquetStore
from shoptrail.sources.shop import Shop
from tests.builders import split_logs, write_tables
from tests.odd_rows import make_edge_case_tables

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -Xms3g -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        # All results are in UTC. Use a non-UTC zone to verify that nothing depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("shoptrail tests", "local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor, such as ``"0.01"``, to its sample data directory."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], f"sf{scale}"))


@pytest.fixture(scope="session")
def messy_dir(
    tmp_path_factory: pytest.TempPathFactory, sample_dir: Callable[[str], str]
) -> str:
    """Return a directory with the smallest sample tables plus the rows from `make_edge_case_tables`."""
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        make_edge_case_tables(),
        on_top_of=sample_dir("0.001"),
    )


@pytest.fixture(scope="session")
def split_dir(tmp_path_factory: pytest.TempPathFactory, messy_dir: str) -> str:
    """Return a copy of `messy_dir` with each log table split randomly across multiple files."""
    return split_logs(messy_dir, tmp_path_factory.mktemp("split"), n_files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def make_shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Shop]:
    """Return a factory that builds a `Shop` containing only the given rows, keyed by table name."""
    return lambda **tables: Shop(
        spark, write_tables(tmp_path_factory.mktemp("shop"), tables)
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture
def journal(spark: SparkSession, tmp_path: Path) -> JournalStore:
    return JournalStore(spark, str(tmp_path / "journal"))
