"""Shared fixtures for the Spark session and test exports."""

import os
import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from mailclock.session import build_session
from tests.support import write_export


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # The session time zone is deliberately not UTC: no result may depend on it. Failed tasks are retried once.
    spark_conf = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("mailclock tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_export() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an export for a new tenant with one mailing list and no other data."""
    return write_export(
        tmp_path_factory.mktemp("empty"), mail_lists=[(1, "demo_users", 22)]
    )


@pytest.fixture
def shuffles(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the partitioning of every shuffle in the physical plan of each Parquet write."""
    exchanges = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, *args: str) -> None:
        exchanges.extend(
            re.findall(
                r"\bExchange (.*)",
                writer._df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return exchanges
