"""Shared Spark session and data lake fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from labourlake.session import get_session
from tests.support.build import write_lake
from tests.support.odd_tables import generate_edge_case_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny queries, so plan descriptions and garbage collection are a major cost.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = get_session("local[*]", **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_lake_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_lake() -> str:
    return sample_lake_path("sf0.001")


@pytest.fixture(scope="session")
def medium_lake() -> str:
    return sample_lake_path("sf0.01")


@pytest.fixture(scope="session")
def odd_lake(spark, tmp_path_factory) -> str:
    return write_lake(
        spark, tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["small_lake", "odd_lake"])
def any_lake(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def writes_from_respondents(monkeypatch) -> list[str]:
    """Record the names of tables whose writes scan the respondents table during a test."""
    table_names = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, *args, **kwargs):
        if any("/respondents.parquet" in file for file in writer._df.inputFiles()):
            table_names.append(Path(path).stem.partition("-")[0])
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return table_names
