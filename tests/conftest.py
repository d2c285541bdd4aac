from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptide.operators.skew import MIN_SLICE_ROWS_SETTING
from shoptide.session import settings
from shoptide.sources.scratch import release_workspaces
from tests.awkward import write_edge_case_dataset

_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a large, fractional-hour UTC offset to verify that no result depends on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # The remaining settings only reduce startup overhead for the many small test jobs.
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]").config(map=_SPARK_CONF).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_workspaces()


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[None]:
    """Detect hot keys by their share of rows alone, so that small inputs exercise skew handling."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 1}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)
