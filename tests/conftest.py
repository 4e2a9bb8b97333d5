"""Shared fixtures for the Spark session and test data."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from keyloom.session import settings
from keyloom.streaming.settings import JobSettings, start_query
from tests.awkward_captures import write_edge_case_captures
from tests.support import SMALL_SLICE_CONF, append_to_topic, create_records_df, rows_of


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone, and the expected values are in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_captures(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_slices(spark):
    with settings(spark, SMALL_SLICE_CONF):
        yield


@pytest.fixture(params=["whole", "sliced"])
def any_slices(request):
    """Run a test with both the default and the small slice configuration."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(params=["batch", "stream"])
def evaluate(request, spark, tmp_path):
    """Apply an operator to records in batch mode, and in streaming mode with a restart halfway through."""

    def run_batch(operator, records):
        return operator(create_records_df(spark, reversed(records)))

    def run_stream(operator, records):
        midpoint = len(records) // 2
        for chunk in (records[:midpoint], records[midpoint:]):
            result_df = operator(
                append_to_topic(tmp_path / "input", reversed(chunk)).stream(spark)
            )
            writer = result_df.writeStream.format("parquet").option(
                "path", str(tmp_path / "result")
            )
            start_query(
                spark, writer, JobSettings(tmp_path / "checkpoint"), large_state=True
            ).awaitTermination()
        return spark.read.parquet(str(tmp_path / "result"))

    run = run_batch if request.param == "batch" else run_stream
    return lambda operator, records: sorted(rows_of(run(operator, records)))
