import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.odd_tables import write_edge_case_tables
from tillroll.session import build_session, configure_session

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def session_with(spark, settings):
    """Create a new session from ``spark`` with the given config overrides."""
    session = configure_session(spark.newSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Disable the C2 JIT compiler: it never pays off for the tests' thousands of short stages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillroll tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled to simulate very large inputs."""
    return session_with(spark, NO_BROADCAST)


@pytest.fixture
def shuffles(monkeypatch, capsys):
    """Provide a function that runs a job and returns its result and per-shuffle row counts."""
    original_write = DataFrameWriter.parquet

    def measure_shuffles(job):
        row_counts = [0]

        def record_shuffles(df):
            df.collect()
            df.explain("formatted")
            plan = capsys.readouterr().out
            row_counts.extend(
                map(
                    float, re.findall(r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", plan)
                )
            )

        def record_and_write(writer, *args, **kwargs):
            record_shuffles(writer._df)
            original_write(writer, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", record_and_write)
            record_shuffles(result := job())
        return result, row_counts

    return measure_shuffles


@pytest.fixture
def largest_shuffle(shuffles):
    """Provide a function that runs a job and returns its result and largest shuffle row count."""

    def measure_largest_shuffle(job):
        result, row_counts = shuffles(job)
        return result, max(row_counts)

    return measure_largest_shuffle


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
