import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.rough_tables import write_edge_case_tables
from trailmark.operators.components import EDGES_PER_TASK_SETTING
from trailmark.operators.timeline import CHUNK_ROWS_SETTING
from trailmark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session with an unusual UTC offset to expose time-zone-dependent behavior."""
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("trailmark tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Provide a session with tiny task and batch sizes and no auto-broadcast, to exercise large-data code paths."""
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, "12")
    session.conf.set(EDGES_PER_TASK_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(output_dir, seed=7)
    return str(output_dir)
