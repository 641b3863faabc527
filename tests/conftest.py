import os

import pytest

from peneira import build_session
from tests.awkward_data import EdgeCaseGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        # Use a time zone with historical midnight DST gaps and small Arrow batches; neither should affect results.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir, EdgeCaseGenerator(seed=2).tables(), like=sample_dir)
    return str(data_dir)
