import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [REPO, os.environ.get("PYTHONPATH")]))  # for Python workers
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sensorlake-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")  # tasks run in this process too; without memory they end it
               .config("spark.sql.ui.retainedExecutions", "5")  # plans of earlier tests are not looked at again
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return f"{data_dir}/sf0.001"


def make_messages(spark, payloads, start_seq=0, ingest="2024-01-01 00:01:00"):
    """Topic rows around the given payloads (seq, partition 0, no key, fixed ingest time)."""
    from pyspark.sql import functions as F
    from sensorlake.schemas import SENSOR_MESSAGES
    rows = [(start_seq + i, 0, None, p, None) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "seq long, topic_partition int, msg_key string, payload string, x string")
    return df.select("seq", "topic_partition", "msg_key", "payload",
                     F.lit(ingest).cast("timestamp").alias("ingest_time")).select(
        *[F.col(f.name).cast(f.dataType) for f in SENSOR_MESSAGES.fields])
