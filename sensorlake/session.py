"""Session settings every job relies on, and the shared work folder.

Times are UTC everywhere. Parquet timestamps are written as INT64 micros so
that min/max statistics allow data skipping.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",  # JSON objects may repeat a key; the last one counts
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on (idempotent)."""
    for key, value in _SESSION_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). Only a local-mode session without one gets a fresh folder of
    its own, set as the context's checkpoint folder so every job of the run
    shares it.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if (spark.sparkContext.master or "").startswith("local[") and ("://" not in path or path.startswith("file:")):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that several branches use one evaluation."""
    path = f"{new_job_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only what they made themselves in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


class Scratch:
    """Tables in the shared folder that last as long as a ``with`` block.

    For jobs that end inside the block, by writing their result elsewhere. A frame that is
    returned and evaluated later needs :func:`materialize`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        while self._made:
            delete_folder(self.spark, self._made.pop())

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` and read it back: several branches then use one evaluation."""
        self._made.append(new_job_dir(self.spark, name))
        path = f"{self._made[-1]}/rows"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
