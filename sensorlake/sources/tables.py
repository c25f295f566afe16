"""Batch readers for the stored tables, always with an explicit schema.

Tables live as Parquet under a root folder, one ``<name>.parquet`` file or
folder per table. The readers cast to the declared schema so that a file
written with a wider or naive timestamp type still yields the documented one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import TABLE_SCHEMAS
from ..session import prepare


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    prepare(spark)
    schema = schema or TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_messages")


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_readings")


def minute_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "minute_aggregates")


def anomaly_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "anomaly_events")


def spread(df: DataFrame, key: str = "seq") -> DataFrame:
    """Hash-spread a scan that yields fewer partitions than the cluster has cores.

    Large inputs arrive as many file splits and are returned unchanged; a few
    big row groups would otherwise leave CPU-heavy parsing on a handful of
    tasks.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
