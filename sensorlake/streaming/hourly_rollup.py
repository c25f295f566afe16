"""Hourly statistics per series, kept up to date from the minute windows that the stream closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maintenance, stats
from ..sinks.versioned_table import PartitionedTable
from .ingest_job import read_output

HOUR = ["window_start", *stats.SERIES]


def hourly_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{root}/hourly_statistics")


def update_hours(spark: SparkSession, root: str, batch_id: int) -> None:
    """Store the hours in which ``batch_id`` closed a window; all other hours stay as they are.

    An hour is merged anew from all its closed windows, never added to, so a
    repeated batch counts nothing twice. Only the dates concerned are read.
    """
    windows = read_output(spark, root, "aggregates").where(F.col("batch_id") <= batch_id)
    hour = F.date_trunc("hour", "window_start")
    closed = windows.where(F.col("batch_id") == batch_id).select("event_date", hour.alias("hour"), *stats.SERIES).distinct()
    dates = [r[0] for r in closed.select("event_date").distinct().collect()]
    if not dates:
        return
    touched = windows.where(F.col("event_date").isin(dates)).withColumn("hour", hour).join(
        closed.drop("event_date"), ["hour", *stats.SERIES], "left_semi")
    maintenance.upsert(hourly_table(spark, root), stats.merge_stats(touched), HOUR, "window_start", [*stats.SERIES, "window_start"])


def read_hours(spark: SparkSession, root: str) -> DataFrame:
    """The stored hours; none if no window has closed yet."""
    table = hourly_table(spark, root)
    if table.version() < 0:
        return stats.merge_stats(read_output(spark, root, "aggregates"))
    return table.read().drop("event_date")
