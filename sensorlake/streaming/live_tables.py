"""Expiry and compaction of the tables that the ingest stream writes, while it goes on writing.

Maintenance moves finished batches into a versioned table, sorted and in few
files. The version names the last batch it holds, so a reader takes that version
and the newer batches behind it: each row once, before or after a maintenance
run. What the stream wrote is never changed, so a failed run loses nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maintenance as M
from ..sinks.versioned_table import PartitionedTable, _fs
from .ingest_job import SERIES, IngestPaths, read_output

TIME_COLUMNS = {"raw_readings": "timestamp", "aggregates": "event_time", "anomalies": "anomaly_time"}


def last_finished_batch(spark: SparkSession, root: str) -> int:
    """The newest batch that the stream has committed, and so will not write again; -1 for none."""
    fs, path = _fs(spark, f"{IngestPaths(root).checkpoint}/commits")
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)


class LiveTable:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root, name
        self.time = TIME_COLUMNS[name]
        self.settled = PartitionedTable(spark, f"{root}/maintained/{name}")

    def _newer(self, version: int) -> DataFrame:
        return read_output(self.spark, self.root, self.name).where(F.col("batch_id") > self.settled.through_batch(version))

    def read(self) -> DataFrame:
        version = self.settled.version()
        newer = self._newer(version)
        return newer if version < 0 else self.settled.read(version=version).unionByName(newer)

    def maintain(self, expire_until: dt.datetime | None = None, keep_versions: int = 3) -> None:
        """Take in the finished batches, drop rows up to ``expire_until``, and free the disk space of old versions.

        Of aggregates equal in series and event time the newest insert stays.
        Only dates with new rows, and the date of ``expire_until``, are rewritten.
        """
        through = last_finished_batch(self.spark, self.root)
        rows = self._newer(self.settled.version()).where(F.col("batch_id") <= through)
        M.add_and_expire(self.settled, rows, self.time, [*SERIES, self.time], expire_until,
                         _newest_inserts if self.name == "aggregates" else None, through)
        self.settled.vacuum(keep_versions)

    def daily_report(self) -> DataFrame:
        """Rows, series, time span and sum of values for each date that the table still holds."""
        value = {"raw_readings": "value", "aggregates": "avg_value", "anomalies": "sensor_value"}[self.name]
        return self.read().groupBy(F.lit(self.name).alias("table_name"), F.to_date(self.time).alias("event_date")).agg(
            F.count("*").alias("row_count"), F.countDistinct(*SERIES).alias("series_count"),
            F.min(self.time).alias("first_time"), F.max(self.time).alias("last_time"), F.sum(value).alias("value_total"))


def _newest_inserts(rows: DataFrame) -> DataFrame:
    keys = [*SERIES, "event_time"]
    rest = ["batch_id", "reading_count", "max_value", "min_value", "avg_value", "window_start", "window_end", "event_date"]
    return rows.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("newest")).select(*keys, "newest.*")
