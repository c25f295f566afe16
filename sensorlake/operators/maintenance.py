"""Table maintenance: clustering, retention, compaction and upserts.

These are the effects the original storage engine provided implicitly
(sort keys, a time-to-live, replacing merges), expressed as Spark jobs over
:class:`~sensorlake.sinks.versioned_table.PartitionedTable`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch
from ..sinks.versioned_table import PartitionedTable
from .dedup import dedup_minute_aggregates

RAW_SORT = ["device_id", "sensor_type", "timestamp"]
AGG_SORT = ["device_id", "sensor_type", "event_time"]


def cluster_table(table: PartitionedTable, df: DataFrame, time_col: str, sort_cols: list[str]) -> int:
    """Rewrite ``df`` as the table's new version, partitioned by the UTC date of ``time_col``."""
    return table.replace(df.withColumn(table.partition_col, F.to_date(time_col)), sort_cols)


def expire(table: PartitionedTable, as_of: str, ttl_seconds: int = 86400, time_col: str = "timestamp") -> int:
    """Keep rows with ``time_col + ttl > as_of``.

    Whole dates before the boundary date are dropped from the manifest, later
    dates are kept as they are, and only the boundary date is rewritten.
    """
    as_of_ts = dt.datetime.fromisoformat(as_of)
    cutoff = as_of_ts - dt.timedelta(seconds=ttl_seconds)
    boundary = cutoff.date().isoformat()
    version = table.version()
    parts = table.partitions(version)
    keep = {d: p for d, p in parts.items() if d > boundary}
    if boundary in parts:
        rows = table.read([boundary], version).where(
            F.col(time_col) > F.lit(cutoff.isoformat(sep=" ")).cast("timestamp"))
        if not rows.isEmpty():
            keep.update(table.write_partitions(rows, RAW_SORT))
    return table.commit(keep, version)


def add_and_expire(table: PartitionedTable, rows: DataFrame, time_col: str, sort_cols: list[str],
                   expire_until: dt.datetime | None = None, merge: Callable[[DataFrame], DataFrame] | None = None,
                   through_batch: int = -1) -> int:
    """One new version with ``rows`` (which carry the partition column) added and all rows up to ``expire_until`` gone.

    Only dates that get rows, and the date of ``expire_until``, are rewritten; ``merge`` then turns their
    old and new rows into those to store. Older dates are dropped whole, later ones are kept as they are.
    """
    version, day = table.version(), table.partition_col
    stored = table.partitions(version)
    oldest = "" if expire_until is None else expire_until.date().isoformat()
    valid = F.lit(True) if expire_until is None else F.col(time_col) > F.lit(expire_until.isoformat(sep=" ")).cast("timestamp")
    with Scratch(table.spark) as scratch:
        rows = scratch.write(rows.where(valid), "added-rows")
        touched = {str(r[0]) for r in rows.select(day).distinct().collect()}
        again = [d for d in stored if d in touched or d == oldest]
        if again:
            rows = table.read(again, version).where(valid).unionByName(rows)
        written = table.write_partitions(scratch.write(merge(rows), "merged-rows") if merge else rows, sort_cols)
    kept = {d: p for d, p in stored.items() if d not in again and d > oldest}
    return table.commit({**kept, **written}, version, through_batch)


def compact_aggregates(table: PartitionedTable, active_dates: set[str] | None = None) -> int:
    """Deduplicate the aggregates table and rewrite it sorted, in few files per date.

    Compacted rows get ``batch_id = -1``, so any later insert of the same key
    still wins the next deduplication. Dates in ``active_dates`` (being
    written by the stream) are left untouched.
    """
    version = table.version()
    current = table.read(version=version).drop(table.partition_col)
    compacted = dedup_minute_aggregates(current).withColumn("batch_id", F.lit(-1).cast("bigint"))
    return table.replace(compacted.withColumn(table.partition_col, F.to_date("event_time")), AGG_SORT,
                         keep_dates=active_dates)


def upsert(table: PartitionedTable, rows: DataFrame, keys: list[str], time_col: str, sort_cols: list[str]) -> int:
    """Insert ``rows``, replacing stored rows with the same key; only touched dates are rewritten."""
    version = table.version()
    parts = table.partitions(version)
    with Scratch(table.spark) as scratch:
        rows = scratch.write(rows.withColumn(table.partition_col, F.to_date(time_col)), "upsert")
        touched = sorted({str(r[0]) for r in rows.select(table.partition_col).distinct().collect()})
        existing_dates = [d for d in touched if d in parts]
        merged = rows
        if existing_dates:
            old = table.read(existing_dates, version)
            merged = old.join(rows.select(*keys), keys, "left_anti").select(*rows.columns).unionByName(rows)
        written = table.write_partitions(merged, sort_cols)
    keep = {d: p for d, p in parts.items() if d not in written}
    return table.commit({**keep, **written}, version)
