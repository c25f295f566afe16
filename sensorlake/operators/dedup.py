"""Deduplication of stored aggregates and of repeated topic messages.

The aggregates table is meant to replace rows per key with the newest insert.
A winner is picked by ``max`` over a struct of the ranking columns. Spark
orders NaN above every number, as required, and the aggregate can combine
map-side before the shuffle. A join back is not needed because the struct
carries every non-key column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AGG_COLUMNS = ["event_time", "device_id", "sensor_type", "min_value", "max_value", "avg_value",
               "reading_count", "batch_id"]


def dedup_minute_aggregates(aggregates: DataFrame) -> DataFrame:
    """One row per (device_id, sensor_type, event_time); the newest batch wins.

    Ties within a batch go to the greatest reading_count, then max_value,
    min_value and avg_value.
    """
    best = F.max(F.struct("batch_id", "reading_count", "max_value", "min_value", "avg_value")).alias("w")
    return (
        aggregates.groupBy("device_id", "sensor_type", "event_time").agg(best)
        .select("event_time", "device_id", "sensor_type", "w.min_value", "w.max_value", "w.avg_value",
                "w.reading_count", "w.batch_id")
    )


def dedup_aggregates_by_window(aggregates: DataFrame) -> DataFrame:
    """One row per series and minute window.

    Winner order: batch_id, then the latest event_time, then reading_count,
    max_value, min_value, avg_value.
    """
    best = F.max(F.struct("batch_id", "event_time", "reading_count", "max_value", "min_value",
                          "avg_value")).alias("w")
    return (
        aggregates.withColumn("window_start", F.date_trunc("minute", "event_time"))
        .groupBy("device_id", "sensor_type", "window_start").agg(best)
        .select("window_start", "w.event_time", "device_id", "sensor_type", "w.min_value", "w.max_value",
                "w.avg_value", "w.reading_count", "w.batch_id")
    )


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Keep the first arrival (least ingest_time, then seq) of identical messages.

    Identical means equal msg_key and payload; null equals null in grouping.
    """
    first = F.min(F.struct("ingest_time", "seq", "topic_partition")).alias("f")
    return (
        messages.groupBy("msg_key", "payload").agg(first)
        .select("f.seq", "f.topic_partition", "msg_key", "payload", "f.ingest_time")
    )
