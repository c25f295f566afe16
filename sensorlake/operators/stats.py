"""Per-series window statistics and their exact merge.

The statistics of a window are min, max, mean and count of ``value`` plus
``event_time``, the timestamp of the reading that arrived last. A NaN value
makes min, max and mean all NaN: Spark orders NaN above every number, so
``max`` already returns NaN but ``min`` would skip it; the flag fixes that.

"Arrived last" is an order over one or two long columns. They are packed
into one DECIMAL(38,0) key, so ``max_by`` keeps a fixed-width buffer and the
aggregate stays a hash aggregate with a map-side partial step (a struct key
would force a sort-based aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = ["device_id", "sensor_type"]
STAT_COLUMNS = ["min_value", "max_value", "avg_value", "reading_count"]

_LOW_SPAN = "20000000000000000000"  # greater than 2**64: room for any long shifted by 2**63
_LOW_SHIFT = "9223372036854775808"  # 2**63


def pack_order_key(high: Column, low: Column) -> Column:
    """One decimal ordering key equivalent to ordering by (high, low).

    Both are longs; ``high`` must stay below 5e18 in magnitude (true of epoch
    microseconds and batch ids).
    """
    hi = high.cast("decimal(19,0)") * F.lit(_LOW_SPAN).cast("decimal(20,0)")
    lo = low.cast("decimal(20,0)") + F.lit(_LOW_SHIFT).cast("decimal(20,0)")
    return (hi + lo).cast("decimal(38,0)")


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def value_stats(value: Column, prefix: str = "") -> list[Column]:
    """min, max, mean and count of ``value``; NaN anywhere makes all three NaN."""
    has_nan = F.max(F.isnan(value).cast("int")) == 1
    nan = F.lit(float("nan"))
    return [
        F.when(has_nan, nan).otherwise(F.min(value)).alias(f"{prefix}min_value"),
        F.when(has_nan, nan).otherwise(F.max(value)).alias(f"{prefix}max_value"),
        F.when(has_nan, nan).otherwise(F.avg(value)).alias(f"{prefix}avg_value"),
        F.count(F.lit(1)).alias(f"{prefix}reading_count"),
    ]


def minute_start(ts: Column, unit: str = "minute") -> Column:
    """Epoch-aligned UTC window start (the session zone is UTC)."""
    return F.date_trunc(unit, ts)


def window_stats(readings: DataFrame, last_key: Column, keys: list[str] = SERIES,
                 unit: str = "minute", event_time_to_second: bool = True) -> DataFrame:
    """One row per series and UTC ``unit`` window holding a reading.

    ``last_key`` orders readings by arrival; ``event_time`` is the timestamp of
    the greatest one, truncated to the second as the stored tables keep it.
    """
    event_time = F.max_by("timestamp", "_arrival")
    if event_time_to_second:
        event_time = F.date_trunc("second", event_time)
    return (
        readings.select(*keys, "timestamp", "value", last_key.alias("_arrival"),
                        minute_start(F.col("timestamp"), unit).alias("window_start"))
        .groupBy("window_start", *keys)
        .agg(event_time.alias("event_time"), *value_stats(F.col("value")))
        .select("window_start", *keys, "event_time", *STAT_COLUMNS)
    )


def merge_stats(aggregates: DataFrame, grain: str = "hour", keys: list[str] = SERIES) -> DataFrame:
    """Merge stored window statistics into coarser windows.

    min of mins, max of maxes, count-weighted mean, summed counts and the
    greatest event_time, as the streaming job's accumulator merge does. A NaN
    statistic in any merged row makes the three statistics NaN.
    """
    nan_row = (F.isnan("min_value") | F.isnan("max_value") | F.isnan("avg_value")).cast("int")
    has_nan = F.max(nan_row) == 1
    nan = F.lit(float("nan"))
    total = F.sum("reading_count")
    return (
        aggregates.withColumn("window_start", F.date_trunc(grain, "event_time"))
        .groupBy("window_start", *keys)
        .agg(
            F.max("event_time").alias("event_time"),
            F.when(has_nan, nan).otherwise(F.min("min_value")).alias("min_value"),
            F.when(has_nan, nan).otherwise(F.max("max_value")).alias("max_value"),
            F.when(has_nan, nan).otherwise(
                F.sum(F.col("avg_value") * F.col("reading_count")) / total).alias("avg_value"),
            total.cast("bigint").alias("reading_count"),
        )
    )
