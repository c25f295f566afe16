"""Threshold anomalies: values strictly outside [threshold_min, threshold_max].

Values on a bound are normal, and so is NaN (it is neither below nor above).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def out_of_range(value: Column, threshold_min: float, threshold_max: float) -> Column:
    return ~F.isnan(value) & ((value < F.lit(threshold_min)) | (value > F.lit(threshold_max)))


def label_anomalies(readings: DataFrame, threshold_min: float = 0.0, threshold_max: float = 100.0,
                    time_col: str = "timestamp", keep: list[str] | None = None,
                    time_to_second: bool = False) -> DataFrame:
    """Keep out-of-range readings and label them with the bounds and a reason."""
    t = F.col(time_col)
    if time_to_second:
        t = F.date_trunc("second", t)
    return readings.where(out_of_range(F.col("value"), threshold_min, threshold_max)).select(
        *(keep or []),
        t.alias("anomaly_time"),
        "device_id",
        "sensor_type",
        F.col("value").alias("sensor_value"),
        F.lit(float(threshold_min)).alias("threshold_min"),
        F.lit(float(threshold_max)).alias("threshold_max"),
        F.when(F.col("value") < F.lit(threshold_min), F.lit("Below Threshold"))
        .otherwise(F.lit("Above Threshold")).alias("anomaly_reason"),
    )
