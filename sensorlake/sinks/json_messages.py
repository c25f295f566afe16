"""Keyed JSON messages in the producer's current wire format.

The value carries exactly device_id, sensor_type, value, timestamp (integer
epoch milliseconds), location and battery_level. Null fields are written as
null and NaN as the string "NaN", so the decoder reads back the same reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(readings: DataFrame) -> DataFrame:
    body = F.struct(
        "device_id", "sensor_type", F.col("value"),
        F.unix_millis("timestamp").alias("timestamp"), "location", "battery_level")
    return readings.select(
        F.col("device_id").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def write_messages(messages: DataFrame, path: str | None = None, kafka: dict | None = None) -> None:
    """Write key/value messages to a Kafka topic (``kafka`` options) or to Parquet files."""
    if kafka:
        messages.write.format("kafka").options(**kafka).save()
    else:
        messages.write.mode("overwrite").parquet(path)
