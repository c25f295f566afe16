"""Explicit schemas of the topic and the stored tables. Nothing is inferred."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SENSOR_MESSAGES = StructType([
    StructField("seq", LongType(), False),
    StructField("topic_partition", IntegerType(), False),
    StructField("msg_key", StringType(), True),
    StructField("payload", StringType(), True),
    StructField("ingest_time", TimestampType(), False),
])

RAW_READINGS = StructType([
    StructField("device_id", StringType(), False),
    StructField("sensor_type", StringType(), False),
    StructField("value", DoubleType(), False),
    StructField("timestamp", TimestampType(), False),
    StructField("location", StringType(), True),
    StructField("battery_level", DoubleType(), False),
    StructField("batch_id", LongType(), False),
])

MINUTE_AGGREGATES = StructType([
    StructField("event_time", TimestampType(), False),
    StructField("device_id", StringType(), False),
    StructField("sensor_type", StringType(), False),
    StructField("min_value", DoubleType(), False),
    StructField("max_value", DoubleType(), False),
    StructField("avg_value", DoubleType(), False),
    StructField("reading_count", LongType(), False),
    StructField("batch_id", LongType(), False),
])

ANOMALY_EVENTS = StructType([
    StructField("anomaly_time", TimestampType(), False),
    StructField("device_id", StringType(), False),
    StructField("sensor_type", StringType(), False),
    StructField("sensor_value", DoubleType(), False),
    StructField("threshold_min", DoubleType(), False),
    StructField("threshold_max", DoubleType(), False),
    StructField("anomaly_reason", StringType(), False),
    StructField("batch_id", LongType(), False),
])

# A decoded reading keeps its arrival position (seq) and broker time.
READING_COLUMNS = ["seq", "device_id", "sensor_type", "value", "timestamp", "location", "battery_level"]

TABLE_SCHEMAS = {
    "sensor_messages": SENSOR_MESSAGES,
    "raw_readings": RAW_READINGS,
    "minute_aggregates": MINUTE_AGGREGATES,
    "anomaly_events": ANOMALY_EVENTS,
}
