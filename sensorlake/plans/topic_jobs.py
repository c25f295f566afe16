"""Jobs over the landed topic (sensor_messages): decoding, quality, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import decode as Dc
from ..operators import dedup as D
from ..operators import ingest as I
from ..sources import tables as T


def decode_readings(spark: SparkSession, root: str) -> DataFrame:
    return Dc.decode_readings(T.sensor_messages(spark, root))


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    return Dc.quarantine_rejects(T.sensor_messages(spark, root))


def validate_strict(spark: SparkSession, root: str) -> DataFrame:
    return Dc.validate_strict(T.sensor_messages(spark, root))


def unpivot_wide_readings(spark: SparkSession, root: str) -> DataFrame:
    return Dc.unpivot_wide_readings(T.sensor_messages(spark, root))


def replay_from_beginning(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    return I.replay_from_beginning(T.sensor_messages(spark, root), n)


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    return I.duplicate_message_report(T.sensor_messages(spark, root))


DUPLICATE_MESSAGE_REPORT_SQL = """
select arg_min(seq, (ingest_time, seq)) as first_seq, msg_key, count(*) as copies,
       min(ingest_time) as first_ingest, max(ingest_time) as last_ingest
from sensor_messages group by msg_key, payload having count(*) >= 2
"""


def dedupe_repeated_messages(spark: SparkSession, root: str) -> DataFrame:
    return D.first_arrivals(T.sensor_messages(spark, root))


DEDUPE_REPEATED_MESSAGES_SQL = """
select arg_min(seq, (ingest_time, seq)) as seq, arg_min(topic_partition, (ingest_time, seq)) as topic_partition,
       msg_key, payload, min(ingest_time) as ingest_time
from sensor_messages group by msg_key, payload
"""


def hourly_message_volume(spark: SparkSession, root: str) -> DataFrame:
    return I.hourly_message_volume(T.sensor_messages(spark, root))


HOURLY_MESSAGE_VOLUME_SQL = """
select topic_partition, date_trunc('hour', ingest_time) as hour_start, count(*) as message_count,
       coalesce(sum(octet_length(encode(payload))), 0)::bigint as payload_bytes,
       count(distinct msg_key) as distinct_keys
from sensor_messages group by all
"""


def ingest_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    return I.ingest_lag_stats(T.sensor_messages(spark, root))


def clock_skew_readings(spark: SparkSession, root: str) -> DataFrame:
    return I.clock_skew_readings(T.sensor_messages(spark, root))


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.reject_reason_summary(T.sensor_messages(spark, root))


def schema_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    return I.schema_field_inventory(T.sensor_messages(spark, root))


def data_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    return I.data_quality_daily(T.sensor_messages(spark, root))


def late_readings_report(spark: SparkSession, root: str) -> DataFrame:
    return I.late_readings_report(T.sensor_messages(spark, root))


def approx_heavy_devices(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return I.heavy_devices(T.sensor_messages(spark, root), share)


def device_health_score(spark: SparkSession, root: str) -> DataFrame:
    return I.device_health(T.sensor_messages(spark, root))
