"""Jobs over the topic as landed: replay, duplicates, throughput, quality, lateness.

Arrival order is ``(ingest_time, seq)``. Two messages are identical when
their key and payload are equal byte for byte, with null equal to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..session import materialize
from . import stats
from .anomalies import out_of_range
from .decode import READING_FIELDS, parse_messages, valid_readings
from .ordered import previous_running_max, time_buckets

MESSAGE_COLUMNS = ["seq", "topic_partition", "msg_key", "payload", "ingest_time"]


def replay_from_beginning(messages: DataFrame, n: int | None = None) -> DataFrame:
    """The first ``n`` messages in arrival order, undecoded; all of them when ``n`` is None."""
    ordered = messages.select(*MESSAGE_COLUMNS)
    if n is None:
        return ordered
    return ordered.orderBy("ingest_time", "seq").limit(n)


def duplicate_message_report(messages: DataFrame) -> DataFrame:
    """Groups of identical messages seen at least twice."""
    return (
        messages.groupBy("msg_key", "payload")
        .agg(F.min(F.struct("ingest_time", "seq")).alias("_first"), F.count(F.lit(1)).alias("copies"),
             F.min("ingest_time").alias("first_ingest"), F.max("ingest_time").alias("last_ingest"))
        .where(F.col("copies") >= 2)
        .select(F.col("_first.seq").alias("first_seq"), "msg_key", "copies", "first_ingest", "last_ingest")
    )


def hourly_message_volume(messages: DataFrame) -> DataFrame:
    """Messages, payload bytes (UTF-8) and distinct keys per partition and hour."""
    return (
        messages.groupBy("topic_partition", F.date_trunc("hour", "ingest_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("message_count"),
             F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("payload_bytes"),
             F.countDistinct("msg_key").alias("distinct_keys"))
    )


def _readings_with_arrival(messages: DataFrame) -> DataFrame:
    return valid_readings(parse_messages(messages), with_message_columns=True)


def ingest_lag_stats(messages: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Device-clock-to-broker lag per device and arrival hour."""
    r = _readings_with_arrival(messages).withColumn(
        "lag_ms", F.expr("(unix_micros(ingest_time) - unix_micros(timestamp)) div 1000"))
    return (
        r.groupBy("device_id", F.date_trunc("hour", "ingest_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("reading_count"), F.min("lag_ms").alias("min_lag_ms"),
             F.max("lag_ms").alias("max_lag_ms"), F.avg("lag_ms").alias("avg_lag_ms"),
             F.count(F.when(F.col("lag_ms") > delay_ms, 1)).alias("over_delay_count"))
    )


def skew_kind(skew_us: Column, ahead_seconds: int = 60, behind_seconds: int = 7 * 86400) -> Column:
    """'ahead' or 'behind' for a device clock that far from broker time, else null."""
    return (F.when(skew_us > F.lit(ahead_seconds * 1_000_000), F.lit("ahead"))
            .when(-skew_us > F.lit(behind_seconds * 1_000_000), F.lit("behind")))


def clock_skew_readings(messages: DataFrame, ahead_seconds: int = 60, behind_seconds: int = 7 * 86400) -> DataFrame:
    """Readings whose device clock is far ahead of, or far behind, broker time."""
    r = _readings_with_arrival(messages).withColumn(
        "_skew_us", F.unix_micros("timestamp") - F.unix_micros("ingest_time"))
    kind = skew_kind(F.col("_skew_us"), ahead_seconds, behind_seconds)
    return r.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "seq", "device_id", "timestamp", "ingest_time", "kind",
        F.expr("_skew_us div 1000000").alias("skew_seconds"))


def reject_reason_summary(messages: DataFrame) -> DataFrame:
    p = parse_messages(messages).where(F.col("reason").isNotNull())
    return p.groupBy(F.date_trunc("hour", "ingest_time").alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("reject_count"))


def schema_field_inventory(messages: DataFrame) -> DataFrame:
    """Top-level field names and JSON value kinds that producers send.

    Uses every payload that is one strict JSON object, valid reading or not.
    """
    p = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")))
    q = F.try_parse_json(F.concat(F.lit('{"k":'), F.col("payload"), F.lit("}")))
    # The generator keeps the filter below from repeating the parse.
    parsed = messages.select(F.inline(F.array(F.struct("seq", "payload", p.alias("_arr"), q.alias("_mem")))))
    ok = (F.col("_arr").isNotNull() & F.col("_mem").isNotNull()
          & F.try_variant_get("_arr", "$[1]", "variant").isNull()
          & F.col("payload").rlike(r"^\s*\{"))
    fields = parsed.where(ok).select(
        "seq", F.explode(F.try_variant_get("_arr", "$[0]", "map<string,variant>")).alias("field_name", "_v"))
    return (
        fields.select("seq", "field_name", J.variant_kind(F.schema_of_variant("_v")).alias("json_type"))
        .groupBy("field_name", "json_type")
        .agg(F.count(F.lit(1)).alias("message_count"), F.min("seq").alias("first_seq"))
    )


def first_arrival_days(messages: DataFrame) -> DataFrame:
    """Number of distinct messages per UTC day of their first arrival."""
    firsts = messages.groupBy("msg_key", "payload").agg(F.min("ingest_time").alias("_t"))
    return firsts.groupBy(F.to_date("_t").alias("day")).agg(F.count(F.lit(1)).alias("_firsts"))


def data_quality_daily(messages: DataFrame) -> DataFrame:
    """Per UTC arrival day: messages, blanks, rejects, valid, wide, defaulted, NaN and repeats.

    A message is repeated when an identical one arrived earlier, so repeats
    per day are the day's messages minus the distinct messages whose first
    arrival falls on that day. That needs only aggregations, which combine
    map-side even when one message is retried very often.
    """
    p = parse_messages(messages, wide=True)
    valid = F.col("reason").isNull()
    wide = (F.col("is_wide") & F.col("timestamp").isNotNull()
            & (F.col("temperature").isNotNull() | F.col("humidity").isNotNull()))

    def n(cond):
        return F.count(F.when(cond, 1))

    daily = p.groupBy(F.to_date("ingest_time").alias("day")).agg(
        F.count(F.lit(1)).alias("message_count"),
        n(F.col("payload").isNull() | F.col("payload").rlike(r"^\s*$")).alias("blank_count"),
        n(~valid).alias("rejected_count"),
        n(valid).alias("valid_count"),
        n(wide).alias("wide_count"),
        n(valid & F.col("value_defaulted")).alias("defaulted_value_count"),
        n(valid & F.col("timestamp_defaulted")).alias("defaulted_timestamp_count"),
        n(valid & F.isnan("value")).alias("nan_value_count"),
    )
    # Ties in ingest_time are broken by seq, but both give the same day.
    firsts = first_arrival_days(messages)
    return daily.join(firsts, "day", "left").select(
        "day", "message_count", "blank_count", "rejected_count", "valid_count", "wide_count",
        "defaulted_value_count", "defaulted_timestamp_count", "nan_value_count",
        (F.col("message_count") - F.coalesce("_firsts", F.lit(0))).alias("repeated_count"))


def readings_with_watermark(messages: DataFrame, delay_seconds: float = 5.0,
                            columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Valid readings with the watermark in force when each arrived.

    The watermark before a reading is the greatest timestamp among valid
    readings that arrived earlier, minus the delay (NULL for the first). The
    named ``columns`` of the decoded readings are written out once and then scanned
    twice; they include seq, ingest_time and timestamp.
    """
    r = materialize(_readings_with_arrival(messages).select(*columns), "readings")
    withmax = previous_running_max(r, "timestamp", ["ingest_time", "seq"], time_buckets(r, "ingest_time"))
    delay_us = int(round(delay_seconds * 1_000_000))
    return withmax.withColumn("watermark", F.timestamp_micros(F.unix_micros("prev_max") - F.lit(delay_us))).drop("prev_max")


def late_readings_report(messages: DataFrame, delay_seconds: float = 5.0) -> DataFrame:
    """Readings whose one-minute window had closed when they arrived."""
    needed = ("seq", "ingest_time", "device_id", "sensor_type", "timestamp")
    r = readings_with_watermark(messages, delay_seconds, needed).withColumn(
        "window_start", F.date_trunc("minute", "timestamp"))
    window_end = F.col("window_start") + F.expr("INTERVAL 1 MINUTE")
    return r.where(window_end <= F.col("watermark")).select(
        "seq", "device_id", "sensor_type", "timestamp", "window_start", "watermark")


def backfill_minute_stats(messages: DataFrame) -> DataFrame:
    """Per-series minute statistics over every valid reading, late ones included."""
    r = _readings_with_arrival(messages)
    last = stats.pack_order_key(stats.micros(F.col("ingest_time")), F.col("seq"))
    return stats.window_stats(r, last)


def heavy_devices(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of a day's valid readings (day of arrival).

    Counts are exact: the per-(day, device) aggregate combines map-side, so
    even a device sending a third of the traffic costs one small row per task.
    """
    r = _readings_with_arrival(messages).withColumn("day", F.to_date("ingest_time"))
    per_device = r.groupBy("day", "device_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    of_day = F.sum("estimated_count").over(Window.partitionBy("day"))
    return per_device.withColumn("_n", of_day).where(
        F.col("estimated_count") >= F.lit(share) * F.col("_n")).select("day", "device_id", "estimated_count")


def device_health(messages: DataFrame) -> DataFrame:
    """Daily health score of each device, from rejects, clock skew, anomalies and battery drain.

    A rejected message belongs to the device that its key names. The score is 1
    for a device without any trouble and falls with each measure: a device whose
    messages are all rejected, all skewed or all out of range, or whose battery
    loses ten points an hour, scores 0.5 for that alone.
    """
    valid = F.col("reason").isNull()
    skewed = skew_kind(F.unix_micros("timestamp") - F.unix_micros("ingest_time")).isNotNull()
    parsed = parse_messages(messages).select(
        F.when(valid, F.col("device_id")).otherwise(F.col("msg_key")).alias("device_id"),
        F.to_date("ingest_time").alias("day"), valid.alias("valid"), (valid & skewed).alias("skewed"),
        (valid & out_of_range(F.col("value"), 0.0, 100.0)).alias("anomalous"),
        F.when(valid & ~skewed & (F.col("battery_level") != 0) & ~F.isnan("battery_level"), F.col("battery_level")).alias("battery"),
        # Hours since the day began keep the sums of the slope well conditioned.
        ((F.unix_micros("timestamp") - F.unix_micros(F.date_trunc("day", "ingest_time"))) / 3.6e9).alias("hour"))
    hour = F.when(F.col("battery").isNotNull(), F.col("hour"))
    daily = parsed.groupBy("device_id", "day").agg(
        F.count("*").alias("message_count"), F.count_if("valid").alias("valid"), F.count_if("skewed").alias("skewed"),
        F.count_if("anomalous").alias("anomalous"),
        F.when(F.min(hour) < F.max(hour), -F.regr_slope("battery", "hour")).alias("drain_per_hour"))
    readings = F.nullif("valid", F.lit(0))
    measured = daily.select(
        "device_id", "day", "message_count", (1 - F.col("valid") / F.col("message_count")).alias("reject_share"),
        (F.col("skewed") / readings).alias("skew_share"), (F.col("anomalous") / readings).alias("anomaly_share"),
        "drain_per_hour")
    trouble = sum((F.greatest(F.coalesce(name, F.lit(0.0)), F.lit(0.0)) / scale for name, scale in (
        ("reject_share", 1), ("skew_share", 1), ("anomaly_share", 1), ("drain_per_hour", 10))), F.lit(0.0))
    return measured.withColumn("health_score", 1 / (1 + trouble))


def all_readings(messages: DataFrame) -> DataFrame:
    """The readings of current and of older wide-format messages, from one parse of each payload."""
    def reading(*values):
        return F.struct(*[v.alias(name) for name, v in zip(READING_FIELDS, values)])

    def wide(kind):
        return reading(F.col("sensor_id"), F.lit(kind), F.col(kind), F.col("timestamp"), F.lit(None).cast("string"), F.lit(0.0))

    current = F.array(reading(*map(F.col, READING_FIELDS)))
    older = F.filter(F.array(wide("temperature"), wide("humidity")), lambda r: r["value"].isNotNull())
    return parse_messages(messages, wide=True).select(F.inline(
        F.when(F.col("reason").isNull(), current).when(F.col("is_wide") & F.col("timestamp").isNotNull(), older)))
