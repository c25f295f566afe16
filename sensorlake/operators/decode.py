"""Decoding topic messages into readings, with validation and quarantine.

A message is parsed once. Its payload must be one complete, strict JSON
value: single quotes, NaN literals, truncation and trailing text are
rejected. Spark's JSON parser stops after the first value, so the payload is
parsed inside two different wrappers, ``[p]`` and ``{"k": p}``. Both parse,
with nothing after the first element, only when ``p`` is exactly one value.
The second is needed only where ``p`` has a ``]``, which could end the first early.

Reject reasons, first match wins:

* ``unparseable``: null, blank, or not one complete strict JSON value
* ``not_object``: valid JSON, but not an object
* ``missing_device_id`` / ``missing_sensor_type``: that field absent or null
  (case-sensitive names; an empty string is accepted)
* ``bad_timestamp``: the coerced timestamp lies outside years 1 to 9999

Valid messages become six-field readings with defaults: value and
battery_level 0.0, location null, timestamp the broker's ingest time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..sources.tables import spread

READING_FIELDS = ["device_id", "sensor_type", "value", "timestamp", "location", "battery_level"]
WIDE_FIELDS = ["sensor_id", "temperature", "humidity"]
REJECT_REASONS = ["unparseable", "not_object", "missing_device_id", "missing_sensor_type", "bad_timestamp"]

MESSAGE_COLUMNS = ["seq", "topic_partition", "msg_key", "payload", "ingest_time"]


def _json_root(payload: Column):
    as_array = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), payload, F.lit("}")))
    return as_array, ~payload.contains("]") | as_member.isNotNull()


def parse_messages(messages: DataFrame, wide: bool = False) -> DataFrame:
    """Add the parsed payload and every decoded field to each message.

    Output keeps the message columns and adds ``reason`` (NULL for a valid
    reading), the six reading fields, ``value_defaulted``,
    ``timestamp_defaulted``, and with ``wide=True`` the older wide-format
    fields. The parse happens in one projection; the generator below it keeps
    later filters from re-evaluating the parse.
    """
    as_array, complete = _json_root(F.col("payload"))
    fields = READING_FIELDS + (WIDE_FIELDS if wide else [])
    parsed = spread(messages).select(*MESSAGE_COLUMNS, as_array.alias("_arr"), complete.alias("_complete"))
    # All fields are taken out in one pass, since each access to a variant copies what it returns.
    parsed = parsed.select("*", J.object_fields(F.col("_arr"), fields).alias("_values"))
    json_ok = F.col("_arr").isNotNull() & F.col("_complete") & (F.size("_values") == 1)
    first = F.get("_values", F.lit(0))
    staged = parsed.select(
        *MESSAGE_COLUMNS,
        json_ok.alias("_json_ok"),
        (json_ok & first.isNotNull()).alias("_is_object"),
        *[first[f].alias(f"_v_{f}") for f in fields],
    )
    staged = staged.select("*", *[F.schema_of_variant(f"_v_{f}").alias(f"_t_{f}") for f in fields])
    typed = staged.select(
        "*", *[J.variant_kind(F.col(f"_t_{f}")).alias(f"_k_{f}") for f in fields]
    )

    def v(f):
        return F.col(f"_v_{f}")

    def k(f):
        return F.col(f"_k_{f}")

    typed = typed.select("*", J.coerce_epoch_ms(v("timestamp"), k("timestamp")).alias("_ts_ms"))
    ts_ms = F.col("_ts_ms")
    ts_defaulted = ~J.is_present(k("timestamp"))
    ts_bad = ~ts_defaulted & (ts_ms.isNull() | ~J.epoch_ms_in_range(ts_ms))
    reason = (
        F.when(~F.col("_json_ok"), F.lit("unparseable"))
        .when(~F.col("_is_object"), F.lit("not_object"))
        .when(~J.is_present(k("device_id")), F.lit("missing_device_id"))
        .when(~J.is_present(k("sensor_type")), F.lit("missing_sensor_type"))
        .when(ts_bad, F.lit("bad_timestamp"))
    )
    timestamp = F.when(ts_defaulted, F.col("ingest_time")).otherwise(J.epoch_ms_to_timestamp(ts_ms))
    out = [
        *MESSAGE_COLUMNS,
        reason.alias("reason"),
        J.coerce_text(v("device_id"), k("device_id"), F.col("payload"), "device_id").alias("device_id"),
        J.coerce_text(v("sensor_type"), k("sensor_type"), F.col("payload"), "sensor_type").alias("sensor_type"),
        J.coerce_double(v("value"), k("value")).alias("value"),
        F.when(F.col("_is_object") & ~ts_bad, timestamp).alias("timestamp"),
        J.coerce_text(v("location"), k("location"), F.col("payload"), "location").alias("location"),
        J.coerce_double(v("battery_level"), k("battery_level")).alias("battery_level"),
        (~J.is_present(k("value"))).alias("value_defaulted"),
        ts_defaulted.alias("timestamp_defaulted"),
    ]
    if wide:
        out += [
            (F.col("_is_object") & ~J.is_present(k("device_id")) & J.is_present(k("sensor_id"))).alias("is_wide"),
            J.coerce_text(v("sensor_id"), k("sensor_id"), F.col("payload"), "sensor_id").alias("sensor_id"),
            F.when(J.is_present(k("temperature")), J.coerce_double(v("temperature"), k("temperature"))).alias("temperature"),
            F.when(J.is_present(k("humidity")), J.coerce_double(v("humidity"), k("humidity"))).alias("humidity"),
        ]
    decoded = typed.select(*out)
    # A generator is a barrier for predicate pushdown: filters on the decoded
    # columns are not rewritten into repeated parses of the payload.
    cols = decoded.columns
    return decoded.select(F.inline(F.array(F.struct(*cols))))


def valid_readings(parsed: DataFrame, with_message_columns: bool = False) -> DataFrame:
    """Rows of :func:`parse_messages` that decode into readings."""
    cols = ["seq", *READING_FIELDS]
    if with_message_columns:
        cols += ["topic_partition", "msg_key", "ingest_time", "value_defaulted", "timestamp_defaulted"]
    return parsed.where(F.col("reason").isNull()).select(*cols)


def decode_readings(messages: DataFrame) -> DataFrame:
    """One typed reading per valid message: seq and the six reading fields."""
    return valid_readings(parse_messages(messages))


def quarantine_rejects(messages: DataFrame) -> DataFrame:
    """One row per rejected message: seq, payload unchanged, reason code."""
    return parse_messages(messages).where(F.col("reason").isNotNull()).select("seq", "payload", "reason")


def validate_strict(messages: DataFrame) -> DataFrame:
    """Decoded readings, failing the job on the first rejected message.

    The check sits in a filter so that it runs for every message whenever the
    result is computed; a write of this DataFrame aborts without committing.
    """
    parsed = parse_messages(messages)
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(
            F.lit("rejected message seq="), F.col("seq").cast("string"),
            F.lit(" reason="), F.col("reason"),
        )),
    ).otherwise(F.lit(True))
    return parsed.where(guard.cast("boolean")).select("seq", *READING_FIELDS)


def unpivot_wide(parsed: DataFrame) -> DataFrame:
    """Readings recovered from older wide-format messages.

    A wide message is a JSON object with a non-null ``sensor_id`` and no
    non-null ``device_id``. Each present, non-null ``temperature`` or
    ``humidity`` field becomes one reading; out-of-range timestamps give none.
    Expects :func:`parse_messages` output with ``wide=True``.
    """
    wide = parsed.where(F.col("is_wide") & F.col("timestamp").isNotNull())
    long = wide.select(
        "seq", "sensor_id", "timestamp",
        F.explode(F.array(
            F.struct(F.lit("temperature").alias("sensor_type"), F.col("temperature").alias("value")),
            F.struct(F.lit("humidity").alias("sensor_type"), F.col("humidity").alias("value")),
        )).alias("m"),
    )
    return long.where(F.col("m.value").isNotNull()).select(
        "seq",
        F.col("sensor_id").alias("device_id"),
        F.col("m.sensor_type").alias("sensor_type"),
        F.col("m.value").alias("value"),
        "timestamp",
    )


def unpivot_wide_readings(messages: DataFrame) -> DataFrame:
    return unpivot_wide(parse_messages(messages, wide=True))
