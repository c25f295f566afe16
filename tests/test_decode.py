"""Decoding rules on hand-written messages.

The payloads below are made up for the tests; they imitate producer
messages, including deliberately broken ones.
"""

import datetime as dt
import math

import pytest
from conftest import make_messages
from pyspark.sql import functions as F

from sensorlake.operators import decode
from sensorlake.session import prepare

BASE = ('{"device_id":"d1","sensor_type":"temperature","value":21.5,"timestamp":1704067200000,'
        '"location":"room_1","battery_level":80.0}')


def one(spark, payload):
    prepare(spark)
    m = make_messages(spark, [payload])
    d = decode.decode_readings(m).collect()
    r = decode.quarantine_rejects(m).collect()
    return (d[0] if d else None), (r[0]["reason"] if r else None)


def replace(field, raw):
    import json
    obj = json.loads(BASE)
    body = ",".join(f'"{k}":{raw if k == field else json.dumps(v)}' for k, v in obj.items())
    return "{" + body + "}"


def drop(field):
    import json
    obj = json.loads(BASE)
    obj.pop(field)
    return json.dumps(obj)


def test_plain_message(spark):
    row, reason = one(spark, BASE)
    assert reason is None
    assert (row.device_id, row.sensor_type, row.value, row.location, row.battery_level) == \
        ("d1", "temperature", 21.5, "room_1", 80.0)
    assert row.timestamp == dt.datetime(2024, 1, 1, 0, 0)


def test_extra_field_ignored(spark):
    row, reason = one(spark, BASE[:-1] + ',"rssi":-80}')
    assert reason is None and row.value == 21.5


@pytest.mark.parametrize("field,expected", [("value", 0.0), ("battery_level", 0.0), ("location", None)])
def test_defaults(spark, field, expected):
    row, reason = one(spark, drop(field))
    assert reason is None and row[field] == expected


def test_null_timestamp_takes_ingest_time(spark):
    row, _ = one(spark, replace("timestamp", "null"))
    assert row.timestamp == dt.datetime(2024, 1, 1, 0, 1)


@pytest.mark.parametrize("payload,reason", [
    (drop("device_id"), "missing_device_id"),
    (replace("sensor_type", "null"), "missing_sensor_type"),
    (BASE.replace('"device_id"', '"Device_ID"'), "missing_device_id"),
    (BASE[:40], "unparseable"),
    ("", "unparseable"),
    ("   ", "unparseable"),
    (None, "unparseable"),
    (BASE.replace('"', "'"), "unparseable"),
    (BASE + " trailing", "unparseable"),
    (BASE + "]", "unparseable"),
    (BASE + "}", "unparseable"),
    (BASE + "," + BASE, "unparseable"),
    ("[" + BASE + "]", "not_object"),
    ('"text"', "not_object"),
    (replace("timestamp", "1772414090233000000"), "bad_timestamp"),
])
def test_rejects(spark, payload, reason):
    row, got = one(spark, payload)
    assert row is None and got == reason


@pytest.mark.parametrize("raw,expected", [
    ('"12.5"', 12.5), ("true", 1.0), ("false", 0.0), ('"abc"', 0.0), ("[1]", 0.0), ('{"a":1}', 0.0),
    ('""', 0.0), ('"true"', 0.0), ('"12.5d"', 0.0), ('"0x1p3"', 0.0), ('"1.5e1"', 15.0)])
def test_value_coercion(spark, raw, expected):
    row, reason = one(spark, replace("value", raw))
    assert reason is None and row.value == expected


def test_nan_string(spark):
    row, reason = one(spark, replace("value", '"NaN"'))
    assert reason is None and math.isnan(row.value)


@pytest.mark.parametrize("raw,expected", [
    ('"1704067200000"', dt.datetime(2024, 1, 1)),
    ("1704067200000.9", dt.datetime(2024, 1, 1)),
    ('"2024-01-01T00:00:00Z"', dt.datetime(1970, 1, 1)),
])
def test_timestamp_coercion(spark, raw, expected):
    row, reason = one(spark, replace("timestamp", raw))
    assert reason is None and row.timestamp == expected


def test_text_coercion(spark):
    row, _ = one(spark, replace("device_id", "7"))
    assert row.device_id == "7"
    row, _ = one(spark, replace("device_id", '""'))
    assert row.device_id == ""
    row, _ = one(spark, replace("location", '{"room": 3, "floor" : 1}'))
    assert row.location == '{"room":3,"floor":1}'
    row, _ = one(spark, replace("location", '"caf\\u00e9\\t1"'))
    assert row.location == "café\t1"


@pytest.mark.parametrize("raw,expected", [
    ("1.0", "1.0"), ("-1.50E+2", "-1.50E+2"), ("12345678901234567890.10", "12345678901234567890.10"),
    ('{"a": 1.50, "b" :[1e2, "x 7, \\" 8"]}', '{"a":1.50,"b":[1e2,"x 7, \\" 8"]}')])
def test_number_text_stays_as_sent(spark, raw, expected):
    row, reason = one(spark, replace("location", raw))
    assert reason is None and row.location == expected


def test_repeated_key_takes_last_value(spark):
    prepare(spark)
    row, reason = one(spark, '{"device_id": "first", ' + replace("device_id", '"last"')[1:])
    assert reason is None and row.device_id == "last"


def test_wide_message(spark):
    prepare(spark)
    wide = '{"sensor_id":"s1","temperature":21.5,"humidity":45.0,"timestamp":1704067200000}'
    m = make_messages(spark, [wide, '{"sensor_id":"s2","temperature":1.0,"humidity":null,"timestamp":5}'])
    rows = sorted(decode.unpivot_wide_readings(m).collect())
    assert [(r.device_id, r.sensor_type, r.value) for r in rows] == [
        ("s1", "humidity", 45.0), ("s1", "temperature", 21.5), ("s2", "temperature", 1.0)]
    assert decode.quarantine_rejects(m).count() == 2


def test_strict_mode_raises(spark):
    prepare(spark)
    m = make_messages(spark, [BASE, BASE[:30]])
    with pytest.raises(Exception, match="seq=1"):
        decode.validate_strict(m).collect()
    ok = make_messages(spark, [BASE])
    assert decode.validate_strict(ok).count() == 1


def test_valid_and_rejected_cover_topic(spark, sf0001):
    from sensorlake.sources import tables as T
    m = T.sensor_messages(spark, sf0001)
    d = decode.decode_readings(m).select("seq")
    r = decode.quarantine_rejects(m).select("seq")
    assert d.count() + r.count() == m.count()
    assert d.intersect(r).count() == 0


def test_single_parse_in_plan(spark, sf0001):
    from sensorlake.sources import tables as T
    plan = decode.decode_readings(T.sensor_messages(spark, sf0001)).where(
        F.col("sensor_type") == "x")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(concat([") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_fields_are_taken_out_in_one_pass(spark):
    """Each access to the parsed payload copies what it returns, so there is one for all fields."""
    prepare(spark)
    plan = decode.parse_messages(make_messages(spark, [BASE]), wide=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_variant_get(_arr") == 1


def test_second_parse_only_where_the_array_could_end_early(spark):
    """Made-up payloads around the one character that decides whether a second parse is needed."""
    prepare(spark)
    payloads = [BASE, BASE + "],[1", BASE + "]", BASE + ",null", BASE + ",", BASE[:-1] + ',"tags":["]"]}', "null", "[1]", "1,2", "", " "]
    m = make_messages(spark, payloads)
    reasons = [r.reason for r in decode.parse_messages(m).orderBy("seq").collect()]
    assert reasons == [None, *["unparseable"] * 4, None, "not_object", "not_object", *["unparseable"] * 3]
    plan = decode.parse_messages(m)._jdf.queryExecution().optimizedPlan().toString()
    assert "contains(payload" in plan.lower()


def test_publish_round_trip(spark, sf0001):
    from sensorlake.sinks.json_messages import to_messages
    from sensorlake.sources import tables as T
    from compare import rows_match, spark_rows
    raw = T.raw_readings(spark, sf0001)
    msgs = to_messages(raw).select(F.monotonically_increasing_id().alias("seq"), F.lit(0).alias("topic_partition"),
                                   F.col("key").alias("msg_key"), F.col("value").alias("payload"),
                                   F.current_timestamp().alias("ingest_time"))
    back = decode.decode_readings(msgs).drop("seq")
    ok, msg = rows_match(spark_rows(back), spark_rows(raw.drop("batch_id")))
    assert ok, msg
