"""Health scores and the unified history against results written out by hand."""

import pytest
from conftest import make_messages
from pyspark.sql import functions as F

from sensorlake.operators import archive as A
from sensorlake.operators import ingest as I
from sensorlake.session import prepare
from sensorlake.sources import tables as T

MINUTE = 60_000
START = 1_704_067_200_000  # 2024-01-01 00:00:00, a minute before the messages arrive


def reading(device, value=1, at=START, battery=50):
    return (f'{{"device_id": "{device}", "sensor_type": "t", "value": {value}, "timestamp": {at}, '
            f'"battery_level": {battery}}}')


def test_health_measures_each_trouble(spark):
    prepare(spark)
    payloads = [reading("good"), reading("hot", 101), reading("hot", '"NaN"'), reading("ahead", at=START + 10 * MINUTE),
                reading("drains", battery=50), reading("drains", at=START - 60 * MINUTE, battery=60),
                reading("drains", at=START - 90 * MINUTE, battery=0),
                reading("charges", battery=60), reading("charges", at=START - 60 * MINUTE, battery=50), "{", None]
    messages = make_messages(spark, payloads).withColumn("msg_key", F.when(F.col("seq") == 9, F.lit("good")))
    got = {r.device_id: r for r in I.device_health(messages).collect()}
    assert sum(r.message_count for r in got.values()) == len(payloads)
    assert got["good"].reject_share == 0.5 and got["good"].health_score == pytest.approx(1 / 1.5)
    assert got["hot"].anomaly_share == 0.5
    assert got["ahead"].skew_share == 1 and got["ahead"].drain_per_hour is None
    assert got["drains"].drain_per_hour == pytest.approx(10) and got["drains"].health_score == pytest.approx(0.5)
    assert got["charges"].drain_per_hour == pytest.approx(-10) and got["charges"].health_score == 1
    assert got[None].skew_share is None and got[None].reject_share == 1


def test_history_joins_spellings_and_retries(spark):
    prepare(spark)
    wide = f'{{"sensor_id": "D", "temperature": 3.5, "timestamp": {START}}}'
    messages = make_messages(spark, [reading("\\u2003D "), reading("d", at=START + 400), reading("d", '"NaN"'), wide, "{"])
    archive = spark.sql("select 'D ' device_id, 'T' sensor_type, double('NaN') value, "
                        "timestamp'2024-01-01 00:00:00' timestamp, string(null) location, 50D battery_level, 7L batch_id")
    got = sorted((r.device_id, r.sensor_type, str(r.value), r.copies)
                 for r in A.unified_history(archive, I.all_readings(messages)).collect())
    assert got == [("d", "t", "1.0", 2), ("d", "t", "nan", 2), ("d", "temperature", "3.5", 1)]


def test_device_alone_in_its_room_has_no_peers(spark):
    rows = spark.createDataFrame(
        [("a", 10.0, "r"), ("a", 20.0, "r"), ("b", 30.0, "r"), ("c", 60.0, "r"), ("d", 5.0, "alone"), ("e", 5.0, ""),
         ("f", 5.0, None), ("g", 500.0, "r")], "device_id string, value double, location string").selectExpr(
        "*", "'t' sensor_type", "timestamp'2024-01-01 05:10:00' timestamp", "1D battery_level", "1L batch_id")
    got = {r.device_id: (r.device_mean, r.peer_count, r.deviation) for r in A.room_peer_deviation(rows).collect()}
    assert got == {"a": (15.0, 2, -30.0), "b": (30.0, 2, -7.5), "c": (60.0, 2, 37.5)}
