"""Archive reports against results written out by hand, over small made-up tables."""

import datetime as dt
import math

import pytest

from sensorlake import schemas
from sensorlake.operators import archive as A
from sensorlake.session import prepare

DAY, AT = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 10)
NAN = float("nan")


def minutes(n):
    return AT + dt.timedelta(minutes=n)


def table(spark, schema, rows):
    """Rows as dicts; numbers default to 1 and texts to ``x``."""
    prepare(spark)
    default = {"string": "x", "double": 1.0, "bigint": 1, "int": 1, "timestamp": AT}
    full = [tuple(row.get(f.name, default.get(f.dataType.simpleString())) for f in schema.fields) for row in rows]
    return spark.createDataFrame(full, schema)


def raw(spark, *rows):
    return table(spark, schemas.RAW_READINGS, [dict(zip(("device_id", "sensor_type", "timestamp", "value", "battery_level"), r)) for r in rows])


def found(df):
    return {tuple(r) for r in df.collect()}


def test_spellings_of_one_device(spark):
    rows = [("Dev", "t", AT), ("Dev", "t", AT), ("Dev", "t", minutes(1)), (" dev ", "t", AT), ("other", "t", AT), ("", "t", AT), (" ", "t", AT)]
    assert found(A.near_duplicate_device_ids(raw(spark, *rows))) == {("Dev", "dev", 2), (" dev ", "dev", 1)}


def test_battery_drain(spark):
    rows = [("a", "t", AT, 1.0, 50.0), ("a", "t", minutes(60), 1.0, 48.0), ("a", "t", minutes(60), 1.0, 48.0), ("a", "t", minutes(120), 1.0, 46.0),
            ("a", "t", minutes(30), 1.0, 0.0), ("b", "t", AT, 1.0, 9.0), ("b", "t", AT, 2.0, 7.0), ("c", "t", AT, 1.0, 0.0)]
    got = {r.device_id: (r.day, r.point_count, r.slope_per_hour) for r in A.battery_drain_rate(raw(spark, *rows)).collect()}
    assert got == {"a": (DAY, 3, pytest.approx(-2)), "b": (DAY, 2, None)}


def test_temperature_and_humidity(spark):
    pairs = {"up": [(1, 10), (2, 20), (3, 30)], "down": [(1, 5), (2, 3)], "flat": [(1, 5), (2, 5)], "once": [(1, 5)], "nan": [(NAN, 5), (2, 5)]}
    rows = [(device, kind, minutes(n), float(value)) for device, values in pairs.items() for n, pair in enumerate(values)
            for kind, value in zip(("temperature", "humidity"), pair)]
    rows.append(("alone", "temperature", AT, 1.0))
    got = {r.device_id: (r.day, r.pair_count, r.correlation) for r in A.temp_humidity_correlation(raw(spark, *rows)).collect()}
    assert got == {"up": (DAY, 3, pytest.approx(1)), "down": (DAY, 2, pytest.approx(-1)), "flat": (DAY, 2, None),
                   "once": (DAY, 1, None), "nan": (DAY, 1, None)}


def aggregates(spark, *rows):
    names = ("device_id", "event_time", "avg_value", "batch_id")
    return table(spark, schemas.MINUTE_AGGREGATES, [dict(zip(names, r)) for r in rows])


def test_missing_minutes(spark):
    stored = aggregates(spark, ("a", minutes(0), 5.0, 1), ("a", minutes(0), 6.0, 2), ("a", minutes(3), NAN, 1), ("a", minutes(5), 7.0, 1), ("b", AT, 1.0, 1))
    got = sorted((r.device_id, r.window_start, "nan" if math.isnan(r.avg_value) else r.avg_value, r.filled)
                 for r in A.fill_missing_minutes(stored).collect())
    expected = [(6.0, False), (6.0, True), (6.0, True), ("nan", False), ("nan", True), (7.0, False)]
    assert got == [("a", minutes(n), *e) for n, e in enumerate(expected)] + [("b", AT, 1.0, False)]


def test_windows_around_anomalies(spark):
    names = ("device_id", "anomaly_time", "sensor_value")
    second = dt.timedelta(seconds=1)
    rows = [("a", AT + 59 * second, 120.0), ("a", AT + 59 * second, 120.0), ("a", minutes(1), 130.0), ("b", AT, 140.0)]
    anomalies = table(spark, schemas.ANOMALY_EVENTS, [dict(zip(names, r)) for r in rows])
    stored = aggregates(spark, ("a", AT + 5 * second, 50.0, 1), ("a", AT + 9 * second, 60.0, 2))
    got = A.anomaly_window_context(anomalies, stored).select("device_id", "sensor_value", "window_avg", "window_count")
    assert sorted(map(tuple, got.collect())) == [("a", 120.0, 60.0, 1), ("a", 130.0, None, None), ("b", 140.0, None, None)]
