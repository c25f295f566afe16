"""Order-dependent jobs against brute-force versions in plain Python.

The inputs are small rows built here, including odd ones: NaN, exact
copies, equal timestamps, ids that differ only in case or spaces.
"""

import datetime as dt
import math

import pandas as pd
import pytest
from compare import rows_match, spark_rows

from sensorlake.operators import archive as A
from sensorlake.operators import dedup as D
from sensorlake.operators import stats
from sensorlake.session import prepare
from sensorlake.sources import tables as T

T0 = dt.datetime(2026, 2, 2, 0, 0, 0)
RAW_DDL = ("device_id string, sensor_type string, value double, timestamp timestamp, location string, "
           "battery_level double, batch_id long")


def raw_rows():
    rows = []
    vals = [20.0, 20.0, 20.0, float("nan"), 21.0, 21.0, -0.0, 0.0, 0.0, 5.0]
    for i in range(40):
        v = vals[i % len(vals)] if i < 30 else 7.5
        rows.append(("d1", "temperature", v, T0 + dt.timedelta(seconds=10 * i + (i // 7) * 600),
                     "room_1" if i < 15 else ("room_2" if i < 25 else "room_1"), 90.0 - i * 0.1, i // 5))
    rows.append(rows[3])  # an exact copy
    rows.append((" D1", "temperature", 1.0, T0, None, 0.0, 1))
    rows.append(("d1", "humidity", 50.0, T0 + dt.timedelta(minutes=3), "", 80.0, 2))
    rows.append(("d1", "humidity", 55.0, T0 + dt.timedelta(minutes=3), "room_9", 80.0, 2))
    return rows


@pytest.fixture(scope="module")
def raw(spark):
    prepare(spark)
    return spark.createDataFrame(raw_rows(), RAW_DDL)


def distinct_pdf():
    df = pd.DataFrame(raw_rows(), columns=["device_id", "sensor_type", "value", "timestamp", "location",
                                           "battery_level", "batch_id"])
    return df.drop_duplicates()


def test_ewma_matches_recursion(raw):
    got = spark_rows(A.ewma_smoothing(raw, 0.3))
    expected = []
    df = distinct_pdf()
    df = df[~df["value"].apply(math.isnan)]
    for _, g in df.groupby(["device_id", "sensor_type"]):
        s = None
        for _, r in g.sort_values(["timestamp", "batch_id", "value"]).iterrows():
            s = r.value if s is None else 0.3 * r.value + 0.7 * s
            expected.append((r.device_id, r.sensor_type, r.timestamp.to_pydatetime(), r.value, s))
    ok, msg = rows_match(got, expected)
    assert ok, msg


def test_ewma_long_series_blocks(spark):
    prepare(spark)
    n = 2500
    rows = [("d", "t", float((i * 37) % 101), T0 + dt.timedelta(seconds=i), None, 90.0, 0) for i in range(n)]
    df = spark.createDataFrame(rows, RAW_DDL)
    got = {r.timestamp: r.smoothed_value for r in A.ewma_smoothing(df, 0.3).collect()}
    s = None
    for r in rows:
        s = r[2] if s is None else 0.3 * r[2] + 0.7 * s
        assert math.isclose(got[r[3]], s, rel_tol=1e-9, abs_tol=1e-9)


def test_stuck_runs(raw):
    got = spark_rows(A.stuck_sensor_runs(raw, min_run=3))
    expected = []
    df = distinct_pdf()
    for (d, t), g in df.groupby(["device_id", "sensor_type"]):
        g = g.sort_values(["timestamp", "value", "batch_id"])
        run = []
        for _, r in list(g.iterrows()) + [(None, None)]:
            same = r is not None and run and not math.isnan(r.value) and not math.isnan(run[-1].value) \
                and r.value == run[-1].value
            if same:
                run.append(r)
                continue
            if len(run) >= 3 and not math.isnan(run[0].value):
                expected.append((d, t, run[0].timestamp.to_pydatetime(), run[-1].timestamp.to_pydatetime(),
                                 run[0].value + 0.0, len(run)))
            run = [r] if r is not None else []
    ok, msg = rows_match(got, expected)
    assert ok, msg


def test_location_history(raw):
    got = spark_rows(A.device_location_history(raw))
    expected = []
    df = distinct_pdf()
    df = df[df["location"].notna()][["device_id", "timestamp", "location"]].drop_duplicates()
    for d, g in df.groupby("device_id"):
        g = g.sort_values(["timestamp", "location"])
        stays = []
        for _, r in g.iterrows():
            if not stays or stays[-1][1] != r.location:
                stays.append((r.timestamp.to_pydatetime(), r.location))
        for i, (t, loc) in enumerate(stays):
            expected.append((d, t, loc, stays[i + 1][0] if i + 1 < len(stays) else None))
    ok, msg = rows_match(got, expected)
    assert ok, msg


def test_rollup_hour_then_day_equals_day(spark, sf0001):
    from sensorlake.sources import tables as T
    agg = T.minute_aggregates(spark, sf0001)
    d = D.dedup_minute_aggregates(agg)
    hourly = stats.merge_stats(d, "hour").select(
        "event_time", "device_id", "sensor_type", "min_value", "max_value", "avg_value", "reading_count")
    twice = stats.merge_stats(hourly, "day")
    once = stats.merge_stats(d, "day")
    ok, msg = rows_match(spark_rows(twice), spark_rows(once), rel=1e-9)
    assert ok, msg


def test_dedup_idempotent(spark, sf0001):
    from sensorlake.sources import tables as T
    once = D.dedup_minute_aggregates(T.minute_aggregates(spark, sf0001))
    ok, msg = rows_match(spark_rows(D.dedup_minute_aggregates(once)), spark_rows(once))
    assert ok, msg
    w = D.dedup_aggregates_by_window(T.minute_aggregates(spark, sf0001))
    assert w.drop("window_start").subtract(once).count() == 0


def test_quantiles_within_rank_bounds(spark, sf001):
    from sensorlake.sources import tables as T
    raw = T.raw_readings(spark, sf001)
    got = {(r.device_id, r.sensor_type, r.hour_start): r for r in A.approx_value_quantiles(raw).collect()}
    pdf = raw.distinct().toPandas()
    pdf = pdf[~pdf["value"].apply(math.isnan)]
    pdf["hour_start"] = pdf["timestamp"].dt.floor("h")
    for key, g in pdf.groupby(["device_id", "sensor_type", "hour_start"]):
        vals = sorted(g["value"])
        n = len(vals)
        r = got[(key[0], key[1], key[2].to_pydatetime())]
        assert r.reading_count == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= (0 if n < 100 else 0.01 * n)


def test_groups_continue_across_hours(spark):
    prepare(spark)
    start = dt.datetime(2026, 1, 1, 0, 59, 30)
    # One reading every 20 seconds for three hours, then one ten minutes later.
    times = [start + dt.timedelta(seconds=20 * i) for i in range(540)]
    times.append(times[-1] + dt.timedelta(minutes=10))
    rows = [("d", "t", 5.0, t, "hall", 90.0, 0) for t in times]
    df = spark.createDataFrame(rows, RAW_DDL)
    bursts = sorted((r.session_start, r.reading_count) for r in A.burst_sessions(df, 30).collect())
    assert bursts == [(times[0], 540), (times[-1], 1)]
    run, = A.stuck_sensor_runs(df).collect()
    assert (run.run_start, run.run_end, run.run_length) == (times[0], times[-1], 541)
    stay, = A.device_location_history(df).collect()
    assert (stay.valid_from, stay.location, stay.valid_to) == (times[0], "hall", None)


def test_series_scans_never_gather_a_whole_series(spark, sf0001, capsys):
    archive = T.raw_readings(spark, sf0001)
    A.burst_sessions(archive).explain()
    plan = capsys.readouterr().out
    raw_windows = [line for line in plan.splitlines() if "Window [" in line and "row_number()" in line]
    assert raw_windows and all("_hour" in line.split("], [")[1] for line in raw_windows)
