"""Alerts and device status of the stream against plain Python over all messages."""

import statistics
from collections import defaultdict

import pytest

from sensorlake.operators.decode import parse_messages, valid_readings
from sensorlake.plans import stream_jobs as S
from sensorlake.sources import tables as T


@pytest.fixture(scope="module")
def readings(spark, sf0001):
    return valid_readings(parse_messages(T.sensor_messages(spark, sf0001)), with_message_columns=True).collect()


def test_alerts_lie_far_from_their_series(spark, sf0001, readings):
    series = defaultdict(list)
    for r in T.raw_readings(spark, sf0001).distinct().where("value between 0 and 100").collect():
        series[r.device_id, r.sensor_type].append(r.value)
    known = {key: (statistics.fmean(v), statistics.pstdev(v)) for key, v in series.items() if len(v) >= 10 and len(set(v)) > 1}
    found = {r.seq: r for r in S.stream_baseline_alerts(spark, sf0001, limit=1.5).collect()}
    expected = set()
    for r in readings:
        mean, spread = known.get((r.device_id, r.sensor_type), (0, 0))
        if spread and 0 <= r.value <= 100 and abs(r.value - mean) > 1.5 * spread:
            expected.add(r.seq)
            assert (found[r.seq].baseline_mean, found[r.seq].baseline_stddev, found[r.seq].score) == pytest.approx(
                (mean, spread, (r.value - mean) / spread))
    assert set(found) == expected != set()


def test_status_shows_the_latest_reading_of_each_device(spark, sf0001, readings):
    devices = defaultdict(list)
    for r in readings:
        devices[r.device_id].append(r)
    found = S.stream_device_status(spark, sf0001).collect()
    assert {r.device_id for r in found} == set(devices) and len(found) == len(devices)
    for r in found:
        last = max(devices[r.device_id], key=lambda x: (x.ingest_time, x.seq))
        assert (r.last_seq, r.last_sensor_type, r.last_timestamp, r.last_location) == (last.seq, last.sensor_type, last.timestamp, last.location)
        assert r.reading_count == len(devices[r.device_id])
