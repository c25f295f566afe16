"""Silence alarms against a plain replay, over restarts and different batches."""

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F

from sensorlake.operators.decode import parse_messages
from sensorlake.schemas import SENSOR_MESSAGES
from sensorlake.sources import tables as T
from sensorlake.streaming.silence import around_silences, silence_stream, silences
from sensorlake.streaming.source import file_topic_stream, land_topic

HOUR = dt.timedelta(hours=1)


def replay(rows, silence=HOUR):
    """Expected silences of (device or None, ingest_time) rows."""
    end, found = max(t for _, t in rows), set()
    for device in {d for d, _ in rows if d is not None}:
        times = sorted({t for d, t in rows if d == device})
        found |= {(device, a, a + silence, b) for a, b in itertools.pairwise(times) if b - a > silence}
        if times[-1] + silence < end:
            found.add((device, times[-1], times[-1] + silence, None))
    return found


def run(spark, messages, folder, segments, stops=()):
    done, bounds = 0, None
    for stop in (*stops, segments):
        bounds = land_topic(messages, f"{folder}/in", segments, done, stop, bounds)
        silence_stream(file_topic_stream(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/checkpoint")
        done = stop
        yield {tuple(r) for r in silences(spark, f"{folder}/out").collect()}


def test_thinned_times_show_the_same_silences():
    rng = np.random.default_rng(1)
    for n in range(1, 200):
        times = np.unique(rng.integers(0, 400, n))
        kept = around_silences(times, 9)
        gaps = lambda t: {(a, b) for a, b in zip(t, t[1:]) if b - a > 9}
        assert gaps(kept) == gaps(times) and {times[0], times[-1]} <= set(kept) <= set(times)


def test_alarms_equal_a_replay_and_survive_restarts(spark, sf0001, tmp_path):
    messages = T.sensor_messages(spark, sf0001)
    rows = parse_messages(messages).select(F.when(F.col("reason").isNull(), F.col("device_id")), "ingest_time").collect()
    expected = replay([tuple(r) for r in rows])
    *_, found = run(spark, messages, f"{tmp_path}/a", 3)
    assert found == expected and any(r[3] is None for r in found) and any(r[3] for r in found)
    before, after = run(spark, messages, f"{tmp_path}/b", 5, stops=(2,))
    assert after == expected
    assert {r[:3] for r in before} <= {r[:3] for r in after} and any(r[3] is None for r in before)  # raised during the silence


def test_alarm_at_the_very_end(spark, tmp_path):
    # Made-up messages: a reading exactly one silence after the last prevents its alarm, and so does the end of the topic.
    at = dt.datetime(2026, 3, 2)
    payload = lambda d: f'{{"device_id": "{d}", "sensor_type": "temperature"}}'
    rows = [(0, 0, None, payload("a"), at), (1, 0, None, payload("b"), at), (2, 0, None, payload("c"), at - HOUR / 4),
            (3, 0, None, payload("a"), at + HOUR), (4, 0, None, None, at + HOUR)]
    messages = spark.createDataFrame(rows, SENSOR_MESSAGES)
    *_, found = run(spark, messages, str(tmp_path), 1)
    assert found == {("c", at - HOUR / 4, at + HOUR * 3 / 4, None)}
