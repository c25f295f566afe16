"""Producer retries in the live stream, against a plain replay."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from sensorlake.schemas import SENSOR_MESSAGES
from sensorlake.streaming.retries import RECENT_SCHEMA, dedup_stream, deduplicated, mark_retries
from sensorlake.streaming.source import file_topic_stream, land_topic

HOUR = 3_600_000_000
START = dt.datetime(2026, 3, 2)


def test_often_repeated_message_over_restarts(spark, tmp_path):
    """Made-up messages: few distinct ones, some without key or payload, often exactly one hour apart."""
    rng, rows, at = np.random.default_rng(4), [], START
    for seq in range(600):
        at += dt.timedelta(minutes=int(rng.choice([0, 5, 30, 60])))
        rows.append((seq, seq % 3, [None, "a"][int(rng.integers(2))], [None, "x", "y", "z"][int(rng.integers(4))], at))
    last, expected = {}, []
    for row in rows:
        before = last.get(row[2:4])
        if before is None or row[4] - before > dt.timedelta(hours=1):
            expected.append(row)
        last[row[2:4]] = row[4]
    messages, bounds, done = spark.createDataFrame(rows, SENSOR_MESSAGES), None, 0
    for stop in (2, 5):
        bounds = land_topic(messages, f"{tmp_path}/in", 5, done, stop, bounds)
        dedup_stream(file_topic_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        done = stop
    assert 100 < len(expected) < 500
    assert sorted(tuple(r) for r in deduplicated(spark, f"{tmp_path}/out").collect()) == expected


def test_copies_shrink_to_one_row_per_span(spark):
    copies = spark.range(5000).select(
        F.col("id").alias("seq"), F.lit(0).alias("topic_partition"), F.lit("k").alias("msg_key"), F.lit("p").alias("payload"),
        F.timestamp_micros(F.lit(10 * HOUR) + F.col("id") * 1_000_000).alias("ingest_time"))
    marked = mark_retries(copies, spark.createDataFrame([], RECENT_SCHEMA), HOUR).collect()
    assert [(r.seq, r.kept) for r in sorted(marked)] == [(0, True), (3600, False)]
