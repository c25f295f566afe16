"""Percentiles from merged summaries lie within their rank bounds."""

import math

from pyspark.sql import functions as F

from sensorlake.operators import percentiles as P
from sensorlake.sources import tables as T


def assert_near(values, quantile, found, share=0.01):
    """``found`` lies between the values at the quantile's rank, give or take ``share`` of the ranks."""
    values, n = sorted(values), len(values)
    rank, off = math.ceil(quantile * n), math.ceil(share * n)
    assert values[max(1, rank - off) - 1] <= found <= values[min(n, rank + off) - 1]


def test_busy_minutes_have_summaries_of_bounded_size(spark):
    # Made-up readings: 400,000 within each of three minutes.
    raw = spark.range(1_200_000).select(
        F.lit("d").alias("device_id"), F.lit("t").alias("sensor_type"), F.pow(F.rand(4), 3).alias("value"),
        F.timestamp_seconds(F.lit(1_770_000_000) + F.col("id") % 3 * 60).alias("timestamp"), "id")
    minutes = P.minute_summaries(raw).cache()
    assert minutes.count() == 3 and minutes.agg(F.max(F.length("summary"))).first()[0] < 60_000
    whole = P.merge_summaries(minutes, ["device_id"]).select(*[P.estimate(q) for q in (0.5, 0.95, 0.99)]).first()
    ranks = raw.agg(*[F.avg((F.col("value") <= v).cast("double")) for v in whole]).first()
    assert all(abs(rank - q) < 0.01 for rank, q in zip(ranks, (0.5, 0.95, 0.99)))
    minutes.unpersist()
