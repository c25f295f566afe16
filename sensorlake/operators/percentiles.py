"""Percentiles over long periods from small summaries, one per series and minute.

A summary is a quantile sketch of bounded size. Sketches merge, so the percentiles of any later
period, and of any group of series, come from the stored minutes after the readings have expired.
With ``ACCURACY`` 1000 the rank of an estimate is off by about 0.3% of the readings, at any
number of merges; summaries of few readings hold them all and are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stats import SERIES, minute_start

ACCURACY = 1000


def minute_summaries(raw: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """One ``summary`` of the values per series and UTC minute. Exact copies count once; NaN is left out."""
    return (raw.distinct().where(~F.isnan("value")).groupBy(*SERIES, minute_start(F.col("timestamp")).alias("minute"))
            .agg(F.count("*").alias("reading_count"), F.kll_sketch_agg_double("value", accuracy).alias("summary")))


def merge_summaries(summaries: DataFrame, keys: list[Column | str], accuracy: int = ACCURACY) -> DataFrame:
    """One summary per value of ``keys``, for wider periods or several series together."""
    return summaries.groupBy(*keys).agg(
        F.sum("reading_count").alias("reading_count"), F.kll_merge_agg_double("summary", accuracy).alias("summary"))


def estimate(quantile: float) -> Column:
    """The estimated ``quantile`` of the readings in ``summary``."""
    return F.kll_sketch_get_quantile_double("summary", F.lit(quantile))
