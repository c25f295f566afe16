"""Alerts for live readings far from what their own series normally measures.

The baseline of a series is the mean and spread of its archived values. It is computed once and
joined to each micro-batch, where Spark chooses the join by the sizes at hand and splits busy series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.decode import parse_messages, valid_readings
from ..operators.stats import SERIES

ALERT_SCHEMA = ("seq long, device_id string, sensor_type string, timestamp timestamp, value double, baseline_mean double, "
                "baseline_stddev double, score double, batch_id long")


def series_baselines(raw: DataFrame, lowest: float = 0.0, highest: float = 100.0, least_values: int = 10) -> DataFrame:
    """Mean and standard deviation of each series' values within range; exact copies count once.

    Series with fewer than ``least_values`` values, or always the same one, have no baseline.
    """
    value = F.col("value")
    return (raw.where(value.between(lowest, highest)).distinct().groupBy(*SERIES)
            .agg(F.avg(value).alias("baseline_mean"), F.stddev_pop(value).alias("baseline_stddev"),
                 F.count("*").alias("n"), (F.min(value) < F.max(value)).alias("varies"))
            .where((F.col("n") >= least_values) & F.col("varies")).drop("n", "varies"))


def baseline_alerts(readings: DataFrame, baselines: DataFrame, limit: float = 4.0, lowest: float = 0.0, highest: float = 100.0) -> DataFrame:
    """Readings within range but more than ``limit`` standard deviations from their series' mean."""
    off = F.col("value") - F.col("baseline_mean")
    return (readings.where(F.col("value").between(lowest, highest)).join(baselines, SERIES)
            .where(F.abs(off) > limit * F.col("baseline_stddev"))
            .select("seq", *SERIES, "timestamp", "value", "baseline_mean", "baseline_stddev", (off / F.col("baseline_stddev")).alias("score")))


def baseline_alert_stream(messages: DataFrame, baselines: DataFrame, out_dir: str, checkpoint: str, limit: float = 4.0) -> None:
    """Append the alerts of every micro-batch to the table at ``out_dir``; a batch that is retried replaces its own."""
    def append(batch: DataFrame, batch_id: int) -> None:
        (baseline_alerts(valid_readings(parse_messages(batch)), baselines, limit).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_dir))

    messages.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
