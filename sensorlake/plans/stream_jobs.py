"""Streaming jobs, run end to end over a landed copy of the topic.

Each job lands the topic as arrival-ordered segments in a fresh folder under
the session's shared folder, streams them one segment per micro-batch, and
returns what the sinks hold afterwards. In production the same jobs run over
``streaming.source.kafka_topic_stream``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, new_job_dir, prepare
from ..sources import tables as T
from ..streaming import native_jobs as N
from ..streaming.baseline import ALERT_SCHEMA, baseline_alert_stream, series_baselines
from ..streaming.corrections import corrected_aggregates
from ..streaming.hourly_rollup import read_hours, update_hours
from ..streaming.ingest_job import OUTPUTS, read_output, run_ingest
from ..streaming.live_tables import TIME_COLUMNS, LiveTable
from ..streaming.partition_clocks import standing_windows
from ..streaming.retries import dedup_stream, deduplicated
from ..streaming.silence import silence_stream, silences
from ..streaming.source import file_topic_stream, land_topic

SEGMENTS = 4


def _ingest(spark: SparkSession, root: str, outputs=OUTPUTS, segments: int = SEGMENTS,
            print_anomalies: bool = False) -> str:
    prepare(spark)
    work = new_job_dir(spark, "ingest")
    land_topic(T.sensor_messages(spark, root), f"{work}/landing", segments)
    run_ingest(spark, file_topic_stream(spark, f"{work}/landing"), f"{work}/out", outputs=outputs,
               print_anomalies=print_anomalies)
    return f"{work}/out"


AGGREGATE_COLUMNS = ["window_start", "device_id", "sensor_type", "event_time", "min_value", "max_value",
                     "avg_value", "reading_count"]


def stream_minute_aggregates(spark: SparkSession, root: str) -> DataFrame:
    out = _ingest(spark, root, outputs=("aggregates", "rejects"))
    return read_output(spark, out, "aggregates").select(*AGGREGATE_COLUMNS)


def stream_window_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics that each micro-batch updates with the minute windows it closed."""
    prepare(spark)
    work = new_job_dir(spark, "rollup")
    out = f"{work}/out"
    land_topic(T.sensor_messages(spark, root), f"{work}/landing", SEGMENTS)
    run_ingest(spark, file_topic_stream(spark, f"{work}/landing"), out, outputs=("aggregates",),
               after_batch=lambda batch_id: update_hours(spark, out, batch_id))
    return read_hours(spark, out).select(*AGGREGATE_COLUMNS)


def stream_corrected_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Minute windows published on time and then corrected by late readings, as the log of changes leaves them."""
    return corrected_aggregates(read_output(spark, _ingest(spark, root, outputs=("aggregates", "changes")), "changes"))


def stream_partition_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Minute windows with a clock per topic partition, so that no partition waits for another or loses readings to it."""
    out = _ingest(spark, root, outputs=("partition_windows",))
    windows = standing_windows(read_output(spark, out, "partition_windows"), read_output(spark, out, "heard_partitions"))
    return windows.select("topic_partition", *AGGREGATE_COLUMNS)


def stream_anomaly_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Each anomaly with the time when its series measured normally again, null if that took over ten minutes."""
    return read_output(spark, _ingest(spark, root, outputs=("recoveries",)), "recoveries").drop("batch_id")


def stream_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    out = _ingest(spark, root, outputs=("anomalies",), print_anomalies=True)
    return read_output(spark, out, "anomalies").select(
        "seq", "anomaly_time", "device_id", "sensor_type", "sensor_value", "threshold_min", "threshold_max",
        "anomaly_reason")


def stream_raw_archive(spark: SparkSession, root: str) -> DataFrame:
    out = _ingest(spark, root, outputs=("raw_readings",))
    return read_output(spark, out, "raw_readings").select(
        "seq", "device_id", "sensor_type", "value", "timestamp", "location", "battery_level")


def stream_late_readings(spark: SparkSession, root: str) -> DataFrame:
    out = _ingest(spark, root, outputs=("late_readings", "aggregates"))
    return read_output(spark, out, "late_readings").select(
        "seq", "device_id", "sensor_type", "timestamp", "window_start", "watermark")


def ingest_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """All outputs from one decode; one row per sink with the rows it received."""
    out = _ingest(spark, root, outputs=OUTPUTS)
    counts = None
    for sink in ("aggregates", "anomalies", "raw_readings", "rejects"):
        c = read_output(spark, out, sink).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(sink).alias("sink"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def stream_checkpoint_restart(spark: SparkSession, root: str, segments: int = 6) -> DataFrame:
    """Stop the ingest stream after a third and two thirds of the topic, restart it
    from its checkpoint each time, and return the aggregates table at the end."""
    prepare(spark)
    work = new_job_dir(spark, "restart")
    messages = T.sensor_messages(spark, root)
    landing, out = f"{work}/landing", f"{work}/out"
    cuts = [segments // 3, (2 * segments) // 3, segments]
    done, bounds = 0, None
    for cut in cuts:
        bounds = land_topic(messages, landing, segments, done, cut, bounds)
        run_ingest(spark, file_topic_stream(spark, landing), out)
        done = cut
    return read_output(spark, out, "aggregates").select(*AGGREGATE_COLUMNS)


LIVE_AS_OF = "2026-03-08 00:00:00"


def maintain_live_tables(spark: SparkSession, root: str, as_of: str = LIVE_AS_OF, ttl_seconds: int = 86400) -> DataFrame:
    """Ingest half of the topic, expire and compact the tables, go on ingesting, maintain again, and report."""
    prepare(spark)
    work = new_job_dir(spark, "live")
    landing, out = f"{work}/landing", f"{work}/out"
    messages = T.sensor_messages(spark, root)
    expire_until = dt.datetime.fromisoformat(as_of) - dt.timedelta(seconds=ttl_seconds)
    tables = [LiveTable(spark, out, name) for name in TIME_COLUMNS]
    bounds = None
    for first, last in ((0, SEGMENTS // 2), (SEGMENTS // 2, SEGMENTS)):
        bounds = land_topic(messages, landing, SEGMENTS, first, last, bounds)
        run_ingest(spark, file_topic_stream(spark, landing), out, outputs=tuple(TIME_COLUMNS))
        for table in tables:
            table.maintain(expire_until if table.name == "raw_readings" else None)
    reports = [table.daily_report() for table in tables]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def stream_sliding_stats(spark: SparkSession, root: str) -> DataFrame:
    out = _ingest(spark, root, outputs=("sliding",))
    return read_output(spark, out, "sliding").select(
        "window_start", "window_end", "device_id", "sensor_type", "event_time", "min_value", "max_value",
        "avg_value", "reading_count")


def stream_session_windows(spark: SparkSession, root: str) -> DataFrame:
    out = _ingest(spark, root, outputs=("sessions",))
    return read_output(spark, out, "sessions").select(
        "device_id", "sensor_type", "session_start", "session_end", "reading_count", "min_value", "max_value",
        "avg_value")


def _native(spark: SparkSession, root: str, name: str, run) -> str:
    prepare(spark)
    work = new_job_dir(spark, name)
    land_topic(T.sensor_messages(spark, root), f"{work}/landing", SEGMENTS)
    run(file_topic_stream(spark, f"{work}/landing"), f"{work}/out", f"{work}/checkpoint")
    return f"{work}/out"


def stream_wide_unpivot(spark: SparkSession, root: str) -> DataFrame:
    out = _native(spark, root, "wide", N.wide_unpivot_stream)
    return spark.read.parquet(out).select("seq", "device_id", "sensor_type", "value", "timestamp")


def stream_reject_monitor(spark: SparkSession, root: str) -> DataFrame:
    out = _native(spark, root, "rejects", N.reject_monitor_stream)
    return spark.read.parquet(out).select("minute_start", "reason", "reject_count")


def stream_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    return deduplicated(spark, _native(spark, root, "dedup", dedup_stream))


def stream_device_status(spark: SparkSession, root: str) -> DataFrame:
    return N.device_status(spark, _native(spark, root, "status", N.device_status_stream))


def stream_silence_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Silences of more than an hour, with an alarm each and the time when the device was heard again."""
    return silences(spark, _native(spark, root, "silence", silence_stream))


def stream_baseline_alerts(spark: SparkSession, root: str, limit: float = 4.0) -> DataFrame:
    """Live readings more than ``limit`` standard deviations from their series' mean in the archive."""
    baselines = materialize(series_baselines(T.raw_readings(spark, root)), "baselines")
    out = _native(spark, root, "baseline", lambda messages, out, checkpoint: baseline_alert_stream(messages, baselines, out, checkpoint, limit))
    return spark.read.schema(ALERT_SCHEMA).parquet(out).drop("batch_id")
