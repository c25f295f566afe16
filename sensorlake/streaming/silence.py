"""Alarms for devices that fall silent, raised while they are still silent.

Each device has one timer in the stream's state, set to the time at which its silence becomes too
long and moved on whenever the device is heard. Times are those of arrival, so wrong device clocks
don't matter. The watermark follows all messages, rejected ones included: a topic that goes on without
a device is what shows that the device is silent.

The log gets a row when an alarm is raised, and one more when the device is back.
``silences`` joins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..operators.decode import parse_messages

LOG_SCHEMA = "device_id string, last_heard timestamp, alarm_time timestamp, back_at timestamp"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def around_silences(times: np.ndarray, silence_us: int) -> np.ndarray:
    """The fewest of the sorted ``times`` that show the same silences: no two kept neighbours seem further apart than they are."""
    kept = [times[0]]
    for before, time in zip(times, times[1:]):
        if time - kept[-1] > silence_us:
            if before != kept[-1]:
                kept.append(before)
            if time - before > silence_us:
                kept.append(time)
    return np.array([*kept, times[-1]] if kept[-1] != times[-1] else kept)


def _thin_out(silence_us: int):
    """Before the shuffle, a busy device's messages shrink to the few that matter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas().dropna(subset=["device_id"])
            for device, times in rows.groupby("device_id")["heard_us"]:
                kept = around_silences(np.sort(times.to_numpy()), silence_us)
                yield pa.RecordBatch.from_arrays([pa.array([device] * len(kept), pa.string()), pa.array(kept, pa.int64())], ["device_id", "heard_us"])
    return run


class SilenceWatch(StatefulProcessor):
    """State of a device: when it was heard last, and whether its alarm has been raised."""

    def __init__(self, silence_us: int):
        self.silence_us = silence_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "heard_us long, alarmed boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = np.unique(np.concatenate([part["heard_us"].to_numpy() for part in rows]))
        known = self.last.get() if self.last.exists() else None
        log = []
        if known is not None:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            times = np.concatenate([[known[0]], times[times > known[0]]])
        for last, time in zip(times, times[1:]):
            if time - last > self.silence_us:
                log.append((last, time))
        again = len(times) == 1 and known is not None and known[1]
        self.last.update((int(times[-1]), bool(again)))
        if not again:
            # Timers fire from their millisecond on; the watermark has to be past the alarm's time.
            self.handle.registerTimer(int(times[-1] + self.silence_us) // 1000 + 1)
        yield self._rows(key[0], log)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last = self.last.get()[0]
        self.last.update((last, True))
        yield self._rows(key[0], [(last, None)])

    def _rows(self, device: str, log: list[tuple]) -> pd.DataFrame:
        time = lambda values: pd.to_datetime(pd.array(values, dtype="Int64"), unit="us")
        last = [int(row[0]) for row in log]
        return pd.DataFrame({"device_id": pd.Series([device] * len(log), dtype=object), "last_heard": time(last),
                             "alarm_time": time([t + self.silence_us for t in last]), "back_at": time([row[1] for row in log])})


def silence_stream(messages: DataFrame, out_dir: str, checkpoint: str, silence_seconds: int = 3600, lateness: str = "0 seconds") -> None:
    """Log the silences of every device that sends valid readings.

    ``lateness`` is how far messages may arrive out of order, over all topic partitions; alarms wait that much longer.
    """
    silence_us = silence_seconds * 1_000_000
    heard = parse_messages(messages).withWatermark("ingest_time", lateness).select(
        F.when(F.col("reason").isNull(), F.col("device_id")).alias("device_id"), F.unix_micros("ingest_time").alias("heard_us"))
    log = (heard.mapInArrow(_thin_out(silence_us), "device_id string, heard_us long").groupBy("device_id")
           .transformWithStateInPandas(SilenceWatch(silence_us), LOG_SCHEMA, "append", "eventTime"))
    conf = messages.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKS_DB)  # timers need it; a query keeps the settings it started with
    try:
        query = (log.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start(out_dir))
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


def silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per silence so far; ``back_at`` is null while it lasts."""
    return spark.read.schema(LOG_SCHEMA).parquet(out_dir).groupBy("device_id", "last_heard").agg(
        F.max("alarm_time").alias("alarm_time"), F.max("back_at").alias("back_at"))
