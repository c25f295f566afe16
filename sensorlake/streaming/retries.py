"""Producer retries dropped from the live stream.

A message is dropped when an identical one (same key and payload, null equal to null) arrived at most
one horizon before it, whether that one was kept or not.

Arrival times are cut into spans as long as the horizon. Of identical messages in one span only the first can be
kept, and only the last matters to later ones. So a message that is repeated very often shrinks
to one row per span before the shuffle, and what is compared is one row per span with the one before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import stats
from .batch_state import BatchState

IDENTITY = ["msg_key", "payload"]
RECENT_SCHEMA = "msg_key string, payload string, last_us long"
MESSAGE_SCHEMA = "seq long, topic_partition int, msg_key string, payload string, ingest_time timestamp, batch_id long"


def mark_retries(messages: DataFrame, recent: DataFrame, horizon_us: int) -> DataFrame:
    """One row per distinct message and span, and one per row of ``recent``, the last arrivals known from before.

    ``kept`` tells whether the span's first message (``seq``, ``topic_partition``, ``ingest_time``) is no retry. ``latest_us`` is the
    last arrival of the message so far, null but in the last row of each message.
    """
    at = F.unix_micros("ingest_time")
    arrival = stats.pack_order_key(at, F.col("seq"))
    spans = messages.groupBy(*IDENTITY, (at - F.pmod(at, F.lit(horizon_us))).alias("span")).agg(
        F.min_by("seq", arrival).alias("seq"), F.min_by("topic_partition", arrival).alias("topic_partition"),
        F.min("ingest_time").alias("ingest_time"), F.max(at).alias("last_us"))
    # Without a span, known arrivals come first.
    in_order = Window.partitionBy(*IDENTITY).orderBy("span")
    before = F.max("last_us").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.unionByName(recent, allowMissingColumns=True)
            .withColumn("_before", before).withColumn("_next", F.lead("last_us").over(in_order))
            .select("seq", "topic_partition", *IDENTITY, "ingest_time",
                    (F.col("span").isNotNull() & F.coalesce(at - F.col("_before") > horizon_us, F.lit(True))).alias("kept"),
                    F.when(F.col("_next").isNull(), F.greatest("_before", "last_us")).alias("latest_us")))


class RetryFilter(BatchState):
    """foreachBatch body: appends the messages that are no retries to the table at ``out_dir``.

    A message's last arrival is kept until the newest arrival is ``lateness`` and one horizon past it.
    """

    def __init__(self, spark: SparkSession, out_dir: str, state_root: str, horizon_us: int, lateness_us: int):
        super().__init__(spark, state_root)
        self.out_dir = out_dir
        self.horizon_us = horizon_us
        self.lateness_us = lateness_us

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._drop_old_states(batch_id)
        marked = mark_retries(batch, self._previous("recent", batch_id, RECENT_SCHEMA), self.horizon_us).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (marked.where("kept").drop("kept", "latest_us").withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.out_dir))
            newest = marked.agg(F.max("latest_us")).first()[0] or 0
            self._save(marked.where(F.col("latest_us") >= newest - self.horizon_us - self.lateness_us)
                       .select(*IDENTITY, F.col("latest_us").alias("last_us")), "recent", batch_id)
        finally:
            marked.unpersist()


def dedup_stream(messages: DataFrame, out_dir: str, checkpoint: str, horizon_us: int = 3_600_000_000,
                 lateness_us: int = 3_600_000_000) -> None:
    """Drop a message when an identical one arrived at most ``horizon_us`` before it.

    ``lateness_us`` is how far messages may arrive out of order, over all topic partitions.
    """
    job = RetryFilter(messages.sparkSession, out_dir, f"{checkpoint}/recent_messages", horizon_us, lateness_us)
    messages.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out_dir).drop("batch_id")
