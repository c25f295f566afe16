"""Streaming sources for the topic.

Production reads Kafka (``kafka_topic_stream``). For replays, tests and
backfills, a landed copy of the topic is split into arrival-ordered
segments, and a file stream takes one segment per micro-batch, as a broker
would hand over offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..config import TopicSettings
from ..schemas import SENSOR_MESSAGES

MESSAGE_COLUMNS = [f.name for f in SENSOR_MESSAGES.fields]
SEGMENT_SCHEMA = StructType(SENSOR_MESSAGES.fields + [StructField("segment", IntegerType(), True)])


def segment_bounds(messages: DataFrame, segments: int) -> list[int]:
    """Arrival-time cut points (epoch micros) splitting the topic into ``segments`` parts.

    Computed once, so every later pass assigns each message to the same segment.
    """
    if segments <= 1:
        return []
    probs = [i / segments for i in range(1, segments)]
    cuts = messages.select(F.unix_micros("ingest_time").cast("double").alias("t")).approxQuantile("t", probs, 0.001)
    return sorted(int(c) for c in cuts)


def _segment_files(spark: SparkSession, landing_dir: str, segment: int | None = None) -> int:
    """Number of files of a landed segment, by default of any: all have the same number."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(landing_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if segment is None:
        landed = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("segment=")] if fs.exists(folder) else []
        if not landed:
            return 0
        folder = landed[0]
    else:
        folder = path(f"{landing_dir}/segment={segment:05d}")
    return sum(f.getPath().getName().endswith(".parquet") for f in fs.listStatus(folder))


def land_topic(messages: DataFrame, landing_dir: str, segments: int, first: int = 0,
               last: int | None = None, bounds: list[int] | None = None) -> list[int]:
    """Write the topic as ``segments`` arrival-ordered segments under ``landing_dir``.

    Segments ``first`` to ``last - 1`` are written, one write per segment and in
    order, so that file modification times follow arrival order. Calling it
    again with later bounds (and the returned cut points) appends further
    segments, as a topic grows. Messages with equal ingest time share a segment.

    A segment has as many files as the scan of the topic has tasks, so that no task writes
    or reads a large share of it. All segments get the same number, if need be
    by empty files: the stream tells by it where a segment ends.
    """
    spark = messages.sparkSession
    last = segments if last is None else last
    bounds = segment_bounds(messages, segments) if bounds is None else bounds
    files = _segment_files(spark, landing_dir) or max(messages.rdd.getNumPartitions(), 1)
    t = F.col("ingest_time")
    cuts = [F.timestamp_micros(F.lit(b)) for b in bounds]
    for i in range(first, last):
        inside = F.lit(i <= len(cuts))
        if 0 < i <= len(cuts):
            inside = inside & (t >= cuts[i - 1])
        if i < len(cuts):
            inside = inside & ((t < cuts[i]) if i else (t < cuts[i]) | t.isNull())
        path = f"{landing_dir}/segment={i:05d}"
        (messages.where(inside).repartition(files, "seq").sortWithinPartitions("ingest_time", "seq")
         .write.mode("overwrite").parquet(path))
        for _ in range(files - _segment_files(spark, landing_dir, i)):
            spark.createDataFrame([], messages.schema).write.mode("append").parquet(path)
    return bounds


def file_topic_stream(spark: SparkSession, landing_dir: str, segments_per_batch: int = 1) -> DataFrame:
    """Stream landed segments in arrival order, ``segments_per_batch`` whole segments per micro-batch."""
    return (
        spark.readStream.schema(SEGMENT_SCHEMA)
        .option("maxFilesPerTrigger", segments_per_batch * max(_segment_files(spark, landing_dir), 1))
        .parquet(landing_dir)
        .select(*MESSAGE_COLUMNS)
    )


def message_position(partition: Column, offset: Column) -> Column:
    """A position that is unique across partitions and grows with the offset (below 2^44) in each."""
    return F.shiftleft(partition.cast("bigint"), 44) + offset


def kafka_topic_stream(spark: SparkSession, settings: TopicSettings, options: dict | None = None) -> DataFrame:
    """Read the topic from Kafka as (seq, topic_partition, msg_key, payload, ingest_time).

    ``seq`` joins the partition and the offset within it, so that it is unique in the
    topic; the broker's append time is the ingest time. Requires the spark-sql-kafka package on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", settings.bootstrap_servers)
              .option("subscribe", settings.topic)
              .option("startingOffsets", settings.starting_offsets))
    if settings.max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", settings.max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        message_position(F.col("partition"), F.col("offset")).alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("ingest_time"),
    )
