"""The live ingest path on a session that nothing prepared, and other results that must not be lost."""

import pytest
from pyspark.sql import functions as F
from sensorlake.operators import maintenance
from sensorlake.operators.archive import approx_distinct_devices_daily
from sensorlake.sinks.versioned_table import PartitionedTable
from sensorlake.streaming.source import  message_position


def test_positions_are_unique_across_partitions(spark):
    rows = spark.createDataFrame([(0, 5), (1, 5), (1, 6)], "p int, o long").select(message_position(F.col("p"), F.col("o")))
    found = [r[0] for r in rows.collect()]
    assert len(set(found)) == 3 and found[1] < found[2]


def test_everything_expired_leaves_an_empty_table(spark, tmp_path):
    rows = spark.sql("select 'd' device_id, 't' sensor_type, 1.0D value, timestamp'2026-01-01' timestamp, 'r' location, "
                     "9.0D battery_level, 1L batch_id")
    table = PartitionedTable(spark, f"{tmp_path}/raw")
    maintenance.cluster_table(table, rows, "timestamp", maintenance.RAW_SORT)
    maintenance.expire(table, "2027-01-01 00:00:00", 86400)
    assert table.read().isEmpty() and "value" in table.read().columns


def test_distinct_devices_are_exact_below_a_hundred(spark):
    rows = spark.range(200 * 99).selectExpr("concat('device_', id) device_id", "concat('type', id div 99) sensor_type",
                                            "timestamp'2026-01-01' timestamp")
    assert {r.device_estimate for r in approx_distinct_devices_daily(rows).collect()} == {99}


def _minutes(spark, level):
    return spark.range(24 * 60).selectExpr(
        "timestamp_seconds(1767225600 + id * 60) event_time", "'d' device_id", "'t' sensor_type", "0.0D min_value",
        "99.0D max_value", f"{level} + pmod(id, 5) * 0.1 as avg_value", "1L reading_count", "1L batch_id")


def test_short_batch_is_spread_over_buckets(spark):
    from pyspark.sql import functions as F
    from sensorlake.operators.ordered import time_buckets
    batch = spark.range(5000).select(F.timestamp_micros(F.col("id") * 1000).alias("ingest_time"))  # five seconds
    buckets = batch.groupBy(time_buckets(batch, "ingest_time")).count().agg(F.count("*"), F.max("count")).first()
    assert buckets[0] > 1000 and buckets[1] < 10
