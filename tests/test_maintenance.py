"""Maintenance jobs keep their laws: idempotence, subsets, pruning, exact round trips."""

import tempfile

from compare import rows_match, spark_rows
from pyspark.sql import functions as F

from sensorlake.operators import maintenance as M
from sensorlake.sinks.versioned_table import PartitionedTable
from sensorlake.sources import tables as T


def fresh_table(spark, sf):
    t = PartitionedTable(spark, tempfile.mkdtemp(prefix="table-") + "/raw")
    M.cluster_table(t, T.raw_readings(spark, sf), "timestamp", M.RAW_SORT)
    return t


def test_cluster_round_trip_and_pruning(spark, sf0001):
    t = fresh_table(spark, sf0001)
    raw = T.raw_readings(spark, sf0001)
    ok, msg = rows_match(spark_rows(t.read().drop("event_date")), spark_rows(raw))
    assert ok, msg
    day = sorted(t.partitions())[0]
    one_day = t.read([day]).where(F.col("device_id") == "device_000001")
    files = one_day.inputFiles()
    assert files and all(f"event_date={day}" in f for f in files)
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id,device_000001)]" in plan


def test_expire_laws(spark, sf0001):
    t = fresh_table(spark, sf0001)
    M.expire(t, "2026-02-20 00:00:00")
    once = spark_rows(t.read())
    M.expire(t, "2026-02-20 00:00:00")
    assert rows_match(spark_rows(t.read()), once)[0]
    M.expire(t, "2026-02-25 00:00:00")
    later = t.read()
    assert later.subtract(spark.createDataFrame(once, later.schema)).count() == 0
    assert later.where(F.col("timestamp") <= F.lit("2026-02-24 00:00:00").cast("timestamp")).count() == 0


def test_backfill_upsert_is_rerunnable(spark, sf0001):
    from sensorlake.operators import ingest
    t = PartitionedTable(spark, tempfile.mkdtemp(prefix="table-") + "/agg")
    rows = ingest.backfill_minute_stats(T.sensor_messages(spark, sf0001))
    keys = ["device_id", "sensor_type", "window_start"]
    M.upsert(t, rows, keys, "window_start", keys)
    first = spark_rows(t.read())
    M.upsert(t, rows, keys, "window_start", keys)
    assert rows_match(spark_rows(t.read()), first)[0]


def test_large_date_is_written_as_several_sorted_files(spark, sf0001):
    t = PartitionedTable(spark, tempfile.mkdtemp(prefix="table-") + "/raw")
    day = T.raw_readings(spark, sf0001).withColumn("event_date", F.lit("2026-02-02").cast("date"))
    t.commit(t.write_partitions(day, M.RAW_SORT, rows_per_file=200), t.version())
    assert len(t.read().inputFiles()) >= day.count() // 200
    assert t.read().count() == day.count()
