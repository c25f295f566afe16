"""Streaming jobs agree with their batch definitions, including after restarts."""

import datetime as dt

from compare import rows_match, spark_rows
from pyspark.sql import functions as F

from sensorlake.operators import decode, dedup, ingest, stats
from sensorlake.plans import stream_jobs as S
from sensorlake.sources import tables as T


def expected_minute_stats(spark, root):
    m = T.sensor_messages(spark, root)
    r = ingest.readings_with_watermark(m).withColumn("window_start", F.date_trunc("minute", "timestamp"))
    late = (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")) <= F.col("watermark")
    kept = r.where(~F.coalesce(late, F.lit(False)))
    final = r.agg(F.max("timestamp")).first()[0] - dt.timedelta(seconds=5)
    key = stats.pack_order_key(stats.micros(F.col("ingest_time")), F.col("seq"))
    return stats.window_stats(kept, key).where(
        F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= F.lit(final))


def test_minute_stream_matches_batch(spark, sf0001):
    ok, msg = rows_match(spark_rows(S.stream_minute_aggregates(spark, sf0001)),
                         spark_rows(expected_minute_stats(spark, sf0001)))
    assert ok, msg


def test_restart_matches_uninterrupted(spark, sf0001):
    ok, msg = rows_match(spark_rows(S.stream_checkpoint_restart(spark, sf0001)),
                         spark_rows(expected_minute_stats(spark, sf0001)))
    assert ok, msg


def test_fan_out_accounts_for_every_message(spark, sf0001):
    counts = {r.sink: r.row_count for r in S.ingest_fan_out(spark, sf0001).collect()}
    assert counts["raw_readings"] + counts["rejects"] == T.sensor_messages(spark, sf0001).count()
    assert counts["aggregates"] == expected_minute_stats(spark, sf0001).count()


def test_late_side_output(spark, sf0001):
    ok, msg = rows_match(spark_rows(S.stream_late_readings(spark, sf0001)),
                         spark_rows(ingest.late_readings_report(T.sensor_messages(spark, sf0001))))
    assert ok, msg


def test_reject_monitor(spark, sf0001):
    m = T.sensor_messages(spark, sf0001)
    rej = decode.quarantine_rejects(m).join(m.select("seq", "ingest_time"), "seq")
    last = m.agg(F.max("ingest_time")).first()[0]
    exp = (rej.groupBy(F.date_trunc("minute", "ingest_time").alias("minute_start"), "reason")
           .agg(F.count(F.lit(1)).alias("reject_count"))
           .where(F.col("minute_start") + F.expr("INTERVAL 1 MINUTE") <= F.lit(last)))
    ok, msg = rows_match(spark_rows(S.stream_reject_monitor(spark, sf0001)), spark_rows(exp))
    assert ok, msg


def test_dedup_stream_brute_force(spark, sf0001):
    m = T.sensor_messages(spark, sf0001)
    pdf = m.toPandas().sort_values(["ingest_time", "seq"])
    last, kept = {}, []
    for r in pdf.itertuples():
        k = (r.msg_key, r.payload)
        t = r.ingest_time
        if k not in last or (t - last[k]).total_seconds() > 3600:
            kept.append(r.seq)
        last[k] = t
    got = sorted(r.seq for r in S.stream_dedup_messages(spark, sf0001).select("seq").collect())
    assert got == sorted(kept)
    firsts = {r.seq for r in dedup.first_arrivals(m).select("seq").collect()}
    assert firsts <= set(got)


def test_wide_stream_matches_batch(spark, sf0001):
    ok, msg = rows_match(spark_rows(S.stream_wide_unpivot(spark, sf0001)),
                         spark_rows(decode.unpivot_wide_readings(T.sensor_messages(spark, sf0001))))
    assert ok, msg
