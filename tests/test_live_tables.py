"""Tables maintained while the stream writes hold what one run without maintenance leaves."""

from compare import rows_match, spark_rows
from pyspark.sql import functions as F

from sensorlake.operators.decode import decode_readings
from sensorlake.plans import stream_jobs as S
from sensorlake.sources import tables as T


def test_maintained_tables_hold_every_row_that_has_not_expired(spark, sf0001):
    readings = decode_readings(T.sensor_messages(spark, sf0001)).withColumn("timestamp", F.date_trunc("second", "timestamp"))
    middle = readings.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    got = S.maintain_live_tables(spark, sf0001, as_of=middle.isoformat(sep=" "), ttl_seconds=0).cache()
    expected = readings.where(F.col("timestamp") > F.lit(middle)).groupBy(F.to_date("timestamp")).agg(
        F.count("*"), F.countDistinct("device_id", "sensor_type"), F.min("timestamp"), F.max("timestamp"), F.sum("value"))
    ok, msg = rows_match(spark_rows(got.where("table_name = 'raw_readings'").drop("table_name")), spark_rows(expected))
    assert ok, msg
    rows = {r[0]: r[1] for r in got.groupBy("table_name").agg(F.sum("row_count")).collect()}
    assert rows["anomalies"] == readings.where("not isnan(value) and (value < 0 or value > 100)").count()
    assert rows["aggregates"] == S.stream_minute_aggregates(spark, sf0001).count()
