"""Jobs over the stored tables (raw_readings, minute_aggregates, anomaly_events).

Each job reads only the columns it needs; Catalyst prunes the Parquet scan.
The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables; tests compare the jobs with them in DuckDB. NaN is tested by
text as well as by ``isnan``, since a NaN read straight from Parquet can
escape ``isnan`` in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import archive as A
from ..operators import dedup as D
from ..sources import tables as T


def archive_minute_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.archive_minute_stats(T.raw_readings(spark, root))


ARCHIVE_MINUTE_STATS_SQL = """
with d as (select distinct * from raw_readings)
select date_trunc('minute', "timestamp") as window_start, device_id, sensor_type,
       arg_max("timestamp", (batch_id, "timestamp")) as event_time,
       case when bool_or((isnan(value) or value::varchar ilike '%nan')) then 'NaN'::double else min(value) end as min_value,
       case when bool_or((isnan(value) or value::varchar ilike '%nan')) then 'NaN'::double else max(value) end as max_value,
       case when bool_or((isnan(value) or value::varchar ilike '%nan')) then 'NaN'::double else avg(value) end as avg_value,
       count(*) as reading_count
from d group by all
"""


def archive_anomaly_scan(spark: SparkSession, root: str) -> DataFrame:
    return A.archive_anomaly_scan(T.raw_readings(spark, root))


ARCHIVE_ANOMALY_SCAN_SQL = """
select "timestamp" as anomaly_time, device_id, sensor_type, value as sensor_value,
       0.0::double as threshold_min, 100.0::double as threshold_max,
       case when value < 0.0 then 'Below Threshold' else 'Above Threshold' end as anomaly_reason
from (select distinct * from raw_readings)
where not (isnan(value) or value::varchar ilike '%nan') and (value < 0.0 or value > 100.0)
"""


def daily_series_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_series_profile(T.raw_readings(spark, root))


DAILY_SERIES_PROFILE_SQL = """
with d as (select distinct * from raw_readings)
select device_id, sensor_type, cast("timestamp" as date) as day, count(*) as reading_count,
       count(*) filter (where (isnan(value) or value::varchar ilike '%nan')) as nan_count,
       min(value) filter (where not (isnan(value) or value::varchar ilike '%nan')) as min_value,
       max(value) filter (where not (isnan(value) or value::varchar ilike '%nan')) as max_value,
       avg(value) filter (where not (isnan(value) or value::varchar ilike '%nan')) as mean_value,
       stddev_pop(value) filter (where not (isnan(value) or value::varchar ilike '%nan')) as stddev_value
from d group by all
"""


def location_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.location_hourly_stats(T.raw_readings(spark, root))


LOCATION_HOURLY_STATS_SQL = """
with d as (select distinct * from raw_readings where location is not null)
select location, sensor_type, date_trunc('hour', "timestamp") as hour_start, count(*) as reading_count,
       count(distinct device_id) as device_count,
       case when bool_or((isnan(value) or value::varchar ilike '%nan')) then 'NaN'::double else min(value) end as min_value,
       case when bool_or((isnan(value) or value::varchar ilike '%nan')) then 'NaN'::double else max(value) end as max_value,
       case when bool_or((isnan(value) or value::varchar ilike '%nan')) then 'NaN'::double else avg(value) end as avg_value
from d group by all
"""


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return A.value_histogram(T.raw_readings(spark, root))


VALUE_HISTOGRAM_SQL = """
select sensor_type, case when (isnan(value) or value::varchar ilike '%nan') then null else floor(value / 10.0) * 10.0 end as bin_start,
       count(*) as reading_count
from (select distinct * from raw_readings) group by all
"""


def pivot_device_minute(spark: SparkSession, root: str) -> DataFrame:
    return A.pivot_device_minute(T.raw_readings(spark, root))


PIVOT_DEVICE_MINUTE_SQL = """
select device_id, date_trunc('minute', "timestamp") as minute_start,
       avg(value) filter (where sensor_type = 'temperature') as temperature_avg,
       avg(value) filter (where sensor_type = 'humidity') as humidity_avg
from (select distinct * from raw_readings where sensor_type in ('temperature', 'humidity'))
group by all
"""


def temp_humidity_correlation(spark: SparkSession, root: str) -> DataFrame:
    return A.temp_humidity_correlation(T.raw_readings(spark, root))


def device_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return A.device_last_seen(T.raw_readings(spark, root))


DEVICE_LAST_SEEN_SQL = """
with d as (select distinct * from raw_readings)
select device_id, min("timestamp") as first_seen, max("timestamp") as last_seen, count(*) as reading_count,
       arg_max(battery_level, ("timestamp", batch_id, -battery_level)) as last_battery_level
from d group by all
"""

SILENT_AS_OF = "2026-03-01 00:00:00"


def silent_devices(spark: SparkSession, root: str, as_of: str = SILENT_AS_OF,
                   silence_seconds: int = 6 * 3600) -> DataFrame:
    return A.silent_devices(T.raw_readings(spark, root), as_of, silence_seconds)


SILENT_DEVICES_SQL = """
select device_id, max("timestamp") as last_seen,
       cast(floor(epoch_us(timestamptz '2026-03-01 00:00:00+00') - epoch_us(max("timestamp"))) // 1000000 as bigint)
         as silent_seconds
from raw_readings where "timestamp" <= timestamptz '2026-03-01 00:00:00+00'
group by device_id
having max("timestamp") < timestamptz '2026-03-01 00:00:00+00' - interval 6 hour
"""


def near_duplicate_device_ids(spark: SparkSession, root: str) -> DataFrame:
    return A.near_duplicate_device_ids(T.raw_readings(spark, root))


def battery_drain_rate(spark: SparkSession, root: str) -> DataFrame:
    return A.battery_drain_rate(T.raw_readings(spark, root))


def series_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return A.series_gap_report(T.raw_readings(spark, root))


SERIES_GAP_REPORT_SQL = """
with t as (select distinct device_id, sensor_type, "timestamp" from raw_readings),
n as (select *, lead("timestamp") over (partition by device_id, sensor_type order by "timestamp") as gap_end from t)
select device_id, sensor_type, "timestamp" as gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us("timestamp")) // 1000000 as gap_seconds
from n where gap_end is not null and epoch_us(gap_end) - epoch_us("timestamp") > 600000000
"""


def burst_sessions(spark: SparkSession, root: str) -> DataFrame:
    return A.burst_sessions(T.raw_readings(spark, root))


BURST_SESSIONS_SQL = """
with d as (select distinct * from raw_readings),
f as (select *, case when lag("timestamp") over w is null
                       or epoch_us("timestamp") - epoch_us(lag("timestamp") over w) >= 30000000
                     then 1 else 0 end as s
      from d window w as (partition by device_id, sensor_type order by "timestamp")),
g as (select *, sum(s) over (partition by device_id, sensor_type order by "timestamp"
                              rows between unbounded preceding and current row) as sid from f)
select device_id, sensor_type, min("timestamp") as session_start, max("timestamp") + interval 30 second as session_end,
       count(*) as reading_count,
       case when bool_or((isnan(value) or value::varchar ilike '%nan')) then 'NaN'::double else min(value) end as min_value,
       case when bool_or((isnan(value) or value::varchar ilike '%nan')) then 'NaN'::double else max(value) end as max_value,
       case when bool_or((isnan(value) or value::varchar ilike '%nan')) then 'NaN'::double else avg(value) end as avg_value
from g group by device_id, sensor_type, sid
"""


def stuck_sensor_runs(spark: SparkSession, root: str) -> DataFrame:
    return A.stuck_sensor_runs(T.raw_readings(spark, root))


def device_location_history(spark: SparkSession, root: str) -> DataFrame:
    return A.device_location_history(T.raw_readings(spark, root))


def ewma_smoothing(spark: SparkSession, root: str) -> DataFrame:
    return A.ewma_smoothing(T.raw_readings(spark, root))


def robust_outliers(spark: SparkSession, root: str) -> DataFrame:
    return A.robust_outliers(T.raw_readings(spark, root))


ROBUST_OUTLIERS_SQL = """
with d as (select distinct * from raw_readings where not (isnan(value) or value::varchar ilike '%nan')),
m as (select device_id, sensor_type, cast("timestamp" as date) as day, median(value) as median
      from d group by all),
x as (select d.*, m.median, abs(d.value - m.median) as dev from d join m
      on d.device_id = m.device_id and d.sensor_type = m.sensor_type and cast(d."timestamp" as date) = m.day),
a as (select device_id, sensor_type, cast("timestamp" as date) as day, median(dev) as mad from x group by all),
s as (select x.device_id, x.sensor_type, x."timestamp", x.value, x.median, a.mad,
             0.6745 * (x.value - x.median) / a.mad as score
      from x join a on x.device_id = a.device_id and x.sensor_type = a.sensor_type
                   and cast(x."timestamp" as date) = a.day
      where a.mad <> 0)
select * from s where abs(score) > 3.5
"""


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_value_quantiles(T.raw_readings(spark, root))


def approx_distinct_devices_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_devices_daily(T.raw_readings(spark, root))


def dedup_minute_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return D.dedup_minute_aggregates(T.minute_aggregates(spark, root))


DEDUP_MINUTE_AGGREGATES_SQL = """
select event_time, device_id, sensor_type,
       arg_max(min_value, (batch_id, reading_count, max_value, min_value, avg_value)) as min_value,
       arg_max(max_value, (batch_id, reading_count, max_value, min_value, avg_value)) as max_value,
       arg_max(avg_value, (batch_id, reading_count, max_value, min_value, avg_value)) as avg_value,
       arg_max(reading_count, (batch_id, reading_count, max_value, min_value, avg_value)) as reading_count,
       max(batch_id) as batch_id
from minute_aggregates group by event_time, device_id, sensor_type
"""


def dedup_aggregates_by_window(spark: SparkSession, root: str) -> DataFrame:
    return D.dedup_aggregates_by_window(T.minute_aggregates(spark, root))


DEDUP_AGGREGATES_BY_WINDOW_SQL = """
with r as (select *, date_trunc('minute', event_time) as window_start,
                  row_number() over (partition by device_id, sensor_type, date_trunc('minute', event_time)
                                     order by batch_id desc, event_time desc, reading_count desc,
                                              max_value desc, min_value desc, avg_value desc) as rn
           from minute_aggregates)
select window_start, event_time, device_id, sensor_type, min_value, max_value, avg_value, reading_count, batch_id
from r where rn = 1
"""


def fill_missing_minutes(spark: SparkSession, root: str) -> DataFrame:
    return A.fill_missing_minutes(T.minute_aggregates(spark, root))


def rollup_aggregates(spark: SparkSession, root: str, grain: str = "hour") -> DataFrame:
    return A.rollup_aggregates(T.minute_aggregates(spark, root), grain)


def latest_aggregates(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return A.latest_aggregates(T.minute_aggregates(spark, root), n)


def latest_anomalies(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return A.latest_anomalies(T.anomaly_events(spark, root), n)


LATEST_ANOMALIES_SQL = """
select anomaly_time, device_id, sensor_type, sensor_value, threshold_min, threshold_max, anomaly_reason
from anomaly_events
order by anomaly_time desc, device_id, sensor_type, sensor_value, threshold_min, threshold_max, anomaly_reason
limit 10
"""


def anomaly_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.anomaly_counts_daily(T.anomaly_events(spark, root))


ANOMALY_COUNTS_DAILY_SQL = """
select cast(anomaly_time as date) as day, device_id, sensor_type, anomaly_reason, count(*) as anomaly_count
from (select distinct * from anomaly_events) group by all
"""


def top_anomalous_devices(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return A.top_anomalous_devices(T.anomaly_events(spark, root), n)


TOP_ANOMALOUS_DEVICES_SQL = """
select cast(row_number() over (order by count(*) desc, device_id) as integer) as rank, device_id,
       count(*) as anomaly_count
from (select distinct * from anomaly_events) group by device_id
order by anomaly_count desc, device_id limit 10
"""


def anomaly_episodes(spark: SparkSession, root: str) -> DataFrame:
    return A.anomaly_episodes(T.anomaly_events(spark, root))


ANOMALY_EPISODES_SQL = """
with d as (select distinct * from anomaly_events),
f as (select *, case when lag(anomaly_time) over w is null
                       or epoch_us(anomaly_time) - epoch_us(lag(anomaly_time) over w) > 300000000
                     then 1 else 0 end as s
      from d window w as (partition by device_id, sensor_type order by anomaly_time)),
g as (select *, sum(s) over (partition by device_id, sensor_type order by anomaly_time
                              rows between unbounded preceding and current row) as eid from f)
select device_id, sensor_type, min(anomaly_time) as episode_start, max(anomaly_time) as episode_end,
       count(*) as anomaly_count, min(sensor_value) as min_value, max(sensor_value) as max_value
from g group by device_id, sensor_type, eid
"""


def anomaly_window_context(spark: SparkSession, root: str) -> DataFrame:
    return A.anomaly_window_context(T.anomaly_events(spark, root), T.minute_aggregates(spark, root))


def reconcile_aggregates_with_archive(spark: SparkSession, root: str) -> DataFrame:
    return A.reconcile_aggregates_with_archive(T.minute_aggregates(spark, root), T.raw_readings(spark, root))


def room_peer_deviation(spark: SparkSession, root: str) -> DataFrame:
    return A.room_peer_deviation(T.raw_readings(spark, root))


ROOM_PEER_DEVIATION_SQL = """
with d as (select distinct * from raw_readings
           where location <> '' and not (isnan(value) or value::varchar ilike '%nan') and value between 0 and 100),
m as (select location, sensor_type, date_trunc('hour', "timestamp") as hour_start, device_id, avg(value) as device_mean
      from d group by all)
select a.location, a.sensor_type, a.hour_start, a.device_id, a.device_mean, count(*) as peer_count,
       avg(b.device_mean) as peer_mean, a.device_mean - avg(b.device_mean) as deviation
from m a join m b on a.location = b.location and a.sensor_type = b.sensor_type and a.hour_start = b.hour_start
                     and a.device_id <> b.device_id
group by a.location, a.sensor_type, a.hour_start, a.device_id, a.device_mean
"""


def changepoint_detection(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import models
    return models.changepoints(T.minute_aggregates(spark, root))


def forecast_next_hour(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import models
    return models.forecast_next_hour(T.minute_aggregates(spark, root))


def cluster_device_profiles(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import models
    return models.cluster_device_profiles(T.raw_readings(spark, root))


def learned_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import models
    return models.learned_anomaly_scores(T.raw_readings(spark, root))


def room_incidents(spark: SparkSession, root: str) -> DataFrame:
    return A.room_incidents(T.anomaly_events(spark, root), T.raw_readings(spark, root))


ROOM_INCIDENTS_SQL = """
with readings as (select distinct device_id, "timestamp", location from raw_readings where location is not null),
changes as (
    select *, location is distinct from lag(location) over (partition by device_id order by "timestamp", location) as moved
    from readings),
stays as (
    select device_id, location, "timestamp" as valid_from,
           lead("timestamp") over (partition by device_id order by "timestamp", location) as valid_to
    from changes where moved),
placed as (
    select s.location, a.sensor_type, a.device_id, a.anomaly_time
    from (select distinct * from anomaly_events) a
    join stays s on s.device_id = a.device_id and s.valid_from <= a.anomaly_time and coalesce(s.valid_to > a.anomaly_time, true)
    where s.location != ''),
marked as (
    select *, case when anomaly_time - lag(anomaly_time) over w <= interval 15 minute then 0 else 1 end as opens
    from placed window w as (partition by location, sensor_type order by anomaly_time)),
numbered as (
    select *, sum(opens) over (partition by location, sensor_type order by anomaly_time rows unbounded preceding) as incident
    from marked),
incidents as (
    select location, sensor_type, incident, min(anomaly_time) as incident_start, max(anomaly_time) as incident_end,
           count(*) as anomaly_count, count(distinct device_id) as device_count, list(distinct device_id) as devices
    from numbered group by all)
select i.location, i.sensor_type, incident_start, incident_end, anomaly_count, device_count,
       count(distinct r.device_id) filter (not list_contains(i.devices, r.device_id)) as normal_device_count
from incidents i
left join raw_readings r on r.location = i.location and r.sensor_type = i.sensor_type and r.value >= 0 and r.value <= 100
    and r."timestamp" between incident_start - interval 15 minute and incident_end + interval 15 minute
group by all
"""
