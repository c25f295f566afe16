"""Analytics over the stored tables: raw readings, aggregates and anomalies.

Unless a job says otherwise, exact copies (rows equal in every column, left
by retried inserts) count once, and strings are compared exactly: case,
spaces and Unicode form matter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from . import stats
from .anomalies import label_anomalies, out_of_range
from .dedup import dedup_aggregates_by_window
from .ordered import as_of_join, differs, group_consecutive, next_time, number_rows, sessionize

SERIES = ["device_id", "sensor_type"]


def archive_minute_stats(raw: DataFrame) -> DataFrame:
    """Per-series one-minute statistics recomputed from the archive.

    ``event_time`` belongs to the last-arriving reading: the greatest timestamp
    among the rows of the greatest batch.
    """
    last = stats.pack_order_key(F.col("batch_id"), stats.micros(F.col("timestamp")))
    return stats.window_stats(raw.distinct(), last, event_time_to_second=False)


def archive_anomaly_scan(raw: DataFrame, threshold_min: float = 0.0, threshold_max: float = 100.0) -> DataFrame:
    return label_anomalies(raw.distinct(), threshold_min, threshold_max)


def daily_series_profile(raw: DataFrame) -> DataFrame:
    """Per series and UTC day: counts, extremes, mean and population stddev.

    NaN readings are counted apart and left out of the statistics.
    """
    v = F.when(~F.isnan("value"), F.col("value"))
    return (
        raw.distinct().withColumn("day", F.to_date("timestamp"))
        .groupBy("device_id", "sensor_type", "day")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.count(F.when(F.isnan("value"), 1)).alias("nan_count"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
            F.avg(v).alias("mean_value"),
            F.stddev_pop(v).alias("stddev_value"),
        )
    )


def location_hourly_stats(raw: DataFrame) -> DataFrame:
    """Per room, sensor type and UTC hour; rows without a location are left out."""
    return (
        raw.where(F.col("location").isNotNull()).distinct()
        .withColumn("hour_start", F.date_trunc("hour", "timestamp"))
        .groupBy("location", "sensor_type", "hour_start")
        .agg(F.count(F.lit(1)).alias("reading_count"),
             F.countDistinct("device_id").alias("device_count"),
             *stats.value_stats(F.col("value"))[:3])
        .select("location", "sensor_type", "hour_start", "reading_count", "device_count",
                "min_value", "max_value", "avg_value")
    )


def value_histogram(raw: DataFrame, width: float = 10.0) -> DataFrame:
    """Fixed-width bins per sensor type; NaN values form one bin with NULL start."""
    bin_start = F.when(~F.isnan("value"), F.floor(F.col("value") / F.lit(width)) * F.lit(width))
    return (
        raw.distinct().groupBy("sensor_type", bin_start.cast("double").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("reading_count"))
    )


def pivot_device_minute(raw: DataFrame) -> DataFrame:
    """Temperature and humidity side by side per device and UTC minute."""
    def avg_of(kind):
        return F.avg(F.when(F.col("sensor_type") == kind, F.col("value")))

    return (
        raw.where(F.col("sensor_type").isin("temperature", "humidity")).distinct()
        .withColumn("minute_start", F.date_trunc("minute", "timestamp"))
        .groupBy("device_id", "minute_start")
        .agg(avg_of("temperature").alias("temperature_avg"), avg_of("humidity").alias("humidity_avg"))
    )


def temp_humidity_correlation(raw: DataFrame) -> DataFrame:
    """Pearson correlation per device and day over minutes with both measured.

    NULL when fewer than two minutes or a column has no variance.
    """
    pv = pivot_device_minute(raw).where(
        F.col("temperature_avg").isNotNull() & F.col("humidity_avg").isNotNull()
        & ~F.isnan("temperature_avg") & ~F.isnan("humidity_avg"))
    t, h = F.col("temperature_avg"), F.col("humidity_avg")
    g = pv.groupBy("device_id", F.to_date("minute_start").alias("day")).agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.covar_pop(t, h).alias("_both"), F.stddev_pop(t).alias("_t"), F.stddev_pop(h).alias("_h"))
    # The corr function fails on a column without variance.
    spread = F.col("_t") * F.col("_h")
    return g.select("device_id", "day", "pair_count", F.when(spread > 0, F.col("_both") / spread).alias("correlation"))


def device_last_seen(raw: DataFrame) -> DataFrame:
    """First and last reading time, distinct reading count and latest battery per device.

    The battery comes from the rows at last_seen: the greatest batch, then the
    lowest level.
    """
    # Order key for "latest": timestamp, then batch_id, then the lowest battery.
    latest = F.max(F.struct("timestamp", "batch_id", (-F.col("battery_level")).alias("nb"))).alias("l")
    return (
        raw.distinct().groupBy("device_id")
        .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
             F.count(F.lit(1)).alias("reading_count"), latest)
        .select("device_id", "first_seen", "last_seen", "reading_count",
                (-F.col("l.nb")).alias("last_battery_level"))
    )


def silent_devices(raw: DataFrame, as_of: str, silence_seconds: int = 6 * 3600) -> DataFrame:
    """Devices whose last reading at or before ``as_of`` is older than ``as_of - silence``."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    last = raw.where(F.col("timestamp") <= as_of_ts).groupBy("device_id").agg(F.max("timestamp").alias("last_seen"))
    silent_us = F.unix_micros(as_of_ts) - F.unix_micros("last_seen")
    return last.where(silent_us > F.lit(silence_seconds * 1_000_000)).select(
        "device_id", "last_seen", F.floor(silent_us / F.lit(1_000_000)).cast("bigint").alias("silent_seconds"))


def normalized_name(name: str) -> Column:
    """A name in lower case, without white space (of all Unicode) around it."""
    return F.lower(F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""))


def near_duplicate_device_ids(raw: DataFrame) -> DataFrame:
    """Device ids that collide after trimming white space and lower-casing."""
    norm = normalized_name("device_id")
    per_id = raw.distinct().groupBy("device_id").agg(F.count(F.lit(1)).alias("reading_count")) \
        .withColumn("normalized_id", norm)
    w = Window.partitionBy("normalized_id")
    return (
        per_id.where(F.col("normalized_id") != "")
        .withColumn("_ids", F.count(F.lit(1)).over(w))
        .where(F.col("_ids") >= 2)
        .select("device_id", "normalized_id", "reading_count")
    )


def battery_drain_rate(raw: DataFrame) -> DataFrame:
    """Least-squares slope of battery level per hour, per device and UTC day.

    Rows with battery 0.0 (a defaulted value) are left out. Time is centred on
    the day start so the sums stay well conditioned.
    """
    day = F.to_date("timestamp")
    x = (F.unix_micros("timestamp") - F.unix_micros(F.to_timestamp(day))) / F.lit(3_600_000_000.0)
    y = F.col("battery_level")
    pts = raw.where(F.col("battery_level") != 0.0).distinct().select("device_id", day.alias("day"), x.alias("x"), y.alias("y"), "timestamp")
    g = pts.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.countDistinct("timestamp").alias("_nts"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"))
    return g.select("device_id", "day", "point_count",
                    F.when((F.col("_nts") >= 2) & (F.col("_vx") > 0), F.col("_cxy") / F.col("_vx")).alias("slope_per_hour"))


def series_gap_report(raw: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Consecutive distinct timestamps of a series further apart than ``gap_seconds``.

    Pairs are found inside each (series, hour) bucket, so one busy series is
    spread over many tasks. Pairs that cross buckets join each bucket's last
    timestamp to the next non-empty bucket's first, from a per-bucket table
    whose size grows with the time span, not with the data.
    """
    ts = raw.select(*SERIES, "timestamp").distinct().withColumn("_bucket", F.date_trunc("hour", "timestamp"))
    inside = Window.partitionBy(*SERIES, "_bucket").orderBy("timestamp")
    within = ts.select(*SERIES, "timestamp", F.lead("timestamp").over(inside).alias("gap_end"))
    buckets = ts.groupBy(*SERIES, "_bucket").agg(F.min("timestamp").alias("_first"),
                                                 F.max("timestamp").alias("_last"))
    across = buckets.select(*SERIES, F.col("_last").alias("timestamp"),
                            F.lead("_first").over(Window.partitionBy(*SERIES).orderBy("_bucket")).alias("gap_end"))
    pairs = within.unionByName(across).where(F.col("gap_end").isNotNull())
    diff_us = F.unix_micros("gap_end") - F.unix_micros("timestamp")
    return pairs.where(diff_us > F.lit(gap_seconds * 1_000_000)).select(
        *SERIES, F.col("timestamp").alias("gap_start"), "gap_end",
        F.floor(diff_us / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"))


def burst_sessions(raw: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Bursts of readings less than ``gap_seconds`` apart, with statistics."""
    s = sessionize(raw.distinct(), SERIES, "timestamp", gap_seconds)
    return (
        s.groupBy(*SERIES, "session_id")
        .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("_last"),
             *stats.value_stats(F.col("value")))
        .select(*SERIES, "session_start",
                (F.col("_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                "reading_count", "min_value", "max_value", "avg_value")
    )


def anomaly_episodes(anomalies: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Episodes of a series' anomalies separated by more than ``gap_seconds``."""
    gap_us = gap_seconds * 1_000_000
    e = group_consecutive(anomalies.distinct(), SERIES, "anomaly_time", ["anomaly_time"], F.unix_micros("anomaly_time"),
                          lambda prev, now: now - prev > gap_us, "_ep")
    return e.groupBy(*SERIES, "_ep").agg(
        F.min("anomaly_time").alias("episode_start"), F.max("anomaly_time").alias("episode_end"),
        F.count(F.lit(1)).alias("anomaly_count"),
        F.min("sensor_value").alias("min_value"), F.max("sensor_value").alias("max_value"),
    ).drop("_ep")


def stuck_sensor_runs(raw: DataFrame, min_run: int = 10) -> DataFrame:
    """Runs of at least ``min_run`` consecutive equal values in a series.

    NaN equals nothing; 0.0 equals -0.0.
    """
    norm = F.when(~F.isnan("value"), F.col("value") + F.lit(0.0))
    r = group_consecutive(raw.distinct(), SERIES, "timestamp", ["timestamp", "value", "batch_id"], norm, differs, "run_id")
    return (
        r.where(~F.isnan("value"))
        .groupBy(*SERIES, "run_id")
        .agg(F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"),
             F.first(F.col("value") + F.lit(0.0)).alias("value"), F.count(F.lit(1)).alias("run_length"))
        .where(F.col("run_length") >= min_run)
        .select(*SERIES, "run_start", "run_end", "value", "run_length")
    )


def device_location_history(raw: DataFrame) -> DataFrame:
    """Room stays per device as validity intervals [valid_from, valid_to)."""
    rows = raw.where(F.col("location").isNotNull()).select("device_id", "timestamp", "location").distinct()
    stays = (group_consecutive(rows, ["device_id"], "timestamp", ["timestamp"], F.col("location"), differs, "stay")
             .select("device_id", F.col("stay.timestamp").alias("valid_from"), F.col("stay._value").alias("location"))
             .distinct())
    return next_time(stays, ["device_id"], "valid_from", ["valid_from", "location"], "valid_to").select(
        "device_id", "valid_from", "location", "valid_to")


def ewma_smoothing(raw: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted moving average per series, reading by reading.

    With a = 1 - alpha: s_0 = x_0 and s_n = alpha * x_n + a * s_{n-1}. Rows are
    numbered per series and cut into blocks of B rows, with B chosen so that
    a^B is about 1e-155. Inside a block, s = a^(k+1) * carry + local_k, where
    local_k = alpha * sum_{i<=k} a^(k-i) x_i is a running window sum with
    weights a^-i; those weights stay below 1e155, so nothing overflows. A
    block's carry is the previous block's last value. Three blocks back it
    weighs a^(3B) < 1e-460, which a double cannot represent, so the chain
    needs only three lags over the small per-block table.
    """
    a = 1.0 - alpha
    rows = raw.where(~F.isnan("value")).distinct()
    order = ["timestamp", "batch_id", "value", "location", "battery_level"]
    numbered = number_rows(rows, SERIES, "timestamp", order, "_n").select(*SERIES, "timestamp", "value", "_n")
    if a <= 0.0:
        return numbered.select(*SERIES, "timestamp", "value", F.col("value").alias("smoothed_value"))
    block = max(1, min(10**9, int(-357.0 / math.log(a)))) if a < 1.0 else 10**9
    numbered = numbered.withColumn("_b", F.floor(F.col("_n") / block)).withColumn("_k", F.col("_n") % block)
    wb = Window.partitionBy(*SERIES, "_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    weighted = F.sum(F.col("value") * F.pow(F.lit(a), -F.col("_k"))).over(wb)
    with_local = numbered.withColumn("_local", F.lit(alpha) * F.pow(F.lit(a), F.col("_k")) * weighted)
    ends = with_local.groupBy(*SERIES, "_b").agg(F.max_by("_local", "_k").alias("_end"),
                                                 F.min_by("value", "_n").alias("_x0"))
    wl = Window.partitionBy(*SERIES).orderBy("_b")
    a_block = a ** block
    e1, e2, e3 = (F.lag("_end", i).over(wl) for i in (1, 2, 3))
    x0 = F.first("_x0").over(wl)
    # carry_b = end_{b-1} + a^B end_{b-2} + a^2B end_{b-3}, with x_0 standing in before block 0.
    carry = (F.coalesce(e1, x0)
             + F.lit(a_block) * F.coalesce(e2, F.when(e1.isNotNull(), x0), F.lit(0.0))
             + F.lit(a_block * a_block) * F.coalesce(e3, F.when(e2.isNotNull(), x0), F.lit(0.0)))
    carries = ends.select(*SERIES, "_b", carry.alias("_carry"))
    smoothed = F.col("_local") + F.pow(F.lit(a), F.col("_k") + 1) * F.col("_carry")
    return with_local.join(carries, [*SERIES, "_b"]).select(
        *SERIES, "timestamp", "value", smoothed.alias("smoothed_value"))


def fill_missing_minutes(aggregates: DataFrame) -> DataFrame:
    """Every minute between a series' first and last window; gaps carry the last average."""
    w = dedup_aggregates_by_window(aggregates).select(*SERIES, "window_start", "avg_value")
    nxt = Window.partitionBy(*SERIES).orderBy("window_start")
    spans = w.withColumn("_next", F.lead("window_start").over(nxt))
    # Each stored window owns the minutes up to (not including) the next stored one.
    last_minute = F.coalesce(F.col("_next") - F.expr("INTERVAL 1 MINUTE"), F.col("window_start"))
    expanded = spans.select(*SERIES, "avg_value", "window_start",
                            F.explode(F.sequence("window_start", last_minute, F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return expanded.select(F.col("minute").alias("window_start"), *SERIES, "avg_value",
                           (F.col("minute") != F.col("window_start")).alias("filled"))


def robust_outliers(raw: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Readings far from their series' daily median by the modified z-score.

    median and MAD are exact (mean of the two middle values for even counts).
    """
    rows = raw.where(~F.isnan("value")).distinct().withColumn("day", F.to_date("timestamp"))
    keys = [*SERIES, "day"]
    med = rows.groupBy(*keys).agg(F.median("value").alias("median"))
    dev = rows.join(med, keys).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy(*keys).agg(F.median("_dev").alias("mad"))
    scored = dev.join(mad, keys).where(F.col("mad") != 0).withColumn(
        "score", F.lit(0.6745) * (F.col("value") - F.col("median")) / F.col("mad"))
    return scored.where(F.abs("score") > threshold).select(*SERIES, "timestamp", "value", "median", "mad", "score")


def approx_value_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile per series and UTC hour.

    Groups under 100 values get the exact rank-ceil(q*n) value. Larger groups use
    Spark's sketch (Greenwald-Khanna), whose rank error is at most n/accuracy.
    """
    rows = raw.where(~F.isnan("value")).distinct().withColumn("hour_start", F.date_trunc("hour", "timestamp"))
    keys = [*SERIES, "hour_start"]
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return g.select(*keys, "reading_count",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def approx_distinct_devices_daily(raw: DataFrame) -> DataFrame:
    """Distinct devices per UTC day and sensor type.

    Sketches err even on small groups, so devices are counted exactly; duplicates
    are removed before the shuffle.
    """
    return raw.groupBy(F.to_date("timestamp").alias("day"), "sensor_type").agg(
        F.count_distinct("device_id").alias("device_estimate"))


def anomaly_counts_daily(anomalies: DataFrame) -> DataFrame:
    return (
        anomalies.distinct().groupBy(F.to_date("anomaly_time").alias("day"), "device_id", "sensor_type",
                                     "anomaly_reason")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
    )


def top_anomalous_devices(anomalies: DataFrame, n: int = 10) -> DataFrame:
    counts = anomalies.distinct().groupBy("device_id").agg(F.count(F.lit(1)).alias("anomaly_count"))
    top = counts.orderBy(F.desc("anomaly_count"), F.asc("device_id")).limit(n)
    w = Window.orderBy(F.desc("anomaly_count"), F.asc("device_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "device_id", "anomaly_count")


def anomaly_window_context(anomalies: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Each distinct anomaly with its series' minute-window statistics (NULL if none)."""
    a = anomalies.distinct().drop("batch_id").withColumn("window_start", F.date_trunc("minute", "anomaly_time"))
    w = dedup_aggregates_by_window(aggregates).select(
        *SERIES, "window_start", F.col("avg_value").alias("window_avg"), F.col("min_value").alias("window_min"),
        F.col("max_value").alias("window_max"), F.col("reading_count").alias("window_count"))
    return a.join(w, [*SERIES, "window_start"], "left").select(
        "anomaly_time", "device_id", "sensor_type", "sensor_value", "threshold_min", "threshold_max",
        "anomaly_reason", "window_avg", "window_min", "window_max", "window_count")


def _same(a: Column, b: Column) -> Column:
    both_nan = F.isnan(a) & F.isnan(b)
    close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return both_nan | (~F.isnan(a) & ~F.isnan(b) & close)


def reconcile_aggregates_with_archive(aggregates: DataFrame, raw: DataFrame) -> DataFrame:
    """Windows missing on one side, or whose statistics differ, between store and archive."""
    keys = ["window_start", *SERIES]
    s = dedup_aggregates_by_window(aggregates).select(
        *keys, *[F.col(c).alias(f"s_{c}") for c in ("reading_count", "min_value", "max_value", "avg_value")])
    r = archive_minute_stats(raw).select(
        *keys, *[F.col(c).alias(f"r_{c}") for c in ("reading_count", "min_value", "max_value", "avg_value")])
    j = s.join(r, keys, "full_outer")
    differs = ((F.col("s_reading_count") != F.col("r_reading_count"))
               | ~_same(F.col("s_min_value"), F.col("r_min_value"))
               | ~_same(F.col("s_max_value"), F.col("r_max_value"))
               | ~_same(F.col("s_avg_value"), F.col("r_avg_value")))
    status = (F.when(F.col("r_reading_count").isNull(), F.lit("missing_in_archive"))
              .when(F.col("s_reading_count").isNull(), F.lit("missing_in_store"))
              .when(differs, F.lit("mismatch")))
    return j.select(*keys, status.alias("status"), F.col("s_reading_count").alias("stored_count"),
                    F.col("r_reading_count").alias("archive_count")).where(F.col("status").isNotNull())


def rollup_aggregates(aggregates: DataFrame, grain: str = "hour") -> DataFrame:
    from .dedup import dedup_minute_aggregates
    return stats.merge_stats(dedup_minute_aggregates(aggregates), grain).select(
        "window_start", *SERIES, "event_time", "min_value", "max_value", "avg_value", "reading_count")


def latest_aggregates(aggregates: DataFrame, n: int = 10) -> DataFrame:
    from .dedup import dedup_minute_aggregates
    return (dedup_minute_aggregates(aggregates).drop("batch_id")
            .orderBy(F.desc("event_time"), F.asc("device_id"), F.asc("sensor_type")).limit(n))


def latest_anomalies(anomalies: DataFrame, n: int = 10) -> DataFrame:
    return (anomalies.drop("batch_id")
            .orderBy(F.desc("anomaly_time"), "device_id", "sensor_type", "sensor_value", "threshold_min",
                     "threshold_max", "anomaly_reason").limit(n))


def room_peer_deviation(raw: DataFrame, lowest: float = 0.0, highest: float = 100.0) -> DataFrame:
    """How far each device's hourly mean lies from the mean of the other devices in its room.

    Every peer weighs the same, however often it reports. Readings without a
    room, NaN and values out of range are left out, and so are devices alone in
    their room and hour. Rooms are totalled by an aggregate and joined back, so
    that no room's devices have to meet in one task.
    """
    normal = raw.where((F.col("location") != "") & ~F.isnan("value") & ~out_of_range(F.col("value"), lowest, highest))
    room = ["location", "sensor_type", "hour_start"]
    devices = (normal.distinct().groupBy("location", "sensor_type", F.date_trunc("hour", "timestamp").alias("hour_start"),
                                         "device_id").agg(F.avg("value").alias("device_mean")))
    rooms = devices.groupBy(*room).agg((F.count("*") - 1).alias("peer_count"), F.sum("device_mean").alias("total")).where(
        "peer_count > 0")
    return (devices.join(rooms, room)
            .withColumn("peer_mean", (F.col("total") - F.col("device_mean")) / F.col("peer_count"))
            .select(*room, "device_id", "device_mean", "peer_count", "peer_mean",
                    (F.col("device_mean") - F.col("peer_mean")).alias("deviation")))


def unified_history(*readings: DataFrame) -> DataFrame:
    """One row per distinct reading of all inputs, with ``copies``, the number of rows it stands for.

    Device and sensor names are normalised, so that spellings of one device are
    one series; times are in whole seconds. Null equals null and NaN equals NaN.
    """
    columns = ["device_id", "sensor_type", "value", "timestamp", "location", "battery_level"]
    every = readings[0].select(*columns)
    for more in readings[1:]:
        every = every.unionByName(more.select(*columns))
    return (every.withColumns({"device_id": normalized_name("device_id"), "sensor_type": normalized_name("sensor_type"),
                               "timestamp": F.date_trunc("second", "timestamp")})
            .groupBy(*columns).agg(F.count("*").alias("copies")))


def room_incidents(anomalies: DataFrame, raw: DataFrame, gap_seconds: int = 900, lowest: float = 0.0, highest: float = 100.0) -> DataFrame:
    """Anomalies of a room and sensor type at most ``gap_seconds`` apart, and how many of the room's devices disagree.

    A room condition shows on many devices, a faulty sensor on one while the others go on measuring
    normally. An anomaly belongs to the room where its device stood at that time. Those without a
    known room are left out. Devices count as normal that are not part of the incident and sent a value
    within range from ``gap_seconds`` before its start to as long after its end.
    """
    room, gap = ["location", "sensor_type"], gap_seconds * 1_000_000
    stays = materialize(device_location_history(raw).select("device_id", "valid_from", "location"), "stays")
    placed = (as_of_join(anomalies.distinct(), stays, ["device_id"], "anomaly_time", "valid_from", "stay", ["location"])
              .select("device_id", "sensor_type", "anomaly_time", F.col("stay.location").alias("location")).where("location != ''"))
    grouped = group_consecutive(placed, room, "anomaly_time", ["anomaly_time"], F.unix_micros("anomaly_time"),
                                lambda prev, now: now - prev > gap, "_incident")
    devices = materialize(grouped.groupBy(*room, F.col("_incident.anomaly_time").alias("incident_start"), "device_id").agg(
        F.max("anomaly_time").alias("last_time"), F.count("*").alias("anomalies")), "incident-devices")
    incidents = devices.groupBy(*room, "incident_start").agg(F.max("last_time").alias("incident_end"))

    # A reading may be near the end of one incident and the start of the next, but no third one.
    before = F.lag(F.struct("incident_start", "incident_end")).over(Window.partitionBy(*room).orderBy("incident_start"))
    shifted = lambda c, us: F.timestamp_micros(F.unix_micros(c) + us)
    spans = incidents.select(*room, shifted("incident_start", -gap).alias("opens"), F.struct("incident_start", "incident_end").alias("latest"),
                             before.alias("previous"))
    normal = raw.where((F.col("location") != "") & F.col("value").between(lowest, highest)).select(*room, "device_id", "timestamp")
    seen = (as_of_join(normal, spans, room, "timestamp", "opens", "_span")
            .select(*room, "device_id", "timestamp", F.explode(F.array("_span.latest", "_span.previous")).alias("_near"))
            .where(F.col("timestamp") <= shifted("_near.incident_end", gap))
            .select(*room, F.col("_near.incident_start").alias("incident_start"), "device_id").distinct())
    part = F.col("anomalies") > 0
    return (devices.unionByName(seen, allowMissingColumns=True)
            .groupBy(*room, "incident_start", "device_id").agg(F.max("last_time").alias("last_time"), F.sum("anomalies").alias("anomalies"))
            .groupBy(*room, "incident_start").agg(
                F.max("last_time").alias("incident_end"), F.sum("anomalies").alias("anomaly_count"),
                F.count(F.when(part, 1)).alias("device_count"), F.count(F.when(part.isNull(), 1)).alias("normal_device_count")))
