"""Order-dependent scans: running maxima over arrival order, sessions, runs.

A global running maximum in arrival order must not be one unpartitioned
window over all rows, which would put everything in a single task. Rows are
bucketed by arrival time instead. Each bucket's maximum goes into a small
table whose size grows with time span, not data volume. A prefix maximum
over that table is joined back and combined with a running maximum inside
each bucket.

Scans along one series work the same way, since a single series may hold a large
share of all rows: windows are partitioned by series and hour, and a table with one
row per series and hour carries what an hour needs to know about its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_buckets(df: DataFrame, ts: str, buckets: int = 4096) -> Column:
    """Bucket numbers that cut the time between the first and last ``ts`` of ``df`` into equal parts.

    A batch of a few seconds is spread over as many buckets as one of a year.
    """
    first, last = df.agg(F.min(F.unix_micros(ts)), F.max(F.unix_micros(ts))).first()
    if first is None:
        return F.lit(0)
    return F.floor((F.unix_micros(ts) - F.lit(first)) / F.lit((last - first) // buckets + 1))


def previous_running_max(df: DataFrame, value: str, order: list[str], bucket: Column,
                         out: str = "prev_max", keys: list[str] | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows strictly earlier in ``order``, of the same ``keys`` if given.

    ``bucket`` must be monotone in ``order`` (every row of a lower bucket is
    earlier). NULL for the first row.
    """
    keys = keys or []
    staged = df.withColumn("_bucket", bucket)
    per_bucket = staged.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
    # The bucket table is small, so one ordered window is cheap.
    before = per_bucket.select(
        *keys, "_bucket",
        F.max("_bmax").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        staged.withColumn("_local", F.max(value).over(inside))
        .join(before, [*keys, "_bucket"])
        .withColumn(out, F.greatest("_carry", "_local"))
        .drop("_bucket", "_carry", "_local")
    )


def group_consecutive(df: DataFrame, keys: list[str], ts: str, order: list[str], value: Column,
                      breaks: Callable[[Column, Column], Column], out: str) -> DataFrame:
    """Add ``out``, which names the group of consecutive rows that a row belongs to.

    Rows of a key are taken in ``order``, which starts with the time ``ts``. A new
    group starts where ``breaks(previous, current)`` holds for the ``value`` of
    adjacent rows. ``out`` is a struct of the order columns of the group's first row
    and ``_value``; it is unique within a key.
    """
    at = df.withColumn("_hour", F.date_trunc("hour", ts)).withColumn("_value", value)
    at = at.withColumn("_at", F.struct(*order, "_value"))
    hour = Window.partitionBy(*keys, "_hour").orderBy(*order, "_value")
    # The first row of an hour is judged later, from the hour before.
    starts = (F.row_number().over(hour) > 1) & breaks(F.lag("_value").over(hour), F.col("_value"))
    marked = (at.withColumn("_start", F.when(starts, F.col("_at")))
              .withColumn("_inner", F.last("_start", ignorenulls=True).over(
                  hour.rowsBetween(Window.unboundedPreceding, 0))))
    hours = Window.partitionBy(*keys).orderBy("_hour")
    edges = (marked.groupBy(*keys, "_hour")
             .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.max("_start").alias("_latest"))
             .withColumn("_before", F.lag("_last").over(hours))
             .withColumn("_opening", F.when(F.col("_before").isNull() | breaks(
                 F.col("_before._value"), F.col("_first._value")), F.col("_first"))))
    carried = edges.select(*keys, "_hour", F.coalesce(
        "_opening", F.last(F.coalesce("_latest", "_opening"), ignorenulls=True).over(
            hours.rowsBetween(Window.unboundedPreceding, -1))).alias("_carried"))
    return (marked.join(carried, [*keys, "_hour"]).withColumn(out, F.coalesce("_inner", "_carried"))
            .drop("_hour", "_value", "_at", "_start", "_inner", "_carried"))


def sessionize(df: DataFrame, keys: list[str], ts: str, gap_seconds: float, out: str = "session_id") -> DataFrame:
    """Group rows into sessions per key: a new one starts ``gap_seconds`` or more after the previous row."""
    gap_us = int(round(gap_seconds * 1_000_000))
    return group_consecutive(df, keys, ts, [ts], F.unix_micros(ts), lambda prev, now: now - prev >= gap_us, out)


def differs(prev: Column, now: Column) -> Column:
    """Whether two adjacent values differ; null equals nothing."""
    return prev.isNull() | now.isNull() | (prev != now)


def number_rows(df: DataFrame, keys: list[str], ts: str, order: list[str], out: str) -> DataFrame:
    """Number the rows of each key from 0 in ``order``, which starts with the time ``ts``."""
    staged = df.withColumn("_hour", F.date_trunc("hour", ts))
    before = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.groupBy(*keys, "_hour").agg(F.count(F.lit(1)).alias("_rows")).select(
        *keys, "_hour", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy(*keys, "_hour").orderBy(*order)) - 1
    return (staged.withColumn("_place", inside).join(offsets, [*keys, "_hour"])
            .withColumn(out, F.col("_offset") + F.col("_place")).drop("_hour", "_place", "_offset"))


def next_time(df: DataFrame, keys: list[str], ts: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: the time ``ts`` of the key's next row in ``order``, null for the last."""
    staged = df.withColumn("_hour", F.date_trunc("hour", ts))
    following = staged.groupBy(*keys, "_hour").agg(F.min(ts).alias("_first")).select(
        *keys, "_hour", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_hour")).alias("_following"))
    inside = F.lead(ts).over(Window.partitionBy(*keys, "_hour").orderBy(*order))
    return (staged.withColumn("_next", inside).join(following, [*keys, "_hour"])
            .withColumn(out, F.coalesce("_next", "_following")).drop("_hour", "_next", "_following"))


def as_of_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str, out: str,
               right_order: list[str] | None = None) -> DataFrame:
    """Add ``out`` to ``left``: the key's latest row of ``right`` at or before its time, as a struct; null if there is none.

    Of rows with equal times the last in ``right_order`` counts. Both sides meet per key and hour, and
    a table with one row per key and hour carries the latest row on, so a busy key spreads
    over many tasks. Keys are compared exactly, null equalling null.
    """
    order = [right_ts, *(right_order or [])]
    tail = [c for c in right.columns if c not in order]
    ranked = F.struct(*order, *tail)
    sides = right.select(*keys, F.col(right_ts).alias("_at"), F.lit(0).alias("_side"), ranked.alias("_right")).unionByName(
        left.select(*keys, F.col(left_ts).alias("_at"), F.lit(1).alias("_side"), F.struct(*left.columns).alias("_left")),
        allowMissingColumns=True).withColumn("_hour", F.date_trunc("hour", "_at"))
    hour = Window.partitionBy(*keys, "_hour").orderBy("_at", "_side", "_right").rowsBetween(Window.unboundedPreceding, 0)
    inside = sides.withColumn("_inside", F.last("_right", ignorenulls=True).over(hour)).where("_side = 1")
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = sides.groupBy(*keys, "_hour").agg(F.max("_right").alias("_latest")).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_hour").alias("_key_hour"),
        F.last("_latest", ignorenulls=True).over(earlier).alias("_carried"))
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return (inside.join(carried, [*same, F.col("_hour") == F.col("_key_hour")])
            .select("_left.*", F.coalesce("_inside", "_carried").alias(out)))
