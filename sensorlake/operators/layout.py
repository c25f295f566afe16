"""Deal rows into boxes, so that a lookup by any one of several columns finds its rows in few files.

The table is cut into slices of equal row counts along the first column, each slice along the
second, and so on. With 64 boxes over three columns, a value lies in about 16 of them.

The cuts come from counts of values, never from rows in one place: a step handles one row per
value and slice. So put the column with the fewest values first and the one with the most last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A cut this close to the end of a value moves there, as a part of a slice. Values are then rarely split for a few rows.
SNAP = 0.1
POSITIONS = 1 << 20


def slices_per_column(boxes: int, columns: int) -> list[int]:
    """How often to cut each column to get about ``boxes`` boxes."""
    slices, left = [], float(boxes)
    for remaining in range(columns, 0, -1):
        slices.append(max(1, round(left ** (1 / remaining))))
        left /= slices[-1]
    return slices


def _snapped(position: Column) -> Column:
    return F.when(F.abs(position - F.round(position)) < SNAP, F.round(position)).otherwise(position)


def _cut(pieces: DataFrame, column: str, slices: int) -> DataFrame:
    """Split every box of ``pieces`` into ``slices`` along ``column``; a frequent value may lie in several."""
    box = Window.partitionBy("_box")
    width = F.col("_held") * slices / F.sum("_held").over(box)
    end = F.sum("_held").over(box.orderBy("_value")) * slices / F.sum("_held").over(box)
    values = (pieces.groupBy(F.col("_box").alias("_in"), F.col(column).alias("_value")).agg(F.sum("_rows").alias("_held"))
              .withColumnRenamed("_in", "_box")
              .select(F.col("_box").alias("_in"), "_value", _snapped(end - width).alias("_from"), _snapped(end).alias("_to")))
    first = F.floor("_from")
    placed = (pieces.join(values, (F.col("_box") == F.col("_in")) & F.col(column).eqNullSafe(F.col("_value")))
              .withColumn("_slice", F.explode(F.sequence(first, F.greatest(first, F.ceil("_to") - 1)))))
    inside = F.least("_to", F.col("_slice") + 1) - F.greatest("_from", "_slice")
    return placed.select(
        *[c for c in pieces.columns if c not in ("_box", "_rows")],
        (F.col("_box") * slices + F.least("_slice", F.lit(slices - 1))).alias("_box"),
        (F.col("_rows") * F.when(F.col("_to") > F.col("_from"), inside / (F.col("_to") - F.col("_from"))).otherwise(1.0)).alias("_rows"))


def deal_into_boxes(rows: DataFrame, columns: list[str], boxes: int, out: str) -> DataFrame:
    """Add ``out``, the number of the box that a row belongs to.

    ``rows`` must come straight from stored files: rows with the same values are spread by their place
    in the files, so that exact copies, too, can fill several boxes. Null counts as a value of its own.
    """
    pieces = rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("_rows")).withColumn("_box", F.lit(0).cast("bigint"))
    for column, slices in zip(columns, slices_per_column(boxes, len(columns))):
        pieces = _cut(pieces, column, slices)
    group = Window.partitionBy(*columns)
    until = F.sum("_rows").over(group.orderBy("_box")) / F.sum("_rows").over(group)
    shares = (pieces.withColumn("_until", until).groupBy(*[F.col(c).alias(f"_of_{c}") for c in columns])
              .agg(F.collect_list(F.struct("_until", "_box")).alias("_shares")))
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(POSITIONS)) / POSITIONS
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in columns]
    chosen = F.array_min(F.filter("_shares", lambda share: share["_until"] > F.col("_place")))["_box"]
    return rows.withColumn("_place", place).join(shares, same).select(*rows.columns, chosen.cast("int").alias(out))
