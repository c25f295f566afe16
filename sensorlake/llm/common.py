"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the folder that the whole cluster shares."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: it is evaluated once and survives lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text``, in order; null for a null text."""
    return F.array_remove(F.split(text, SPACES), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where inner lambdas use it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, start: int, merge) -> Column:
    """For each element of an int array, ``merge`` over ``start`` and all elements before it.

    Works in blocks of 256, so that the time grows with the length and not with its square.
    """
    def scan(block: Column, first: Column) -> Column:
        state = F.struct(first.alias("now"), F.expr("cast(array() as array<int>)").alias("out"))
        return F.aggregate(block, state, lambda s, x: F.struct(
            merge(s["now"], x).alias("now"), F.concat(s["out"], F.array(s["now"])).alias("out")), lambda s: s["out"])

    def over_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(start), merge))
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(start)), scan))

    return let(values, lambda v: let(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(v) - 1, F.lit(0)), F.lit(256)), lambda at: F.slice(v, at + 1, 256)), over_blocks))
