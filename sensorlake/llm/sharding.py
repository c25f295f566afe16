"""Shuffle a corpus into shards with a two-pass external shuffle.

Pass one scatters the documents by seeded hashes into buckets small enough for
one task's memory. Pass two gives every bucket a Fisher-Yates shuffle and writes
it. A shard is the sequence of its buckets.

The shard of a document depends on its id and the number of shards alone: it is
the shard with the highest hash of (id, shard). With one more shard, documents
move only into the new one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import materialize, text_or_empty

BUCKET_BYTES = 32 << 20


def shard_of(doc_id: Column, shards: int, seed: int = 0) -> Column:
    """Shard by highest hash. Documents without an id share one shard."""
    draws = [F.struct(F.xxhash64(doc_id, F.lit(seed), F.lit(n)).alias("draw"), F.lit(n).alias("shard"))
             for n in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def text_bytes(name: str = "text") -> Column:
    """UTF-8 bytes of the text (0 for null) plus one for its end."""
    return (F.octet_length(text_or_empty(name)) + 1).cast("long")


def _shuffled(seed: int):
    def shuffle(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, bucket = (k.as_py() for k in key)
        # A fixed starting order makes a repeated task give the same result.
        rows = rows.take(pc.sort_indices(rows, sort_keys=[("tie", "ascending")]))
        order = np.random.default_rng([seed, shard, bucket]).permutation(rows.num_rows)  # a Fisher-Yates shuffle
        rows = rows.take(pa.array(order)).drop_columns(["tie"])
        return rows.append_column("place", pa.array(np.arange(rows.num_rows), pa.int64()))

    return shuffle


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the shuffled corpus and return it: ``row`` (the document as a struct), ``shard``, ``bucket``, ``place``.

    ``place`` counts from 0 within a bucket. Null texts, repeated rows and
    columns of any name are kept as they are; an empty table gives no rows.
    """
    total = docs.agg(F.coalesce(F.sum(text_bytes()), F.lit(0))).first()[0]
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    placed = docs.select(
        F.struct("*").alias("row"), shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed + 1)), F.lit(buckets)).cast("int").alias("bucket"),
        F.xxhash64("doc_id", "text").alias("tie"))
    schema = placed.drop("tie").withColumn("place", F.lit(0).cast("long")).schema
    # As many tasks as buckets, so that a task's share doesn't grow with the corpus.
    placed = placed.repartition(shards * buckets, "shard", "bucket")
    return materialize(placed.groupBy("shard", "bucket").applyInArrow(_shuffled(seed), schema), "shards")


def with_slots(shuffled: DataFrame) -> DataFrame:
    """Add ``slot``, the gapless position in the shard, from the bucket sizes."""
    sizes = shuffled.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    return shuffled.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("first") + F.col("place"))


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document went, read back from the written shards."""
    rows = with_slots(shuffle_into_shards(docs.select("doc_id", "text"), shards)
                      .select("shard", "bucket", "place", F.col("row.doc_id").alias("doc_id"),
                              F.col("row.text").alias("text")).select(
        "shard", "bucket", "place", "doc_id", text_bytes().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32")))
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int"), "slot",
                       shard_of(F.col("doc_id"), shards + 1).cast("int").alias("grown_shard"))
