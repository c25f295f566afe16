"""N-gram Jaccard self-join of documents by chosen paths.

A document is the set of its five-word shingles. Documents with equal sets are
collapsed first. The sets are then split recursively: a path of a few sampled
coordinates of their min-hash sketches sends each set to a bucket, so that two
sets stay together with a probability equal to their similarity at each step.
Several independent runs, as many as the target recall asks for, each start with
their own coordinate. A bucket is split further while it is large and splitting
helps; small buckets, and large ones of mutual near copies, are compared by brute
force over the exact shingle sets, in blocks of bounded size.

Links are counted, never listed: a pair that meets in several buckets counts in
the first of them only. Each bucket returns one row per member, with its links and
a representative of its component in that bucket.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialize, text_or_empty
from .graph import connected_components

SHINGLE_WORDS = 5
LEAST_COORDINATES = 32
_WORD = re.compile(r"\w+")
_CACHE_WORDS = 1_000_000


@dataclass(frozen=True)
class JoinSettings:
    """``bucket_rows``: most sets that one comparison task holds on each side."""

    similarity: float = 0.8
    recall: float = 0.9999
    bucket_rows: int = 400
    max_depth: int = 8

    @property
    def runs(self) -> int:
        """Runs needed so that a pair at the threshold meets with probability ``recall``.

        With two children per bucket, a pair survives any number of further splits
        with probability s = (2j - 1) / j^2, j being the similarity.
        """
        j = self.similarity
        meets = j * min(1.0, (2 * j - 1) / j**2) if j > 0.5 else j / 4
        return math.ceil(math.log(1 - self.recall) / math.log(1 - meets))

    @property
    def coordinates(self) -> int:
        """Length of the sketches: each run starts with a coordinate of its own."""
        return max(LEAST_COORDINATES, self.runs)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, hashes: dict[str, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles, lower case, without punctuation.

    A text of under five words, also one without any, is a single shingle.
    """
    found = _WORD.findall(text.lower())
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    n = max(1, len(h) - SHINGLE_WORDS + 1)
    total = np.full(n, min(len(h), SHINGLE_WORDS), np.uint64)
    for k in range(min(len(h), SHINGLE_WORDS)):
        total = _mixed(total + h[k:k + n])
    return np.unique(total)


def _sketches(coordinates: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = np.random.default_rng(5).integers(1, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        hashes = _WordHashes()
        for batch in batches:
            ids, sketches = [], []
            for text in batch.column("text").to_pylist():
                own = shingles(text, hashes)
                ids.append(xxhash.xxh3_64_intdigest(own.tobytes()))
                sketches.append([int((own * m).min() >> np.uint64(32)) for m in multipliers])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.array(ids, np.uint64).view(np.int64)),
                 pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "text_hash", "set_id", "sketch"])
    return sketch


def _bucket_sizes(members: DataFrame) -> DataFrame:
    """Buckets of two sets or more, once for each distinct group of sets."""
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("set_id") % 1_000_000_007).alias("f1"),
        F.sum(F.xxhash64("set_id", F.lit(1)) % 1_000_000_009).alias("f2")).where("size > 1")
    return sizes.groupBy("size", "f1", "f2").agg(F.min("bucket").alias("bucket")).select("bucket", "size")


def choose_paths(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Buckets to compare: one row (bucket, size, set_id) for each set in each final bucket."""
    members = sets.select("set_id", F.explode(F.array(*[
        F.xxhash64(F.lit(run), F.col("sketch")[run]) for run in range(settings.runs)])).alias("bucket"))
    found = materialize(members.join(_bucket_sizes(members), "bucket"), "paths")
    done = found.where(F.col("size") <= settings.bucket_rows)
    for _ in range(settings.max_depth):
        large = found.where(F.col("size") > settings.bucket_rows)
        if large.isEmpty():
            return done
        children = materialize(large.join(sets.select("set_id", "sketch"), "set_id").select(
            "set_id", F.col("bucket").alias("parent"), F.col("size").alias("parent_size"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("child"), F.get("sketch", F.pmod(
                F.xxhash64("bucket", F.lit(c)), F.lit(settings.coordinates)).cast("int")).alias("value")) for c in (0, 1)])).alias("step"))
            .select("set_id", "parent", "parent_size", F.xxhash64("parent", "step").alias("bucket")), "paths")
        # Where over half of a bucket stays together its sets are mutual near copies; splitting won't part them.
        dense = (children.groupBy("parent", "parent_size", "bucket").count()
                 .where(F.col("count") * 2 > F.col("parent_size"))
                 .select(F.col("parent").alias("bucket")).distinct())
        done = done.unionByName(large.join(dense, "bucket", "left_semi"))
        split = children.join(dense.withColumnRenamed("bucket", "parent"), "parent", "left_anti").select("set_id", "bucket")
        found = materialize(split.join(_bucket_sizes(split), "bucket").select("bucket", "set_id", "size"), "paths")
        done = done.unionByName(found.where(F.col("size") <= settings.bucket_rows))
    return done.unionByName(found.where(F.col("size") > settings.bucket_rows))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(flat, return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    ids, column = np.unique(column[shared], return_inverse=True)
    owner = owner[shared]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (8 << 20) // len(sets))
    for start in range(0, len(ids), width):
        part = (column >= start) & (column < start + width)
        has = np.zeros((len(sets), min(width, len(ids) - start)), np.float32)
        has[owner[part], column[part] - start] = 1
        total += has @ has.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def _compare(similarity: float):
    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        bucket, left, right = (k.as_py() for k in key)
        hashes = _WordHashes()
        rows = rows.sort_by("set_id")
        sets = [shingles(text, hashes) for text in rows["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        common = _common(sets)
        linked = common >= np.float32(similarity - 1e-6) * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, False)
        if left != right:
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        # Pairs that also share a bucket with a lower id are counted there.
        lower = [[b for b in own if b < bucket] for own in rows["buckets"].to_pylist()]
        ids = {b: k for k, b in enumerate(sorted({b for own in lower for b in own}))}
        member = np.zeros((len(sets), max(1, len(ids))), np.float32)
        for k, own in enumerate(lower):
            member[k, [ids[b] for b in own]] = 1
        counted = linked & (member @ member.T == 0)
        links = counted @ rows["copies"].to_numpy().astype(np.float64)
        root = np.arange(len(sets))
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(axis=1))
            if (least == root).all():
                break
            root = least
        keep = linked.any(axis=1)
        set_ids = rows["set_id"].to_numpy()
        return pa.table({"set_id": set_ids[keep], "links": links[keep].astype(np.int64), "root": set_ids[root][keep]})

    return compare


def similar_documents(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Per document: doc_id, text_hash, ``class_id``, ``n_links`` and ``class_key``.

    ``n_links`` counts the other documents at the given similarity or above;
    ``class_id`` is the least doc_id among all documents connected by links, and
    ``class_key`` tells classes apart also where documents have no id.
    A null text counts as empty, and all texts without words are alike. Repeated
    rows are copies of each other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    sketched = materialize(texts.mapInArrow(
        _sketches(settings.coordinates), "doc_id long, text_hash long, set_id long, sketch array<long>"), "sketches")
    sets = materialize(sketched.groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash")).alias("first"),
        F.first("sketch").alias("sketch")), "sets")
    paths = materialize(choose_paths(sets, settings), "buckets")
    if not sketched.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty():  # repeated rows need comparing once
        texts = texts.groupBy("doc_id", "text_hash").agg(F.first("text").alias("text"))
    joined = materialize(_compare_buckets(paths, sets, texts, settings), "links")
    links = joined.groupBy("set_id").agg(F.sum("links").alias("links"))
    roots = connected_components(joined.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    classes = (sets.select("set_id", "copies", F.col("first.doc_id").alias("first_doc")).join(links, "set_id", "left")
               .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("set_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("root", "set_id").alias("root"), "first_doc"))
    classes = materialize(classes, "classes")
    named = classes.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    return (sketched.select("doc_id", "text_hash", "set_id").join(classes.join(named, "root"), "set_id")
            .select("doc_id", "text_hash", "class_id", "n_links", F.col("root").alias("class_key")))


def _compare_buckets(paths: DataFrame, sets: DataFrame, texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Brute force inside the buckets; a large one is compared in pairs of blocks."""
    chosen = paths.groupBy("set_id").agg(F.collect_list(F.struct("bucket", "size")).alias("found"))
    # One text stands for all with the same shingles.
    chosen = chosen.join(sets.select("set_id", "copies", "first"), "set_id")
    text_of = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                         & (F.col("text_hash") == F.col("first.text_hash")))
    blocks = F.ceil(F.col("at.size") / settings.bucket_rows).cast("int")
    placed = (text_of.withColumn("at", F.explode("found"))
              .withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("set_id", F.lit(3)), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return placed.select(
        F.col("at.bucket").alias("bucket"), F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        "block", "set_id", "copies", F.col("found.bucket").alias("buckets"), "text",
    ).groupBy("bucket", "left", "right").applyInArrow(
        _compare(settings.similarity), "set_id long, links long, root long")


def one_of_each_class(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Keep one document of each class of similar documents: the one with the least doc_id."""
    found = materialize(similar_documents(docs, settings), "classes")
    least = F.min(F.struct("doc_id", "text_hash"))
    kept = found.groupBy("class_key").agg(least.alias("k")).select(
        F.col("k.doc_id").alias("kept_id"), F.col("k.text_hash").alias("kept_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(text_or_empty()).alias("text_hash"))
    kept_rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")),
                          "left_semi")
    repeated = found.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty()
    return (kept_rows if repeated else kept_rows.dropDuplicates(["doc_id", "text_hash"])).select("row.*")
