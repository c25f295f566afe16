"""Token ids of a corpus in compressed files with access to single documents.

Layout of a token folder, all Parquet:

``blocks``      documents in ascending doc_id order, some MB a row. ``frames`` joins the
                documents' zstandard frames; parallel arrays give each document's id, first
                byte in ``frames``, number of ids and place in its ``part``.
``parts``       number of ids in all parts before each part
``dictionary``  the compression dictionary that all frames share, and its SHA-256

Every document is a frame of its own: little-endian unsigned 32-bit ids, ending with
an end id. The shared dictionary, trained on the ids of sampled documents, makes
short frames small. Each block names the dictionary's hash.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import text_or_empty
from .vocabulary import Vocabulary

BLOCKS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("dictionary_hash", pa.string()),
                    ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                    ("starts", pa.list_(pa.int64())), ("frames", pa.binary())])
BLOCKS_DDL = ("part int, block int, dictionary_hash string, doc_ids array<long>, offsets array<long>, "
              "n_tokens array<long>, starts array<long>, frames binary")


@dataclass(frozen=True)
class TokenFileSettings:
    """``sample_documents`` documents, ``sample_bytes`` of ids from each at most, train the dictionary."""

    end_id: int = 2
    block_bytes: int = 4 << 20
    dictionary_bytes: int = 64 << 10
    sample_documents: int = 1000
    sample_bytes: int = 16 << 10


class Encoder:
    def __init__(self, tokenizer_json: str, end_id: int):
        self.ids = Vocabulary(tokenizer_json, lambda ids: struct.pack(f"<{len(ids)}I", *ids))
        self.end = struct.pack("<I", end_id)

    def encode(self, text: str) -> bytes:
        """Serialized ids of a whole text and the end id."""
        pieces = self.ids.pieces(text)
        return b"".join([
            struct.pack("<I", self.ids.special[piece]) if at % 2 else b"".join(
                map(self.ids.__getitem__, self.ids.pre_tokens(piece)))
            for at, piece in enumerate(pieces)]) + self.end


@lru_cache(maxsize=2)
def encoder_of(tokenizer_json: str, end_id: int) -> Encoder:
    """One encoder per Python worker, so that tasks share what it has looked up."""
    return Encoder(tokenizer_json, end_id)


def train_dictionary(docs: DataFrame, tokenizer, settings: TokenFileSettings) -> bytes:
    """A dictionary from sampled documents; plain sample content where there is too little to train on."""
    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer.value, settings.end_id)
        for batch in batches:
            found = [encoder.encode(text)[:settings.sample_bytes] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["ids"])

    fraction = min(1.0, settings.sample_documents / max(1, docs.count()))
    sample = docs.sample(fraction=fraction, seed=11).select("text").mapInArrow(ids, "ids binary")
    samples = sorted(bytes(row.ids) for row in sample.collect())
    try:
        return zstandard.train_dictionary(settings.dictionary_bytes, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:settings.dictionary_bytes]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str,
                      settings: TokenFileSettings = TokenFileSettings()) -> None:
    """Write the token folder of ``docs`` (doc_id, text) at ``path``.

    A null text counts as empty and has the end id alone. Documents without an
    id come first; repeated ids stay, in the order of their texts' hashes.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)  # a vocabulary file of a few MB
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    dictionary = train_dictionary(texts, tokenizer, settings)
    digest = hashlib.sha256(dictionary).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer.value, settings.end_id)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        part, block, start = TaskContext.get().partitionId(), 0, 0
        rows, frames, size = [], [], 0

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(
                (part, block, digest, *map(list, zip(*rows)), b"".join(frames)), BLOCKS)], schema=BLOCKS)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py())
                frame = compressor.compress(ids)
                rows.append((doc_id, size, len(ids) // 4, start))
                frames.append(frame)
                size += len(frame)
                start += len(ids) // 4
                if size >= settings.block_bytes:
                    yield full()
                    rows, frames, size, block = [], [], 0, block + 1
        if rows:
            yield full()

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, BLOCKS_DDL).write.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.schema(BLOCKS_DDL).parquet(f"{path}/blocks").groupBy("part")
     .agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
     .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))  # one row per file
     .write.parquet(f"{path}/parts"))
    spark.createDataFrame([(digest, dictionary)], "hash string, dictionary binary").coalesce(1).write.parquet(
        f"{path}/dictionary")


def _open(spark: SparkSession, path: str) -> tuple[DataFrame, str, bytes]:
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"{path}: damaged dictionary")
    return spark.read.schema(BLOCKS_DDL).parquet(f"{path}/blocks"), digest, bytes(dictionary)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of a token folder: doc_id, start, n_tokens, ids_crc32 and the ids themselves.

    ``start`` counts the ids of all documents before. With ``doc_ids``, only blocks
    that hold one of them are read, and only those documents' frames decompressed.
    """
    blocks, digest, dictionary = _open(spark, path)
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(int(i)).cast("long") for i in sorted(wanted)])))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_hash"] != digest:
                    raise ValueError("block was compressed with another dictionary")
                ends = [*block["offsets"][1:], len(block["frames"])]
                rows = []
                for doc_id, at, end, n, start in zip(block["doc_ids"], block["offsets"], ends, block["n_tokens"], block["starts"]):
                    if wanted is None or doc_id in wanted:
                        ids = decompressor.decompress(block["frames"][at:end])
                        if len(ids) != 4 * n:
                            raise ValueError(f"document {doc_id}: {len(ids) // 4} ids, {n} expected")
                        rows.append((block["part"], doc_id, start, n, zlib.crc32(ids), ids if with_ids else None))
                for k in range(0, len(rows), 1000):
                    columns = zip(*rows[k:k + 1000])
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                        pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        ["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32", "ids"])

    rows = blocks.mapInArrow(decode, "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long, ids binary")
    return rows.join(spark.read.parquet(f"{path}/parts"), "part").select(
        "doc_id", (F.col("first") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32",
        *(["ids"] if with_ids else []))
