"""Count tokens with a deterministic finite-state transducer.

The transducer reads pre-tokens and has one transition for each, annotated with
the number of tokens it emits; transitions are compiled from the vocabulary when
they are first taken. A space always leads back to the start state. So a chunk of
text maps whatever state it is entered in to the same exit state, except for the
characters before its first and after its last space. Such a map is (head, count,
tail). Maps of neighbouring chunks compose associatively, by which long texts are
counted chunk by chunk and combined in a balanced tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_or_empty
from .vocabulary import Vocabulary

CHUNK = 1 << 16


class ChunkMap(NamedTuple):
    """Effect of a chunk: text before its first space, tokens emitted between, text after its last space.

    ``count`` is None for a chunk without a space, which is all head.
    """

    head: str
    count: int | None
    tail: str


class TokenTransducer:
    def __init__(self, tokenizer_json: str):
        self.emitted = Vocabulary(tokenizer_json, len)

    def emit(self, text: str) -> int:
        """Tokens of a text that starts and ends at the start state."""
        return sum(map(self.emitted.__getitem__, self.emitted.pre_tokens(text)))

    def read(self, chunk: str) -> ChunkMap:
        first = chunk.find(" ")
        if first < 0:
            return ChunkMap(chunk, None, "")
        last = chunk.rfind(" ")
        return ChunkMap(chunk[:first], self.emit(chunk[first:last]), chunk[last + 1:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.count is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.count is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.emit(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        """Number of tokens of a whole text. A special token's string is one token."""
        total = 0
        for at, piece in enumerate(self.emitted.pieces(text)):
            if at % 2:
                total += 1
            elif len(piece) <= chunk:
                total += self.emit(piece)
            else:
                maps = [self.read(piece[k:k + chunk]) for k in range(0, len(piece), chunk)]
                while len(maps) > 1:
                    maps = [self.compose(*maps[k:k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
                head, count, tail = maps[0]
                total += self.emit(head) + (count or 0) + self.emit(tail)
        return total


@lru_cache(maxsize=2)
def transducer_of(tokenizer_json: str) -> TokenTransducer:
    """One transducer per Python worker, so that tasks share its compiled transitions."""
    return TokenTransducer(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether it has more than ``limit`` tokens.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted each.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file of a few MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = transducer_of(tokenizer.value)
        for batch in batches:
            counts = [transducer.count(text) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = text_or_empty()
    return (docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
