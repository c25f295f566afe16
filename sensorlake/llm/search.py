"""Rank all documents for many queries at once, by a term-frequency score in whole numbers.

Queries share terms, and common words are in most of them. So the sums are shared too: with
each query's terms in order of how many queries use them, neighbours that occur together in
several queries become one node, and nodes join to larger ones in the same way. A batch of
documents gets one row of partial scores per node, added up once, and a query's
scores are the sum of the few nodes left of it.

Documents are read once per block of queries. What is kept of them is small: how often they
hold the block's terms. Each task passes on only its best documents for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import materialize

#: Lower-cases A-Z and makes spaces of all ASCII characters but letters and digits.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
QUERIES_PER_BLOCK = 2000
CHARS_PER_BLOCK = 4 << 20
#: Partial scores held at a time, over all nodes and documents of a batch.
CELLS = 4 << 20


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def share_sums(queries: list[list[int]], leaves: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Nodes that several queries share, as pairs of earlier nodes, and each query as a list of nodes.

    The first ``leaves`` nodes are the terms. Pairs that occur once stay apart.
    """
    used = Counter(term for query in queries for term in set(query))
    rows = [sorted(query, key=lambda term: (-used[term], term)) for query in queries]
    nodes: dict[tuple[int, int], int] = {}
    while True:
        pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
        if max(pairs.values(), default=0) < 2:
            return list(nodes), rows
        for k, row in enumerate(rows):
            joined, at = [], 0
            while at < len(row):
                pair, overlap = tuple(row[at:at + 2]), tuple(row[at + 1:at + 3])
                if pairs[pair] > 1 and pairs[pair] >= pairs[overlap]:
                    joined.append(nodes.setdefault(pair, leaves + len(nodes)))
                    at += 2
                else:
                    joined.append(row[at])
                    at += 1
            rows[k] = joined


def _count_terms(vocabulary: dict[bytes, int]):
    """Per document its number of terms, and how often it holds those of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                own = terms_of(text)
                found = Counter(map(vocabulary.get, own))
                found.pop(None, None)
                lengths.append(len(own))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])
    return run


class _Best:
    """The ``k`` best documents for each query so far; equal scores go by id, an id of null last."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * queries
        self.least = [1] * queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        picked = np.flatnonzero(scores >= self.least[query])
        if len(picked):
            scores = np.concatenate([self.found[query][0], scores[picked]])
            ids = np.concatenate([self.found[query][1], ids[picked]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.found[query] = scores[order], ids[order]
            if len(order) == self.k:
                self.least[query] = int(scores[order[-1]])


_NO_ID = np.iinfo(np.int64).max


def _score(weights: list[int], pairs: list[tuple[int, int]], queries: list[list[int]], k: int, docs: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, leaves = np.array(weights, np.int64), len(weights)
        size = max(16, CELLS // (leaves + len(pairs) + 1))
        best = _Best(len(queries), k)
        for batch in batches:
            for part in (batch.slice(at, size) for at in range(0, batch.num_rows, size)):
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                length = np.array([25 + 75 * n * docs // words for n in part.column("n_terms").to_pylist()], np.int64)
                terms, counts = (part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy(zero_copy_only=False))
                sums = np.zeros((leaves + len(pairs), len(part)), np.int64)
                sums[terms, doc] = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[doc]))
                for node, (a, b) in enumerate(pairs, leaves):
                    np.add(sums[a], sums[b], out=sums[node])
                for query, nodes in enumerate(queries):
                    if nodes:
                        best.add(query, reduce(np.add, (sums[node] for node in nodes)), ids)
        number = np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in best.found])
        scores, ids = (np.concatenate([found[c] for found in best.found]) for c in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number, pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["query", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, texts: list[bytes], k: int) -> DataFrame:
    queries = [terms_of(text) for text in texts]
    vocabulary = {term: n for n, term in enumerate(sorted({term for query in queries for term in query}))}
    counted = materialize(docs.mapInArrow(
        _count_terms(vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<long>"), "term-counts")
    documents, words = counted.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(vocabulary))]
    pairs, rows = share_sums([[vocabulary[term] for term in query] for query in queries], len(vocabulary))
    found = counted.where(F.size("terms") > 0).mapInArrow(
        _score(weights, pairs, rows, k, documents, words), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z is lower-cased. Rare
    terms weigh more, and each further occurrence in a document adds less, long documents being
    discounted. Equal scores go by ascending doc_id.

    Null texts have no terms, and items without terms or matches no rows. Equal items count once; items
    that share an id but not their text are ranked each. Repeated documents are ranked each.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    items = items.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    number, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-number // QUERIES_PER_BLOCK), -(-chars // CHARS_PER_BLOCK))
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = _search_block(docs, [row.text.encode() for row in rows], k)
        names = docs.sparkSession.createDataFrame(
            [(n, row.item_id) for n, row in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
