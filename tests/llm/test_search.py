"""Ranked search against a plain loop over all queries and documents."""

import math
import random
import re
from collections import Counter

from sensorlake.llm import search

SCHEMA = "doc_id long, text string, item_id string, score string"


def plain_search(docs, items, k):
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    own = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, words = sum(bool(t) for _, t in own), sum(len(t) for _, t in own)
    holding = Counter(term for _, t in own for term in set(t))
    found = []
    for item_id, text in set(items):
        scores = []
        for doc_id, t in own:
            counts, m, score = Counter(t), 25 + 75 * len(t) * n_docs // max(1, words), 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            scores += [(-score, doc_id is None, doc_id)] if score else []
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return Counter(found)


def test_search_equals_a_plain_loop(spark, monkeypatch):
    rng = random.Random(5)
    words = ["the", "The", "of", "and", "über", "Ärger", "ärger", "x1", "42", "İ", "中文", "é", *(f"w{k}" for k in range(30))]
    text = lambda n: "".join(rng.choice(words[:rng.choice([6, 42])]) + rng.choice([" ", ", ", "\n", "_", "\x7f"]) for _ in range(n))
    docs = [(k, text(rng.randint(1, 40))) for k in range(300)] + [(400, None), (401, ""), (402, "..."), (403, "the of " * 20_000)]
    docs += docs[:3] + [(None, docs[5][1])]
    items = [(k, text(rng.randint(1, 25))) for k in range(40)] + [(50, None), (51, "absent"), (1, "the w1"), (None, "of W2")]
    items += items[:2]
    doc_rows = spark.createDataFrame([(*d, "clash", "clash") for d in docs], SCHEMA).repartition(5)
    item_rows = spark.createDataFrame(items, "item_id int, text string")
    for k, per_block, cells in ((10, 2000, search.CELLS), (3, 15, 1)):
        monkeypatch.setattr(search, "QUERIES_PER_BLOCK", per_block)
        monkeypatch.setattr(search, "CELLS", cells)
        found = search.ranked_search(doc_rows, item_rows, k)
        assert Counter(map(tuple, found.collect())) == plain_search(docs, items, k)
    assert search.ranked_search(doc_rows.limit(0), item_rows).isEmpty() and search.ranked_search(doc_rows, item_rows.limit(0)).isEmpty()


def test_shared_sums_add_up():
    rng = random.Random(2)
    queries = [[rng.choice([rng.randrange(5), rng.randrange(60)]) for _ in range(rng.randint(0, 30))] for _ in range(80)]
    pairs, rows = search.share_sums(queries, 60)
    content = [Counter([term]) for term in range(60)]
    for a, b in pairs:
        content.append(content[a] + content[b])
    assert [sum((content[node] for node in row), Counter()) for row in rows] == [Counter(query) for query in queries]
    assert len(pairs) + sum(max(0, len(row) - 1) for row in rows) < 0.9 * sum(max(0, len(query) - 1) for query in queries)
