"""Operators across documents against brute force, and the whole pipeline."""

import random
from itertools import combinations

import corpus_pipeline
import pytest
from sensorlake.llm import decontamination, graph, similarity_join
from sensorlake.llm.similarity_join import JoinSettings

SCHEMA = "doc_id long, text string, set_id string"


def _shingles(text):
    words = similarity_join._WORD.findall((text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def _classes(texts, similarity=0.8):
    """Least member of each text's component, and its number of links, by comparing all pairs."""
    sets = [_shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return [(root[k], sum(k in link for link in links)) for k in range(len(texts))]


@pytest.fixture(scope="module")
def texts():
    # Made-up words; families of near copies, a large dense one, and odd texts.
    rng = random.Random(1)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    out = [None, "", "...", "two words", "Two, words!", "long text " * 30_000]
    for family in range(60):
        base = [word() for _ in range(rng.randint(20, 200))]
        for _ in range(80 if family == 0 else rng.randint(1, 4)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("bucket_rows", [400, 10])
def test_similar_documents_equal_brute_force(spark, texts, bucket_rows):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], SCHEMA)
    found = similarity_join.similar_documents(docs, JoinSettings(bucket_rows=bucket_rows)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == dict(enumerate(_classes(texts)))


@pytest.mark.parametrize("similarity", [0.3, 0.5])
def test_recall_at_low_similarities(spark, similarity):
    # Made-up words; copies that share about as much as the threshold asks for.
    rng = random.Random(8)
    texts = []
    for _ in range(60):
        base = [f"w{rng.randrange(5000)}" for _ in range(100)]
        cut = int(100 * 2 * similarity / (1 + similarity)) + 5
        texts += [" ".join(base), " ".join(base[:cut] + [f"x{rng.randrange(5000)}" for _ in range(100 - cut)])]
    found = similarity_join.similar_documents(
        spark.createDataFrame([(k, t, "") for k, t in enumerate(texts)], SCHEMA), JoinSettings(similarity=similarity)).collect()
    links = sum(n for _, n in _classes(texts, similarity))
    assert links >= 100 and 0.98 * links <= sum(r.n_links for r in found) <= links


def test_one_document_of_each_class_stays(spark, texts):
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[7:9] + [(None, "a text without an id", "x")] * 2, SCHEMA)
    kept = similarity_join.one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({c for c, _ in _classes(texts)})
    assert kept.where("doc_id is null").count() == 1
    assert similarity_join.one_of_each_class(docs.limit(0)).isEmpty()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5)]
    found = graph.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 160)}}


def test_benchmark_items_are_found_also_reworded(spark):
    # A made-up question, and versions of it.
    item = "A train leaves Boston at 9 and travels 60 km per hour for 3 hours before it stops near Denver to rest."
    items = spark.createDataFrame([(1, item), (1, item), (2, "yes"), (3, None), (4, "")], "item_id long, text string")
    changed = item.replace("60", "75").replace("Boston", "Chicago").replace("3", "8")
    texts = [None, "", item, f"Some words first. {item.upper()} And some after.", f"Before this, {changed} Then more.",
             "A train leaves the station at noon and nobody travels on it.", "yes", "yes and no", "filler " * 50_000 + item,
             item.replace("9", "60")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.reworded for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert found == {(2, 1): False, (3, 1): False, (4, 1): True, (6, 2): False, (8, 1): False, (9, 1): True}
    parts = decontamination.find_benchmark_items(docs, items, pass_bytes=40).collect()
    assert {(r.doc_id, r.item_id) for r in parts} == set(found)
    assert [r.doc_id for r in decontamination.remove_contaminated(docs, items).orderBy("doc_id").collect()] == [0, 1, 5, 7]
    assert decontamination.find_benchmark_items(docs, items.limit(0)).isEmpty()


def _found(item, text):
    return [(item_id, reworded) for item_id, _, reworded in decontamination.BenchmarkIndex([(1, item)]).find(text)]


def test_benchmark_items_with_words_inserted_or_dropped_are_found():
    # Made-up words and a made-up question.
    words = [a + b + "o" for a in "bdfgklmn" for b in "aeiou"]
    item = " ".join(words)
    longer, shorter = words[:20] + ["really"] + words[20:], words[:20] + words[21:]
    for text in (longer, shorter, words[:20] + ["one", "more", "remark"] + words[20:]):
        assert _found(item, " ".join(["before", *text, "after"])) == [(1, False)]
    assert not _found(item, " ".join(words[:20] + ["other"] * 200 + words[20:]))
    assert not _found(item, " ".join(words[20:] + words[:20]))
    question = "the train leaves from Boston at 9 and travels 60 km per hour for 3 hours before it stops to rest"
    assert _found(question, question.replace("Boston", "New York").replace("60", "75")) == [(1, True)]


def test_values_must_correspond_unless_nearly_all_words_are_the_same():
    # Made-up questions.
    item = "Add 4 and 7 and 9 and 4 and 5 and 8 now"
    assert _found(item, "Add 3 and 6 and 2 and 3 and 1 and 9 now") == [(1, True)]
    assert not _found(item, "Add 3 and 6 and 6 and 2 and 1 and 9 now")
    assert _found(item, item.replace("7", "9")) == [(1, True)]


def test_names_that_open_a_sentence_may_change():
    # Made-up questions.
    item = "Anna has 12 apples and gives 5 of them to a friend. Anna then buys 7 more. How many apples does Anna have now?"
    assert _found(item, f"Question: {item.replace('Anna', 'Ben').replace('12', '30')} Answer: 32") == [(1, True)]
    item = "Anna has 12 apples and gives 5 of them to a friend. Anna then buys 7 more. How many apples are there?"
    assert _found(item, item.replace("Anna", "Ben")) == [(1, True)]
    assert _found(item, f"How Many Apples. {item} Apples and Friend Anna.") == [(1, False)]
    assert _found(item, item.lower()) == _found(item, item.upper()) == [(1, False)]


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001), name.replace(" ", "-"))
        now = {r.doc_id for r in docs.collect()}
        assert now and now <= ids
        ids = now
    assert {"doc_id", "text", "lang", "source", "n_chars", "shard", "slot"} == set(docs.columns)
