"""Per-document operators against brute force, on small rows with odd ones among them."""

import hashlib
import os
import re
import struct
import time
import zlib
from collections import Counter
from functools import lru_cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import jobs, main_text, mixing, personal_data, quality, sharding, token_counts, token_files, warc

LONG = "word and another " * 20_000
# Made up for these tests, like all texts here: odd spacing, ties, repeats, a very long text.
TEXTS = [None, "", " \n\t", "a b c a b c", "one\none\n\n two\none", "### $$ 12.5", LONG, LONG, "é ü \x0b x\x0cy", "a b c a b c",
         "the cat sat on the mat " * 12, " ".join(f"w{i}" for i in range(80))]
SCHEMA = "doc_id long, text string, source string, size string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:4], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, none):
    def expected(text):
        own = words(text)
        windows = list(zip(own, own[1:], own[2:]))
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    rows = quality.quality_report(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(TEXTS[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    kept = quality.filter_by_quality(docs)
    assert [r.doc_id for r in kept.collect()] == [11] and kept.columns == docs.columns
    assert quality.quality_report(none).isEmpty() and quality.filter_by_quality(none).isEmpty()


def test_rule_order_prefers_cheap_rejections(docs):
    rules = (quality.Rule("never", lambda m: m["n_repeat_words"] < 0), quality.Rule("always", lambda m: F.lit(True)))
    ordered = quality.rules_by_yield(docs, quality.text_measures(F.col("text")), rules)
    assert [r.name for r in ordered] == ["always", "never"]


def test_mix_reaches_targets(spark, none):
    rows = [(i, "w " * (1 + i % 7), "abc"[min(2, i % 10)], "", "") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    report = mixing.mix_report(docs)
    per = {r.source: r for r in report.groupBy("source").agg(
        F.sum("size").alias("size"), F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    total = 1.5 * sum(r["size"] for r in per.values())
    # Both small sources reach twice their size; the rest falls to the large one.
    assert per["a"].target == 2 * per["a"]["size"] and per["b"].target == 2 * per["b"]["size"]
    assert per["c"].target == pytest.approx(total - per["a"].target - per["b"].target)
    assert all(abs(r.taken - r.target) <= 7 for r in per.values())
    assert report.where("taken > 2 * size").isEmpty()
    assert mixing.mix(docs).agg(F.sum(mixing.size_in_words(F.col("text")))).first()[0] == sum(r.taken for r in per.values())
    assert mixing.mix_report(none).isEmpty() and mixing.mix(none).columns == none.columns


def test_mix_reaches_targets_with_repeated_and_missing_ids(spark):
    rows = [(None if k % 3 else 7, "ten words " * 5, "a", "", "") for k in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    target, taken = mixing.mix_report(docs).agg(F.max("target"), F.sum("taken")).first()
    assert target == 30_000 and abs(taken - target) < 300
    assert abs(10 * mixing.mix(docs).count() - target) < 300


def test_shards_hold_every_document_once(docs, none):
    rows = sharding.shard_report(docs, shards=3).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(TEXTS)), 3])
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    for r in rows:
        data = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data)) and r.grown_shard in (r.shard, 3)
    again = sharding.with_slots(sharding.shuffle_into_shards(docs, 3, bucket_bytes=1000)).select("row.*")
    assert again.count() == len(rows) and sharding.shard_report(none).isEmpty()


@pytest.fixture(scope="module")
def vocabularies():
    return {name: jobs.tokenizer_file(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}


@settings(max_examples=150, deadline=None)
@given(st.text(st.one_of(st.characters(max_codepoint=0x24F), st.characters(exclude_categories=["Cs"]), st.sampled_from("'stmdrvl \n<|>Σς中ा😀")), max_size=60),
       st.integers(1, 9))
def test_tokens_equal_the_library(text, chunk):
    word, byte = (jobs.tokenizer_file(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    for sample in (text, text + "<|endoftext|>" + text):
        expected = len(_library(word).encode(sample, add_special_tokens=False).ids)
        assert token_counts.transducer_of(word).count(sample) == expected
        assert token_counts.transducer_of(word).count(sample, chunk) == expected
        ids = _library(byte).encode(sample, add_special_tokens=False).ids + [2]
        assert token_files.encoder_of(byte, 2).encode(sample) == struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _library(content):
    return Tokenizer.from_str(content)


def test_token_counts(docs, none, vocabularies):
    rows = token_counts.count_tokens(docs, vocabularies["word_bpe_49k.json"]).collect()
    library = _library(vocabularies["word_bpe_49k.json"])
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 2048)
    assert token_counts.count_tokens(none, vocabularies["word_bpe_49k.json"]).isEmpty()


def test_token_files_round_trip(spark, docs, none, vocabularies, tmp_path):
    content = vocabularies["byte_bpe_50k.json"]
    token_files.write_token_files(docs, f"{tmp_path}/t", content, token_files.TokenFileSettings(block_bytes=200))
    rows = token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 3])
    start = 0
    for r in rows:
        ids = _library(content).encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        data = struct.pack(f"<{len(ids)}I", *ids)
        assert (r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (start, len(ids), zlib.crc32(data), data)
        start += len(ids)
    assert {r.doc_id for r in token_files.read_token_files(spark, f"{tmp_path}/t", [5, 8]).collect()} == {5, 8}
    token_files.write_token_files(none, f"{tmp_path}/none", content)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").isEmpty()


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: nulls, a payload that looks like a record end, repeated payloads, one of many segments.
    big = "<p>é 😀</p>" * 20_000
    pages = [(1, "http://a/1", "x" * 1500), (2, "http://a/2", "x" * 1500), (3, None, None), (4, "http://a\r\n/4", "a\r\n\r\nWARC/1.1\r\n"),
             (5, "http://a/5", big), (6, "http://a/6", "short"), (7, "http://a/7", "short"), (5, "http://a/5", big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, f"{tmp_path}/w")
    records = warc.read_archives(spark, f"{tmp_path}/w")
    rows = sorted(warc.archive_report(records).collect(), key=lambda r: r.page_id)
    assert [r.page_id for r in rows] == [1, 2, 3, 4, 5, 5, 6, 7]
    html = {p: (h or "").encode() for p, _, h in pages}
    assert all((r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest()) for r in rows)
    assert [(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"] == [(1, 2)]
    assert sorted(bytes(r.payload) for r in records.collect() if r.payload is not None) == sorted(
        [html[p] for p, _, _ in pages if p != 1])
    warc.write_archives(df.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").isEmpty()


def test_damaged_archives_are_errors():
    with pytest.raises(ValueError, match="cut off"):
        list(warc.parse_records(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nabc"))
    with pytest.raises(ValueError, match="damaged"):
        warc.unchunk(b"5\r\nabc\r\n0\r\n\r\n")


def test_main_text_leaves_the_template_out(spark):
    # Made-up site: two layouts, one without an article element.
    article = ("<html><head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav><div class='cookie-notice'>Accept</div>"
               "<article><header><h1>Head {0}</h1></header><p>Text&nbsp;&amp; <b>bo</b>ld {0}<p>More<br>lines"
               "<script>var x='</p>'</script><div class='comments'>Nice!</div></article><aside>Ad</aside><footer>End</footer></body></html>")
    plain = "<body><div class=menu>Menu</div><div id=text>Story {0}</div><div class=box>Always the same</div><form>Name</form></body>"
    rows = [(k, f"http://a.example/{k}", article.format(k)) for k in range(4)] + [
        (k, f"http://b.example/{k}", plain.format(k)) for k in range(4, 9)] + [(9, None, None), (10, "x", "<p>just</p><nav>a</nav>text")]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2].text == "Head 2 Text & bold 2 More lines" and found[2].n_chars == len(found[2].text)
    assert found[5].text == "Story 5" and found[9].text == "" and found[10].text == "just text"


def _main_texts(spark, pages):
    rows = [(k, f"http://{host}.example/{k}", page) for k, (host, page) in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_main_text_inside_wrapping_sections(spark):
    # Made-up pages.
    inner = "<header>Site</header><nav>Home</nav>{}<footer>End</footer>"
    article = inner.format("<article>Story <div class='share-price'>12 euros</div><div class='share-buttons'>Post it</div></article>")
    plain = inner.format("<div>Story</div>")
    comments = "<body><div>Story</div><section class=comments><article>A much longer remark</article></section></body>"
    pages = [f"<body><form>{article}</form></body>", f"<body><div class='sidebar-first'>{article}</div></body>",
             f"<body><div class='header-fixed'>{article}</div></body>", f"<body>{article}</body>", f"<body><form>{plain}</form></body>",
             comments, "<body><form><div>Name</div></form></body>"]
    assert _main_texts(spark, [(f"h{k}", page) for k, page in enumerate(pages)]) == ["Story 12 euros"] * 4 + ["Story", "Story", ""]


def test_main_text_of_copied_pages_stays(spark):
    # Made-up pages: most of the first site are copies of one story.
    page = "<body><div class={}>{}</div><div class=box>Always the same</div></body>"
    copies = [("a", page.format("story", "A story"))] * 4 + [("a", page.format("other", f"Text {k}")) for k in range(3)]
    assert _main_texts(spark, copies) == ["A story"] * 4 + [f"Text {k}" for k in range(3)]
    assert _main_texts(spark, [("b", page.format("story", "A story"))] * 4) == ["A story Always the same"] * 4


def test_main_text_with_ids_that_differ_by_page(spark):
    # Made-up pages.
    page = ("<body class='postid-{0}'><div>Latest: {0}</div><article id=post-{0} class='topic-{1}'>Story {0}</article>"
            "<div id=box-{0}>More {0}</div></body>")
    plain = "<body class='postid-{0}'><div id=text-{0}>Story {0}</div><div id=box-{0}>Always the same</div></body>"
    pages = [("a", page.format(k, "abcd"[k])) for k in range(4)] + [("b", plain.format(k)) for k in range(4)]
    assert _main_texts(spark, pages) == [f"Story {k}" for k in range(4)] * 2


def _base(text):
    def luhn(digits):
        return sum(int(c) if k % 2 == 0 else (2 * int(c) - 9 if c > "4" else 2 * int(c)) for k, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m.group()))


@pytest.fixture(scope="module")
def scorer(spark):
    return personal_data.train_scorer(spark)


def test_personal_data_spans(spark, scorer):
    # Made-up addresses and numbers, joined in awkward ways.
    import random
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "@", "a@b.c_d@e.f", "1.2.3.4", "1.2.3.4.5", "300.1.1.1", "007.08.1.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (229) 555-4838", "+12", "+49 30 1234567 ", "é😀", " ", ".", "-", "word", "99999999999999999999999"]
    texts = [None, "", "1" * 30_000, "a" * 50_000 + "@", *("".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ("email", "ip", "card", "phone")
    for r in personal_data.personal_data_report(df, scorer).collect():
        base = _base(texts[r.doc_id] or "") if r.doc_id not in (2, 3) else []
        written = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in base)
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest(), (texts[r.doc_id], written, r.spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for _, k, _ in base) for n in range(4)]


def test_scorer_on_held_out_values(spark, scorer):
    values = personal_data.examples(spark, 12_000).where("id >= 8000").withColumn("found", scorer.score(F.col("value"), F.col("before")) > scorer.threshold)
    right = values.agg(F.avg((F.col("found") == (F.col("label") > 0)).cast("double"))).first()[0]
    assert right > 0.95


def test_redaction(spark, scorer):
    df = spark.createDataFrame([(1, "Mail a@b.de or call (229) 555-4838, version 10.0.19045.2965.")], "doc_id long, text string")
    found = personal_data.find_personal_data(df, scorer).join(df, "doc_id")
    assert found.select(personal_data.redact(F.col("text"), F.concat("base", "added"))).first()[0] == \
        "Mail <email> or call <number>, version 10.0.19045.2965."


def test_many_addresses_in_one_text(spark, scorer):
    # Made-up addresses and numbers; the time must not grow with the square of their number.
    text = "".join(f"a{k}@b.de, call (229) 555-{k % 10_000:04d}; " for k in range(50_000))
    df = spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")
    began = time.monotonic()
    row = personal_data.personal_data_report(df, scorer).where("doc_id = 1").first()
    assert time.monotonic() - began < 60
    spans = row.spans.split(",")
    assert row.n_email == 50_000 and len(spans) == 100_000
    kind, start, end = spans[-1].split(":")
    assert (kind, text[int(start):int(end)]) == ("number", "(229) 555-9999")
