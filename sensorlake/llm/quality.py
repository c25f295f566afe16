"""Rule-based quality filter, evaluated as a short-circuit cascade.

Every rule is a boolean Column over measures of the text. On a sample of the
corpus each rule's running time and share of rejected documents is measured;
the rules then run in order of rejections per second, inside one CASE
expression, so a document rejected by a cheap rule never pays for a dear one.
The order affects speed only: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD, let, materialize, words

Measures = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], Column]


#: The first two are hard limits on length and repetition; the others follow common web-text filters.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
)
BASE_RULES = ("few_words", "repeated_phrases")


def repeated_words(text_words: Column) -> Column:
    """Number of words that lie in a three-word window occurring at least twice.

    Windows are compared by a 64-bit hash. Sorting (hash, position) brings equal
    windows together; each repeated window then adds the words that the repeated
    window before it has not covered.
    """
    def windows(ws):
        return F.transform(F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
                           lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))

    def covered(hashes):
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(by_hash, lambda s: F.transform(
            F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
            lambda x: x["i"]))
        return let(F.sort_array(repeated), lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), at - F.get(p, k - 1)))),
            F.lit(0), lambda total, x: total + x))

    return let(let(text_words, windows), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.coalesce(covered(hashes), F.lit(0))))


def text_measures(text: Column) -> dict[str, Column]:
    """Measures of a whole text as expressions; a null text measures 0 everywhere.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words in repeated three-word windows).
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {name: value.cast("long") for name, value in {
        "n_words": F.size(words(text)),
        "word_chars": F.length(F.array_join(words(text), "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words(text)),
    }.items()}


def rules_by_yield(docs: DataFrame, measures: Measures, rules=RULES, sample_rows: int = 2000) -> list[Rule]:
    """The rules, those with the most rejections per second of evaluation first.

    About ``sample_rows`` documents are drawn from the whole table; the rules
    are timed on them, less the time that reading them takes.
    """
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = materialize(docs.sample(fraction=fraction, seed=7), "quality-sample")

    def timed(condition: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(condition.cast("double"))).first()[0] or 0.0
        return share, time.perf_counter() - began

    timed(F.lit(True))
    _, reading = timed(F.lit(True))
    gain = {}
    for rule in rules:
        share, seconds = timed(rule.rejects(measures))
        gain[rule.name] = share / max(seconds - reading, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def first_rejection(measures: Measures, ordered_rules) -> Column:
    """Name of the first rule in the given order that rejects the text, or null."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(list(ordered_rules)):
        verdict = F.when(rule.rejects(measures), F.lit(rule.name)).otherwise(verdict)
    return verdict


def filter_by_quality(docs: DataFrame, rules=RULES, text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A null or empty text has no words and is rejected. Repeated rows are judged
    alike. An empty table stays empty.
    """
    measures = text_measures(F.col(text))
    ordered = rules_by_yield(docs.select(text), measures, rules, sample_rows)
    return docs.where(first_rejection(measures, ordered).isNull())


def quality_report(docs: DataFrame, rules=RULES, sample_rows: int = 2000) -> DataFrame:
    """Per document the measures, ``base_failed`` (a hard limit is broken) and ``kept``.

    The report needs every measure of every text, so the cascade runs over the
    finished measures. Same cases as :func:`filter_by_quality`, but no row is dropped.
    """
    inline = text_measures(F.col("text"))
    measured = docs.select("doc_id", F.struct(*[v.alias(k) for k, v in inline.items()]).alias("m"))
    done = {name: F.col("m")[name] for name in inline}
    ordered = rules_by_yield(docs.select("text"), inline, rules, sample_rows)
    base = [rule for rule in rules if rule.name in BASE_RULES]
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        first_rejection(done, base).isNotNull().alias("base_failed"),
        first_rejection(done, ordered).isNull().alias("kept"))
