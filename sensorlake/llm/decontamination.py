"""Find benchmark items inside a corpus, also with their numbers or names changed.

Texts are reduced to templates: numbers, names and units become typed
placeholders, all other words lower case. Windows of five template words are
looked up in a hash table of the benchmark's windows. A document holds an item if
one passage of it holds at least 0.8 of the item's windows in their order, also
with words inserted or dropped between them. If at least 0.8 of the item's words
are there literally, that is enough. Otherwise the values in the placeholders must
correspond one to one, and at least half of the aligned words agree literally.

Capitals tell names inside a sentence. A capitalised word that opens one may be a
name or not, so windows with such a word are looked up both ways.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialize

WINDOW = 5
MIN_COVERAGE = 0.8
MIN_LITERAL = 0.5
#: Benchmark text that one pass holds in each task; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20
#: Common units of measure and currency, recognised after a number.
UNITS = ("km", "m", "cm", "mm", "miles", "mile", "feet", "ft", "inches", "kg", "g", "mg", "pounds", "lb", "tons",
         "liters", "litres", "l", "ml", "hours", "hour", "minutes", "minute", "seconds", "second", "days", "day",
         "weeks", "months", "years", "dollars", "euros", "cents", "percent", "degrees", "kmh", "mph", "watts", "volts")
#: Words that often open a sentence and are no names.
OPENERS = frozenset("""a about after all also although am an and any are as assume at because before both but by calculate can compute
could did do does during each every finally find first for from given had has have he her here his how however i if in is it its
just let many may might more most my next no not now of on once one or our over second she should since so some suppose that the
their then there therefore these they this those though three thus to two under until was we were what when where which while who
whose why will with without would yes yet you your""".split())
_SLOT = re.compile(r"(\d+(?:[.,:]\d+)*)(?:[ -]?((?i:" + "|".join(UNITS) + r"))\b)?|(?<=[^\W\d_] )[A-ZÀ-ÞΑ-ΩА-Я][^\W\d_A-ZÀ-ÞΑ-ΩА-Я]\w*"
                   r"|(?<!\w)([A-ZÀ-ÞΑ-ΩА-Я][^\W\d_A-ZÀ-ÞΑ-ΩА-Я][^\W\d_]*)(?!\w)")
_TOKEN = re.compile(r"[^\W\d_]+|[\x01-\x04]")
_CONTROL = str.maketrans("\x01\x02\x03\x04", "    ")
_HAS_CONTROL = re.compile("[\x01-\x04]")
NUMBER, UNIT, NAME, OPENING = "\x01", "\x02", "\x03", "\x04"

RESULT = "doc_id long, item_id long, coverage double, reworded boolean"


def template(text: str) -> tuple[list[str], list[str], list[int], list[str]]:
    """Template words of ``text``, the same with opening words as names, their positions, and the values of all placeholders."""
    values: list[str] = []
    openings: list[str] = []

    def slot(match: re.Match) -> str:
        number, unit, opening = match.group(1, 2, 3)
        if number is None:
            word = match.group().lower()
            if opening and word in OPENERS:
                return word
            values.append(word)
            if opening:
                openings.append(word)
                return OPENING
            return NAME
        values.append(number)
        if unit:
            values.append(unit.lower())
            return f" {NUMBER} {UNIT} "
        return f" {NUMBER} "

    marked = _SLOT.sub(slot, text.translate(_CONTROL) if _HAS_CONTROL.search(text) else text)
    tokens = _TOKEN.findall(marked.lower())
    if not openings:
        return tokens, tokens, [], values
    named, places, at = list(tokens), [], -1
    for word in openings:
        at = tokens.index(OPENING, at + 1)
        tokens[at], named[at] = word, NAME
        places.append(at)
    return tokens, named, places, values


def _with_values(tokens: list[str], values: list[str]) -> list[str]:
    rest = iter(values)
    return [next(rest) if t in (NUMBER, UNIT, NAME) else t for t in tokens]


def _passages(windows: set[tuple[int, int]], length: int, least: float) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Passages with at least ``least`` of an item's windows in order, the fullest first.

    ``windows`` has (shift, start) of each window found: its place in the text less that in the item, and the latter.
    Between two windows of a passage, up to half the item's ``length`` may be inserted. Yields the number of windows
    and the aligned (item word, text word) positions.
    """
    runs: list[list[int]] = []
    for shift, start in sorted(windows):
        if runs and runs[-1][0] == shift and runs[-1][2] == start:
            runs[-1][2] += 1
        else:
            runs.append([shift, start, start + 1])
    runs.sort(key=lambda run: (run[0] + run[1], run[1]))
    # Per run, the best chain that ends in it: windows, drift (negative), run before, first window used.
    chains: list[tuple[int, int, int, int]] = []
    for at, (shift, start, end) in enumerate(runs):
        best = (end - start, 0, -1, start)
        for before in range(at - 1, -1, -1):
            other, first, last = runs[before]
            if shift + start - other - first > 2 * length:
                break
            begin = max(start, last, last + other - shift)
            if begin < end and 2 * abs(shift - other) <= length:
                count, drift = chains[before][:2]
                best = max(best, (count + end - begin, drift - abs(shift - other), before, begin))
        chains.append(best)
    for at in sorted((k for k, chain in enumerate(chains) if chain[0] >= least), key=lambda k: chains[k][:2], reverse=True):
        count, parts = chains[at][0], []
        while at >= 0:
            parts.append((runs[at][0], chains[at][3], runs[at][2]))
            at = chains[at][2]
        aligned: list[tuple[int, int]] = []
        for shift, start, end in reversed(parts):
            word, place = aligned[-1] if aligned else (-1, -1)
            aligned += [(k, k + shift) for k in range(max(start, word + 1, place + 1 - shift), min(end + WINDOW - 1, length))]
        yield count, aligned


def _one_to_one(pattern: list[str], original: list[str], tokens: list[str], surface: list[str],
                aligned: list[tuple[int, int]]) -> bool:
    """Whether the item's values and the text's correspond one to one. Names that differ in their number of words are left out."""
    slots = set()
    for k, j in aligned:
        kind = pattern[k]
        if kind == NAME and any((pattern[k + d:k + d + 1] == [NAME]) != (tokens[j + d:j + d + 1] == [NAME])
                                for d in (-1, 1) if k + d >= 0 and j + d >= 0):
            continue
        if kind in (NUMBER, UNIT, NAME) and tokens[j] == kind:
            slots.add((kind, original[k], surface[j]))
    return len(slots) == len({s[:2] for s in slots}) == len({(s[0], s[2]) for s in slots})


class BenchmarkIndex:
    """Hash table of the template windows of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.windows: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        self.short: dict[tuple, list[int]] = defaultdict(list)
        self.items = []
        # In texts all in capitals or lower case names can't be told, so items are also held without name placeholders.
        forms = [(item_id, form) for item_id, text in items for form in dict.fromkeys((text or "", (text or "").lower()))]
        for at, (item_id, text) in enumerate(forms):
            tokens, named, _, values = template(text)
            self.items.append((item_id, named, _with_values(named, values)))
            if 0 < len(tokens) < WINDOW:
                self.short[tuple(tokens)].append(at)
            for start in range(len(tokens) - WINDOW + 1):
                for gram in {tuple(tokens[start:start + WINDOW]), tuple(named[start:start + WINDOW])}:
                    self.windows[gram].append((at, start))
        self.windows, self.short = dict(self.windows), dict(self.short)

    def find(self, text: str) -> Iterator[tuple[int, float, bool]]:
        """(item_id, coverage, reworded) of every item that ``text`` holds."""
        tokens, named, openings, values = template(text)
        hits: dict[int, set[tuple[int, int]]] = defaultdict(set)
        if len(tokens) < WINDOW:
            for at in self.short.get(tuple(tokens), ()):
                hits[at].add((0, 0))
        else:
            table = self.windows
            grams = zip(tokens, tokens[1:], tokens[2:], tokens[3:], tokens[4:])
            for place, gram in enumerate(grams):
                if gram in table:
                    for at, start in table[gram]:
                        hits[at].add((place - start, start))
            done = 0
            for opening in openings:
                for place in range(max(done, opening - WINDOW + 1), min(opening, len(tokens) - WINDOW) + 1):
                    for at, start in table.get(tuple(named[place:place + WINDOW]), ()):
                        hits[at].add((place - start, start))
                done = opening + 1
        surface = None
        found: dict[int, tuple[float, bool]] = {}
        for at, windows in hits.items():
            _, pattern, original = self.items[at]
            total = max(1, len(pattern) - WINDOW + 1)
            if len(windows) < MIN_COVERAGE * total or len({start for _, start in windows}) < MIN_COVERAGE * total:
                continue
            surface = surface or _with_values(named, values)
            for count, aligned in _passages(windows, len(pattern), MIN_COVERAGE * total):
                coverage = count / total
                if at in found and (coverage < found[at][0] or not found[at][1]):
                    break
                same = sum(original[k] == surface[j] for k, j in aligned)
                if same >= MIN_COVERAGE * len(pattern) or (
                        same >= MIN_LITERAL * len(aligned) and _one_to_one(pattern, original, named, surface, aligned)):
                    found[at] = (coverage, same < len(aligned))
        best: dict[int, tuple[float, bool]] = {}
        for at, (coverage, reworded) in found.items():
            item_id = self.items[at][0]
            best[item_id] = max(best.get(item_id, (0.0, True)), (coverage, reworded), key=lambda x: (x[0], not x[1]))
        for item_id, (coverage, reworded) in best.items():
            yield item_id, coverage, reworded


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, coverage, reworded.

    Whole texts are searched. The benchmark goes to the tasks in parts of about
    ``pass_bytes``, one pass over the documents for each. Items of under five words
    match only a document that consists of them. Null and empty texts match
    nothing; repeated documents each give their rows, repeated items give one.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text != ''").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-total // pass_bytes)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text != ''")
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        table = spark.sparkContext.broadcast([tuple(r) for r in chosen.collect()])
        hits = texts.mapInArrow(_searcher(table), RESULT)
        if parts > 1:
            hits = materialize(hits, "benchmark-hits")
            table.unpersist()
        found = hits if found is None else found.unionByName(hits)
    return spark.createDataFrame([], RESULT) if found is None else found


def _searcher(table):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(table.value)
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for hit in index.find(text)]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.bool_()))],
                ["doc_id", "item_id", "coverage", "reworded"])

    return search


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Documents without an id are searched too."""
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"), "text")
    # The text's hash serves as id, so that repeated or missing document ids do no harm.
    found = find_benchmark_items(keyed.select(F.col("text_hash").alias("doc_id"), "text"), benchmark)
    # Written out, the hits have a known size: few are broadcast, and the documents stay where they are.
    hits = materialize(found.select(F.col("doc_id").alias("text_hash")).distinct(), "contaminated")
    return keyed.join(hits, "text_hash", "left_anti").select("row.*")
