"""Find personal data and credentials in texts, with built-in expressions only.

Well-defined kinds come from exact formats and checks: email addresses, IP addresses,
card numbers passing the Luhn check, and international phone numbers. Further
spans come from wide patterns that propose any longer number or mixed key. Gradient
boosted trees score those by their format and the words before them, and a
threshold, calibrated on held-out examples for high precision, selects the ones to
redact. The trees are turned into CASE expressions, so scanning a corpus is a single
projection without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import let, running

#: Formats, written so that matching takes linear time: a match can't start inside a run that failed.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Kinds in the order in which equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "number", "secret")
#: Numbers of seven digits or more that may be phone numbers, and long keys of letters and digits.
WIDE_NUMBER = r"(?<![\w.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,17}+(?![\w-])"
WIDE_KEY = r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16,}+"

#: Words before a value that tell what it is.
_PHONE_WORDS = r"(?i)\b(?:tel|phone|telephone|call|mobile|cell|fax|whatsapp)\b"
_SECRET_WORDS = r"(?i)(?:passw|token|secret|key|auth|credential|bearer)"
_OTHER_WORDS = r"(?i)\b(?:isbn|order|invoice|version|commit|serial|part|build|date|ticket|sha)\b"


@dataclass(frozen=True)
class ModelSettings:
    """The scorer learns from ``examples`` made-up values; a quarter of them calibrate the threshold."""

    examples: int = 4000
    trees: int = 10
    depth: int = 4
    precision: float = 0.98


def spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern``: array of (start, kind, end, value, before), in code points.

    Splitting at the matches gives the texts between them, whose lengths add up to the positions.
    """
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def span(x, at):
        start = at + F.length(x["gap"])
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(x["value"])).alias("end"),
                        x["value"].alias("value"), F.right(x["gap"], F.lit(24)).alias("before"))

    lengths = lambda matches: F.transform(matches, lambda x: F.length(x["gap"]) + F.length(x["value"]))
    return let(F.filter(found, lambda x: x["value"].isNotNull()), lambda matches: F.zip_with(
        matches, running(lengths(matches), 0, lambda a, b: a + b), span))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """Spans of the four well-defined kinds; a cheap test spares most texts the search."""
    small = lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string,before:string>>)")
    has_digit = text.rlike("[0-9]")

    def luhn(value):
        digits = _digits(value)
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)

    def octets(value):
        return F.forall(F.split(value, r"\."), lambda part: small(part) & (
            F.coalesce(F.ltrim(part, F.lit("0")).try_cast("int"), F.lit(0)) <= 255))

    return F.concat(
        F.when(F.contains(text, F.lit("@")), spans(text, EMAIL, "email")).otherwise(none),
        F.when(has_digit, F.filter(spans(text, IP, "ip"), lambda s: octets(s["value"]))).otherwise(none),
        F.when(has_digit, F.filter(spans(text, CARD, "card"), lambda s: luhn(s["value"]))).otherwise(none),
        F.when(F.contains(text, F.lit("+")), F.filter(
            spans(text, PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(10, 15))).otherwise(none))


def proposals(text: Column) -> Column:
    """Wide candidates of numbers and keys."""
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string,before:string>>)")
    return F.when(text.rlike("[0-9]"), F.concat(
        spans(text, WIDE_NUMBER, "number"), spans(text, WIDE_KEY, "secret"))).otherwise(none)


def features(value: Column, before: Column) -> dict[str, Column]:
    """Numeric features of a candidate's format and context."""
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, "")).cast("double")
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    return {
        "digits": count("[^0-9]"), "lower": count("[^a-z]"), "upper": count("[^A-Z]"), "dots": count(r"[^.]"),
        "dashes": count("[^-]"), "spaces": count("[^ ]"), "brackets": count("[^()]"),
        "groups": F.size(F.split(value, "[^A-Za-z0-9]+")).cast("double"),
        "last_group": F.length(F.regexp_extract(value, "[A-Za-z0-9]*$", 0)).cast("double"),
        "first_group": F.length(F.regexp_extract(value, "^[^A-Za-z0-9]*([A-Za-z0-9]*)", 1)).cast("double"),
        "year_first": flag(value.rlike(r"^(?:19|20)[0-9]{2}(?:[ .-]|[01][0-9][0-3][0-9])")),
        "hex": flag(value.rlike("^[0-9a-f]+$")),
        "phone_word": flag(before.rlike(_PHONE_WORDS)), "secret_word": flag(before.rlike(_SECRET_WORDS)),
        "other_word": flag(before.rlike(_OTHER_WORDS)), "assigned": flag(before.rlike(r"[=:][ \"']*$")),
    }


def examples(spark: SparkSession, n: int) -> DataFrame:
    """Made-up labelled candidates: value, before, label. Digits and letters come from hashes of the row number."""
    def chars(salt: int, length: int, alphabet: str) -> str:
        # A run of characters drawn from the alphabet.
        return (f"array_join(transform(sequence(1, {length}), i -> "
                f"substr('{alphabet}', 1 + pmod(xxhash64(id, i, {salt}), {len(alphabet)}), 1)), '')")

    d = lambda salt, length: chars(salt, length, "0123456789")
    hexes, capitals = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    alnum = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    year = "cast(1950 + pmod(xxhash64(id, 90), 90) as string)"
    day = "lpad(cast(1 + pmod(xxhash64(id, 91), 12) as string), 2, '0')"
    kinds = [  # value, usual words before it, label
        (f"concat('(', {d(1, 3)}, ') ', {d(2, 3)}, '-', {d(3, 4)})", "call me at ", 1),
        (f"concat({d(1, 3)}, '-', {d(2, 3)}, '-', {d(3, 4)})", "phone: ", 1),
        (f"concat({d(1, 3)}, '.', {d(2, 3)}, '.', {d(3, 4)})", "tel ", 1),
        (f"concat('0', {d(1, 2)}, ' ', {d(2, 4)}, ' ', {d(3, 4)})", "mobile ", 1),
        (f"concat('AKIA', {chars(1, 16, capitals)})", "the key ", 1),
        (chars(1, 18, hexes), "password=", 1),
        (chars(1, 40, hexes), 'token = "', 1),
        (chars(1, 32, alnum), "secret: ", 1),
        (f"concat({year}, '-', {day}, '-', {day}, ' ', {d(1, 2)})", "date ", 0),
        (f"concat({year}, {day}, {day}, '-', {d(1, 6)})", "order ", 0),
        (f"concat('978-', {d(1, 1)}, '-', {d(2, 2)}, '-', {d(3, 6)}, '-', {d(4, 1)})", "isbn ", 0),
        (f"concat({d(1, 2)}, '.', {d(2, 1)}, '.', {d(3, 5)}, '.', {d(4, 4)})", "version ", 0),
        (f"substr({d(1, 19)}, 1, 8 + cast(pmod(xxhash64(id, 7), 12) as int))", "invoice ", 0),
        (f"concat({d(1, 1)}, '.', {d(2, 3)}, '.', {d(3, 3)}, '.', {d(4, 3)})", "about ", 0),
        (chars(1, 40, hexes), "commit ", 0),
        (f"concat('part', {d(1, 14)})", "serial ", 0),
    ]
    choose = lambda part: "case pmod(id, 16) " + " ".join(f"when {k} then {part(row)}" for k, row in enumerate(kinds)) + " end"
    # A quarter of the values stand after neutral words, so that format counts too.
    return spark.range(n).selectExpr(
        "id", f"{choose(lambda r: r[0])} as value",
        "if(pmod(xxhash64(id, 99), 4) = 0 and pmod(id, 16) not in (6, 14), 'with the ', "
        + choose(lambda r: "'" + r[1] + "'") + ") as before",
        f"cast({choose(lambda r: str(r[2]))} as double) as label")


def _tree(node, names: list[str]) -> dict | float:
    if node.subtreeDepth() == 0:
        return node.prediction()
    return {"name": names[node.split().featureIndex()], "upto": node.split().threshold(),
            "left": _tree(node.leftChild(), names), "right": _tree(node.rightChild(), names)}


def _expression(tree: dict | float, values: dict[str, Column]) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    return F.when(values[tree["name"]] <= tree["upto"], _expression(tree["left"], values)).otherwise(
        _expression(tree["right"], values))


@dataclass(frozen=True)
class Scorer:
    """Boosted trees as plain data, and the score from which a candidate is redacted."""

    trees: tuple
    weights: tuple[float, ...]
    threshold: float

    def score(self, value: Column, before: Column) -> Column:
        return let(F.struct(*[c.alias(n) for n, c in features(value, before).items()]), lambda f: reduce(
            lambda a, b: a + b, [w * _expression(t, _Fields(f)) for t, w in zip(self.trees, self.weights)]))


class _Fields(dict):
    def __init__(self, struct: Column):
        super().__init__()
        self.struct = struct

    def __missing__(self, name: str) -> Column:
        return self.struct[name]


def train_scorer(spark: SparkSession, settings: ModelSettings = ModelSettings()) -> Scorer:
    """Fit the trees on three quarters of the examples, then take the lowest threshold that is precise on the rest."""
    made = examples(spark, settings.examples)
    named = features(F.col("value"), F.col("before"))
    rows = made.select("id", "value", "before", "label", *[c.alias(n) for n, c in named.items()]).coalesce(1)
    learn, rest = rows.where("pmod(xxhash64(id, 5), 4) > 0"), rows.where("pmod(xxhash64(id, 5), 4) = 0")
    vectors = VectorAssembler(inputCols=list(named), outputCol="features").transform(learn).select("features", "label").cache()
    model = GBTClassifier(maxIter=settings.trees, maxDepth=settings.depth, seed=3).fit(vectors)
    vectors.unpersist()
    scorer = Scorer(tuple(_tree(t._call_java("rootNode"), list(named)) for t in model.trees), tuple(model.treeWeights), 0.0)
    scored = rest.select(scorer.score(F.col("value"), F.col("before")).alias("score"), "label")
    steps = [k / 10 for k in range(0, 20)]
    precision = scored.agg(*[F.avg(F.when(F.col("score") > s, F.col("label"))).alias(f"p{k}") for k, s in enumerate(steps)]).first()
    threshold = next((s for s, p in zip(steps, precision) if p is not None and p >= settings.precision), float("inf"))
    return Scorer(scorer.trees, scorer.weights, threshold)


def _written(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined by start, then kind."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(found), lambda s: F.concat(
        F.get(kinds, s["kind"]), F.lit(":"), s["start"].cast("string"), F.lit(":"), s["end"].cast("string"))), ",")


def _apart(wide: Column, base: Column) -> Column:
    """The spans of ``wide`` that overlap none of ``base``, found in one pass over both in order of their start."""
    is_base, none = (lambda s: s["kind"] < F.lit(4)), 2**31 - 1

    def checked(both: Column) -> Column:
        ended = running(F.transform(both, lambda s: F.when(is_base(s), s["end"]).otherwise(0)), 0, lambda a, b: F.greatest(a, b))
        begins = F.reverse(running(F.reverse(F.transform(both, lambda s: F.when(is_base(s), s["start"]).otherwise(none))), none, lambda a, b: F.least(a, b)))
        around = F.zip_with(ended, begins, lambda end, start: F.struct(end.alias("end"), start.alias("start")))
        free = F.zip_with(both, around, lambda s, near: F.when(
            ~is_base(s) & (near["end"] <= s["start"]) & (near["start"] >= s["end"]), s))
        return F.filter(free, lambda s: s.isNotNull())

    return let(F.sort_array(F.concat(base, wide)), checked)


def find_personal_data(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Per document: doc_id, ``base`` and ``added`` spans (arrays of start, kind, end, value, before).

    Added spans never overlap a base span. A null text has none; repeated rows are searched each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", F.struct(base_spans(text).alias("base"), proposals(text).alias("wide")).alias("s"))
    added = F.when(F.size("s.wide") > 0, F.filter(_apart(F.col("s.wide"), F.col("s.base")), lambda c: (
        scorer.score(c["value"], c["before"]) > scorer.threshold))).otherwise(F.col("s.wide"))
    return found.select("doc_id", F.col("s.base").alias("base"), added.alias("added"))


def personal_data_report(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Counts per kind, a digest of the base spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    found = find_personal_data(docs, scorer)
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.concat("base", "added")).alias("spans"))


def redact(text: Column, found: Column) -> Column:
    """``text`` with every found span replaced by its kind in angle brackets; overlapping spans become one."""
    kinds = F.array(*[F.lit(k) for k in KINDS])

    def joined(chars: Column, ordered: Column) -> Column:
        upto = running(F.transform(ordered, lambda s: s["end"]), 0, lambda a, b: F.greatest(a, b))
        between = lambda start, end: F.array_join(F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), "")
        parts = F.zip_with(ordered, upto, lambda s, at: F.when(s["start"] >= at, F.concat(
            between(at, s["start"]), F.lit("<"), F.get(kinds, s["kind"]), F.lit(">"))).otherwise(""))
        last = F.coalesce(F.array_max(F.transform(ordered, lambda s: s["end"])), F.lit(0))
        return F.concat(F.array_join(parts, ""), between(last, F.size(chars)))

    return let(F.split(text, ""), lambda chars: let(F.sort_array(found), lambda ordered: joined(chars, ordered)))
