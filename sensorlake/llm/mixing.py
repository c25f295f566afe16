"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole epochs are taken first; the rest of
the budget is filled by Efraimidis-Spirakis sampling: a document of weight w gets
the key -ln(u)/w, u being a seeded hash of the document, and documents are taken
by ascending key until their words reach the budget.

The order is never built for a whole source. Keys are cut into fixed ranges,
whose word counts show in which range the budget ends; only that range is sorted.
What comes out is one small row per source (epochs and last key taken), with which
every document decides for itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, materialize

KEY_RANGES = 4096


@dataclass(frozen=True)
class MixSettings:
    """``weights`` repeat over the sources in code point order, a null source last."""

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    total_share: float = 1.5
    max_epochs: int = 2
    seed: int = 17


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_weight(text: Column) -> Column:
    """Quality weight in [0.1, 1]: the share of characters that are neither symbols nor digits, squared."""
    length = F.length(text)
    plain = length - F.length(F.regexp_replace(text, r"[^#*$%&|<>{}\[\]=_~^0-9]+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.pow(plain / F.nullif(length, F.lit(0)), 2), F.lit(0.1)))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``.

    A source's target is its weight times a common level, at most ``max_epochs``
    times its size. With sources ordered by the level at which they reach that
    cap, the common level is the first that the next source does not reach. The
    windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in settings.weights])
    capped = (per_source.withColumn("weight", F.get(weights, rank % len(settings.weights)))
              .withColumn("cap", F.col("source_size") * float(settings.max_epochs)))
    everything = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = everything.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(every) * settings.total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = capped.withColumn("level", level)
    common = F.first(F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("level")), ignorenulls=True).over(
        everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(F.col("weight") * common, F.col("cap"))).alias("target"))


def mix_plan(sized: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """One row per source: its target, whole ``epochs``, and the ``last`` key the extra part takes.

    ``sized`` has doc_id, source, size and key. A source whose documents have no
    words gets target 0. Where the budget ends among documents with equal keys (repeated or missing
    ids), ``tied_share`` is the part of those with key ``tied`` that is taken.
    The plan is written out: its file size tells Spark whether it can be broadcast,
    so that documents need not be shuffled by source.
    """
    sized = sized.withColumn("key_range", _key_range())
    budget = (source_targets(sized, settings)
              .withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
              .withColumn("extra", F.col("target") - F.col("epochs") * F.col("source_size")))
    running = Window.partitionBy("source").orderBy("key_range")
    ranges = (sized.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
              .withColumn("upto", F.sum("words").over(running))
              .withColumnRenamed("source", "range_source"))
    ends_in = (budget.join(ranges, F.col("source").eqNullSafe(F.col("range_source"))
                           & (F.col("upto") >= F.col("extra")) & (F.col("extra") > 0), "left")
               .groupBy("source", "source_size", "target", "epochs", "extra")
               .agg(F.min(F.struct("key_range", (F.col("upto") - F.col("words")).alias("full"))).alias("end"))
               .select("source", "source_size", "target", "epochs", "extra", F.col("end.key_range").alias("end_range"),
                       F.col("end.full").alias("full")))
    ends_in = materialize(ends_in, "mix-budget")
    cut = ends_in.select(F.col("source").alias("cut_source"), "end_range", "extra", "full")
    order = Window.partitionBy("source").orderBy("key")
    upto, extra = F.col("upto"), F.col("extra")
    whole = F.when(F.col("rows") == 1, upto - F.col("words") / 2 <= extra).otherwise(upto <= extra)
    last = (sized.join(cut, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("key_range") == F.col("end_range")))
            .groupBy("source", "key", "extra", "full").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
            .withColumn("upto", F.col("full") + F.sum("words").over(order))
            .withColumn("part", F.when((F.col("rows") > 1) & (upto > extra) & (upto - F.col("words") < extra), F.struct(
                "key", (1 - (upto - extra) / F.col("words")).alias("share"))))
            .groupBy(F.col("source").alias("last_source"))
            .agg(F.max(F.when(whole, F.col("key"))).alias("last"), F.max("part").alias("part")))
    plan = (ends_in.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
            .select(F.col("source").alias("plan_source"), "source_size", "target", "epochs", "end_range", "last",
                    F.col("part.key").alias("tied"), F.col("part.share").alias("tied_share")))
    return materialize(plan, "mix-plan")


def _key_range() -> Column:
    """Fixed ranges of the key, narrower where keys are dense."""
    return F.least(F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES), F.lit(KEY_RANGES - 1)).cast("int")


def _turn() -> Column:
    """A number in [0, 1) that is spread evenly over neighbouring rows."""
    return F.pmod(F.monotonically_increasing_id() * F.lit(0.6180339887498949), F.lit(1.0))


def _copies() -> Column:
    selected = (F.col("key_range") < F.col("end_range")) | (
        (F.col("key_range") == F.col("end_range")) & (F.col("key") <= F.col("last"))) | (
        (F.col("key") == F.col("tied")) & (F.col("turn") < F.col("tied_share")))
    return (F.col("epochs") + F.when(selected, 1).otherwise(0)).cast("int")


def _sized(docs: DataFrame, settings: MixSettings) -> DataFrame:
    return docs.withColumns({
        "size": size_in_words(F.col("text")),
        "key": sampling_key(F.col("doc_id"), text_weight(F.col("text")), settings.seed)})


def mix_report(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes of it.

    A null text has size 0. Reruns agree, since the keys depend only on the
    document and the seed.
    """
    sized = materialize(_sized(docs.select("doc_id", "source", "text"), settings).drop("text"), "mix-sizes")
    return (sized.withColumns({"key_range": _key_range(), "turn": _turn()})
            .join(mix_plan(sized, settings), F.col("source").eqNullSafe(F.col("plan_source")), "left")
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken")))


def mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns.

    Texts are never shuffled: each row looks up its source's plan. Same cases as
    :func:`mix_report`.
    """
    rows = _sized(docs.select("doc_id", "source", "text", F.struct("*").alias("row")), settings)
    sized = materialize(rows.drop("text", "row"), "mix-sizes")
    return (rows.withColumns({"key_range": _key_range(), "turn": _turn()})
            .join(mix_plan(sized, settings), F.col("source").eqNullSafe(F.col("plan_source")), "left")
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), _copies())))
            .select("row.*"))
