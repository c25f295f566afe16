"""Allow or block pages by their address: by rule where one fits, else by the links of their site.

Rules name a host with its subdomains and the start of a path; the longest that fits
decides. Sites that rules judge are seeds of two personalised PageRanks over the links between
hosts. Trust flows along links, since trusted sites link to good ones. Distrust flows against
them, since it is bad sites that link to bad ones. Pages without a rule are blocked where
their host's distrust exceeds its trust by a margin.

Links are counted per pair of hosts before anything spreads, and only host scores are written
between steps, so the steps handle hosts and not pages.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import materialize, text_or_empty

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host of every link that names one.
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``host`` with its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
         UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"))


@dataclass(frozen=True)
class SpreadSettings:
    """``damping`` is what a step passes on; steps end once less than ``tolerance`` of the seeds' score moves."""

    damping: float = 0.85
    tolerance: float = 0.01
    margin: float = 0.5


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target, and the shares of each end's links that they make up."""
    linked = F.array_distinct(F.regexp_extract_all(text_or_empty("html"), F.lit(LINKED_HOST), F.lit(1)))
    links = (pages.select(host_of(text_or_empty("url")).alias("source"), F.explode(linked).alias("target"))
             .withColumn("target", F.translate("target", _CAPITALS, _SMALL)).where("source != target and source != ''")
             .groupBy("source", "target").agg(F.count("*").alias("pages")))
    links = materialize(links, "host-links")
    out = links.groupBy(F.col("source").alias("from")).agg(F.sum("pages").alias("sent"))
    into = links.groupBy(F.col("target").alias("to")).agg(F.sum("pages").alias("received"))
    return links.join(out, F.col("source") == F.col("from")).join(into, F.col("target") == F.col("to")).select(
        "source", "target", (F.col("pages") / F.col("sent")).alias("forward"), (F.col("pages") / F.col("received")).alias("backward"))


def spread_scores(seeds: DataFrame, links: DataFrame, settings: SpreadSettings = SpreadSettings()) -> DataFrame:
    """Trust and distrust of every host that ``seeds`` (host, trust, distrust) reach over ``links``.

    Each step passes on what the step before brought, and the scores are the sums over all steps.
    """
    total = lambda rows: rows.agg(F.coalesce(F.sum(F.col("trust") + F.col("distrust")), F.lit(0.0))).first()[0]
    waves = [materialize(seeds, "host-scores")]
    least = total(waves[0]) * settings.tolerance
    links = materialize(links, "link-shares")
    while not links.isEmpty() and total(waves[-1]) > least:
        wave, zero = waves[-1], F.lit(0.0)
        trust = links.join(wave, F.col("source") == F.col("host")).select(
            F.col("target").alias("host"), (F.col("trust") * F.col("forward")).alias("trust"), zero.alias("distrust"))
        distrust = links.join(wave, F.col("target") == F.col("host")).select(
            F.col("source").alias("host"), zero.alias("trust"), (F.col("distrust") * F.col("backward")).alias("distrust"))
        waves.append(materialize(trust.unionByName(distrust).groupBy("host").agg(
            *[(F.sum(c) * settings.damping).alias(c) for c in ("trust", "distrust")]), "host-scores"))
    return reduce(DataFrame.unionByName, waves).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule] = RULES, settings: SpreadSettings = SpreadSettings()) -> DataFrame:
    """Per page (page_id, url, html) its host, path, the rule that fits, and whether to allow or block it.

    A host's seeds are the shares of its pages that rules allow and block. A null url, or one
    without ``://``, has no host and no path, and is allowed. Repeated pages are judged each. Links in a
    null html are none. No pages, no rows.
    """
    url = text_or_empty("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path")).withColumn(
        "found", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")).where(
        "trust + distrust > 0")
    scores = spread_scores(seeds, host_links(pages), settings)
    bad = materialize(scores.where(F.col("distrust") - F.col("trust") > settings.margin).select(F.col("host").alias("bad_host")), "bad-hosts")
    return judged.join(bad, F.col("host") == F.col("bad_host"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("bad_host").isNotNull(), "block").otherwise("allow")).alias("verdict"))
