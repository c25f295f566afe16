"""Rules for addresses against a plain loop, and trust in hosts against sums over a small graph."""

import re

import numpy as np
import pytest

from sensorlake.llm import url_filter as U

# Made-up addresses.
URLS = ["http://a.example.org/es/x", "HTTP://A.EXAMPLE.ORG/es", "http://example.org/en/12?q=/", "http://example.org/en/2", "http://org", "http://org/",
        "http://xorg/", "https://a.com/fr/", "https://a.com/fr", "https://a.com/de/#x", "x://É.Com/de/a?b", "ftp://b.net?x/de/", "nothing", None, "",
        "a://b://c/d", "://com/fr/é\n/x", "http://b.net:80/fr/"]


def plain(url):
    if "://" not in (url or ""):
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r.host + r.path for r in U.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    rows = [(k, url, None, "clash") for k, url in enumerate(URLS)]
    df = spark.createDataFrame(rows + rows[:2], "page_id long, url string, html string, host string")
    found = U.judge_urls(df).collect()
    verdicts = {r.host + r.path: r.verdict for r in U.RULES}
    assert sorted(r.page_id for r in found) == sorted([*range(len(URLS)), 0, 1])
    for r in found:
        assert (r.host, r.path, r.rule) == plain(URLS[r.page_id]), URLS[r.page_id]
        assert r.verdict == verdicts.get(r.rule, "allow")
    assert U.judge_urls(df.limit(0)).isEmpty()


def test_scores_spread_over_links(spark):
    # Made-up pages: e.net only links to a blocked site; b.net and c.net do so too, but have links from trusted ones.
    page = lambda *hosts: "".join(f"<a class=x HREF='//{h}/1'>x</a> <a href=\"https://{h}?\">y</a>" for h in hosts) + "<a href=/local>z</a>"
    pages = [(1, "http://bad.com/de/", page()), (2, "http://b.net/", page("BAD.com")), (3, "http://c.net/", page("bad.com", "d.net")),
             (4, "http://good.org/", page("c.net", "d.net", "good.org")), (5, "http://d.net/", page("b.net")), (6, "http://bad.com/other", None),
             (7, "http://e.net/", page("bad.com"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    hosts = ["bad.com", "b.net", "c.net", "good.org", "d.net", "e.net"]
    links = np.zeros((6, 6))
    for a, b in [(1, 0), (2, 0), (2, 4), (3, 2), (3, 4), (4, 1), (5, 0)]:
        links[a, b] = 1
    forward, backward = links / np.maximum(1, links.sum(1, keepdims=True)), links / np.maximum(1, links.sum(0, keepdims=True))
    seeds = spark.createDataFrame([("bad.com", 0.0, 0.5), ("good.org", 1.0, 0.0)], "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in U.spread_scores(seeds, U.host_links(df), U.SpreadSettings(tolerance=1e-9)).collect()}
    trust = np.linalg.solve(np.eye(6) - 0.85 * forward.T, [0, 0, 0, 1, 0, 0])
    distrust = np.linalg.solve(np.eye(6) - 0.85 * backward, [0.5, 0, 0, 0, 0, 0])
    for k, host in enumerate(hosts):
        assert found[host] == pytest.approx((trust[k], distrust[k]), abs=1e-6)
    verdicts = {r.page_id: r.verdict for r in U.judge_urls(df, settings=U.SpreadSettings(margin=0.1)).collect()}
    unruled = {2: "b.net", 3: "c.net", 5: "d.net", 6: "bad.com", 7: "e.net"}
    bad = {h for k, h in enumerate(hosts) if distrust[k] - trust[k] > 0.1}
    assert verdicts == {1: "block", 4: "allow", **{k: "block" if h in bad else "allow" for k, h in unruled.items()}}
    assert bad == {"e.net"}
