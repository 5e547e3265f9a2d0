"""URL rules against a plain version, and host reputations on small counts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import url_filter

URLS = [None, "", "no scheme", "://", "http://EXAMPLE.com/en/x?q", "http://www.example.com/en/#f", "https://a.example.com",
        "http://example.com/de/://x/en/", "http://notexample.com/en/", "http://x.net/es/", "http://x.net/ES/", "http://x.org/?/a",
        "ftp://net/fr/", "http://ÄB.net/fr", "x" * 50_000 + "://a.com/", "http://a.com\n/x"]


def plain(url):
    _, found, rest = (url or "").partition("://")
    host = re.match("[^/?#]*", rest)[0] if found else ""
    path = re.match("[^?#]*", rest[len(host):])[0] if found else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = max((r for r in url_filter.RULES if ("." + host).endswith("." + r[1]) and path.startswith(r[2])),
               key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best and best[0]


def test_rules(spark):
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*URLS, URLS[4]])], "page_id long, url string, host string")
    got = {r["id"]: r for r in url_filter.judge_urls(df).collect()}
    assert len(got) == len(URLS) + 1
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] == verdict if verdict else got[i]["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(df.limit(0)).count() == 0
    assert url_filter.judge_urls(df, rules=()).where("verdict = 'block'").count() == 0


def test_reputation_borrows_from_the_domain_and_suffix(spark):
    seen = [("a.bad.org", True)] * 60 + [("b.bad.org", True)] * 30 + [("a.good.org", False)] * 80 + [("x.fine.com", False)] * 50
    seen += [("a.bad.org", False)] * 2 + [("once.good.org", True)]
    hosts = sorted({h for h, _ in seen} | {"new.bad.org", "new.good.org", "new.com", "new.zone"})
    counts = [(h, sum(bad for s, bad in seen if s == h), sum(s == h for s, _ in seen)) for h in hosts]
    got = {r["host"]: r["bad_share"] for r in url_filter.host_reputation(
        spark.createDataFrame(counts, "host string, bad long, n long")).collect()}
    assert set(got) == set(hosts)
    assert got["a.bad.org"] > 0.9 and got["new.bad.org"] > 0.8 > 0.3 > got["new.good.org"]
    assert got["new.good.org"] < got["once.good.org"] < 1
    assert got["x.fine.com"] < got["new.com"] < got["new.zone"] < got["new.bad.org"]


def test_registered_domains(spark):
    hosts = {"": ("", ""), "com": ("com", "com"), "a.b.com": ("b.com", "com"), "x.shop.co.uk": ("shop.co.uk", "co.uk"),
             "shop.co.uk": ("shop.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "x.notco.uk": ("notco.uk", "uk")}
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = df.select("host", *url_filter.site_of(F.col("host"))).collect()
    assert {h: (domain, suffix) for h, domain, suffix in got} == hosts


def test_equals_a_plain_computation(spark):
    """Shares of all hosts against the beta-binomial formulas written out over dictionaries."""
    counts = {"a.x.org": (9, 10), "b.x.org": (0, 4), "a.y.org": (1, 20), "z.com": (0, 7), "q.com": (3, 3), "new.net": (0, 0)}

    def strength(groups):
        groups = [g for g in groups if g[1]]
        n, bad = sum(g[1] for g in groups), sum(g[0] for g in groups)
        share = (bad + 0.5) / (n + 1)
        noise = share * (1 - share)
        spread = sum(b * b / m for b, m in groups) - bad * bad / n
        alike = (spread - (len(groups) - 1) * noise) / ((n - sum(m * m for _, m in groups) / n - (len(groups) - 1)) * noise)
        alike = min(0.99, max(0.01, alike))
        return share, (1 - alike) / alike

    def level(labels):
        names = {h: ".".join(h.split(".")[-labels:]) for h in counts}
        return {d: tuple(sum(counts[h][k] for h in counts if names[h] == d) for k in (0, 1)) for d in names.values()}

    share, worth = strength(level(1).values())
    priors = {d: (b + share * worth) / (n + worth) for d, (b, n) in level(1).items()}
    for labels in (2, 3):
        groups = level(labels) if labels == 2 else counts
        _, worth = strength(groups.values())
        parent = lambda d: ".".join(d.split(".")[-(labels - 1):])
        priors = {d: (b + priors[parent(d)] * worth) / (n + worth) for d, (b, n) in groups.items()}
    df = spark.createDataFrame([(h, b, n) for h, (b, n) in counts.items()], "host string, bad long, n long")
    got = {r["host"]: r["bad_share"] for r in url_filter.host_reputation(df).collect()}
    assert got == pytest.approx(priors)
