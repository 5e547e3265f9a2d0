"""Allow or block pages by URL rules and, where no rule fits, by the reputation of their host.

Pages that a rule decides are labelled outcomes.  A host's share of blocked
pages is shrunk towards that of its registered domain, the domain's towards
that of its suffix, and the suffix's towards the overall share.  How strongly
each level shrinks is estimated from the data by the beta-binomial model: the
more alike the groups of a level are, the more a small group borrows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.sources.tables import read_table

RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
# Suffixes of two labels below which anyone can register a domain.
SUFFIXES = ("ac.uk", "co.il", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.hk",
            "com.mx", "com.sg", "com.tr", "com.tw", "com.ua", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; empty for a null or a text without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, "://([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(text, "://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits: its host or a subdomain, and a path it begins."""
    fits = []
    for verdict, domain, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(inside & path.startswith(start), F.struct(F.lit(domain + start).alias("rule"),
                                                                    F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule string, verdict string>")


def _strength(groups: DataFrame) -> tuple[float, float]:
    """Overall share of bad outcomes and the number of outcomes the prior of a group is worth.

    ``groups`` has ``bad`` and ``n`` per group.  The strength follows from the
    beta-binomial's correlation within groups (analysis of variance).
    """
    n, bad, squares, count, between = groups.agg(
        F.sum("n"), F.sum("bad"), F.sum(F.col("n").cast("double") ** 2), F.count("*"),
        F.sum(F.col("bad").cast("double") ** 2 / F.col("n"))).first()
    if not n:
        return 0.5, 2.0
    share = (bad + 0.5) / (n + 1.0)
    spread, noise = between - bad * bad / n, (count - 1) * share * (1 - share)
    room = (n - squares / n - (count - 1)) * share * (1 - share)
    alike = min(0.99, max(0.01, (spread - noise) / room)) if room > 0 else 0.5
    return share, (1 - alike) / alike


def site_of(host: Column, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; ``suffixes`` lists those of two labels, all others have one."""
    last_two = F.substring_index(host, ".", -2)
    long = last_two.isin(*suffixes)
    return (F.when(long, F.substring_index(host, ".", -3)).otherwise(last_two),
            F.when(long, last_two).otherwise(F.substring_index(host, ".", -1)))


def host_reputation(hosts: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Posterior share of bad pages for every host: ``host``, ``bad_share`` and ``evidence``.

    ``hosts`` has one row per ``host`` with its labelled pages ``n`` and the
    bad ones among them, ``bad``; it is read once per level.  A host without
    outcomes gets its domain's share, a domain without outcomes its suffix's, a
    suffix without outcomes the overall share.
    """
    domain, suffix = site_of(F.col("host"), suffixes)
    known = hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "bad", "n")

    def level(*keys: str) -> DataFrame:
        return known.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))

    endings, domains = level("suffix"), level("suffix", "domain")
    share, suffix_strength = _strength(endings.where("n > 0"))
    _, domain_strength = _strength(domains.where("n > 0"))
    _, host_strength = _strength(known.where("n > 0"))

    def shrunk(prior, strength: float) -> Column:
        return (F.col("bad") + prior * strength) / (F.col("n") + strength)

    endings = endings.select("suffix", shrunk(F.lit(share), suffix_strength).alias("suffix_share"))
    domains = domains.join(endings, "suffix").select("domain", shrunk(F.col("suffix_share"), domain_strength)
                                                      .alias("domain_share"))
    return known.join(domains, "domain").select(
        "host", shrunk(F.col("domain_share"), host_strength).alias("bad_share"),
        (F.col("n") + host_strength).alias("evidence"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", *,
               rules: Sequence[tuple[str, str, str]] = RULES, most_bad: float = 0.5, margin: float = 1.64,
               suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Verdict for every page: ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share``.

    The longest fitting rule decides.  Elsewhere a page is blocked when the
    lower bound of its host's posterior share (``margin`` standard deviations
    below the mean) exceeds ``most_bad``.  Rows keep their number; null and
    malformed URLs share the empty host.  Pages are read twice: to count the
    outcomes of each host, which are stored, and to judge.
    """
    host, path = url_parts(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn(
        "fit", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = stored(parsed.groupBy("host").agg(F.count_if(F.col("fit.verdict") == "block").alias("bad"), F.count("fit").alias("n")), "hosts")
    judged = parsed.join(host_reputation(hosts, suffixes), "host")
    lower = F.col("bad_share") - margin * F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("evidence") + 1))
    return judged.select("id", "host", "path", "fit.rule",
                         F.coalesce("fit.verdict", F.when(lower > most_bad, "block").otherwise("allow")).alias("verdict"),
                         "bad_share")


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page."""
    return judge_urls(read_table(spark, source_dir, "pages")).withColumnRenamed("id", "page_id")
