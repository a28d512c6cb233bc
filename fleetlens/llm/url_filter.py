"""URL filter: allow and block rules, then the reputation of a page's host.

Reputation is the share of bad pages, shrunk by empirical Bayes. Each level's counts update a
beta prior from the level above: all pages, public suffix, registered domain, host. The
prior's weight follows from how much the shares of that level differ. So a host with few
pages is judged mostly by its domain. A host is blocked when even the lower bound of its
posterior share is above ``MAX_BAD_SHARE``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_corpus, whole_row
from fleetlens.plans.workspace import materialize

MAX_BAD_SHARE = 0.3
#: Standard deviations below the posterior mean: one chance in twenty to lie lower.
BOUND = 1.645
#: Public suffixes of two labels.
LONG_SUFFIXES = ["ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk"]


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def host_of(url: Column) -> Column:
    """Lower-case (A-Z only) host; empty for null and urls without ``://``."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``name, verdict`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        result = F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, result).otherwise(found)
    return found


def _domain(host: Column) -> Column:
    suffix = F.substring_index(host, ".", -2)
    name = F.when(suffix.isin(LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(suffix)
    return F.when(host.rlike("^[0-9.:]+$"), host).otherwise(name)


def _shrink(level: DataFrame) -> DataFrame:
    """Adds ``share`` and ``weight`` of the posterior to ``n, bad, prior`` (mean) of one level."""
    share = F.col("bad") / F.col("n")
    found = level.agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("groups"),
        F.sum(F.col("n") * F.pow(share - F.col("prior"), 2)).alias("apart"),
    ).first()
    weight = 1.0
    if found.n:
        # Method of moments: what the shares differ by beyond chance.
        variance = found.bad / found.n * (1 - found.bad / found.n)
        beyond = max(1e-4, found.apart / found.n - variance * found.groups / found.n)
        weight = min(1000.0, max(1.0, variance / beyond))
    total = F.col("n") + weight
    return level.withColumn("share", (F.col("bad") + F.col("prior") * weight) / total).withColumn("weight", total)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host, bad_share, lower_bound`` from labelled pages (``host, bad`` boolean)."""
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    pages = outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    hosts = materialize(pages.withColumn("domain", _domain(F.col("host"))), "hosts")
    domains = hosts.groupBy("domain").agg(*counts).withColumn("suffix", F.substring_index("domain", ".", -1))
    suffixes = domains.groupBy("suffix").agg(*counts)
    every = suffixes.agg(*counts).first()
    suffixes = _shrink(suffixes.withColumn("prior", F.lit(((every.bad or 0) + 1) / ((every.n or 0) + 2))))
    domains = _shrink(domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    hosts = _shrink(hosts.join(domains.select("domain", F.col("share").alias("prior")), "domain"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return hosts.select("host", F.col("share").alias("bad_share"), (F.col("share") - BOUND * deviation).alias("lower_bound"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule]) -> DataFrame:
    """``row`` (all columns of ``pages``), ``host, path, rule, verdict``.

    Needs ``url``. Pages that no rule fits get their host's verdict; hosts without labelled
    pages, and pages without a host, are allowed.
    """
    parts = pages.select(whole_row(pages).alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    bad = host_reputation(outcomes.filter("host != ''")).filter(F.col("lower_bound") > MAX_BAD_SHARE)
    judged = parts.join(bad.select("host", F.lit("block").alias("reputation")), "host", "left")
    judged = judged.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        "row", "host", "path", F.col("fit.name").alias("rule"), F.coalesce("fit.verdict", "reputation", F.lit("allow")).alias("verdict")
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``host, bad``: a page is bad if it has under 50 words outside markup, or over two percent
    of their characters are symbols."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), "(?s)<(script|style)[^>]*+>.*?</\\1>|<[^>]*+>|&[a-z]++;", " ")
    shown = pages.select(host_of(F.col("url")).alias("host"), text.alias("shown"))
    symbols = F.length("shown") - F.length(F.regexp_replace("shown", "[#*$%|!]+", ""))
    words = F.size(F.split(F.trim("shown"), "\\s+"))
    return shown.select("host", ((words < 50) | (50 * symbols > F.length("shown"))).alias("bad"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of the url of every one of the ``pages``."""
    pages = read_corpus(spark, root, "pages")
    return filter_urls(pages.select("page_id", "url"), page_outcomes(pages), RULES).select(
        "row.page_id", "host", "path", "rule", "verdict"
    )
