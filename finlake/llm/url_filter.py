"""URL filtering by rules and by the reputation of hosts.

Rules name a host and a path prefix and decide the urls they fit.  All other
urls are judged by their host's record: how many of its pages turned out
bad.  Most hosts have few pages, so each host's rate is shrunk towards its
registered domain's, that towards its suffix's, and that towards the overall
rate, with beta-binomial priors whose strength is estimated from the data.
A url is blocked only where the rate is high with confidence.

Pages are first counted per host.  A host with a third of all pages is one
row from then on, and the join back to the pages is on plain equality, which
adaptive execution splits where a host is hot.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.session import stored

BLOCK_RATE = 0.5  # a host is blocked if its rate of bad pages is above this ...
CONFIDENCE = 1.645  # ... by so many standard deviations of the posterior

MIN_PRIOR = 2.0  # pages that a prior is worth at least

# Share of a page's visible characters that may be decoration such as ### or |||.
MAX_SYMBOL_SHARE = 0.03
# Share of a page's words that must differ; pages below it say the same over and over.
MIN_DISTINCT_SHARE = 0.4

# Suffixes of two labels under which domains are registered.  Any other suffix is the last label.
SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "gov.uk", "org.uk")


@dataclass(frozen=True)
class UrlRule:
    """Decides urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, in lower case (A to Z)."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule], value: str) -> Column:
    """``value`` (``text`` or ``verdict``) of the longest rule that fits, else null.

    For lists of up to some hundred rules, which become one expression.
    """
    fitting = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), getattr(r, value))
        for r in sorted(rules, key=lambda r: -len(r.text))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def page_is_bad(html: Column) -> Column:
    """Whether a page's visible text is largely decoration or repetition: a label for its host's record."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z0-9#]+;", "")
    symbols = F.length(text) - F.length(F.translate(text, "#*$%|", ""))
    words = F.split(text, r"\s+")
    repeats = F.size(F.array_distinct(words)) < MIN_DISTINCT_SHARE * F.size(words)
    return F.coalesce((symbols > MAX_SYMBOL_SHARE * F.length(text)) | repeats, F.lit(False))


def suffix_of(host: Column, suffixes: Sequence[str] = SUFFIXES) -> Column:
    """The public suffix of a host: one of ``suffixes``, or else its last label."""
    known = "|".join(re.escape(s) for s in suffixes)
    return F.regexp_extract(host, rf"(?:^|\.)((?:{known})|[^.]*)$", 1)


def domain_of(host: Column, suffixes: Sequence[str] = SUFFIXES) -> Column:
    """The registered domain of a host: its suffix and the label before; the host itself where there is none."""
    known = "|".join(re.escape(s) for s in suffixes)
    domain = F.regexp_extract(host, rf"(?:^|\.)([^.]+\.(?:(?:{known})|[^.]*))$", 1)
    return F.when(domain == "", host).when(domain.isin(*suffixes), host).otherwise(domain)


def _prior_strength(counts: DataFrame) -> float:
    """Pseudo-observations that a group's prior mean is worth, by the method of moments.

    ``counts`` has ``n``, ``bad`` and the prior mean ``m`` per group.  Groups
    that differ more than chance allows make the prior weak.
    """
    spread = "n * pow(bad / n - m, 2) / greatest(m * (1 - m), 1e-6)"
    total, groups, moved = counts.select(
        F.sum("n"), F.count("*"), F.sum(F.expr(spread))
    ).first() or (0, 0, 0.0)
    if not total or total <= groups:
        return 10.0
    overlap = min(max((moved - groups) / (total - groups), 1e-3), 0.999)
    return max((1 - overlap) / overlap, MIN_PRIOR)


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Per ``host`` of ``outcomes`` (``host``, ``bad``) its posterior rate of bad pages.

    Columns: ``host``, ``n``, ``bad``, ``rate`` (posterior mean) and
    ``at_least`` (its lower bound).  Null outcomes aren't counted.
    """
    hosts = outcomes.where(F.col("bad").isNotNull()).groupBy("host").agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col("bad").cast("double")).alias("bad")
    )
    host = F.col("host")
    hosts = hosts.withColumns({"suffix": suffix_of(host, suffixes), "domain": domain_of(host, suffixes)})
    hosts = stored(hosts, "hosts")
    overall = hosts.select(F.sum("bad") / F.sum("n")).first()[0] or 0.0
    parent, mean = None, F.lit(float(overall))
    for level in ("suffix", "domain", "host"):
        above = {"suffix": [], "domain": ["suffix"], "host": ["domain"]}[level]
        groups = hosts.groupBy(level, *above).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.join(parent, above) if above else groups
        groups = groups.withColumn("m", mean)
        strength = _prior_strength(groups)
        groups = groups.withColumns(
            {"a": F.col("m") * strength + F.col("bad"), "total": F.lit(strength) + F.col("n")}
        ).withColumn("rate", F.col("a") / F.col("total"))
        parent, mean = groups.select(level, F.col("rate").alias("above_rate")), F.col("above_rate")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("total") + 1))
    return groups.select("host", "n", "bad", "rate", (F.col("rate") - CONFIDENCE * deviation).alias("at_least"))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: Sequence[UrlRule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides; without one, a host whose rate of bad
    pages is surely above one half is blocked.  A null url, or one without
    ``://``, has an empty host and path; hosts without a record are allowed.
    Repeated rows get equal verdicts.
    """
    url, known = F.col(url_col), ["host", "path", "rule", "verdict"]
    rows = pages.drop(*known).withColumns({"host": host_of(url), "path": path_of(url)})
    bad_hosts = reputation.where(F.col("at_least") > BLOCK_RATE).select("host", F.lit("block").alias("_by_host"))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules, "text"))
    by_rule = longest_rule(F.col("host"), F.col("path"), rules, "verdict")
    judged = rows.join(bad_hosts, "host", "left")
    return judged.withColumn("verdict", F.coalesce(by_rule, "_by_host", F.lit("allow"))).drop("_by_host")
