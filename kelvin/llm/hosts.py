"""Filter pages by rules for sites, and by the reputation of hosts where no rule fits.

A host's share of good pages is estimated from the labelled ones.  Few labels say
little, so each estimate is drawn towards that of the registered domain, the
domain's towards that of its suffix, and the suffix's towards that of all pages.
How strongly is itself estimated, from how much the shares differ on each level.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.llm.graph import cut, written

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: A host is blocked if its share of good pages is below this with a probability of 95%.
LEAST_GOOD = 0.5
BOUND_ERRORS = 1.645
LEVELS = ("suffix", "domain", "host")

#: Second labels under which a country's domains are registered.
SECOND_LABELS = {
    "uk": "ac co gov ltd me net nhs org plc police sch", "au": "asn com edu gov id net org",
    "nz": "ac co cri geek gen govt health iwi kiwi maori mil net org parliament school",
    "jp": "ac ad co ed go gr lg ne or", "kr": "ac co es go hs kg mil ms ne or pe re sc",
    "in": "ac co edu firm gen gov ind mil net nic org res", "cn": "ac com edu gov mil net org",
    "tw": "club com ebiz edu game gov idv mil net org", "hk": "com edu gov idv net org", "sg": "com edu gov net org per",
    "my": "com edu gov mil name net org", "id": "ac biz co desa go mil my net or sch web", "th": "ac co go in mi net or",
    "vn": "ac biz com edu gov health info name net org pro", "ph": "com edu gov mil net ngo org",
    "br": "art blog com edu eco gov jus leg mil net org", "mx": "com edu gob net org", "ar": "com edu gob gov int mil net org tur",
    "co": "com edu gov mil net nom org", "pe": "com edu gob mil net nom org", "ve": "co com edu gob info net org web",
    "za": "ac co edu gov law mil net nom org school web", "ng": "com edu gov mil mobi name net org sch",
    "ke": "ac co go info me mobi ne or sc", "eg": "com edu eun gov mil name net org sci", "ma": "ac co gov net org press",
    "il": "ac co gov idf k12 muni net org", "tr": "av bel biz com edu gen gov info k12 mil name net org pol tel tv web",
    "sa": "com edu gov med net org pub sch", "ae": "ac co gov mil net org sch", "pk": "com edu gov net org",
    "bd": "ac com edu gov mil net org", "lk": "ac com edu gov net org sch", "ua": "com edu gov in net org",
    "pl": "com edu gov info net org", "es": "com edu gob nom org", "pt": "com edu gov int net nome org publ",
    "gr": "com edu gov net org", "at": "ac co gv or", "hu": "co info org", "ro": "com info org", "cy": "ac com gov net org",
}
#: Suffixes of several labels under which unrelated sites live: those above, and hosts of other people's sites.
PUBLIC_SUFFIXES = [f"{label}.{country}" for country, labels in SECOND_LABELS.items() for label in labels.split()] + [
    "github.io", "gitlab.io", "readthedocs.io", "blogspot.com", "wordpress.com", "tumblr.com", "weebly.com", "wixsite.com",
    "herokuapp.com", "appspot.com", "firebaseapp.com", "web.app", "netlify.app", "vercel.app", "pages.dev", "workers.dev",
    "azurewebsites.net", "cloudfront.net", "s3.amazonaws.com", "blogspot.co.uk", "blogspot.com.au", "blogspot.com.br"]


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where a path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (in lower case) and path of a URL; both empty without ``://``."""
    known = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(known, URL, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(known, URL, 2)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as struct (rule, verdict); null if none does."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _strength(groups: DataFrame, good: Column, n: Column, mean: Column) -> float:
    """Labels that the prior of a level is worth: few if its groups differ much from their means.

    The squared distance of a group's share from its prior mean grows with n
    faster than chance alone if the groups differ (moments of the beta-binomial).
    """
    spread = F.sum(n * F.pow(good / n - mean, 2) / (mean * (1 - mean)))
    row = groups.where(n > 1).agg((spread - F.count("*")).alias("excess"), F.sum(n - 1).alias("free")).first()
    alike = min(max((row.excess or 0.0) / (row.free or 1.0), 0.001), 0.5)
    return 1 / alike - 1


def registered_domain(host: Column) -> tuple[Column, Column]:
    """Public suffix of a host (the longest known one, else its last label), and that with one more label."""
    parts = F.split(host, r"\.")

    def last(n: Column) -> Column:
        return F.array_join(F.slice(parts, -F.least(F.size(parts), n), n), ".")

    labels = F.lit(1)
    for n in (2, 3):
        labels = F.when(last(F.lit(n)).isin([s for s in PUBLIC_SUFFIXES if s.count(".") == n - 1]), n).otherwise(labels)
    return last(labels), last(labels + 1)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Reputation of every host in ``outcomes`` (``host``, ``good``: 1, 0, a share, or null if not labelled).

    Returns ``host``, ``n_labelled``, ``good_share`` (posterior mean) and
    ``good_at_most`` (its upper bound).  Hosts without labels inherit from their
    domain or suffix.  Without any label, every share is a half.
    """
    suffix, domain = registered_domain(F.col("host"))
    hosts = cut(outcomes.groupBy("host").agg(F.sum("good").alias("good"), F.count("good").alias("n"))
                .withColumn("good", F.coalesce("good", F.lit(0.0)))
                .withColumn("domain", domain).withColumn("suffix", suffix))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    prior = hosts.withColumn("mean", F.lit(((total.good or 0.0) + 1) / ((total.n or 0) + 2)))
    for level in LEVELS:
        sums = prior.groupBy(level).agg(F.sum("good").alias("g"), F.sum("n").alias("of"), F.first("mean").alias("m"))
        worth = _strength(sums, F.col("g"), F.col("of"), F.col("m"))
        sums = sums.select(level, ((F.col("g") + worth * F.col("m")) / (F.col("of") + worth)).alias("mean"),
                           (F.col("of") + worth).alias("weight"))
        prior = prior.drop("mean", "weight").join(sums, level)
    error = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return prior.select("host", F.col("n").alias("n_labelled"), F.col("mean").alias("good_share"),
                        F.least(F.lit(1.0), F.col("mean") + BOUND_ERRORS * error).alias("good_at_most"))


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Allow or block every page: by the longest rule that fits, else by its host's reputation.

    ``pages`` has ``page_id``, ``url`` and ``good`` (the outcome of pages that
    were checked, null for others).  Returns ``page_id``, ``host``, ``path``,
    ``rule``, ``verdict`` and ``good_share``.  A null or odd URL has an empty
    host, whose reputation is that of all such pages together.
    """
    host, path = url_parts(F.col("url"))
    parted = written(pages.select("page_id", F.col("good").cast("double").alias("good"), host.alias("host"), path.alias("path")))
    judged = parted.join(host_reputation(parted), "host").withColumn(
        "by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("good_at_most") < LEAST_GOOD, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
                         F.coalesce("by_rule.verdict", own).alias("verdict"), "good_share")
