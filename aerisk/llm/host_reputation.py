"""URL filter: explicit rules first, then a host's reputation from labelled pages.

The share of bad pages is shrunk from level to level: a suffix towards all
pages, a registered domain towards its suffix, a host towards its domain, each
without its own pages, so that a page counts once. How
strongly is itself estimated from how much the shares of a level differ
(empirical Bayes). A host is blocked once even the lower bound of its share is
too high, so a few bad pages of a little-known host don't suffice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerisk.llm.tables import Workspace, column

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Public suffixes of two labels; all others have one.
DOUBLE_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "gov.uk", "org.uk")
#: Standard deviations below the mean of the posterior bound, and the share of bad pages it may not exceed.
DEVIATIONS, BAD_SHARE = 1.64, 0.5
BROADCAST_HOSTS = 500_000


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, from a path on."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first "://" and the next "/", "?" or "#", A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to "?" or "#"; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The position of the longest rule that fits, or null."""
    order = sorted(range(len(rules)), key=lambda i: (-len(str(rules[i])), str(rules[i])))
    fits = [F.when(((host == rules[i].host) | host.endswith("." + rules[i].host)) & path.startswith(rules[i].path), i) for i in order]
    return F.coalesce(*fits, F.lit(None).cast("int"))


def with_levels(hosts: DataFrame) -> DataFrame:
    """Adds the public suffix and the registered domain of ``host``."""
    one, two, three = (F.substring_index("host", ".", -n) for n in (1, 2, 3))
    double = two.isin(*DOUBLE_SUFFIXES)
    return hosts.withColumn("suffix", F.when(double, two).otherwise(one)).withColumn("domain", F.when(double, three).otherwise(two))


def prior_strength(groups: DataFrame) -> float:
    """How many pages the prior of a level weighs, by the method of moments over its (pages, bad) groups.

    Groups that differ no more than chance would have it give a strong prior,
    groups that are all good or all bad a weak one.
    """
    r = groups.where("pages > 0").agg(
        F.count("*").alias("k"), F.sum("pages").alias("n"), F.sum("bad").alias("x"), F.sum(F.col("pages") * F.col("pages")).alias("n2"),
        F.sum(F.col("bad") * F.col("bad") / F.col("pages")).alias("x2")).first()
    if not r["k"] or r["k"] < 2 or not 0 < r["x"] < r["n"]:
        return 2.0
    mean = r["x"] / r["n"]
    spread = (r["x2"] - r["n"] * mean * mean) / (mean * (1 - mean)) - (r["k"] - 1)
    correlation = spread / max(r["n"] - r["n2"] / r["n"] - (r["k"] - 1), 1e-9)
    correlation = min(max(correlation, 0.001), 0.9)
    return (1 - correlation) / correlation


def host_reputation(outcomes: DataFrame, hosts: DataFrame, work: Workspace, deviations: float = DEVIATIONS) -> DataFrame:
    """(host, share, bound) for every host of either table: the posterior share of bad pages and its lower bound.

    ``outcomes``: (host, bad), bad 1 or 0 for each labelled page; those without
    a host don't count. They are counted once, into a table of ``work``.
    """
    counted = outcomes.where("host != '' and bad in (0, 1)").groupBy("host").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
    known = work.save(with_levels(hosts.select("host").distinct().join(counted, "host", "full").fillna(0, ["pages", "bad"])), "counts")
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = known.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    of_host, of_domain, of_suffix = (prior_strength(level) for level in (known, domains, suffixes))

    def shrunk(bad: Column, pages: Column, weight: float, towards: Column) -> Column:
        return (bad + weight * towards) / (pages + weight)

    others = (F.lit(total["bad"] or 0) - F.col("bad") + 1) / (F.lit(total["pages"] or 0) - F.col("pages") + 2)
    suffixes = suffixes.select("suffix", F.col("pages").alias("s_pages"), F.col("bad").alias("s_bad"), others.alias("others"))
    domains = domains.join(suffixes, "suffix").select(
        "suffix", "domain", F.col("pages").alias("d_pages"), F.col("bad").alias("d_bad"),
        shrunk(F.col("s_bad") - F.col("bad"), F.col("s_pages") - F.col("pages"), of_suffix, F.col("others")).alias("suffix_share"))
    around = shrunk(F.col("d_bad") - F.col("bad"), F.col("d_pages") - F.col("pages"), of_domain, F.col("suffix_share"))
    rated = known.join(domains, ["suffix", "domain"]).select("host", "pages", shrunk(F.col("bad"), F.col("pages"), of_host, around).alias("share"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + of_host + 1))
    return rated.select("host", "share", (F.col("share") - deviations * deviation).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], *, page_id: str = "page_id", url: str = "url", bad_share: float = BAD_SHARE) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share) for every row of ``pages``.

    The longest fitting rule decides. Without one, a url is blocked if the
    lower bound of its host's share of bad pages exceeds ``bad_share``, and
    allowed otherwise. ``outcomes``: (host, bad). A url that is null or has no
    "://" has an empty host and path, and is judged like the pages of a host
    without labels. Repeated rows are judged alike.
    """
    work = Workspace(pages.sparkSession, "urls")
    address = column(pages, url)
    rows = pages.select(column(pages, page_id).alias("page_id"), url_host(address).alias("host"), url_path(address).alias("path"))
    known = work.save(host_reputation(outcomes, rows, work), "hosts")
    if known.count() <= BROADCAST_HOSTS:
        known = F.broadcast(known)
    at = matching_rule(F.col("host"), F.col("path"), rules)
    names, verdicts = F.array(*[F.lit(str(r)) for r in rules]), F.array(*[F.lit(r.verdict) for r in rules])
    judged = rows.join(known, "host", "left").withColumn("at", at)
    method = F.when(F.col("bound") > bad_share, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.get(names, F.col("at")).alias("rule"), F.coalesce(F.get(verdicts, F.col("at")), method).alias("verdict"), F.col("share").alias("bad_share"))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(host, bad) of pages whose text was kept as a labelled document.

    A page belongs to the documents that hold one of its paragraphs of 60
    characters or more as a line; it is bad if most of these lines come from
    documents of quality 0.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    long_lines = F.filter(F.split("text", "\n"), lambda line: F.length(line) >= 60)
    lines = docs.select("doc_id", F.explode(F.transform(long_lines, lambda line: F.xxhash64(line))).alias("line"))
    lines = lines.join(marked, "doc_id").groupBy("line").agg(F.avg(1 - F.col("quality")).alias("bad"))
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), F.explode(F.array_distinct(
        F.regexp_extract_all("html", F.lit("<p>([^<]{60,})"), F.lit(1)))).alias("line")).select("page_id", "host", F.xxhash64("line").alias("line"))
    return parts.join(lines, "line").groupBy("page_id", "host").agg((F.avg("bad") > 0.5).cast("int").alias("bad")).select("host", "bad")
