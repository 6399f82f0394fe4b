"""Shares of bad pages against the same formulas over plain lists."""

import random

import pytest

from aerisk.llm.host_reputation import host_reputation, judge_urls
from aerisk.llm.tables import Workspace


def strength(groups):
    """Weight of the prior of one level, from its (pages, bad) groups."""
    groups = [(n, x) for n, x in groups if n]
    k, n, x = len(groups), sum(n for n, _ in groups), sum(x for _, x in groups)
    if k < 2 or not 0 < x < n:
        return 2.0
    mean = x / n
    spread = (sum(x * x / n for n, x in groups) - n * mean * mean) / (mean * (1 - mean)) - (k - 1)
    correlation = min(max(spread / max(n - sum(n * n for n, _ in groups) / n - (k - 1), 1e-9), 0.001), 0.9)
    return (1 - correlation) / correlation


def plain_shares(outcomes, hosts):
    counts = {h: [0, 0] for h in {*hosts, *(h for h, _ in outcomes if h)}}
    for host, bad in outcomes:
        if host and bad in (0, 1):
            counts[host][0] += 1
            counts[host][1] += bad
    levels = [lambda h: "", lambda h: h.split(".")[-1], lambda h: ".".join(h.split(".")[-2:]), lambda h: h]
    sums = [{g: [sum(c[i] for h, c in counts.items() if level(h) == g) for i in (0, 1)] for g in map(level, counts)} for level in levels]
    weights = [2.0, *(strength(s.values()) for s in sums[1:])]
    shares = {}
    for host in counts:
        share = 0.5
        for upper, lower, s, below, weight in zip(levels, levels[1:], sums, sums[1:], weights, strict=False):
            (n, x), (own, bad) = s[upper(host)], below[lower(host)]
            share = (x - bad + weight * share) / (n - own + weight)  # without the pages of the level below
        n, x = counts[host]
        shares[host] = (x + weights[-1] * share) / (n + weights[-1])
    return shares


def test_shares_match_plain_sums(spark):
    draw = random.Random(2)
    hosts = [f"{a}{b}.{c}" for a in ("", "www.", "en.") for b in ("one", "two", "three", "four") for c in ("org", "net", "com")]
    bad = {h: draw.choice([0.05, 0.5, 0.95]) for h in hosts}
    outcomes = [(h, int(draw.random() < bad[h])) for h in draw.choices(hosts[:-4], k=400)] + [(None, 1), ("", 1), ("one.org", None), ("one.org", 7)]
    asked = [*hosts[-10:], "new.place.org", "", "elsewhere.info"]
    got = host_reputation(spark.createDataFrame(outcomes, "host string, bad int"), spark.createDataFrame([(h,) for h in asked], "host string"), Workspace(spark, "test"))
    want = plain_shares(outcomes, asked)
    assert {r.host: r.share for r in got.collect()} == pytest.approx(want)
    assert {"one.org", "new.place.org", ""} <= set(want)


def test_a_verdict_does_not_depend_on_the_other_urls(spark):
    outcomes = spark.createDataFrame([("bad.org", 1)] * 30 + [("good.org", 0)] * 30 + [("new.bad.org", 1), ("other.com", 0), (None, 1), ("", 1)], "host string, bad int")
    urls = ["http://new.bad.org/", "http://bad.org/x", "http://good.org/", "none", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    together = {r.page_id: (r.verdict, r.bad_share) for r in judge_urls(pages, outcomes, []).collect()}
    alone = {r.page_id: (r.verdict, r.bad_share) for i in range(5) for r in judge_urls(pages.where(f"page_id = {i}"), outcomes, []).collect()}
    assert {i: v for i, (v, _) in together.items()} == {i: v for i, (v, _) in alone.items()}
    assert [together[i][0] for i in (1, 2, 3, 4)] == ["block", "allow", "allow", "allow"]

