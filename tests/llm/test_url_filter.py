"""URL decisions by rule and by alias; the pages are made up for the test."""

from __future__ import annotations

import random
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from equilens.llm.url_filter import Rule, canonical_form, host_of, judged_urls, linked_address, path_of
from tests.llm.rows import table

SCHEMA = "page_id long, url string, html string"


def canonical(url):
    return f'<html><head><LINK href="{url}" rel="canonical"></head>'


def verdicts(spark, rows, **options):
    found = judged_urls(table(spark, rows, SCHEMA), **options).collect()
    assert len(found) == len(rows)
    return {r.page_id: (r.rule, r.verdict) for r in found}


def test_parts_of_an_address(spark):
    urls = ["http://A.B.com", "https://a.org?x=/y", "x://h/p/q?u#f", "http://h#/p", "no address", None, "//h/p", "a://b://C/d"]
    frame = table(spark, list(enumerate(urls)), "id long, url string")
    rows = frame.orderBy("id").select(host_of(frame["url"]), path_of(frame["url"])).collect()
    assert list(map(tuple, rows)) == [("a.b.com", ""), ("a.org", ""), ("h", "/p/q"), ("h", ""), ("", ""), ("", ""), ("", ""), ("b:", "//C/d")]


def test_one_address_under_several_names(spark):
    names = ["http://www.h.com/a/", "https://m.h.com/a.html#top", "http://h.com/a?utm_source=x&ref=y", "http://h.com/a"]
    frame = table(spark, [(n,) for n in names], "url string")
    assert {r[0] for r in frame.select(canonical_form(frame["url"])).collect()} == {"h.com/a"}


def test_longest_rule_wins(spark):
    urls = ["http://x.org/es", "http://example.org/es/1", "http://a.example.org/en/12", "http://notexample.org/es/", "http://x.com/de/", "http://x.com/fr/", "http://x.com/en/", None]
    found = verdicts(spark, [(i, u, None) for i, u in enumerate(urls)])
    assert [found[i] for i in range(len(urls))] == [
        ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"),
        ("com/de/", "block"), ("com/fr/", "allow"), (None, "allow"), (None, "allow"),
    ]


@pytest.mark.parametrize(("known", "expected"), [([], "allow"), (["bad"], "block"), (["bad", "good"], "allow")])
def test_aliases_take_the_decision_and_allow_comes_first(spark, known, expected):
    rules = [Rule("block", "bad.net"), Rule("allow", "good.net")]
    rows = [(1, "http://one.net/a", canonical("https://www.two.net/b/")), (2, "http://two.net/b", canonical("/c")), (3, "https://two.net/c?utm_x=1", None)]
    rows += [(10 + i, f"http://{name}.net/", canonical("http://two.net/c")) for i, name in enumerate(known)]
    rows += [(20, "http://alone.net/", '<meta http-equiv="refresh" content="0; url=http://elsewhere.net/">'), (1, "http://one.net/a", "")]
    found = verdicts(spark, rows, rules=rules)
    assert {found[i] for i in (1, 2, 3)} == {(None, expected)}
    assert found[20] == (None, "allow")


def test_empty_table(spark):
    assert verdicts(spark, []) == {}


def test_links_lead_where_browsers_go(spark):
    pages = ["http://h.com", "http://h.com/a", "http://h.com/a/b/", "http://h.com/a/b/c.html"]
    links = ["//bad.net/x", "http://o.org/y?z", "/c", "d", "d/e/", "../f", "./g", "../../../i", "..", ".", "?q=1", "j?k=/l", "/m/../n", "o#p"]
    rows = [(p, link) for p in pages for link in links]
    frame = table(spark, rows, "page string, link string")
    found = frame.select(linked_address(host_of(F.col("page")), path_of(F.col("page")), F.col("link"))).collect()
    for (page, link), r in zip(rows, found, strict=True):
        expected = urljoin(page, link).split("#")[0]
        assert r[0].split("#")[0].removesuffix("/") == expected.removesuffix("/"), (page, link)
    odd = table(spark, [("mailto:a@b.c",), ("#top",), ("",), ("javascript:void(0)",), (None,)], "link string")
    assert {r[0] for r in odd.select(linked_address(F.lit("h.com"), F.lit("/a"), F.col("link"))).collect()} == {None}


def test_verdicts_follow_all_chains_of_links_and_redirects(spark):
    rng = random.Random(5)
    rules = [Rule("block", "bad.net"), Rule("allow", "good.net")]
    hosts = [f"h{i}.net" for i in range(60)] + ["bad.net", "x.bad.net", "good.net"]
    rows = [(i, f"http://{h}/p", canonical(f"//{rng.choice(hosts)}/p") if rng.random() < 0.3 else None) for i, h in enumerate(hosts[:50])]
    redirects = [tuple(rng.sample(hosts, 2)) for _ in range(16)]
    links = [*redirects, *((hosts[i], html.split("//")[1].split("/")[0]) for i, _, html in rows if html)]
    group = {h: {h} for h in hosts}
    for a, b in links:
        joined = group[a] | group[b]
        group.update(dict.fromkeys(joined, joined))
    linked = {h for link in links for h in link}

    def verdict(host):
        known = group[host] & linked
        return "allow" if "good.net" in known else "block" if known & {"bad.net", "x.bad.net"} else "allow"

    moved = table(spark, [(f"http://{a}/p", f"https://{b}/p#x") for a, b in redirects], "source string, target string")
    found = verdicts(spark, rows, rules=rules, redirects=moved)
    assert {i: v for i, (_, v) in found.items()} == {i: verdict(hosts[i]) for i in range(50)}
    assert {"allow", "block"} == {v for _, v in found.values()}
