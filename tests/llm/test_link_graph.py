"""URL verdicts: parts of urls, rules, and trust against ranks computed in memory."""

from __future__ import annotations

import re

import numpy as np

from loanbook.llm import link_graph

RULES = [("allow", "good.example", "/"), ("block", "good.example", "/bad/"), ("block", "spam.example", "/"), ("allow", "x", "/a"), ("block", "x", "/a")]


def _pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "z") for i, (url, html) in enumerate(rows)], "page_id long, url string, html string, host string")


def test_urls_and_rules(spark):
    urls = {
        "https://WWW.Good.example/x?u=://n": ("www.good.example", "/x", "good.example/", "allow"),
        "http://good.example/bad/1#t": ("good.example", "/bad/1", "good.example/bad/", "block"),
        "http://verygood.example/bad/": ("verygood.example", "/bad/", None, "allow"),
        "http://good.example": ("good.example", "", None, "block"),  # as its only page that a rule covers
        "//spam.example/": ("", "", None, "allow"),
        "a\nb://spam.example/É?": ("spam.example", "/É", "spam.example/", "block"),
        "http://İ.x/ab": ("İ.x", "/ab", "x/a", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = link_graph.judge_urls(_pages(spark, [(url, None) for url in urls]), RULES).collect()
    assert {list(urls)[r.page_id]: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = lambda *hosts: " ".join(f'<a class="l" HREF="https://{h}/p">x</a>' for h in hosts) + '<a href="/own">y</a>'
    rows = [
        ("http://good.example/", link("Friend.example", "friend.example", "both.example")),
        ("http://friend.example/", link("far.example")),
        ("http://farm.example/", link("spam.example", "spam.example", "farm2.example")),
        ("http://farm2.example/", "<a href=//spam.example>z</a>"),
        ("http://both.example/", link("spam.example", "spam.example")),
        ("http://far.example/", None), ("http://alone.example/", link("spam.example.net")), ("http://spam.example/", "<p>"),
        ("http://www.friend.example/", ""), ("http://friend.example/", None),
    ]
    got = {r.host: r for r in link_graph.judge_urls(_pages(spark, rows), RULES).collect()}
    assert {h for h, r in got.items() if r.verdict == "block"} == {"farm.example", "farm2.example", "both.example", "spam.example"}

    names, counts = sorted(got) + ["spam.example.net"], {}
    for url, html in rows:
        for host in re.findall(r"//([^/>\"]+)", (html or "").lower()):
            pair = url.split("/")[2], host
            counts[pair] = counts.get(pair, 0) + 1
    counts["friend.example", "www.friend.example"] = counts["www.friend.example", "friend.example"] = 1
    flow = np.zeros((len(names),) * 2)
    for (a, b), n in counts.items():
        flow[names.index(b), names.index(a)] = n
    for kind, seed, matrix in (("trust", "good.example", flow), ("distrust", "spam.example", flow.T)):
        own = np.array([float(n == seed) for n in names])
        share = matrix / np.maximum(matrix.sum(axis=0), 1)
        exact = np.linalg.solve(np.eye(len(names)) - 0.85 * share, 0.15 * own)
        assert np.allclose([got[n][kind] or 0 for n in names[:-1]], exact[:-1], atol=0.01)


def test_no_pages(spark):
    assert link_graph.judge_urls(_pages(spark, [(None, None)]).limit(0), RULES).count() == 0
