"""URL verdicts by rules, and by what the links between hosts say where no rule fits.

Hosts whose pages an allow rule covers are seeds of trust, which flows along links as in personalised PageRank.  Hosts
whose pages a block rule covers are seeds of distrust, which flows against the links: a host that links to blocked ones
is suspect.  A host passes if it gathers enough trust for its distrust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.scratch import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Absolute links, with or without a scheme; relative ones stay within their host.
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the (verdict, host, path) rules that fits the columns ``host`` and ``path``, as (length, rule, verdict).

    A rule fits its host and all subdomains where the path starts with its own.  Equal rules with different verdicts block.
    The rules become part of the plan: meant for hundreds of them.
    """
    table = F.array(*(
        F.struct(F.lit(len(host + path)).alias("length"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(host).alias("host"), F.lit(path).alias("path"))
        for verdict, host, path in rules
    ))
    fits = lambda r: F.endswith(F.concat(F.lit("."), "host"), F.concat(F.lit("."), r["host"])) & F.startswith("path", r["path"])
    return F.array_max(F.filter(table, fits))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and their number.

    ``pages`` has host and html.  A host and the domain one label above it are linked both ways if both have pages, as
    ``www.a.example`` and ``a.example`` mostly share an owner.
    """
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))
    links = links.select("source", F.translate("target", _UPPER, _LOWER).alias("target")).groupBy("source", "target").count()
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]*\.(.+)$", 1).alias("target"), F.lit(1).cast("long").alias("count"))
    family = above.join(hosts.select(F.col("host").alias("target")), "target", "left_semi").select("source", "target", "count")
    both = family.union(family.select("target", "source", "count"))
    return links.union(both).where("source != target and source != '' and target != ''").groupBy("source", "target").agg(F.sum("count").alias("count"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01, rounds: int = 40) -> DataFrame:
    """Trust and distrust of every host that any reaches: host, trust, distrust.

    ``seeds`` has host, trust and distrust of its own.  A host keeps (1 - ``damping``) of its own and gets ``damping`` times the
    shares that its neighbours pass on, in proportion to the number of links.  Ends once a round moves less than
    ``tolerance`` of the whole, or after ``rounds``.
    """
    own = seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust").cast("double"), F.lit("distrust"), F.col("distrust").cast("double"))).alias("kind", "own")).where("own > 0")
    flows = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "count").union(links.select(F.lit("distrust"), "target", "source", "count"))
    out = flows.groupBy("kind", "host").agg(F.sum("count").alias("out"))
    start = saved(own.withColumn("own", F.col("own") * (1 - damping)), "seeds")
    edges = saved(flows.join(out, ["kind", "host"]).select("kind", "host", "target", (damping * F.col("count") / F.col("out")).alias("share")), "host-links")
    # Each round passes on only what arrived in the last one; the sum over all rounds is the rank.
    moving, ranks = start.withColumnRenamed("own", "mass"), [start.withColumnRenamed("own", "mass")]
    whole = start.agg(F.sum("own")).first()[0] or 0.0
    for _ in range(rounds):
        passed = moving.join(edges, ["kind", "host"]).select(F.col("target").alias("host"), "kind", (F.col("mass") * F.col("share")).alias("mass"))
        moving = saved(passed.groupBy("host", "kind").agg(F.sum("mass").alias("mass")), "moving-trust")
        ranks.append(moving)
        if (moving.agg(F.sum("mass")).first()[0] or 0.0) <= tolerance * whole:
            break
    every = ranks[0]
    for part in ranks[1:]:
        every = every.unionByName(part)
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
    return every.groupBy("host").agg(of_kind("trust"), of_kind("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], threshold: float = 0.5) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, trust, distrust.

    ``pages`` has page_id, url and html; other columns are ignored.  ``rules`` are (``allow`` or ``block``, host, path).  The
    longest rule that fits decides, else the page's host: it is blocked if distrust makes up more than ``threshold`` of
    all that it gathers.  A host that nothing is known of is allowed, and so is a page without a host.  A null url has an
    empty host and path, a null html no links; every row is judged, repeated ones and those without a page_id too.
    """
    placed = pages.select("page_id", "html", url_host("url").alias("host"), url_path("url").alias("path")).withColumn("best", longest_rule(rules))
    count = lambda verdict: F.count_if(F.col("best.verdict") == verdict).alias({"allow": "trust", "block": "distrust"}[verdict])
    seeds = placed.where("host != ''").groupBy("host").agg(count("allow"), count("block"))
    ranks = propagate(host_links(placed), seeds)
    known = saved(ranks, "host-ranks")
    suspect = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    return placed.join(known, "host", "left").select(
        "page_id", "host", "path", "best.rule",
        F.coalesce("best.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
