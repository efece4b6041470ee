"""Judging page addresses by rules and, where none fits, by trust that spreads over links of hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.storage import stored

#: Host suffix, path prefix and verdict of the addresses that are decided beforehand.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Trust or distrust too small to count, where a seed of all blocked pages has 0.15 of its own.
TOLERANCE = 1e-3
ROUNDS = 6  # between two tables of ranks


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    ranked = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    tests = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for h, p, v in ranked
    ]
    return F.coalesce(*tests)


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between hosts (``source``, ``target``, ``weight``).

    Hosts are linked by the absolute links of their pages and each with the
    domain above it, which answers for its subdomains. Links within a host pass
    trust to nobody else and are left out.
    """
    found = F.regexp_extract_all("html", F.lit(r"(?i)href\s*=\s*[\"']?((?:\w+:)?//[^/?#\"'\s>]+)"), F.lit(1))
    found = F.transform(found, lambda url: F.regexp_replace(url, "^//", "http://"))
    links = pages.where("host <> '' and html like '%//%'").select(F.col("host").alias("source"), F.explode(F.array_distinct(found)).alias("url"))
    links = links.select("source", host_of(F.col("url")).alias("target"))
    hosts = pages.where("host like '%.%.%'").select("host").distinct()
    above = hosts.select(F.col("host").alias("source"), F.regexp_replace("host", r"^[^.]*\.", "").alias("target"))
    links = links.union(above).union(above.select("target", "source"))
    return links.where("source <> target and target <> ''").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))


def spread_trust(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank of trust along the links and of distrust against them.

    ``seeds`` has ``host``, ``trust`` and ``distrust``. A site that links to a
    distrusted one is suspect, while one that a trusted site links to gains.
    It spreads until no host gains ``tolerance`` any more in a round. Returns ``host``,
    ``trust`` and ``distrust`` of every host reached.
    """
    steps = links.select("source", "target", "weight", F.lit(True).alias("good")).union(
        links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight", F.lit(False))
    )
    total = steps.groupBy("source", "good").agg(F.sum("weight").alias("total"))
    steps = steps.join(total, ["source", "good"]).selectExpr("source as host", "good", "target", "weight / total as share")
    start = seeds.select("host", F.lit(True).alias("good"), F.col("trust").alias("seed")).union(
        seeds.select("host", F.lit(False), F.col("distrust"))
    )
    gain = (1 - damping) * F.col("seed")
    rank = stored(start.where("seed > 0").select("host", "good", gain.alias("rank"), gain.alias("gain")), "host-seeds")
    # A step without a share leads from a host to itself and keeps its rank; the others pass on what it gained.
    stay = steps.select("target", "good").union(rank.select("host", "good")).distinct()
    steps = stored(steps.union(stay.selectExpr("target", "good", "target", "cast(null as double)")), "host-links")
    while not rank.where(F.col("gain") >= tolerance).isEmpty():
        for _ in range(ROUNDS):
            passed = damping * F.col("gain") * F.col("share")
            moved = rank.join(steps, ["host", "good"]).where("share is null or gain > 0")
            moved = moved.select(F.col("target").alias("host"), "good", F.coalesce(passed, "rank").alias("rank"), F.coalesce(passed, F.lit(0.0)).alias("gain"))
            rank = moved.groupBy("host", "good").agg(F.sum("rank").alias("rank"), F.sum("gain").alias("gain"))
        rank = stored(rank, "host-ranks")
    return rank.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("good"), F.col("rank"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(~F.col("good"), F.col("rank"))), F.lit(0.0)).alias("distrust"),
    )


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, margin: float = 2.0) -> DataFrame:
    """Allow or block every page by its address.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    The longest fitting rule decides. Hosts whose pages rules allow or block are
    the seeds of trust and distrust, each by the share of its pages; a page
    without a rule is blocked if its host's distrust is more than ``margin``
    times its trust. Distrust below ``TOLERANCE`` doesn't count. A host that neither
    reaches is allowed, as are null urls and urls without ``://``, whose host and path are empty. Returns one row
    per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.
    """
    pages = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    pages = pages.withColumn("by", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("by.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = pages.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    trust = spread_trust(host_links(pages), seeds)
    blocked = trust.where(F.col("distrust") > F.greatest(margin * F.col("trust"), F.lit(TOLERANCE))).select("host", F.lit("block").alias("spread"))
    return pages.join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"), F.coalesce("by.verdict", "spread", F.lit("allow")).alias("verdict")
    )
