"""Filter URLs by rules and by the links between hosts.

Rules decide for their hosts and paths. Where none applies, the host's standing
does. Trust spreads along links: it is the part of a host's PageRank that comes
from allowed pages, personalised PageRank over plain PageRank, so that neither a
host's size nor how many hosts link to it changes it. Distrust spreads against
the links: it is the chance that a reader who starts at the host and stops where
a rule decides stops at a blocked page. A host is blocked if its distrust is a
set multiple of its trust and not small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import read, staged

#: (host, path, verdict): fits the host and its subdomains, for paths that start so.
Rule = tuple[str, str, str]

ROUNDS, DAMPING = 12, 0.85
#: Hosts are blocked from this ratio of distrust to trust up.
RATIO = 2.0
#: With less distrust a host is never blocked, so that a few of many links do not
#: decide. A host half of whose links lead straight to blocked pages has a little more.
LEAST = 0.4

#: Sites of two domains by language: whole domains, with exceptions for parts of them.
RULES: list[Rule] = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between :// and the path, A-Z lower-cased; empty without ://."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """From the host's end up to a query or fragment; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null. rules is a short list."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links (src, dst, weight) between hosts, from the addresses in href. Those
    without a host lead to the page's own host and so link no two hosts."""
    href = F.explode(F.regexp_extract_all(
        F.col(html_col), F.lit(r"""(?i)href\s*=\s*["']?(?:https?:)?(//[^"'\s>]+)"""), F.lit(1)))
    return (pages.select(host_of(F.col(url_col)).alias("src"), href.alias("href"))
            .groupBy("src", host_of(F.concat(F.lit("http:"), "href")).alias("dst")).agg(F.count("*").alias("weight"))
            .where("src != dst AND src != '' AND dst != ''"))


def _walk(steps: DataFrame, start: DataFrame, rounds: int) -> DataFrame:
    """Each node's start values plus what reaches it over steps (origin, target, part)."""
    values = [c for c in start.columns if c != "node"]
    ranks = start
    for _ in range(rounds):
        met = steps.join(ranks, steps["origin"] == ranks["node"]).select(
            F.col("target").alias("node"), *[(F.col("part") * F.col(v)).alias(v) for v in values])
        ranks = staged(met.unionByName(start).groupBy("node").agg(*[F.sum(v).alias(v) for v in values]),
                       "trust-ranks")
    return ranks


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS,
                 damping: float = DAMPING) -> DataFrame:
    """Rows (node, trust, distrust), both from 0 to 1, from links (src, dst, weight)
    and seeds (node, pages, allowed, blocked: numbers of pages)."""
    seeds = staged(seeds.select("node", *[F.col(c).cast("double").alias(c) for c in ("pages", "allowed", "blocked")]),
                   "trust-seeds")
    decided = seeds.select(F.col("node").alias("src"),
                           ((F.col("allowed") + F.col("blocked")) / F.col("pages")).alias("decided"))
    total = links.groupBy("src").agg(F.sum("weight").alias("total")).join(decided, "src", "left")
    flow = staged(links.join(total, "src").select(
        "src", "dst", (F.col("weight") / F.col("total") * damping).alias("part"),
        (1 - F.coalesce("decided", F.lit(0.0))).alias("undecided")), "trust-flow")
    if flow.isEmpty():
        rounds = 0
    ahead = flow.select(F.col("src").alias("origin"), F.col("dst").alias("target"), "part")
    back = flow.select(F.col("dst").alias("origin"), F.col("src").alias("target"),
                       (F.col("part") * F.col("undecided")).alias("part"))
    trust = _walk(ahead, seeds.select("node", "pages", "allowed"), rounds)
    distrust = _walk(back, seeds.select("node", (F.col("blocked") / F.col("pages")).alias("distrust")), rounds)
    share = F.coalesce(F.try_divide("allowed", "pages"), F.lit(0.0))
    return trust.join(distrust, "node", "full").select(
        "node", share.alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule], ratio: float = RATIO, *,
               url_col: str = "url") -> DataFrame:
    """pages with host, path, rule and verdict, which replace columns of these names.

    Null urls and those without :// have an empty host and path. A host whose
    pages and links lead to no decided page is allowed. No pages give no rows.
    """
    parts = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    parts = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = parts.groupBy(F.col("host").alias("node")).agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("_rule.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("_rule.verdict") == "block").alias("blocked"))
    bad = (F.col("distrust") >= F.col("trust") * ratio) & (F.col("distrust") >= LEAST)
    standing = spread_trust(links, seeds).select(F.col("node").alias("_node"), bad.alias("_bad"))
    return (parts.join(standing, F.col("host") == F.col("_node"), "left")
            .withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce("_rule.verdict", F.when(F.col("_bad"), "block"),
                                              F.lit("allow")))
            .drop("_rule", "_node", "_bad"))


def run_url_trust(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page, by RULES and the pages' own links."""
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    judged = judge_urls(pages.select("page_id", "url"), host_links(pages), RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
