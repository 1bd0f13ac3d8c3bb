"""URL filtering by rules and by trust that spreads over the link graph.

Rules decide the URLs they fit. For the rest, trust flows from allowed hosts
along links, and distrust flows from blocked hosts against them: whoever links
to blocked hosts is suspect. Both are personalised PageRanks over host edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.lineage import durable

#: (host, path prefix, verdict); a rule also covers all subdomains of its host.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, ruled) for the distinct urls (host, path) that a rule
    (rule_host, rule_path, verdict) fits; the longest rule wins, then the one
    with the longer host."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    exploded = urls.select("host", "path").distinct().withColumn("rule_host", F.explode(suffixes))
    fits = exploded.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), F.col("verdict"))).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.rule", F.col("best.verdict").alias("ruled"))


def spread_rank(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank (host, rank) from ``seeds`` (host, mass) over
    ``edges`` (a, b). Walks restart at the seeds; hosts that no walk reaches are
    left out. Stops when at most ``tolerance`` of the mass still moves: each step
    moves at most ``damping`` times as much as the one before, so that is certain."""
    degree = edges.groupBy("a").agg(F.count(F.lit(1)).alias("degree"))
    edges = durable(edges.join(degree, "a"))
    restart = durable(seeds.select("host", F.col("mass").alias("rank")))
    tolerance *= restart.agg(F.sum("rank")).first()[0] or 0.0
    ranks, step = restart, None
    while step is None or step > tolerance:
        flow = edges.join(ranks, edges["a"] == ranks["host"]).groupBy(F.col("b").alias("host")).agg(
            F.sum(damping * F.col("rank") / F.col("degree")).alias("rank"))
        moved = restart.withColumn("rank", (1 - damping) * F.col("rank")).union(flow).groupBy("host").agg(
            F.sum("rank").alias("rank"))
        moved = durable(moved)
        change = moved.union(ranks.withColumn("rank", -F.col("rank"))).groupBy("host").agg(F.abs(F.sum("rank")).alias("d"))
        ranks, step = moved, change.agg(F.sum("d")).first()[0] or 0.0
    return ranks


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                min_distrust: float = 0.75) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust for every row of
    ``pages`` (page_id, url, html).

    Seeds weigh as many pages as rules decide on a host. A URL without a fitting
    rule is blocked if distrust makes up ``min_distrust`` of all that reaches its
    host. Hosts out of reach of both, like the empty host of null urls, are
    allowed. Null pages have no links. Other columns are ignored.
    """
    spark = pages.sparkSession
    named = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    urls = named.select("page_id", "host", "path")
    ruled = durable(match_rules(urls, spark.createDataFrame(list(rules), "rule_host string, rule_path string, verdict string")))
    per_url = urls.groupBy("host", "path").count().join(ruled, ["host", "path"])
    seeds = durable(per_url.groupBy("host", "ruled").agg(F.sum("count").cast("double").alias("mass")))

    linked = F.transform(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1), lambda h: F.translate(h, _UPPER, _LOWER))
    links = durable(named.select(F.col("host").alias("a"), F.explode(F.array_distinct(linked)).alias("b")).where(
        "a <> b and a <> ''").distinct())
    trust = spread_rank(seeds.where("ruled = 'allow'").select("host", "mass"), links)
    distrust = spread_rank(seeds.where("ruled = 'block'").select("host", "mass"), links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hosts = durable(trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full")
                    .na.fill(0.0, ["trust", "distrust"]))
    judged = urls.join(ruled, ["host", "path"], "left").join(hosts, "host", "left").na.fill(0.0, ["trust", "distrust"])
    spread = F.when((F.col("distrust") > 0) & (F.col("distrust") >= min_distrust * (F.col("trust") + F.col("distrust"))), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", spread).alias("verdict"), "trust", "distrust")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which crawled pages to allow or block by their URL."""
    return judge_pages(spark.read.parquet(f"{tables}/pages.parquet"))
