"""Verdicts on web addresses: by rules where one fits, else by what the host links to and from.

Trust starts at hosts that a rule allows and follows links: who is linked from trusted hosts is trusted.
Distrust starts at hosts that are blocked as a whole and goes against the links: who links to bad hosts is
distrusted.  Both are personalised PageRank over the links between hosts, as Spark joins and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxcast.storage import new_run_dir, write_and_reload

DAMPING = 0.85
ROUNDS = 15
ROUNDS_PER_TABLE = 5
MAX_DISTRUST = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; ASCII letters in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """``(source, target)`` hosts of the absolute links in each page's HTML."""
    hrefs = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""), 1)
    links = pages.select(url_host(F.col("url")).alias("source"), F.explode(hrefs).alias("href"))
    return links.select("source", url_host(F.col("href")).alias("target"))


def fit_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: all rules for each host or a domain above it."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    domains = hosts.select("host", F.explode(above).alias("domain"))
    own = rules.select(F.col("host").alias("domain"), "path", "verdict")
    rule = F.struct(F.length(F.concat("domain", "path")).alias("size"), F.concat("domain", "path").alias("rule"), "path", "verdict")
    return domains.join(own, "domain").groupBy("host").agg(F.collect_set(rule).alias("rules"))


def longest_rule(rules: Column, path: Column) -> Column:
    return F.array_max(F.filter(rules, lambda rule: path.startswith(rule["path"])))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` after ``ROUNDS`` rounds; ``seeds`` has ``host`` and ``kind``, trust or distrust."""
    base = new_run_dir(links.sparkSession, "link-trust")
    counts = links.where("source <> '' and target <> '' and source <> target").groupBy("source", "target").count()
    counts = write_and_reload(counts, f"{base}/links")
    ways = counts.select(F.lit("trust").alias("kind"), F.col("source").alias("a"), F.col("target").alias("b"), "count").union(
        counts.select(F.lit("distrust"), "target", "source", "count")
    )
    totals = ways.groupBy("kind", "a").agg(F.sum("count").alias("total"))
    ways = ways.join(totals, ["kind", "a"]).select("kind", "a", "b", (F.col("count") / F.col("total")).alias("share"))
    ways = write_and_reload(ways, f"{base}/ways")
    sizes = seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    start = seeds.join(sizes, "kind").select("kind", "host", (1 / F.col("n")).alias("score"))
    start = write_and_reload(start, f"{base}/seeds")
    scores = start
    for k in range(ROUNDS):
        passed = ways.join(scores.withColumnRenamed("host", "a"), ["kind", "a"]).select(
            "kind", F.col("b").alias("host"), (DAMPING * F.col("share") * F.col("score")).alias("score")
        )
        restart = start.select("kind", "host", ((1 - DAMPING) * F.col("score")).alias("score"))
        scores = passed.union(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if (k + 1) % ROUNDS_PER_TABLE == 0:
            scores = write_and_reload(scores, f"{base}/scores-{k + 1}")
    parts = [F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")]
    return scores.groupBy("host").agg(*parts)


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``(id_col, host, path, rule, verdict, trust, distrust)`` for each row of ``pages`` (``id_col``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule holds for its host and all below it,
    for paths that start with its path; the longest fitting rule decides.  Elsewhere a host is blocked when
    more than ``MAX_DISTRUST`` of its trust and distrust, spread over ``links`` (``source``, ``target``), is distrust.

    A host with neither is allowed, and so is an address that is null or has no ``://``, whose host and path are
    empty.  Every row is judged, repeated ones alike.  Empty tables give an empty result; further columns
    are ignored.
    """
    base = new_run_dir(pages.sparkSession, "urls")
    parsed = pages.select(id_col, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = parsed.select("host").where("host <> ''").distinct()
    fitting = write_and_reload(fit_rules(hosts, rules), f"{base}/rules")
    root = longest_rule(F.col("rules"), F.lit("/"))
    allowed = F.exists("rules", lambda rule: rule["verdict"] == "allow")
    kind = F.when(root["verdict"] == "block", "distrust").when(allowed, "trust")
    seeds = fitting.select("host", kind.alias("kind")).where("kind is not null")
    spread = propagate(links, seeds)
    both = F.col("trust") + F.col("distrust")
    known = spread.join(fitting, "host", "full").withColumn("bad", F.coalesce(F.col("distrust") > MAX_DISTRUST * both, F.lit(False)))
    judged = parsed.join(known, "host", "left").withColumn("best", longest_rule(F.col("rules"), F.col("path")))
    return judged.select(
        id_col,
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
