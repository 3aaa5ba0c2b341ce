"""URL filter: path rules first, then trust and distrust spread over host links.

Trust starts at hosts with pages that a rule allows and follows links forward,
as in personalised PageRank. Distrust starts at hosts with pages that a rule
blocks and follows links backward, to the hosts that point there. A host is
blocked when its distrust exceeds its trust; a url that a rule covers keeps the
rule's verdict.

A null url, or one without ``://``, has an empty host and path, matches no rule
and is allowed. A null page body has no links. Repeated pages count as often as
they occur. Only built-in expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.storage import read_table, stored


@dataclass(frozen=True)
class PathRule:
    """Allow or block urls of ``host`` and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [PathRule("allow", "com", "/"), PathRule("block", "example.com", "/en/"),
         PathRule("allow", "www.example.com", "/en/"), PathRule("block", "net", "/es/"),
         PathRule("block", "net", "/fr/")]

HOST_NAME = r"[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)++"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[PathRule]) -> Column:
    """Index of the longest rule that fits, or null."""
    order = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))
    tests = [(((host == rules[i].host) | host.endswith(f".{rules[i].host}")) & path.startswith(rules[i].path), i)
             for i in order]
    return F.coalesce(*[F.when(test, F.lit(i)) for test, i in tests]) if tests else F.lit(None).cast("int")


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``src``, ``dst``, ``n``: pages of one known host that name another known host in their html."""
    named = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(HOST_NAME), F.lit(0)))
    found = (pages.select(F.col("host").alias("src"), F.explode(named).alias("dst"))
             .select("src", F.translate("dst", UPPER, LOWER).alias("dst"))
             .where("src <> '' and src <> dst").groupBy("src", "dst").agg(F.count("*").alias("n")))
    known = hosts.select("host")
    return (found.join(known.withColumnRenamed("host", "dst"), "dst", "left_semi")
            .join(known.withColumnRenamed("host", "src"), "src", "left_semi"))


def spread(hosts: DataFrame, links: DataFrame, seed: str, source: str, target: str,
           damping: float = 0.85, steps: int = 12) -> DataFrame:
    """Personalised PageRank: ``host``, ``score``, restarting at hosts by their ``seed`` count.

    ``source`` and ``target`` name the columns of ``links`` that a step follows. Every
    fourth step is written, so lineage stays short.
    """
    total = hosts.agg(F.sum(seed).alias("total"))
    start = (hosts.join(F.broadcast(total)).select(
        "host", F.coalesce(F.col(seed) / F.nullif("total", F.lit(0)), F.lit(0.0)).alias("restart")))
    out = links.groupBy(source).agg(F.sum("n").alias("out"))
    shares = stored(links.join(out, source).select(
        F.col(source).alias("from_host"), F.col(target).alias("host"), (F.col("n") / F.col("out")).alias("share")),
        "host-shares")
    start = stored(start, "host-seeds")
    scores = start.select("host", F.col("restart").alias("score"))
    for step in range(1, steps + 1):
        moved = (shares.join(scores.withColumnRenamed("host", "from_host"), "from_host")
                 .groupBy("host").agg(F.sum(F.col("share") * F.col("score")).alias("moved")))
        scores = start.join(moved, "host", "left").select(
            "host", ((1 - damping) * F.col("restart") + damping * F.coalesce("moved", F.lit(0.0))).alias("score"))
        if step % 4 == 0 or step == steps:
            scores = stored(scores, "host-scores")
    return scores


def judge_urls(pages: DataFrame, rules: list[PathRule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust`` for every page."""
    split = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = split.withColumn("rule_no", rule_for(F.col("host"), F.col("path"), rules))
    names = F.array(*[F.lit(r.name) for r in rules]).cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in rules]).cast("array<string>")
    parsed = parsed.withColumns({"rule": F.get(names, F.col("rule_no")), "ruled": F.get(verdicts, F.col("rule_no"))})
    hosts = stored(parsed.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").alias("allowed"),
        F.count_if(F.col("ruled") == "block").alias("blocked")), "hosts")
    links = stored(host_links(parsed, hosts), "host-links")
    trust = spread(hosts, links, "allowed", "src", "dst").withColumnRenamed("score", "trust")
    distrust = spread(hosts, links, "blocked", "dst", "src").withColumnRenamed("score", "distrust")
    scored = stored(trust.join(distrust, "host"), "host-verdicts")
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return parsed.drop("html").join(scored, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages"))
