"""Judging pages by their url: rules for hosts and paths, and trust that spreads over links between hosts.

Where a rule fits, it decides. Elsewhere the host's place in the link graph does:
trust flows from hosts that the rules allow along the links they make, and
distrust flows from blocked hosts backwards to those that link to them. Both are
personalised PageRanks, computed with DataFrame joins only.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.session import new_work_dir

DAMPING = 0.85
#: Ranks have settled when a round adds no more than this share of all seeds' rank.
LEAST_CHANGE = 1e-6
#: A host is blocked where its distrust is more than this many times its trust.
TOLERANCE = 1.0


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool


RULES = (Rule("org", "/", True), Rule("example.org", "/es/", False), Rule("example.org", "/en/1", False),
         Rule("com", "/fr/", True), Rule("com", "/de/", False))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; empty without one."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``allow``, or null."""
    out = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), host).endswith(f".{r.host}") & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow"))).otherwise(out)
    return out


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``links`` for links between hosts; ``pages`` has ``host`` and ``html``.

    Repeated links on a page count once. Links within a host say nothing about
    others and are left out.
    """
    found = F.explode(F.array_distinct(F.regexp_extract_all(
        "html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""), 1)))
    full = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return pages.select("host", found.alias("link")).select(F.col("host").alias("source"), host_of(full).alias("target")) \
        .where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(spark: SparkSession, links: DataFrame, seeds: DataFrame, folder: str, rounds: int | None = None) -> DataFrame:
    """Personalised PageRank over ``links``, from ``source`` to ``target``: ``host`` and ``rank`` of every host reached.

    A host passes on the damped part of its rank in proportion to its links, and
    each seed (``host``, ``rank``) keeps getting the rest of its own. Ranks are
    not scaled to sum to one, so those from different seeds can be compared.
    Each round passes on what the one before it added, until that is a negligible
    share of the seeds' rank, or for ``rounds`` rounds if given. As every round keeps
    at most the damped part, the number of rounds (at most 74) depends neither on
    the number of seeds nor on that of hosts. Every round is written as a table of what it added, so
    neither lost executors nor a long lineage make it start anew.
    """
    shares = links.join(links.groupBy("source").agg(F.sum("links").alias("total")), "source") \
        .select("source", "target", (F.col("links") / F.col("total") * DAMPING).alias("share"))
    schema = "host string, rank double"
    seeds.select("host", (F.col("rank") * (1 - DAMPING)).alias("rank")).write.parquet(f"{folder}/round=0")
    total = seeds.agg(F.sum("rank")).first()[0] or 0.0
    for turn in itertools.count(1) if rounds is None else range(1, rounds + 1):
        added = spark.read.schema(schema).parquet(f"{folder}/round={turn - 1}")
        shares.join(added, F.col("source") == F.col("host")).groupBy(F.col("target").alias("host")) \
            .agg(F.sum(F.col("rank") * F.col("share")).alias("rank")).write.parquet(f"{folder}/round={turn}")
        change = spark.read.schema(schema).parquet(f"{folder}/round={turn}").agg(F.sum("rank")).first()[0] or 0.0
        if change <= LEAST_CHANGE * total:
            break
    return spark.read.schema(schema).parquet(folder).groupBy("host").agg(F.sum("rank").alias("rank"))


def judge_pages(spark: SparkSession, pages: DataFrame, rules: tuple[Rule, ...] = RULES, rounds: int | None = None,
                tolerance: float = TOLERANCE) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits, and the ``verdict`` (``allow`` or ``block``) of every page.

    ``trust`` and ``distrust`` are the host's ranks. A host is a seed of trust by
    its share of pages that a rule allows, and of distrust by its share of blocked
    ones. Pages of hosts that neither reaches are allowed. Null urls and urls
    without ``://`` have an empty host and path and are allowed; null html has no
    links; repeated rows are judged alike.
    """
    work = new_work_dir(spark, "url-trust")
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html") \
        .withColumn("fit", matched_rule(F.col("host"), F.col("path"), rules))
    host_links(parts).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    share = lambda allow: F.avg(F.coalesce((F.col("fit.allow") == allow), F.lit(False)).cast("double"))
    parts.where("host <> ''").groupBy("host").agg(share(True).alias("good"), share(False).alias("bad")) \
        .write.parquet(f"{work}/seeds")
    seeds = spark.read.parquet(f"{work}/seeds")
    seed = lambda kind: seeds.where(F.col(kind) > 0).select("host", F.col(kind).alias("rank"))
    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    trust = spread(spark, links, seed("good"), f"{work}/trust", rounds)
    distrust = spread(spark, backwards, seed("bad"), f"{work}/distrust", rounds)
    ranks = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full") \
        .na.fill(0.0)
    known = parts.drop("html").join(ranks, "host", "left").na.fill(0.0, ["trust", "distrust"])
    allowed = F.coalesce(F.col("fit.allow"), F.col("distrust") <= F.col("trust") * tolerance)
    return known.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                        F.when(allowed, "allow").otherwise("block").alias("verdict"), "trust", "distrust")
