"""Judging URLs by rules on hosts and paths, with one equi-join.

A rule covers a host with all its subdomains, from a path on.  Instead of
testing every URL against every rule, each URL is expanded into the
expressions a rule for it could be filed under: every suffix of its host with
every folder above its path.  Expressions and rules meet on a short prefix of
their hashes; the full hash and the rest of the rule's path then confirm.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: The rules applied to crawled pages: what to do, host, path.
PAGE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Hexadecimal digits of the hash that rules and expressions are joined on.
SHORT = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)\A.*/", 0)


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for the rule that wins on each URL that any rule fits."""
    filed = rules.select(
        "verdict",
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.sha2(F.concat("host", _folder(F.col("path"))), 256).alias("digest"),
    ).withColumn("short", F.left("digest", F.lit(SHORT)))
    # No expression beyond the rules' own depth can match, so their two maxima bound the expansion.
    deepest = rules.agg(F.max(_count(F.col("host"), ".")), F.max(_count(F.col("path"), "/"))).first()
    labels, folders = (0 if n is None else n for n in deepest)
    expanded = (
        urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .withColumn("i", F.explode(F.sequence(F.lit(1), F.least(_count(F.col("host"), "."), F.lit(labels)) + 1)))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.least(_count(F.col("path"), "/"), F.lit(folders)))))
        .withColumn("suffix", F.expr("substring_index(host, '.', -i)"))
        .withColumn("folder", F.expr("if(j = 0, '', substring_index(path, '/', j) || '/')"))
        .withColumn("expression", F.sha2(F.concat("suffix", "folder"), 256))
        .withColumn("short", F.left("expression", F.lit(SHORT)))
    )
    fits = (
        (F.col("expression") == F.col("digest"))
        & (F.col("suffix") == F.col("rule_host"))
        & F.startswith("path", "rule_path")
    )
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule), F.length("rule_host"), F.col("verdict") == "block")
    best = F.max(F.struct(rank.alias("rank"), rule.alias("rule"), "verdict")).alias("best")
    return expanded.join(filed, on="short").where(fits).groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` (a column ``url``) with host, path, rule and verdict.

    ``rules`` has verdict (``allow`` or ``block``), host and path.  A rule
    fits a URL whose host is the rule's or a subdomain of it and whose path
    starts with the rule's.  The longest fitting rule wins, then the one with
    the longer host, then ``block``.  URLs that no rule fits, NULL and texts
    without ``://`` among them, get a NULL rule and the verdict ``otherwise``.
    """
    verdicts = _matches(pages.select("url").where("url is not null").distinct(), rules)
    found = pages.select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")])
    return found.join(verdicts, on="url", how="left").select(
        *found.columns,
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"),
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the shipped rules on every page of a folder."""
    rules = spark.range(1).select(
        F.inline(F.array(*[F.struct(*map(F.lit, r)) for r in PAGE_RULES])).alias("verdict", "host", "path")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
